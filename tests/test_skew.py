"""Skewed input: one file name and one sender carry a third of all mail items.

The mail items are made up for the test.
"""

from __future__ import annotations

import collections

from tests.test_incremental import _batch_folder, _hsbc, _item, _t
from tradedocs.plans import audit, jobs


def _skewed_items(n: int = 300):
    items = []
    for i in range(n):
        if i % 3 == 0:
            # The hot name, re-sent by the hot sender with varying bytes.
            atts = [("HOT-T02.PDF", _hsbc(1, f"AMENDMENT {i}\n"))]
            sender = "hot.desk@bank.example"
        else:
            atts = [(f"C{i}-T02.PDF", _hsbc(i)), (f"{i:08d}.pdf", b"not an archive")]
            sender = f"desk{i % 7}@bank.example"
        items.append(_item(i + 1, _t(1 + i % 28, i % 24), _t(1 + i % 28, i % 24), atts, sender))
    return items


def test_hot_name_and_sender_stay_exact(spark, small, scratch_dir):
    items = _skewed_items()
    folder = _batch_folder(spark, small, scratch_dir + "/data", items)
    staged = {(r.bank, r.pdf_name): r for r in jobs.stage_by_bank(spark, folder).collect()}
    hot = [it for it in items if it["attachments"][0]["file_name"] == "HOT-T02.PDF"]
    first = min(hot, key=lambda it: (it["sent_on"], it["message_id"]))
    assert staged[("HSBC", "HOT-T02.PDF")].message_id == first["message_id"]
    assert len(staged) == 1 + 2 * (len(items) - len(hot))
    senders = {r.sender_key: r for r in audit.sender_intake(spark, folder).collect()}
    assert senders["hot.desk@bank.example"].n_messages == len(hot)
    assert sum(r.n_messages for r in senders.values()) == len(items)
    resends = {r.file_name: r for r in audit.conflicting_resends(spark, folder).collect()}
    assert resends["HOT-T02.PDF"].n_copies == len(hot) and resends["HOT-T02.PDF"].n_variants == len(hot)
    # Every unopenable container is a reject of its own, named after itself.
    rejects = collections.Counter(r.errors[0] for r in jobs.lc_rejects(spark, folder).collect() if r.bank == "SCB")
    assert rejects == {"container": len(items) - len(hot)}


def test_hot_name_is_limited_before_the_shuffle(spark, small, scratch_dir):
    from tradedocs.plans import inputs

    folder = _batch_folder(spark, small, scratch_dir + "/data", _skewed_items(30))
    lines = inputs.staged_keys(spark, folder)._jdf.queryExecution().executedPlan().toString().splitlines()
    shuffle = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(bank" in line)
    partial = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line)
    # Printed top-down: the partial limit sits below the shuffle, so it runs before it.
    assert partial > shuffle
