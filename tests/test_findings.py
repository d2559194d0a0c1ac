"""Amendment chains, credits under strange names, and what a layout change would do.

The mail items are made up for the tests; the texts are the credits of test_layouts.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.test_incremental import UTC, _batch_folder, _item
from tests.test_layouts import BBL_TEXT, HSBC_TEXT, PRB_TEXT, SCB_TEXT
from tests.test_reports import _container
from tradedocs.functions.text import rx
from tradedocs.operators.layouts import credit_layouts, hsbc_layout, may_be_credit_of
from tradedocs.operators.rules import Layout, Rule
from tradedocs.plans import chains, impact, inputs, jobs, lost

AMENDED, UNFIT = HSBC_TEXT + "\nAMENDED ONCE", HSBC_TEXT.replace("UIC/", "UCI/")


def _on(day: int) -> dt.datetime:
    return dt.datetime(2024, 3, day, 12, tzinfo=UTC)


def test_versions_of_many_copies_equal_a_plain_count(spark):
    draw = random.Random(5)
    rows = [("HSBC", "hot" if n % 3 else f"c{n % 9}", f"t{draw.randrange(40)}", dt.datetime(2024, 1, 1 + draw.randrange(9)), n, 0, 0)
            for n in range(600)]
    copies = spark.createDataFrame(
        rows, "bank string, dc_no string, digest string, sent_on timestamp, message_id long, pos int, member_pos int"
    ).repartition(7)
    expected, seen = {}, {}
    for bank, dc_no, text, *order in sorted(rows, key=lambda r: (r[1], r[3:])):
        texts = seen.setdefault(dc_no, {"n": 0})
        texts["n"] += 1
        kind = "original" if texts["n"] == 1 else "resend" if text in texts else "amendment"
        expected[order[1]] = (texts["n"], kind, texts.setdefault(text, len(texts)))
    assert {r.message_id: (r.seq, r.kind, r.version) for r in chains.chained(copies).collect()} == expected


def test_every_copy_of_a_credit_is_in_its_chain(spark, small, scratch_dir):
    first, last = _item(1, _on(3), _on(3), [("A1-T02.PDF", HSBC_TEXT.encode())]), [("A1-T02.PDF", AMENDED.encode())]
    items = [
        first, first, _item(2, _on(5), _on(5), [("B9-T02.PDF", HSBC_TEXT.encode()), *last]), _item(3, _on(4), _on(4), last),
        _item(4, _on(6), _on(6), [("A1-T02.PDF", UNFIT.encode()), ("A1-T02.PDF", b"\xff"), ("1.pdf", _container())]),
    ]
    folder = _batch_folder(spark, small, scratch_dir + "/data", items)
    rows = sorted(tuple(r) for r in chains.amendment_chains(spark, folder).drop("sent_on").collect())
    number = {r[1] for r in rows if r[0] == "SCB"}
    assert rows == [
        ("HSBC", "DCDAK240001", 1, "original", 1, "A1-T02.PDF", 1, 0, True),
        ("HSBC", "DCDAK240001", 2, "amendment", 2, "A1-T02.PDF", 3, 0, True),
        ("HSBC", "DCDAK240001", 3, "resend", 1, "B9-T02.PDF", 2, 0, True),
        ("HSBC", "DCDAK240001", 4, "resend", 2, "A1-T02.PDF", 2, 1, True),
        ("HSBC", "DCDAK240001", 5, "amendment", 3, "A1-T02.PDF", 4, 0, False),
        ("SCB", *number, 1, "original", 1, "C1ADV.pdf", 4, 2, True),
    ]


def test_credits_under_strange_names_are_found_by_content(spark, small, scratch_dir):
    other = HSBC_TEXT.replace("DCDAK240001", "DCDAK240002")
    items = [
        _item(1, _on(3), _on(3), [("A1-T02.PDF", HSBC_TEXT.encode()), ("scan.pdf", HSBC_TEXT.encode()), ("A.PNG", b"\x89PNG")]),
        _item(2, _on(4), _on(4), [("scan.pdf", other.encode()), ("A2-T02.PDF.bak", other.encode()), ("old.zip", _container())]),
        _item(3, _on(5), _on(5), [("notes.txt", b"UIC and GOODS:"), ("b.doc", BBL_TEXT.encode()), ("p.doc", PRB_TEXT.encode()), ("e", b"")]),
    ]
    folder = _batch_folder(spark, small, scratch_dir + "/data", items)
    found = {(r.bank, r.file_name, r.advice_name, r.cause, r.message_id, r.also_received) for r in lost.lost_credits(spark, folder).collect()}
    assert found == {
        ("HSBC", "scan.pdf", None, "no_rule", 1, True), ("HSBC", "A2-T02.PDF.bak", None, "name_filter", 2, False),
        ("SCB", "old.zip", "C1ADV.pdf", "no_rule", 2, False), ("BBL", "b.doc", None, "no_rule", 3, False),
        ("PRB", "p.doc", None, "no_rule", 3, False),
    }


@pytest.mark.parametrize("level", ["medium", "odd"])
def test_no_accepted_text_lacks_its_anchors(spark, request, level):
    accepted = inputs.extraction(spark, request.getfixturevalue(level), carry=("text",)).where("size(errors) = 0")
    likely = may_be_credit_of(F.col("text"), list(credit_layouts()), {"SCB": "!"})
    assert accepted.where(~F.array_contains(likely, F.col("bank"))).isEmpty()


def test_only_texts_with_a_sentinel_feel_the_default_change(rows_of, data_root):
    large = f"{data_root}/sf0.1"  # few texts hold one
    texts = {(r.bank, r.pdf_name): r.text for r in rows_of(jobs.credit_documents, large)}
    felt = rows_of(impact.layout_change_impact, large)
    assert felt and all(("!" if r.bank == "SCB" else "*") in texts[r.bank, r.pdf_name] for r in felt)
    for r in felt:
        assert r.changed_fields and (r.accepted_before or r.accepted_after)


def test_a_changed_rule_and_what_reads_it_run_twice(spark):
    before = hsbc_layout()
    assert impact.changed_rules(before, hsbc_layout()) == set()
    rules = [Rule("issue_date", lambda r: rx(r("raw"), "ISSUED ([0-9]+)", 1), "reject") if r.field == "issue_date" else r
             for r in before.rules]
    after = Layout("HSBC", tuple(rules), before.columns)
    assert impact.changed_rules(before, after) == {"issue_date", "issue_date_refined"}
    rows = [("HSBC", "a", HSBC_TEXT), ("HSBC", "b", HSBC_TEXT + "\nISSUED 240229"), ("HSBC", "c", UNFIT), ("HSBC", "d", None), ("SCB", "e", SCB_TEXT)]
    docs = spark.createDataFrame(rows, "bank string, pdf_name string, text string")
    assert impact.layout_differences(docs, {"HSBC": before}, {"HSBC": hsbc_layout()}).isEmpty()
    found = {r.pdf_name: tuple(r)[2:] for r in impact.layout_differences(docs, {"HSBC": before}, {"HSBC": after}).collect()}
    assert found.pop("b") == (True, True, ["issue_date", "issue_date_refined"])
    accepted_before, accepted_after, fields = found.pop("a")
    assert accepted_before and not accepted_after and {"dc_no", "issue_date"} <= set(fields) and not found
