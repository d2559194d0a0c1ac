"""Reports, outputs and settings on a small mailbox whose results are worked out by hand.

The mail items and files are made up for the test; the texts are the credits of test_layouts.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile
from decimal import Decimal
from glob import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.test_incremental import UTC, _batch_folder, _item
from tests.test_layouts import BBL_TEXT, HSBC_TEXT, PRB_TEXT, SCB_TEXT
from tradedocs.plans import analytics, inputs, jobs
from tradedocs.session import stash
from tradedocs.sources.containers import unwrap_containers
from tradedocs.sources.sinks import read_records, write_records
from tradedocs.sources.tables import read_bank_rules

MARCH = dt.date(2024, 3, 1)
UPPER, MIXED = "SAMPLE CHEMICALS PTE LTD", "Sample Chemicals PTE LTD"
#: Cites the same credit number as the first, for another amount and with the seller's name in other letters.
SECOND = HSBC_TEXT.replace("USD12500,50", "USD300,25").replace(UPPER, MIXED)


def _container() -> bytes:
    """An archive with two advices of one name, of which the last counts."""
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w") as z:
        z.writestr("C1ADV.pdf", "an earlier draft")
        with pytest.warns(UserWarning):
            z.writestr("C1ADV.pdf", SCB_TEXT)
    return held.getvalue()


def _on(day: int) -> dt.datetime:
    return dt.datetime(2024, 3, day, 12, tzinfo=UTC)


@pytest.fixture(scope="module")
def mailbox(spark, small, tmp_path_factory):
    items = [
        _item(1, _on(10), _on(10), [("A1-T02.PDF", HSBC_TEXT.encode()), ("B_SWIFT_1.PDF", BBL_TEXT.encode())]),
        _item(2, _on(12), _on(12), [
            ("A2-T02.PDF", SECOND.encode()), ("PRB1_700.pdf", PRB_TEXT.encode()), ("00000001.pdf", _container()),
        ]),
    ]
    return _batch_folder(spark, small, str(tmp_path_factory.mktemp("mailbox")), items)


@pytest.fixture(scope="module")
def extracted(spark, mailbox):
    return stash(spark, inputs.extraction(spark, mailbox, carry=("text", "sent_on")), "reports")


@pytest.fixture()
def report(spark, mailbox, extracted, monkeypatch):
    """Rows of a report over the mailbox, whose documents are extracted once for all reports."""
    monkeypatch.setattr(
        inputs, "extraction", lambda s, d, banks=None, **kw: extracted.where(extracted.bank.isin(banks)) if banks else extracted
    )
    return lambda job: {tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in job(spark, mailbox).collect()}


def test_amounts_and_dates(report):
    d = Decimal
    first, second = dt.date(2024, 3, 5), dt.date(2024, 3, 6)
    sellers = report(analytics.credits_by_beneficiary)
    assert len(sellers) == 5 and (UPPER, "USD", 1, d("12500.5"), d("12500.5"), first, first) in sellers
    assert ("SAMPLE OILS LIMITED", "EUR", 1, d(8400), d(8400), second, second) in sellers
    assert report(analytics.monthly_currency_exposure) == {
        (MARCH, "USD", "HSBC", 2, d("12800.75")), (MARCH, "EUR", "BBL", 1, d(8400)),
        (MARCH, "USD", "SCB", 1, d(990)), (MARCH, "INR", "PRB", 1, d(450000)),
    }
    assert report(analytics.tenor_profile) == {
        ("HSBC", 180, 175, 2), ("BBL", 120, 115, 1), ("SCB", None, None, 1), ("PRB", 90, None, 1),
    }
    assert report(analytics.issue_to_sent_lag) == {
        ("HSBC", 5, 1), ("HSBC", 7, 1), ("BBL", 4, 1), ("SCB", 5, 1), ("PRB", 4, 1),
    }
    assert report(analytics.typing_failures) == set()


def test_references_and_parties(report):
    assert report(analytics.hs_code_usage) == {
        ("HSBC", "IMPORT", "2836.20.00", 2, 2), ("HSBC", "EXPORT", "2836.20.10", 2, 2),
        ("BBL", "IMPORT", "15119090", 1, 1), ("BBL", "IMPORT", "15200000", 1, 1), ("BBL", "EXPORT", "15119020", 1, 1),
        ("SCB", "EXPORT", "33029090", 1, 1), ("SCB", "GENERAL", "33029000", 1, 1),
        ("PRB", "GENERAL", "39235000", 1, 1), ("PRB", "GENERAL", "48211000", 1, 1),
    }
    names = ("A1-T02.PDF", "A2-T02.PDF")
    assert report(analytics.duplicate_credit_numbers) == {("HSBC", "DCDAK240001", 2, names, 2)}
    assert report(analytics.invoice_index) == {
        *(("HSBC", n, "INVOICE NO. PI-1001", 2) for n in names), ("BBL", "B_SWIFT_1.PDF", "PI-2002", 1),
        ("SCB", "C1ADV.pdf", "PI-3003", 1), ("SCB", "C1ADV.pdf", "PI-3004", 1), ("PRB", "PRB1_700.pdf", "PI-4004", 1),
    }
    assert report(analytics.insurance_cover_reuse) == {("UIC/HO/MC-0042/03/2024", 2, 1, 1)}
    assert report(analytics.payment_term_mix) == {("HSBC", "CFR", 2), ("BBL", "CPT", 1), ("SCB", "2020", 1), ("PRB", "CPT", 1)}
    assert report(analytics.beneficiary_name_variants) == {(UPPER, (UPPER, MIXED), 2)}


def test_goods_and_completeness(report):
    rate = Decimal("250.01")
    assert report(analytics.material_rate_history) == {("SODA ASH", "MT", "USD", MARCH, 2, rate, rate, 250.01, 2)}
    filled = report(analytics.field_completeness)
    assert len(filled) == 4 * len(analytics.RECORD_FIELDS)
    assert {("HSBC", "dc_no", 2, 2, 1.0), ("HSBC", "hs_code", 2, 0, 0.0), ("BBL", "hs_code", 1, 0, 0.0)} <= filled


def test_a_second_run_replaces_the_outputs_of_the_first(spark, mailbox, scratch_dir):
    out = scratch_dir + "/march"
    order = [r.pdf_name for r in jobs.lc_records_combined(spark, mailbox, out=out).collect()]
    written = [n for f in sorted(glob(out + "/records/*/part-*")) for n in pq.read_table(f)["pdf_name"].to_pylist()]
    assert written == order and len(order) == 4
    jobs.lc_records_combined(spark, mailbox, out=out, end="2024-03-11")
    assert {r.pdf_name for r in read_records(spark, out + "/records").collect()} == {"A1-T02.PDF", "B_SWIFT_1.PDF"}

    broken = spark.range(9).select(F.raise_error(F.lit("the run ends here")).cast("string").alias("pdf_name"))
    with pytest.raises(Exception, match="the run ends here"):
        write_records(broken, out + "/records")
    assert read_records(spark, out + "/records").count() == 2
    with pytest.raises(FileNotFoundError):
        read_records(spark, out)


def test_window_and_decoder_are_settings(spark, mailbox):
    staged = {r.bank: r.n_staged for r in jobs.fetch_credits(spark, mailbox, end="2024-03-11").collect()}
    assert staged == {"HSBC": 1, "BBL": 1, "SCB": 0, "PRB": 0, "MTB": 0}
    shown = jobs.decode_documents(spark, mailbox, decoder=lambda raw: f"{len(raw)} bytes", end="2024-03-11")
    assert {(r.pdf_name, r.text) for r in shown.collect()} == {
        ("A1-T02.PDF", f"{len(HSBC_TEXT)} bytes"), ("B_SWIFT_1.PDF", f"{len(BBL_TEXT)} bytes"),
    }


def test_logistics_reports_over_a_real_folder(spark, scratch_dir, monkeypatch):
    other = HSBC_TEXT.replace("DCDAK240001", "DCDAK240002")
    files = {"A1-T02.PDF": HSBC_TEXT, "A2-T02.PDF": other, "a3-t02.pdf": other, "A4-T02.PDF": "\udcff", "_5-T02.PDF": ""}
    for name, text in files.items():
        with open(os.path.join(scratch_dir, name), "w", errors="surrogateescape") as f:
            f.write(text)
    records = jobs.extract_folder(spark, scratch_dir, out=scratch_dir + "/out")
    assert {(r.pdf_name, r.dc_no) for r in records.collect()} == {("A1-T02.PDF", "DCDAK240001"), ("A2-T02.PDF", "DCDAK240002")}
    rejects = read_records(spark, scratch_dir + "/out/rejects").collect()
    assert {(r.pdf_name, *r.errors) for r in rejects} == {("A4-T02.PDF", "decode"), ("_5-T02.PDF", "empty")}

    stored = read_records(spark, scratch_dir + "/out/extraction")
    monkeypatch.setattr(analytics, "logistics_extraction", lambda s, d: stored)
    buyer = "EXAMPLE IMPORTS LTD"
    assert [tuple(r) for r in analytics.trade_lanes(spark, "").collect()] == [("SINGAPORE", "CHATTOGRAM", 2, 1, 1)]
    assert [tuple(r) for r in analytics.applicant_supplier_pairs(spark, "").collect()] == [(buyer, UPPER, 2, ["USD"], "DCDAK240001")]
    assert [tuple(r) for r in analytics.consignee_registry(spark, "").collect()] == [("000000001-0101", 2, [buyer], ["260001"])]


def test_a_run_over_credit_folders_reads_every_file_and_replaces_the_last_run(spark, small, scratch_dir):
    rules, root, out = read_bank_rules(spark, small), scratch_dir + "/drop", scratch_dir + "/out"
    files = {
        "a/logistics/A1-T02.PDF": HSBC_TEXT, "b/logistics/A1-T02.PDF": HSBC_TEXT, "a/logistics/_2-t02.pdf": HSBC_TEXT,
        "a/logistics/empty-T02.PDF": "", "a/logistics/notes.txt": "no credit", "a/BBL/b swift é.pdf": BBL_TEXT,
        "a/BBL/A1-T02.PDF": HSBC_TEXT, "a/PRB/1_700.PDF": "\udcff", "a/other/A1-T02.PDF": HSBC_TEXT,
    }
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w", encoding="utf-8", errors="surrogateescape") as f:
            f.write(text)
    found = {r.path.removeprefix(root + "/"): r for r in jobs.document_folders_run(spark, root, rules, out).collect()}
    assert {p: (r.bank, r.dc_no, *r.errors) for p, r in found.items()} == {
        "a/logistics/A1-T02.PDF": ("HSBC", "DCDAK240001"), "b/logistics/A1-T02.PDF": ("HSBC", "DCDAK240001"),
        "a/logistics/_2-t02.pdf": ("HSBC", "DCDAK240001"), "a/logistics/empty-T02.PDF": ("HSBC", None, "empty"),
        "a/BBL/b swift é.pdf": ("BBL", found["a/BBL/b swift é.pdf"].dc_no), "a/PRB/1_700.PDF": ("PRB", None, "decode"),
    }
    summary = {r.bank: tuple(r)[1:4] for r in read_records(spark, out + "/summary").collect()}
    assert summary == {"HSBC": (4, 3, 1), "BBL": (1, 1, 0), "PRB": (1, 0, 1)}

    again = {r.path.removeprefix(root + "/"): r for r in jobs.document_folders_run(spark, root, rules, out).collect()}
    assert again == found
    assert read_records(spark, out + "/records").count() == 4 and read_records(spark, out + "/rejects").count() == 2


def test_members_of_large_containers_come_in_several_batches(spark):
    df = spark.createDataFrame([("c.pdf", b"x", 7)], "pdf_name string, content binary, message_id long")
    opened = unwrap_containers(
        df, opener=lambda data, password: [(f"{i}.pdf", bytes(30 << 20)) for i in range(5)], carry=["message_id"]
    )
    found = opened.selectExpr("member_pos", "length(content) AS n", "message_id").collect()
    assert [tuple(r) for r in found] == [(i, 30 << 20, 7) for i in range(5)]
