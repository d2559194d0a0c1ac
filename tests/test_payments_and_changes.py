"""Stated amounts, payments due and changed records, against plain recounts."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tradedocs.operators.layouts import LC_COLUMNS
from tradedocs.plans import changes, jobs, payments

LABELS = {"HSBC": "DC AMT", "SCB": "CURRENCY CODE, AMOUNT", "BBL": "Currency Code, Amount", "PRB": "Currency Code, Amount"}


def number(text: str) -> Decimal | None:
    whole, mark, cents = re.fullmatch(r"(.*?)(?:([.,])(\d{0,2}))?", text).groups()
    digits = re.sub("[.,]", "", whole)
    return Decimal(f"{digits}.{cents or 0}") if digits else None


def told(bank: str, text: str) -> tuple:
    """Currency and amount that follow a bank's label, read step by step."""
    flat = re.sub(r"\s+", " ", re.sub(r"Page:\d+\s/\s\d+", " ", text))
    _, label, rest = flat.partition(LABELS[bank])
    if not label:
        return None, None
    rest = rest.lstrip(" :")
    currency = re.match("[A-Z]*", rest)[0]
    return currency or None, number(re.match("[0-9.,]*", rest[len(currency):].lstrip(" "))[0])


def test_amounts_as_stated(spark):
    # made-up documents: labels cut by a page end, missing values, another bank's label
    rows = [
        ("HSBC", "x DC AMT : USD 1.250,50 y DC AMT EUR 3", "USD", Decimal("1250.500")),
        ("SCB", "CURRENCY CODE,\r\nPage:1 / 2\nAMOUNT:\nEUR12,000", "EUR", Decimal("12000.000")),
        ("BBL", "Currency Code, Amount: 77.", None, Decimal("77.000")),
        ("PRB", "CURRENCY CODE, AMOUNT USD 5", None, None),
        ("PRB", "Currency Code, Amount JPY on request", "JPY", None),
        ("HSBC", "", None, None),
        ("HSBC", None, None, None),
        ("OTHER", "DC AMT USD 1", None, None),
    ]
    df = spark.createDataFrame([(i, b, t) for i, (b, t, _, _) in enumerate(rows)], "i int, bank string, text string")
    found = {r.i: (r.currency_stated, r.amount_stated) for r in payments.with_stated_amounts(df).collect()}
    assert found == {i: r[2:] for i, r in enumerate(rows)}


@pytest.fixture(scope="module")
def stated(rows_of, medium) -> list:
    texts = {(r.bank, r.pdf_name): r.text for r in rows_of(jobs.credit_documents, medium)}
    return [(r, *told(r.bank, texts[r.bank, r.pdf_name])) for r in rows_of(jobs.typed_records, medium)]


def test_misread_amounts_of_the_tables(spark, medium, stated):
    expected = {
        (r.bank, r.pdf_name): (r.dc_no, r.currency, c, r.amount, a, None if None in (a, r.amount) else a - r.amount)
        for r, c, a in stated if (r.currency, r.amount) != (c, a)
    }
    found = {tuple(r)[:2]: tuple(r)[2:] for r in payments.misread_amounts(spark, medium).collect()}
    assert found == expected and found


def calendar(credits: list) -> dict:
    """Payments by currency and day from (bank, dc_no, pdf_name, issue_on, tenor, currency, amount)."""
    newest = {}
    for bank, dc_no, name, issued, tenor, currency, amount in credits:
        if None not in (issued, tenor, currency, amount) and tenor <= 3650:
            newest[bank, dc_no] = max(newest.get((bank, dc_no), (dt.date.min, "")), (issued, name, tenor, currency, amount))
    booked = defaultdict(lambda: [0, 0])
    for issued, _, tenor, currency, amount in newest.values():
        booked[currency, issued][0] += amount
        booked[currency, issued + dt.timedelta(days=tenor)][1] += amount
    return {
        (c, day): (i, d, sum(x - y for (other, on), (x, y) in booked.items() if other == c and on <= day))
        for (c, day), (i, d) in booked.items()
    }


def test_a_credit_is_owed_from_its_issue_until_its_tenor_ends(spark):
    day, one = dt.date(2024, 2, 28), Decimal("1.000")
    credits = [
        ("A", "1", "a", day, 2, "USD", one), ("A", "1", "b", day, 1, "USD", 5 * one),  # b is the later name
        ("B", "1", "a", day, 0, "USD", 7 * one), ("A", "2", "a", day, 3651, "USD", one), ("A", "3", "a", day, 3650, "EUR", one),
        ("A", "4", "a", None, 9, "EUR", one), ("A", "5", "a", day, None, "EUR", one), ("A", "6", "a", day, 9, None, one),
        ("A", "7", "a", day, 9, "EUR", None), (None, None, "a", day, 9, "EUR", one), (None, None, "b", day, 9, "EUR", one),
    ]
    schema = "bank string, dc_no string, pdf_name string, issue_on date, tenor_1 int, currency_stated string, amount_stated decimal(20,3)"
    df = spark.createDataFrame(credits, schema)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in payments.payment_calendar(df).collect()}
    assert found == calendar(credits)
    assert found["USD", day] == (12, 7, 5) and found["USD", dt.date(2024, 2, 29)] == (0, 5, 0)
    assert payments.payment_calendar(df.limit(0)).count() == 0


def test_payments_of_the_tables(spark, medium, stated):
    expected = calendar([(r.bank, r.dc_no, r.pdf_name, r.issue_on, r.tenor_1, c, a) for r, c, a in stated])
    found = {tuple(r)[:2]: tuple(r)[2:] for r in payments.deferred_payments(spark, medium).collect()}
    assert found == expected and found
    assert all(outstanding >= 0 for *_, outstanding in found.values())


def compared(before: list, now: list) -> dict:
    """Differences of two lists of records, by bank and name."""
    old, new = ({(r.bank, r.pdf_name): r for r in rows} for rows in (before, now))
    found = {}
    for key in old.keys() | new.keys():
        a, b = old.get(key), new.get(key)
        if a != b:
            fields = [f for f in LC_COLUMNS if a[f] != b[f]] if a and b else []
            found[key] = ("changed" if a and b else "new" if b else "gone", (b or a).dc_no, fields)
    return found


def changed(spark, folder: str, day: str) -> dict:
    rows = changes.report_changes(spark, folder, day).collect()
    found = {(r.bank, r.pdf_name): (r.change, r.dc_no, r.changed_fields) for r in rows}
    assert len(found) == len(rows)
    return found


def test_changes_equal_two_whole_reports_compared(spark, small, scratch_dir):
    mail, day = spark.read.parquet(f"{small}/lc_mail.parquet"), "2024-09-01"
    # Made up for the test: some items are sent again, as late deliveries that claim an
    # earlier time, with other numbers, without the text that records need, or unchanged.
    kind = F.pmod(F.xxhash64("message_id"), F.lit(12))
    edited = F.transform("attachments", lambda a: F.struct(
        a.file_name.alias("file_name"),
        F.when(kind < 3, F.regexp_replace(a.content.cast("string"), "7", "8").cast("binary"))
        .when(kind == 4, F.lit(b"nothing")).otherwise(a.content).alias("content"),
    ))
    late = mail.where(kind < 6).withColumn("attachments", edited)
    late = late.withColumn("message_id", -F.col("message_id"))
    late = late.withColumn("sent_on", F.col("sent_on") - F.expr("INTERVAL 1 HOUR")).withColumn("received_on", F.lit(dt.datetime(2025, 1, 1)))
    everything = mail.unionByName(late).unionByName(mail.limit(5))
    earlier = everything.where(F.col("received_on") < F.lit(day).cast("timestamp"))
    for name, items in (("now", everything), ("before", earlier)):
        items.write.parquet(f"{scratch_dir}/{name}/lc_mail.parquet")
        spark.read.parquet(f"{small}/bank_rules.parquet").write.parquet(f"{scratch_dir}/{name}/bank_rules.parquet")
    before, now = (jobs.lc_records_combined(spark, os.path.join(scratch_dir, s)).collect() for s in ("before", "now"))
    found = changed(spark, f"{scratch_dir}/now", day)
    assert found == compared(before, now)
    assert {change for change, *_ in found.values()} == {"new", "changed", "gone"}
    assert changed(spark, f"{scratch_dir}/now", "2026-01-01") == {}
    assert changed(spark, f"{scratch_dir}/now", "2000-01-01") == compared([], now)
