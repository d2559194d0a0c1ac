"""What was overpaid and what is due, against plain recounts of the test tables."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from tradedocs.operators.goods import cheaper_rivals, goods_lines, read_goods
from tradedocs.plans import goods, jobs
from tradedocs.plans.analytics import priced_goods_lines

SPAN = re.compile(r"GOODS:([^*]*?)DOCUMENTS REQUIRED:")


def told_quantities(text: str) -> list:
    """Quantity of each priced line, read line by line."""
    found = []
    for line in re.sub(r"Page:\d+\s/\s\d+", " ", SPAN.search(text)[1]).split("\n"):
        if re.match(r"\+\s*.+ AT THE RATE [A-Z]{3} [0-9][0-9.,]* PER \S+", line.strip()):
            found.append([None, False])
        elif line.startswith("QUANTITY") and found and not found[-1][1]:
            found[-1] = [int(re.search("[0-9]+", line)[0]), True]
    return [q for q, _ in found]


def test_quantities_belong_to_the_priced_line_before(spark):
    # a made-up goods list: lines without a quantity, with two, and cut by a page marker
    text = """GOODS: QUANTITY 1 ABOVE ALL
+ SODA AT THE RATE USD 1.250,50 PER MT
+ SALT AT THE RATE USD 2,00 PER KG
Page:1 / 2
AS AGREED
QUANTITY 20 KG, 30 BAGS
QUANTITY 21 KG
+ LIME, BULK
+ RUST AT THE RATE EUR 3 PER MT\r
QUANTITY OPEN
DOCUMENTS REQUIRED: """
    docs = spark.createDataFrame([("a", text), ("b", "no goods"), ("c", None)], "pdf_name string, text string")
    rows = read_goods(docs.select("pdf_name", goods_lines(F.col("text")).alias("goods")), ["pdf_name"]).collect()
    assert [(r.pdf_name, r.line_no, r.material, r.currency, float(r.rate), r.unit, r.quantity) for r in rows] == [
        ("a", 1, "SODA", "USD", 1250.5, "MT", None), ("a", 2, "SALT", "USD", 2.0, "KG", 20), ("a", 3, "RUST", "EUR", 3.0, "MT", None),
    ]


def brute_rivals(quotes: list, days: int) -> dict:
    found = {}
    for i, (goods_, day, supplier, rate) in enumerate(quotes):
        rivals = [
            (r, s) for g, d, s, r in quotes
            if g == goods_ and r is not None and s is not None and supplier is not None and s != supplier and 0 <= (day - d).days <= days
        ]
        if rate is not None and rivals and min(rivals)[0] < rate:
            found[i] = min(rivals)
    return found


def test_the_cheapest_rival_is_another_supplier_of_the_last_days(spark):
    start, quotes = dt.date(2024, 1, 1), []
    for n in range(900):  # few suppliers, many ties, one material with most quotes
        quotes.append((
            "soda" if n % 3 else f"m{n % 7}", start + dt.timedelta(days=n * 37 % 300),
            None if n % 41 == 0 else f"s{n * 7 % 5}", None if n % 29 == 0 else Decimal(n * 13 % 17 + 1),
        ))
    rows = [(i, g, "USD", "MT", d, s, r) for i, (g, d, s, r) in enumerate(quotes)]
    df = spark.createDataFrame(
        rows, "i int, material string, currency string, unit string, issue_on date, supplier string, rate decimal(20,2)"
    )
    for days in (0, 90):
        found = {r.i: (r.rival.rate, r.rival.supplier) for r in cheaper_rivals(df, days).collect()}
        assert found == brute_rivals(quotes, days)


def test_missed_deals_of_the_tables(spark, rows_of, medium):
    texts = {r.pdf_name: r.text for r in rows_of(jobs.credit_documents, medium) if r.bank == "HSBC" and r.text}
    issued = {r.pdf_name: r.issue_on for r in rows_of(jobs.typed_records, medium) if r.bank == "HSBC"}
    lines = []
    for r in rows_of(priced_goods_lines, medium):
        if issued[r.pdf_name]:
            seller = re.search(r"BENEFICIARY: (.*)", re.sub(r"Page:\d+\s/\s\d+", " ", texts[r.pdf_name]))[1]
            supplier = re.sub(r"\s+", " ", seller).strip().upper()
            quantity = told_quantities(texts[r.pdf_name])[r.line_no - 1]
            lines.append((r, supplier, issued[r.pdf_name], quantity))
    rivals = brute_rivals([((r.material, r.currency, r.unit), day, s, r.rate) for r, s, day, _ in lines], 90)
    expected = {}
    for i, (rate, supplier) in rivals.items():
        r, own, day, quantity = lines[i]
        expected[r.pdf_name, r.line_no] = (own, day, quantity, rate, supplier, quantity and (r.rate - rate) * quantity)
    found = {
        (r.pdf_name, r.line_no): (r.supplier, r.issue_on, r.quantity, r.best_rate, r.best_supplier, r.overspend)
        for r in goods.missed_deals(spark, medium).collect()
    }
    assert found == expected and found


def test_goods_due_of_the_tables(spark, rows_of, medium):
    texts = {r.path: (r.modification_time, r.content) for r in rows_of(jobs.drop_folder_listing, medium)}
    newest = {}
    for r in jobs.logistics_extraction(spark, medium).where("size(errors) = 0").collect():
        key = (texts[r.path][0], r.path)
        if r.dc_no not in newest or key > newest[r.dc_no][0]:
            newest[r.dc_no] = (key, r, texts[r.path][1].decode())
    due = defaultdict(lambda: (set(), []))
    for dc_no, (_, r, text) in newest.items():
        day = re.search(r"LATEST DATE OF SHIPMENT:\s*([0-9]{6})\b", text)
        week = None
        if day:
            try:
                shipped = dt.datetime.strptime("20" + day[1], "%Y%m%d").date()
                week = shipped - dt.timedelta(days=shipped.weekday())
            except ValueError:
                pass
        span = re.sub(r"Page:\d+\s/\s\d+", " ", SPAN.search(text)[1]) if SPAN.search(text) else ""
        priced = re.findall(r"(?m)^\+\s*(.+?)\s+AT THE RATE\s+[A-Z]{3}\s+[0-9][0-9.,]*\s+PER\s+(\S+)", span)
        for (material, unit), quantity in zip(priced, told_quantities(text) if priced else []):
            credits, amounts = due[r.port_discharge, week, material, unit]
            credits.add(dc_no)
            amounts.append(quantity)
    expected = {k: (len(c), sum(q for q in a if q is not None) if any(q is not None for q in a) else None) for k, (c, a) in due.items()}
    found = {tuple(r)[:4]: tuple(r)[4:] for r in goods.inbound_goods_plan(spark, medium).collect()}
    assert found == expected and found
