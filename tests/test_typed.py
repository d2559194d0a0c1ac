"""Typed values: amounts with either decimal mark, six-digit dates, refined dates."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tradedocs.functions.dates import normalize_date, parse_amount, parse_date

AMOUNTS = [
    ("12500,50", Decimal("12500.500")),
    ("12,500", Decimal("12500.000")),
    ("990,", Decimal("990.000")),
    ("8.400,00", Decimal("8400.000")),
    ("2,462,813.37", Decimal("2462813.370")),
    ("1.564.165,07", Decimal("1564165.070")),
    ("1,234.5", Decimal("1234.500")),
    ("450000", Decimal("450000.000")),
    ("abc", None),
    ("", None),
    (None, None),
]


def test_amounts(spark):
    df = spark.createDataFrame([(a,) for a, _ in AMOUNTS], "a string")
    got = [r[0] for r in df.select(parse_amount(F.col("a"))).collect()]
    assert got == [want for _, want in AMOUNTS]


@pytest.mark.parametrize(
    "text,want",
    [
        ("240305", dt.date(2024, 3, 5)),
        ("950301", dt.date(2095, 3, 1)),
        ("241305", None),
        ("2431", None),
        ("24030", None),
        (None, None),
    ],
)
def test_six_digit_dates(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_date(F.col("t"), "yyMMdd")).first()[0] == want


@pytest.mark.parametrize(
    "text,pattern,want",
    [
        ("04MAR2024", "dMMMyyyy", "04-Mar-24"),
        ("5MAR2024", "dMMMyyyy", "05-Mar-24"),
        ("05-MAR-2024", "d-MMM-yyyy", "05-Mar-24"),
        ("06.03.2024", "dd.MM.yyyy", "06-Mar-24"),
        ("31.02.2024", "dd.MM.yyyy", None),
    ],
)
def test_refined_dates(spark, text, pattern, want):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(normalize_date(F.col("t"), pattern)).first()[0] == want
