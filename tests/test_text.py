"""Text primitives, routing rules and tariff-mode alignment on hand-made inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tradedocs.functions.tariff import aligned_codes, codes_by_mode
from tradedocs.functions.text import document_name, glob_regex, oneline, text_between
from tradedocs.operators.routing import BankRule, matching_banks

MARKER_CASES = [
    ("x < v\n> y", "v"),
    ("x < v y", "v y"),
    ("x v > y", "y"),
    ("x > v < y", "v"),
    ("< u < v >", "u"),
    ("p * q < v >", "q"),
    ("<>", ""),
    ("x v y", None),
]


def test_text_between_markers(spark):
    df = spark.createDataFrame([(t,) for t, _ in MARKER_CASES], "t string")
    got = [r[0] for r in df.select(text_between(F.col("t"), "<", ">", "*")).collect()]
    assert got == [want for _, want in MARKER_CASES]


def test_text_between_other_sentinel(spark):
    df = spark.createDataFrame([("a ! b [ c ] d",)], "t string")
    assert df.select(text_between(F.col("t"), "[", "]", "!")).first()[0] == "b"


def test_oneline_changes_line_feeds_only_and_looks_up_no_characters(spark):
    texts = [None, "", "\n", "a\n\nb\r\nc\td", "\u2028 \x00\n\U0001f600 é\n"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", oneline(F.col("t")))
    assert [r[1] for r in sorted(df.collect())] == [t and t.replace("\n", " ") for t in texts]
    assert "translate(" not in df._jdf.queryExecution().analyzed().toString()


TARIFF_CASES = [
    ([], ["", "", ""]),
    (["11111111"], ["", "", "11111111"]),
    (["IMPORT 11111111", "22222222"], ["11111111, 22222222", "", ""]),
    (["11111111", "22222222 EXPORT"], ["", "22222222", "11111111"]),
    (["IMPORT EXPORT 11111111", "IMPORT 22222222"], ["11111111", "22222222", ""]),
    (["AIRPORT IMPORT 11111111"], ["", "", "11111111"]),
    (["1234567890 IMPORT"], ["12345678", "", ""]),
]


def test_tariff_alignment(spark):
    df = spark.createDataFrame([(lines,) for lines, _ in TARIFF_CASES], "l array<string>")
    aligned = df.select(aligned_codes(F.col("l")).alias("a"))
    got = aligned.select(
        codes_by_mode(F.col("a"), "importer"), codes_by_mode(F.col("a"), "exporter"), codes_by_mode(F.col("a"), "general")
    ).collect()
    assert [list(r) for r in got] == [want for _, want in TARIFF_CASES]


RULES = [
    BankRule("HSBC", "^.+-T02.PDF", "*-T02.PDF", "*", True, True, 1),
    BankRule("BBL", "(?i)^.+SWIFT.+.pdf", "*SWIFT*.PDF", "*", True, True, 2),
    BankRule("SCB", "^[0-9]+.pdf$", "*ADV.pdf", "!", True, True, 3),
    BankRule("PRB", "(?i)^.+700.pdf", "*700.pdf", "*", True, False, 4),
    BankRule("MTB", "(?i)^.+ACK.pdf", None, None, False, False, 5),
]

ROUTING_CASES = [
    ("A1-T02.PDF", ["HSBC"]),
    ("A1-T02.pdf", []),
    ("A1-T02.PDF.bak", ["HSBC"]),
    ("240003.pdf", ["SCB"]),
    ("240700.pdf", ["SCB", "PRB"]),
    ("x_ack.PDF", ["MTB"]),
    ("X_SWIFT.pdf", []),
    ("X_SWIFT_700.pdf", ["BBL", "PRB"]),
]


def test_routing_by_file_name(spark):
    df = spark.createDataFrame([(n,) for n, _ in ROUTING_CASES], "n string")
    got = [r[0] for r in df.select(matching_banks(F.col("n"), RULES)).collect()]
    assert got == [want for _, want in ROUTING_CASES]


@pytest.mark.parametrize(
    "glob,name,ignore_case,ok",
    [
        ("*-T02.PDF", "A1-T02.PDF", False, True),
        ("*-T02.PDF", "A1-t02.pdf", False, False),
        ("*-T02.PDF", "A1-t02.pdf", True, True),
        ("*-T02.PDF", "A1-T02.PDF.bak", True, False),
        ("*ADV.pdf", "C1ADV.pdf.sig", True, False),
        ("*SWIFT*.PDF", "B_SWIFT_2.pdf", True, True),
    ],
)
def test_glob_is_full_match(spark, glob, name, ignore_case, ok):
    df = spark.createDataFrame([(name,)], "n string")
    assert df.select(F.col("n").rlike(glob_regex(glob, ignore_case))).first()[0] is ok


def test_document_name_splits_both_separators(spark):
    df = spark.createDataFrame([("C:\\mail\\HSBC LCs\\A1-T02.PDF",), ("file:/x/y/B.pdf",)], "p string")
    assert [r[0] for r in df.select(document_name(F.col("p"))).collect()] == ["A1-T02.PDF", "B.pdf"]
