"""Credit amounts as the documents state them: misread records, and what is owed and when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradedocs.functions.dates import parse_amount
from tradedocs.functions.text import PAGE_MARKER
from tradedocs.operators.rules import settle
from tradedocs.operators.typed import typed_records
from tradedocs.plans import inputs

#: The words before currency and amount in each bank's documents.
AMOUNT_LABELS = {
    "HSBC": "DC AMT",
    "SCB": "CURRENCY CODE, AMOUNT",
    "BBL": "Currency Code, Amount",
    "PRB": "Currency Code, Amount",
}
#: Longest tenor in days that is taken for one; the records hold longer ones only by misreading.
LONGEST_TENOR = 3650


def _stated(part: int) -> Column:
    """Currency (1) or amount (2) after the first label of a document's bank; NULL if there is none."""
    values = r"[ :]*([A-Z]*) *([0-9.,]*)"
    of_bank = [
        F.when(F.col("bank") == bank, F.regexp_extract("_flat", label + values, part))
        for bank, label in AMOUNT_LABELS.items()
    ]
    return F.nullif(F.coalesce(*of_bank), F.lit(""))


def with_stated_amounts(documents: DataFrame) -> DataFrame:
    """``documents`` with ``currency_stated`` and ``amount_stated`` in place of their ``text``.

    Reads the text itself, not the record, so it also tells what a layout rule cut short.
    Page markers and line ends inside a label or before a value don't matter.
    """
    flat = documents.withColumn("_flat", F.regexp_replace("text", rf"(?U)(?:\s|{PAGE_MARKER})+", " "))
    found = flat.withColumn("currency_stated", _stated(1)).withColumn("amount_stated", _stated(2))
    found = settle(found.drop("text", "_flat"))  # callers filter by these, which would search the texts again
    return found.withColumn("amount_stated", parse_amount(F.col("amount_stated")))


def _stated_records(spark: SparkSession, sf_dir: str, **settings) -> DataFrame:
    read = inputs.extraction(spark, sf_dir, carry=("text",), **settings).where(F.size("errors") == 0)
    return with_stated_amounts(typed_records(read, extra=("text",)))


def misread_amounts(spark: SparkSession, sf_dir: str, **settings) -> DataFrame:
    """Accepted credits whose recorded currency or amount isn't the one their document states."""
    read = _stated_records(spark, sf_dir, **settings)
    right = F.col("currency").eqNullSafe(F.col("currency_stated")) & F.col("amount").eqNullSafe(F.col("amount_stated"))
    return read.where(~right).select(
        "bank", "pdf_name", "dc_no", F.col("currency").alias("currency_read"), "currency_stated",
        F.col("amount").alias("amount_read"), "amount_stated", (F.col("amount_stated") - F.col("amount")).alias("difference"),
    )


def payment_calendar(credits: DataFrame) -> DataFrame:
    """Per currency and day, what was issued, what falls due and what is then outstanding.

    ``credits`` has bank, dc_no, pdf_name, issue_on, tenor_1, currency_stated and
    amount_stated; rows that lack one of the last four, or whose tenor can't be one, are
    left out.  Of several documents of a credit the one issued last counts.  Sums are made
    per day first, so the running total goes over a calendar and not over the credits.
    """
    whole = credits.dropna(subset=["issue_on", "tenor_1", "currency_stated", "amount_stated"])
    whole = whole.where(F.col("tenor_1").between(0, LONGEST_TENOR))
    newest = F.max(F.struct("issue_on", "pdf_name", "tenor_1", "currency_stated", "amount_stated"))
    one = whole.groupBy("bank", "dc_no").agg(newest.alias("c")).select("c.*")
    amount, none = F.col("amount_stated"), F.lit(0).cast("decimal(20,3)")
    booked = F.array(
        F.struct(F.col("issue_on").alias("day"), amount.alias("issued"), none.alias("due")),
        F.struct(F.date_add("issue_on", F.col("tenor_1")).alias("day"), none.alias("issued"), amount.alias("due")),
    )
    days = one.select(F.col("currency_stated").alias("currency"), F.inline(booked)).groupBy("currency", "day")
    days = days.agg(F.sum("issued").alias("issued_amount"), F.sum("due").alias("due_amount"))
    so_far = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    outstanding = F.sum(F.col("issued_amount") - F.col("due_amount")).over(so_far).cast("decimal(30,3)")
    return days.withColumn("outstanding", outstanding)


def deferred_payments(spark: SparkSession, sf_dir: str, **settings) -> DataFrame:
    """Deferred credit payments by currency and day, with the total still outstanding."""
    return payment_calendar(_stated_records(spark, sf_dir, **settings))
