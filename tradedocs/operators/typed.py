"""Credit records as typed values: decimals, dates, integers and arrays."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradedocs.functions.dates import OUTPUT_DATE, parse_amount, parse_date


def _list(c: Column) -> Column:
    return F.when(c == "", F.array().cast("array<string>")).otherwise(F.split(c, ", ", -1))


TYPED_COLUMNS = (
    "bank", "pdf_name", "dc_no", "currency", "amount", "issue_on", "insured_on", "tenor_1", "tenor_2",
    "materials", "invoices",
)


def typed_records(records: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """``bank, pdf_name, dc_no, currency, amount, issue_on, insured_on, tenor_1, tenor_2, materials, invoices``.

    ``extra`` record columns (e.g. ``beneficiary``) are passed through after
    the typed ones, so jobs can group typed values by record text without a
    second pass over the documents.
    """
    return records.select(
        "bank",
        "pdf_name",
        "dc_no",
        F.nullif(F.col("dc_curr"), F.lit("")).alias("currency"),
        parse_amount(F.col("dc_amt")).alias("amount"),
        parse_date(F.col("issue_date"), "yyMMdd").alias("issue_on"),
        F.try_to_date(F.nullif(F.col("insurance_date_refined"), F.lit("")), OUTPUT_DATE).alias("insured_on"),
        F.col("upas_tenor_1").try_cast("int").alias("tenor_1"),
        F.col("upas_tenor_2").try_cast("int").alias("tenor_2"),
        _list(F.col("material_name")).alias("materials"),
        _list(F.col("inv_no")).alias("invoices"),
        *[F.col(c) for c in extra],
    )
