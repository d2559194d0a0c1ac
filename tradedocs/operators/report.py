"""The per-bank run report and the export order of records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradedocs.operators.layouts import LC_COLUMNS

SUMMARY_COLUMNS = ("bank", "lcs_received", "lcs_parsed", "lcs_incomplete", "incomplete_docs")

# How many rejected names the report lists before ", ...".
SAMPLE_SIZE = 3


def incomplete_sample(rejects: DataFrame, k: int = SAMPLE_SIZE) -> DataFrame:
    """``bank, sample``: the top ``k`` rejected names (descending), joined by ``', '``.

    The top-k is a window limit, which Spark applies partially before the
    shuffle: each task sends at most ``k`` names per bank.
    """
    top = _top_names(rejects.select("bank", F.col("pdf_name").alias("name")), k)
    return top.select("bank", F.array_join("top", ", ").alias("sample"))


def summary_parts(records: DataFrame, rejects: DataFrame, k: int = SAMPLE_SIZE) -> DataFrame:
    """Mergeable per-bank summary: ``bank, lcs_parsed, lcs_incomplete, top``.

    ``top`` holds the ``k`` largest rejected names.  Parts of disjoint sets
    of documents merge into the summary of their union (counts add, the top
    names of the union are among the parts' top names), which is how a
    stream keeps its report current without re-reading its history.
    """
    outcome = records.select("bank", F.lit(True).alias("ok")).unionByName(
        rejects.select("bank", F.lit(False).alias("ok"))
    )
    counts = outcome.groupBy("bank").agg(
        F.count_if(F.col("ok")).alias("lcs_parsed"),
        F.count_if(~F.col("ok")).alias("lcs_incomplete"),
    )
    top = _top_names(rejects.select("bank", F.col("pdf_name").alias("name")), k)
    return counts.join(top, "bank", "left").select(
        "bank", "lcs_parsed", "lcs_incomplete", F.coalesce("top", F.array().cast("array<string>")).alias("top")
    )


def _top_names(names: DataFrame, k: int) -> DataFrame:
    """``bank, top``: the ``k`` largest names per bank, largest first (a window limit, then a small collect)."""
    w = Window.partitionBy("bank").orderBy(F.col("name").desc())
    limited = names.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= k)
    return limited.groupBy("bank").agg(F.sort_array(F.collect_list("name"), asc=False).alias("top"))


def summary_from_parts(parts: DataFrame, banks: DataFrame, k: int = SAMPLE_SIZE) -> DataFrame:
    """The per-bank report from summary parts, one row per bank of ``banks`` (``bank, report_rank``).

    ``banks`` is the small bank list from the routing rules; it is broadcast
    to the aggregated counts so a bank without documents still has a row.
    """
    counts = parts.groupBy("bank").agg(
        F.sum("lcs_parsed").cast("bigint").alias("lcs_parsed"),
        F.sum("lcs_incomplete").cast("bigint").alias("lcs_incomplete"),
    )
    top = _top_names(parts.select("bank", F.explode("top").alias("name")), k)
    joined = (
        F.broadcast(banks.select("bank", "report_rank"))
        .join(counts, "bank", "left")
        .join(top, "bank", "left")
    )
    zero = F.lit(0).cast("bigint")
    parsed = F.coalesce(F.col("lcs_parsed"), zero)
    incomplete = F.coalesce(F.col("lcs_incomplete"), zero)
    sample = F.coalesce(F.array_join("top", ", "), F.lit(""))
    return joined.select(
        "bank",
        (parsed + incomplete).alias("lcs_received"),
        parsed.alias("lcs_parsed"),
        incomplete.alias("lcs_incomplete"),
        F.when(incomplete > k, F.concat(sample, F.lit(", ..."))).otherwise(sample).alias("incomplete_docs"),
        "report_rank",
    ).orderBy("report_rank").drop("report_rank")


def parse_summary(records: DataFrame, rejects: DataFrame, banks: DataFrame, k: int = SAMPLE_SIZE) -> DataFrame:
    """Per bank of ``banks`` (``bank, report_rank``): received, parsed, incomplete and a sample."""
    return summary_from_parts(summary_parts(records, rejects, k), banks, k)


def order_records(records: DataFrame, banks: DataFrame) -> DataFrame:
    """Records of the banks listed in ``banks`` in report order: bank rank, then name descending."""
    ranked = records.join(F.broadcast(banks.select("bank", "report_rank")), "bank")
    return ranked.orderBy(F.col("report_rank"), F.col("pdf_name").desc()).select(*LC_COLUMNS)
