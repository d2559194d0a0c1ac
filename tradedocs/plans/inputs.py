"""Shared building blocks of the jobs: configuration, staging keys, extraction.

Every job reads the input tables of one data folder and derives what it
needs from them.  The helpers here build the common intermediate DataFrames
once per plan so a job that needs, say, records and their staging lineage
does not describe the extraction twice.
"""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradedocs.operators.dedupe import dedupe_by_name
from tradedocs.operators.routing import load_bank_rules
from tradedocs.plans import pipeline as pl
from tradedocs.sources.tables import read_bank_rules, read_mail


def config(spark: SparkSession, sf_dir: str, **kw) -> pl.RunConfig:
    """Run configuration with the routing rules of the data folder."""
    return pl.RunConfig(rules=load_bank_rules(read_bank_rules(spark, sf_dir)), **kw)


def banks(spark: SparkSession, sf_dir: str, flag: str) -> DataFrame:
    """``bank, report_rank`` of the banks whose ``flag`` column is true."""
    return read_bank_rules(spark, sf_dir).filter(F.col(flag)).select("bank", "report_rank")


def extraction(
    spark: SparkSession,
    sf_dir: str,
    banks: Optional[Sequence[str]] = None,
    carry: Sequence[str] = (),
    **kw,
) -> DataFrame:
    """Every credit document of ``banks`` with its record fields and ``errors``.

    ``carry`` keeps more document columns on each row: ``text``, or the
    lineage of the staged copy (``message_id, sent_on, pos, parent_name``).
    Unless whole texts are wanted, only records are shuffled.
    """
    cfg = config(spark, sf_dir, **kw)
    if "text" not in carry:
        return pl.extract_at_scan(read_mail(spark, sf_dir), cfg, banks, carry)
    docs = pl.documents(read_mail(spark, sf_dir), cfg, banks)
    return pl.extract_documents(docs.credit, cfg, banks, carry=carry)


def records(spark: SparkSession, sf_dir: str, banks: Optional[Sequence[str]] = None) -> DataFrame:
    """Accepted 20-column records of ``banks`` (default: every parsing bank)."""
    return pl.records_of(extraction(spark, sf_dir, banks))


def staged_keys(spark: SparkSession, sf_dir: str, banks_: Optional[Sequence[str]] = None, **kw) -> DataFrame:
    """``bank, pdf_name, message_id, sent_on, pos`` of the surviving staged copies.

    The same survivor rule as the staging job, computed without the
    attachment bytes so its shuffle moves only keys.
    """
    cfg = config(spark, sf_dir, **kw)
    routed = pl.routed_attachments(read_mail(spark, sf_dir), cfg, with_content=False)
    if banks_ is not None:
        routed = routed.filter(F.col("bank").isin(list(banks_)))
    keys = routed.select(
        "bank", F.col("file_name").alias("pdf_name"), "message_id", "sent_on", "pos"
    )
    return dedupe_by_name(keys)
