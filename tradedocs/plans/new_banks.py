"""Read a new bank's credits by what documents with known records teach."""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradedocs.operators.learned import learn_rules, read_by_rules
from tradedocs.plans import inputs
from tradedocs.session import run_dir, stash
from tradedocs.sources import sinks

#: Fields that every bank states and that are worth learning.
LEARNT_FIELDS = ("dc_no", "dc_curr", "dc_amt", "beneficiary", "issue_date", "insurance_no", "insurance_date")


def layout_from_examples(
    spark: SparkSession, sf_dir: str, learn_until: str = "2024-05-01 00:00:00+00:00", out: Optional[str] = None, **settings
) -> DataFrame:
    """Fields of each bank's later credits, read without its layout's rules.

    Accepted credits sent before ``learn_until`` are the examples.  What they teach is stored
    under ``out`` as ``learnt_rules``; with ``sinks.read_records`` and ``read_by_rules``,
    further documents can be read without the examples.
    """
    read = inputs.extraction(spark, sf_dir, carry=("text", "sent_on"), **settings).where(F.size("errors") == 0)
    known = stash(spark, read.select("bank", "pdf_name", "text", "sent_on", *LEARNT_FIELDS), "known-records")
    early = F.col("sent_on") < F.lit(learn_until).cast("timestamp")
    path = (out.rstrip("/") if out else run_dir(spark, "layout_from_examples")) + "/learnt_rules"
    rules = sinks.write_records(learn_rules(known.where(early), LEARNT_FIELDS), path)
    return read_by_rules(known.where(~early), rules, LEARNT_FIELDS)
