"""Credits that arrive under names no bank rule knows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradedocs.operators.dedupe import first_per_key
from tradedocs.operators.layouts import may_be_credit_of
from tradedocs.operators.routing import matching_banks, passes_parse_glob
from tradedocs.plans import inputs
from tradedocs.plans import pipeline as pl
from tradedocs.session import stash
from tradedocs.sources.containers import or_itself, unwrap_containers
from tradedocs.sources.decode import decode_documents
from tradedocs.sources.mail import filter_sent_window, scan_attachments
from tradedocs.sources.tables import read_mail


def why_unparsed(name: Column, cfg: pl.RunConfig) -> Column:
    """``no_rule`` or ``name_filter`` for a file name that no bank parses, else NULL."""
    parsed = [r for r in cfg.rules if r.parsed]
    banks = matching_banks(name, parsed)
    filtered = F.forall(banks, lambda b: (b != pl.CONTAINER_BANK) & ~passes_parse_glob(b, name, parsed))
    return F.when(F.size(banks) == 0, "no_rule").when(filtered, "name_filter")


def lost_credits(spark: SparkSession, sf_dir: str, **settings) -> DataFrame:
    """Credits found by their content among the attachments that no bank's rule lets through.

    A text is tried with the layouts of those banks only whose anchors it holds, so most
    attachments are dismissed by one search.  ``also_received`` tells whether the same
    credit came under a proper name as well.
    """
    cfg = inputs.config(spark, sf_dir, **settings)
    files = scan_attachments(filter_sent_window(read_mail(spark, sf_dir), cfg.start, cfg.end))
    files = files.withColumn("cause", why_unparsed(F.col("file_name"), cfg)).where(F.col("cause").isNotNull())
    copies = first_per_key(files, ["file_name"], [F.asc_nulls_last("sent_on"), F.asc("message_id"), F.desc("pos")])
    origin = ("cause", "message_id", "sent_on")
    opened = unwrap_containers(copies, cfg.password, or_itself(cfg.opener), name_col="file_name", carry=origin)
    tried = opened.where(F.col("error").isNull() & (F.col("file_name").isNull() | F.col("file_name").endswith("ADV.pdf")))
    tried = tried.select(F.col("parent_name").alias("pdf_name"), F.col("file_name").alias("advice_name"), *origin, "content")
    keep = ("pdf_name", "advice_name", *origin)
    texts = decode_documents(tried, cfg.max_bytes, cfg.decoder, keep=keep).where(F.col("error").isNull())
    sentinels = {r.bank: r.sentinel for r in cfg.rules if r.sentinel}
    likely = texts.withColumn("bank", F.explode(may_be_credit_of(F.col("text"), cfg.parsed, sentinels)))
    read = pl.extract_documents(likely, cfg, carry=keep[1:]).where(F.size("errors") == 0)
    found = stash(spark, read.where(F.col("dc_no").rlike(r"(?U)^\S*$")), "lost_credits")
    received = inputs.records(spark, sf_dir).select("bank", "dc_no").distinct().withColumn("_received", F.lit(True))
    return found.join(received, ["bank", "dc_no"], "left").select(
        "bank", F.col("pdf_name").alias("file_name"), "advice_name", "cause", "message_id", "sent_on", "dc_no",
        F.coalesce("_received", F.lit(False)).alias("also_received"),
    )
