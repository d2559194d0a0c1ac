"""What changed in the exported records since an earlier report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradedocs.functions.dates import utc_instant
from tradedocs.operators.dedupe import dedupe_by_name, first_per_key
from tradedocs.operators.layouts import LC_COLUMNS
from tradedocs.operators.routing import passes_parse_glob
from tradedocs.plans import inputs
from tradedocs.plans import pipeline as pl
from tradedocs.sources.containers import select_advices
from tradedocs.sources.decode import decode_documents
from tradedocs.sources.tables import read_mail

LAST_REPORT = "2024-10-01"

_COPY = ("bank", "pdf_name", "message_id", "sent_on", "pos")
_FIELDS = [c for c in LC_COLUMNS if c not in ("bank", "pdf_name")]


def _surviving(mail: DataFrame, cfg: pl.RunConfig) -> DataFrame:
    """Keys of the copies that staging keeps of ``mail`` for the exported banks."""
    routed = pl.routed_attachments(mail, cfg, with_content=False).where(F.col("bank").isin(cfg.exported))
    return dedupe_by_name(routed.withColumnRenamed("file_name", "pdf_name").select(*_COPY))


def _changed_advices(containers: DataFrame, cfg: pl.RunConfig) -> DataFrame:
    """Advices whose kept copy is another one now, each container being opened once."""
    advices = select_advices(pl.container_members(containers, cfg, ("was", "now")))
    order = F.struct("parent_name", -F.col("member_pos"))
    kept = lambda state: F.min_by(F.struct("content"), F.when(F.col(state), order))
    both = advices.groupBy(F.col("file_name").alias("pdf_name")).agg(kept("was").alias("old"), kept("now").alias("new"))
    either = F.array(
        F.struct(F.col("old").alias("kept"), F.lit(True).alias("was"), F.lit(False).alias("now")),
        F.struct(F.col("new").alias("kept"), F.lit(False).alias("was"), F.lit(True).alias("now")),
    )
    changed = both.where(~F.col("old").eqNullSafe(F.col("new"))).select("pdf_name", F.inline(either))
    return changed.where("kept IS NOT NULL").select(
        F.lit(pl.CONTAINER_BANK).alias("bank"), "pdf_name", F.col("kept.content").alias("content"), "was", "now"
    )


def changed_documents(mail: DataFrame, earlier: DataFrame, cfg: pl.RunConfig) -> DataFrame:
    """Documents that staging keeps of only one of ``mail`` and ``earlier``, a part of it.

    Surviving copies are compared by their keys.  Only the bytes of those that differ are
    read, and those of containers, as nothing but their contents tells which advices they
    hold.  Columns: bank, pdf_name, content, was (kept of ``earlier``), now (of ``mail``).
    """
    was = _surviving(earlier, cfg).select(*_COPY, F.lit(True).alias("was"), F.lit(False).alias("now"))
    now = _surviving(mail, cfg).select(*_COPY, F.lit(False).alias("was"), F.lit(True).alias("now"))
    kept = was.unionByName(now).groupBy(*_COPY).agg(F.max("was").alias("was"), F.max("now").alias("now"))
    in_container = F.col("bank") == pl.CONTAINER_BANK
    routed = pl.routed_attachments(mail, cfg).withColumnRenamed("file_name", "pdf_name")
    copies = routed.join(kept.where(in_container | (F.col("was") != F.col("now"))), list(_COPY))
    copies = first_per_key(copies, _COPY, [F.col("n_bytes")])  # a mail item may be stored twice
    plain = copies.where(~in_container).select("bank", "pdf_name", "content", "was", "now")
    if pl.CONTAINER_BANK not in cfg.exported:
        return plain
    return plain.unionByName(_changed_advices(copies.where(in_container), cfg))


def compare_records(records: DataFrame) -> DataFrame:
    """New, changed and gone records; ``was`` and ``now`` tell which state a record belongs to.

    Columns: bank, pdf_name, change, dc_no, changed_fields.  Equal records give no row.
    """
    record = F.struct(*_FIELDS)
    both = records.groupBy("bank", "pdf_name").agg(
        F.max(F.when(F.col("was"), record)).alias("old"), F.max(F.when(F.col("now"), record)).alias("new")
    )
    change = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "gone").otherwise("changed")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{f}").eqNullSafe(F.col(f"new.{f}")), F.lit(f)) for f in _FIELDS
    ]))
    none = F.array().cast("array<string>")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "bank", "pdf_name", change.alias("change"),
        F.when(F.col("new").isNull(), F.col("old.dc_no")).otherwise(F.col("new.dc_no")).alias("dc_no"),
        F.when(change == "changed", differing).otherwise(none).alias("changed_fields"),
    )


def report_changes(spark: SparkSession, sf_dir: str, last_report: str = LAST_REPORT, **settings) -> DataFrame:
    """Exported records that are new, changed or gone since ``last_report``, a UTC date.

    The earlier state is what a run over the mail received before that date gives.  A later
    mail item can replace a document, so a record may also be gone.
    """
    cfg = inputs.config(spark, sf_dir, **settings)
    mail = read_mail(spark, sf_dir)
    docs = changed_documents(mail, mail.where(F.col("received_on") < utc_instant(last_report)), cfg)
    named = docs.where(passes_parse_glob(F.col("bank"), F.col("pdf_name"), cfg.rules))
    keep = ("bank", "pdf_name", "was", "now")
    texts = decode_documents(named, cfg.max_bytes, cfg.decoder, keep=keep)
    read = pl.extract_documents(texts, cfg, cfg.exported, carry=("was", "now"))
    return compare_records(read.where(F.size("errors") == 0))
