"""Documents that amend one another, in the order in which they were sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradedocs.operators.numbering import numbered
from tradedocs.operators.routing import passes_parse_glob
from tradedocs.plans import inputs
from tradedocs.plans import pipeline as pl
from tradedocs.session import stash
from tradedocs.sources.containers import select_advices
from tradedocs.sources.decode import decode_documents
from tradedocs.sources.tables import read_mail

_COPY = ("message_id", "sent_on", "pos")


def document_copies(mail: DataFrame, cfg: pl.RunConfig) -> DataFrame:
    """Every readable copy of a credit document, also where a name came more than once.

    Columns: bank, pdf_name, message_id, sent_on, pos, member_pos, text, error (NULL).
    """
    routed = pl.routed_attachments(mail, cfg).where(F.col("bank").isin(cfg.parsed))
    routed = routed.withColumnRenamed("file_name", "pdf_name")
    plain = routed.where(F.col("bank") != pl.CONTAINER_BANK)
    plain = plain.select("bank", "pdf_name", *_COPY, F.lit(0).alias("member_pos"), "content")
    advices = select_advices(pl.container_members(routed, cfg, _COPY)).select(
        F.lit(pl.CONTAINER_BANK).alias("bank"), F.col("file_name").alias("pdf_name"), *_COPY, "member_pos", "content"
    )
    named = plain.unionByName(advices).where(passes_parse_glob(F.col("bank"), F.col("pdf_name"), cfg.rules))
    keep = ("bank", "pdf_name", *_COPY, "member_pos")
    return decode_documents(named, cfg.max_bytes, cfg.decoder, keep=keep).where(F.col("error").isNull())


def chained(copies: DataFrame) -> DataFrame:
    """Number the copies of each credit and tell amendments from re-sends.

    ``copies`` has bank, dc_no, digest (of the text) and what orders them: sent_on,
    message_id, pos and member_pos.  ``seq`` counts the copies of a credit from 1.  A text
    that the credit had before is a ``resend`` and has that text's version; any other is
    an ``amendment`` and the next version.  Only keys and digests are shuffled, and a
    credit with very many copies is spread over tasks.
    """
    chain = ("bank", "dc_no")
    order = [F.col(c) for c in ("sent_on", "message_id", "pos", "member_pos")]
    placed = stash(copies.sparkSession, numbered(copies, "_at", order, chain), "ordered_copies")
    texts = placed.groupBy(*chain, "digest").agg(F.min("_at").alias("_first"))
    texts = numbered(texts, "_version", [F.col("_first")], chain)
    kind = F.when(F.col("_at") == 0, "original").when(F.col("_at") == F.col("_first"), "amendment").otherwise("resend")
    return placed.join(texts, [*chain, "digest"]).select(
        *copies.columns,
        (F.col("_at") + 1).cast("int").alias("seq"),
        kind.alias("kind"),
        (F.col("_version") + 1).cast("int").alias("version"),
    )


def amendment_chains(spark: SparkSession, sf_dir: str, **settings) -> DataFrame:
    """Per credit number, the original, its amendments and re-sends in order of sent time.

    Every delivered copy counts, also one that fails required rules (``accepted`` says
    so); copies whose credit number is missing or holds white space are misread and left out.
    """
    cfg = inputs.config(spark, sf_dir, **settings)
    docs = document_copies(read_mail(spark, sf_dir), cfg).withColumn("digest", F.sha2("text", 256))
    carry = (*_COPY, "member_pos", "digest")
    read = pl.extract_documents(docs, cfg, carry=carry).select(
        "bank", "dc_no", "pdf_name", *carry, (F.size("errors") == 0).alias("accepted")
    )
    numbered_only = read.where(F.col("dc_no").rlike(r"(?U)^\S+$"))
    # a mail item delivered twice is one copy
    copies = numbered_only.dropDuplicates(["bank", "message_id", "pos", "member_pos"])
    return chained(copies).select(
        "bank", "dc_no", "seq", "kind", "version", "pdf_name", "message_id", "pos", "sent_on", "accepted"
    )
