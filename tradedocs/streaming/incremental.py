"""Incremental processing of the mailbox and the drop folder with Structured Streaming.

Mail arrives as Parquet files in a landing folder; each trigger routes the
new attachments and hands them to a ``foreachBatch`` function that keeps the
first copy of every new name, runs the batch pipeline on those copies and
stores the result under the batch's own ``batch_id`` partition:

* the stream's checkpoint records which files were processed, so a restart
  resumes without loss or repetition;
* names already staged are remembered in the streaming state store (keyed
  by bank and name, no timeout) and never displaced by a later copy: a
  later copy of a remembered name is dropped, however early it was sent;
  SCB advice names, which live inside containers, are remembered in a small
  stored table;
* every write replaces only the batch's own partition (dynamic partition
  overwrite), so replaying a batch after a failure rewrites the same rows;
* no watermark is used: name memory has no time limit and late mail is
  processed like any other.

Within one batch the batch rules apply (the earliest sent copy of a name
survives), so a stream that delivers everything in one batch gives exactly
the batch result.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Optional

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradedocs.operators.dedupe import first_per_key
from tradedocs.operators.layouts import LC_COLUMNS, LOGISTICS_COLUMNS
from tradedocs.operators.report import SUMMARY_COLUMNS, order_records, summary_from_parts, summary_parts
from tradedocs.operators.routing import route_by_filename
from tradedocs.plans import inputs
from tradedocs.plans import pipeline as pl
from tradedocs.plans.jobs import LOGISTICS_FOLDER, LOGISTICS_GLOB, extract_logistics_files
from tradedocs.session import path_exists, run_dir, table_files
from tradedocs.sources.files import listing_in_folder
from tradedocs.sources.mail import filter_sent_window
from tradedocs.sources.sinks import write_partitions

BATCH = "batch_id"
NAME = ["bank", "pdf_name"]

# The stored extractions.  Stores are read with their schema, as a stream's first
# batches may leave them without rows.
_TEXT = "{} string".format
EXTRACTION_SCHEMA = ", ".join(map(_TEXT, LC_COLUMNS)) + (
    ", errors array<string>, message_id bigint, received_on timestamp, batch_id bigint"
)
LOGISTICS_SCHEMA = "path string, " + ", ".join(map(_TEXT, LOGISTICS_COLUMNS)) + ", errors array<string>"


@dataclass(frozen=True)
class StreamPaths:
    """Where a stream keeps its checkpoint and its stored tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return self.root + "/checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def file_stream(spark: SparkSession, landing: str, glob: str, max_files: Optional[int] = None) -> DataFrame:
    """Parquet files of ``landing`` matching ``glob`` as a stream, oldest files first."""
    schema = spark.read.option("pathGlobFilter", glob).parquet(landing).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob).option("latestFirst", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def _stored(spark: SparkSession, path: str, batch_id: int, keys: list[str]) -> Optional[DataFrame]:
    """Text ``keys`` stored by batches other than ``batch_id``, or None before the first write."""
    if not path_exists(spark, path):
        return None
    schema = ", ".join(f"{k} string" for k in keys) + f", {BATCH} bigint"
    return spark.read.schema(schema).parquet(path).filter(F.col(BATCH) != F.lit(batch_id))


def _run(query_writer, trigger_once: bool = True) -> None:
    writer = query_writer.trigger(availableNow=True) if trigger_once else query_writer
    writer.start().awaitTermination()


def _tag(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))


def _skip_known(df: DataFrame, known: Optional[DataFrame], keys: list[str]) -> DataFrame:
    return df if known is None else df.join(known.select(*keys).distinct(), keys, "left_anti")


# ---------------------------------------------------------------- mail to records


def _batch_documents(staged: DataFrame, cfg: pl.RunConfig, advice_names: Optional[DataFrame]) -> DataFrame:
    """Documents of one batch of newly staged copies, each with the mail item behind it.

    Staged names are new by construction (the state store remembers them);
    SCB advices are named inside their containers, so an advice name stored
    by an earlier batch is skipped here.
    """
    docs = pl.documents_from_staged(staged, cfg)
    return _skip_known(docs.credit, advice_names, ["bank", "pdf_name"])


def process_mail_batch(spark: SparkSession, cfg: pl.RunConfig, paths: StreamPaths, exported: DataFrame):
    """The ``foreachBatch`` function of the mail ingestion stream.

    The batch holds the newly staged copies.  They are written once, so the
    stateful step behind them runs once per batch, and the documents are
    taken from the stored copy.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        tagged = _tag(batch, batch_id)
        write_partitions(tagged, paths.table("staged"), BATCH)
        staged = spark.read.schema(tagged.schema).parquet(paths.table("staged"))
        staged = staged.filter(F.col(BATCH) == batch_id).drop(BATCH)
        advice_names = _stored(spark, paths.table("advice_names"), batch_id, ["bank", "pdf_name"])
        credit = _batch_documents(staged, cfg, advice_names)
        extracted = pl.extract_documents(credit, cfg, carry=("message_id", "received_on"))
        write_partitions(_tag(extracted, batch_id), paths.table("extraction"), BATCH)
        stored = spark.read.schema(EXTRACTION_SCHEMA).parquet(paths.table("extraction")).filter(F.col(BATCH) == batch_id)
        names = stored.filter(F.col("bank") == pl.CONTAINER_BANK).select("bank", "pdf_name")
        write_partitions(_tag(names, batch_id), paths.table("advice_names"), BATCH)
        # The report is merged from one small part per batch, not re-read from history.
        part = _tag(summary_parts(pl.records_of(stored), pl.rejects_of(stored)), batch_id)
        write_partitions(part, paths.table("summary_parts"), BATCH)
        parts = spark.read.schema(part.schema).parquet(paths.table("summary_parts"))
        summary = summary_from_parts(parts, exported)
        summary.write.mode("overwrite").parquet(paths.table("summary"))

    return run


def run_mail_ingestion(
    spark: SparkSession,
    rules_dir: str,
    landing: str,
    glob: str,
    root: Optional[str] = None,
    max_files: Optional[int] = None,
) -> StreamPaths:
    """Process every mail file not yet processed and stop (``availableNow``)."""
    paths = StreamPaths(root or run_dir(spark, "ingest_incremental"))
    cfg = inputs.config(spark, rules_dir)
    exported = inputs.banks(spark, rules_dir, "exported")
    process = process_mail_batch(spark, cfg, paths, exported)
    mail = file_stream(spark, landing, glob, max_files)
    parsed = F.col("bank").isin(cfg.parsed)
    arrivals = with_new_names(routed_stream(mail, cfg).filter(parsed), routed_names(mail, cfg).filter(parsed))
    writer = arrivals.writeStream.outputMode("append").foreachBatch(
        lambda batch, batch_id: process(first_copies(batch, SENT_ORDER), batch_id)
    ).option("checkpointLocation", paths.checkpoint)
    _run(writer)
    return paths


def stored_records(spark: SparkSession, paths: StreamPaths, exported: DataFrame) -> DataFrame:
    """Stored records of the exported banks in report order."""
    everything = spark.read.schema(EXTRACTION_SCHEMA).parquet(paths.table("extraction"))
    return order_records(pl.records_of(everything), exported)


def stored_rejects(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Stored rejects with the mail item that delivered each document."""
    everything = spark.read.schema(EXTRACTION_SCHEMA).parquet(paths.table("extraction"))
    return everything.filter(F.size("errors") > 0).select(
        "bank", "pdf_name", "errors", "message_id", "received_on"
    )


def stored_summary(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.parquet(paths.table("summary")).select(*SUMMARY_COLUMNS)


def ingest_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the mailbox as a stream and return the stored exported records."""
    paths = run_mail_ingestion(spark, sf_dir, *table_files(spark, sf_dir, "lc_mail"))
    return stored_records(spark, paths, inputs.banks(spark, sf_dir, "exported"))


def incremental_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the mailbox as a stream and return each rejected document once."""
    paths = run_mail_ingestion(spark, sf_dir, *table_files(spark, sf_dir, "lc_mail"))
    return stored_rejects(spark, paths)


# ---------------------------------------------------------------- staging with unbounded name memory


STAGED_STREAM_SCHEMA = (
    "bank string, pdf_name string, message_id bigint, sent_on timestamp, received_on timestamp, "
    "pos int, content binary"
)


# SQL (DuckDB dialect, tables as views under their names) of what the staging
# stream stores once it has read the whole mail table.
STREAM_STAGE_BY_BANK_SQL = """
WITH att AS (
  SELECT m.message_id, m.sent_on, m.received_on, CAST(r.i AS INTEGER) AS pos,
         m.attachments[r.i + 1].file_name AS file_name, m.attachments[r.i + 1].content AS content
  FROM lc_mail m, range(coalesce(len(m.attachments), 0)) r(i)
  WHERE CAST(timezone('UTC', m.sent_on) AS DATE) BETWEEN DATE '2023-09-01' AND DATE '2032-12-31'
)
SELECT b.bank, a.file_name AS pdf_name, a.message_id, a.sent_on, a.received_on, a.pos, a.content
FROM att a JOIN bank_rules b ON regexp_matches(a.file_name, '^(?:' || b.name_pattern || ')')
QUALIFY row_number() OVER (PARTITION BY b.bank, a.file_name ORDER BY a.received_on, a.message_id, a.pos DESC) = 1
"""


# Which copy of a name a batch keeps: first to arrive, or (as in batch
# staging) earliest sent; then lowest message id, then last position.
ARRIVAL_ORDER = (("received_on", True), ("message_id", True), ("pos", False))
SENT_ORDER = (("sent_on", True), ("message_id", True), ("pos", False))


def with_new_names(copies: DataFrame, names: DataFrame) -> DataFrame:
    """The stream of ``copies`` and, for each name it meets for the first time, a row with ``new_name`` set.

    The names that are remembered are the state of ``dropDuplicates``, keyed and
    partitioned by name and checkpointed with the query.  There is no watermark, so
    a name is remembered for good.  ``names`` are the copies' ``bank, pdf_name``,
    taken from the same stream, so that a batch holds both of the same mail.
    """
    new = names.dropDuplicates(NAME).withColumn("new_name", F.lit(True))
    return copies.withColumn("new_name", F.lit(False)).unionByName(new, allowMissingColumns=True)


def first_copies(batch: DataFrame, order=ARRIVAL_ORDER) -> DataFrame:
    """The first copy (by ``order``) of each new name in a batch of ``with_new_names``.

    A new name's own row sorts before its copies, so its first copy is the second row.
    A name without such a row is known from an earlier batch, and all its copies are
    dropped, however early they were sent.
    """
    columns = [F.asc_nulls_last(c) if ascending else F.desc_nulls_last(c) for c, ascending in order]
    by_order = Window.partitionBy(*NAME).orderBy(F.desc("new_name"), *columns)
    so_far = by_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = batch.withColumn("__rank", F.row_number().over(by_order)).withColumn(
        "__new", F.first("new_name").over(so_far)
    )
    return ranked.filter("__rank = 2 AND __new").drop("__rank", "__new", "new_name")


def routed_stream(stream: DataFrame, cfg: pl.RunConfig) -> DataFrame:
    """In-window attachments of a mail stream, one row per matching bank."""
    windowed = filter_sent_window(stream, cfg.start, cfg.end)
    att = windowed.select(
        "message_id", "sent_on", "received_on", F.posexplode("attachments").alias("pos", "a")
    ).select(
        "message_id", "sent_on", "received_on", F.col("pos").cast("int").alias("pos"),
        F.col("a.file_name").alias("file_name"), F.col("a.content").alias("content"),
    )
    routed = route_by_filename(att, cfg.rules).withColumnRenamed("file_name", "pdf_name")
    return routed.select("bank", "pdf_name", "message_id", "sent_on", "received_on", "pos", "content")


def routed_names(stream: DataFrame, cfg: pl.RunConfig) -> DataFrame:
    """``bank, pdf_name`` of every row of ``routed_stream``, read without the attachments' bytes."""
    windowed = filter_sent_window(stream, cfg.start, cfg.end)
    names = windowed.select(F.explode("attachments.file_name").alias("file_name"))
    return route_by_filename(names, cfg.rules).select("bank", F.col("file_name").alias("pdf_name"))


def _append_batch(paths: StreamPaths, table: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        write_partitions(_tag(batch, batch_id), paths.table(table), BATCH)

    return run


def stream_stage_by_bank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage routed attachments from the mail stream, first copy of each name kept forever."""
    paths = run_staging_stream(spark, sf_dir, *table_files(spark, sf_dir, "lc_mail"))
    return stored_staging(spark, paths)


def run_staging_stream(
    spark: SparkSession, rules_dir: str, landing: str, glob: str, root: Optional[str] = None,
    max_files: Optional[int] = None,
) -> StreamPaths:
    """Stage every new mail file's routed attachments and stop (``availableNow``)."""
    paths = StreamPaths(root or run_dir(spark, "stream_stage_by_bank"))
    cfg = inputs.config(spark, rules_dir)
    store = _append_batch(paths, "staged")
    mail = file_stream(spark, landing, glob, max_files)
    arrivals = with_new_names(routed_stream(mail, cfg), routed_names(mail, cfg))
    writer = arrivals.writeStream.outputMode("append").foreachBatch(
        lambda batch, batch_id: store(first_copies(batch, ARRIVAL_ORDER), batch_id)
    ).option("checkpointLocation", paths.checkpoint)
    _run(writer)
    return paths


def stored_staging(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.schema(STAGED_STREAM_SCHEMA).parquet(paths.table("staged")).select(
        "bank", "pdf_name", "message_id", "sent_on", "received_on", "pos", "content"
    )


# ---------------------------------------------------------------- drop folder


def process_drop_batch(spark: SparkSession, paths: StreamPaths, folder: str, glob: str):
    """The ``foreachBatch`` function of the drop-folder stream: each path extracted once."""

    def run(batch: DataFrame, batch_id: int) -> None:
        listed = listing_in_folder(batch, folder, glob)
        # A path listed twice in one batch is taken once: its latest version.
        files = first_per_key(listed, ["path"], [F.col("modification_time").desc(), F.col("content").desc()])
        known = _stored(spark, paths.table("extraction"), batch_id, ["path"])
        files = _skip_known(files, known, ["path"])
        extracted = extract_logistics_files(files)
        write_partitions(_tag(extracted, batch_id), paths.table("extraction"), BATCH)

    return run


def run_drop_stream(
    spark: SparkSession, landing: str, glob: str, root: Optional[str] = None, max_files: Optional[int] = None,
    folder: str = LOGISTICS_FOLDER, name_glob: str = LOGISTICS_GLOB,
) -> StreamPaths:
    paths = StreamPaths(root or run_dir(spark, "drop_folder_incremental"))
    writer = file_stream(spark, landing, glob, max_files).writeStream.foreachBatch(
        process_drop_batch(spark, paths, folder, name_glob)
    ).option("checkpointLocation", paths.checkpoint)
    _run(writer)
    return paths


def stored_logistics(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    stored = spark.read.schema(LOGISTICS_SCHEMA).parquet(paths.table("extraction"))
    return stored.filter(F.size("errors") == 0).select(
        "pdf_name", "dc_no", "applicant_name", "beneficiary_name", "port_load", "port_discharge"
    )


def stored_logistics_rejects(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    stored = spark.read.schema(LOGISTICS_SCHEMA).parquet(paths.table("extraction"))
    return stored.filter(F.size("errors") > 0).select("path", "pdf_name", "errors")


def drop_folder_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pick up drop-folder files as they appear and extract each logistics file once."""
    paths = run_drop_stream(spark, *table_files(spark, sf_dir, "lc_drop"))
    return stored_logistics(spark, paths)
