"""One job per table or report, each a function of ``(spark, data_folder)``.

The folder holds the input tables as Parquet (``lc_mail``, ``lc_drop``,
``bank_rules``).  Jobs that have outputs to store write them under ``out``, or else
under a fresh folder inside the session's checkpoint folder (see ``tradedocs.session``),
and return a DataFrame of what they produced.  Records, rejects and summaries of a
second run to the same ``out`` replace those of the first for ``sinks.read_records``;
stores of whole mail attachments need a new folder.  ``settings`` are those of ``pipeline.RunConfig``: the window's
``start`` and ``end``, the containers' ``password`` and ``opener``, the ``decoder``.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid
from typing import Optional, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradedocs.functions.dates import utc_date
from tradedocs.functions.text import document_name, folder_name
from tradedocs.operators.layouts import LC_COLUMNS, LOGISTICS_COLUMNS, logistics_layout
from tradedocs.operators.report import SUMMARY_COLUMNS, order_records, parse_summary
from tradedocs.operators.routing import load_bank_rules, matching_banks, passes_parse_glob
from tradedocs.operators.rules import apply_layouts, settle, unreadable_as_rejects
from tradedocs.operators.typed import typed_records as to_typed
from tradedocs.plans import inputs
from tradedocs.plans import pipeline as pl
from tradedocs.session import path_exists, run_dir, stash
from tradedocs.sources import sinks
from tradedocs.sources.decode import decode_documents as decode
from tradedocs.sources.files import listing_in_folder, scan_documents
from tradedocs.sources.mail import (
    file_extension,
    filter_sent_window,
    scan_attachments,
    unique_attachments,
    unique_messages,
)
from tradedocs.sources.tables import read_bank_rules, read_drop_folder, read_mail

LOGISTICS_FOLDER = "logistics"
LOGISTICS_GLOB = "*-T02.PDF"


_config = inputs.config
_banks = inputs.banks


def _folder(spark: SparkSession, name: str, out: Optional[str]) -> str:
    """The folder that a caller chose for a job's outputs, or a fresh one."""
    return out.rstrip("/") if out else run_dir(spark, name)


# SQL (DuckDB dialect, tables as views under their names) stating
# what the intake jobs below return; tests compare the jobs with it.

UNIQUE_MAIL_SQL = "SELECT * FROM lc_mail QUALIFY row_number() OVER (PARTITION BY message_id) = 1"

MAIL_ATTACHMENTS_SQL = f"""
WITH mail AS ({UNIQUE_MAIL_SQL})
SELECT m.message_id, m.sent_on, CAST(r.i AS INTEGER) AS pos,
       m.attachments[r.i + 1].file_name AS file_name,
       CAST(octet_length(m.attachments[r.i + 1].content) AS BIGINT) AS n_bytes,
       m.attachments[r.i + 1].content AS content
FROM mail m, range(coalesce(len(m.attachments), 0)) r(i)
"""

MAIL_SENT_WINDOW_SQL = f"""
WITH mail AS ({UNIQUE_MAIL_SQL})
SELECT * FROM mail
WHERE CAST(timezone('UTC', sent_on) AS DATE) BETWEEN DATE '2023-09-01' AND DATE '2032-12-31'
"""

ROUTE_ATTACHMENTS_SQL = f"""
WITH att AS (
  SELECT * FROM ({MAIL_ATTACHMENTS_SQL})
  WHERE CAST(timezone('UTC', sent_on) AS DATE) BETWEEN DATE '2023-09-01' AND DATE '2032-12-31'
)
SELECT a.message_id, a.sent_on, a.pos, a.file_name, b.bank
FROM att a JOIN bank_rules b ON regexp_matches(a.file_name, '^(?:' || b.name_pattern || ')')
"""

UNROUTED_ATTACHMENTS_SQL = f"""
WITH att AS (
  SELECT * FROM ({MAIL_ATTACHMENTS_SQL})
  WHERE CAST(timezone('UTC', sent_on) AS DATE) BETWEEN DATE '2023-09-01' AND DATE '2032-12-31'
)
SELECT CASE WHEN strpos(file_name, '.') > 0 THEN lower(regexp_extract(file_name, '[^.]*$')) ELSE '' END
         AS extension,
       count(*) AS n_attachments, count(DISTINCT message_id) AS n_messages,
       count(*) FILTER (WHERE coalesce(n_bytes, 0) = 0) AS n_empty
FROM att a
WHERE NOT EXISTS (
  SELECT 1 FROM bank_rules b WHERE regexp_matches(a.file_name, '^(?:' || b.name_pattern || ')'))
GROUP BY 1
"""

STAGE_BY_BANK_SQL = f"""
WITH att AS (
  SELECT * FROM ({MAIL_ATTACHMENTS_SQL})
  WHERE CAST(timezone('UTC', sent_on) AS DATE) BETWEEN DATE '2023-09-01' AND DATE '2032-12-31'
), routed AS (
  SELECT b.bank, a.file_name AS pdf_name, a.message_id, a.sent_on, a.pos, a.content
  FROM att a JOIN bank_rules b ON regexp_matches(a.file_name, '^(?:' || b.name_pattern || ')')
)
SELECT * FROM routed
QUALIFY row_number() OVER (PARTITION BY bank, pdf_name ORDER BY sent_on, message_id, pos DESC) = 1
"""

FETCH_CREDITS_SQL = f"""
WITH staged AS ({STAGE_BY_BANK_SQL}),
routed AS (
  SELECT b.bank, count(*) AS n FROM ({ROUTE_ATTACHMENTS_SQL}) b GROUP BY b.bank
),
kept AS (SELECT bank, count(*) AS n FROM staged GROUP BY bank)
SELECT r.bank, coalesce(x.n, 0) AS n_routed, coalesce(k.n, 0) AS n_staged,
       coalesce(x.n, 0) - coalesce(k.n, 0) AS n_overwritten
FROM bank_rules r LEFT JOIN routed x USING (bank) LEFT JOIN kept k USING (bank)
"""

DROP_FOLDER_LISTING_SQL = """
SELECT path, regexp_extract(path, '[^/\\\\]*$') AS pdf_name, modification_time, length, content
FROM lc_drop
WHERE regexp_extract(path, '([^/\\\\]*)[/\\\\][^/\\\\]*$', 1) = 'logistics'
  AND regexp_extract(path, '[^/\\\\]*$') LIKE '%-T02.PDF'
"""


# ---------------------------------------------------------------- mail and staging


def mail_attachments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every attachment of every mail item, with its position and byte size."""
    return unique_attachments(scan_attachments(read_mail(spark, sf_dir)))


def mail_sent_window(spark: SparkSession, sf_dir: str, start: str = pl.DEFAULT_START, end: str = pl.DEFAULT_END) -> DataFrame:
    """Mail items sent (UTC date) within the collection window, once each."""
    return unique_messages(filter_sent_window(read_mail(spark, sf_dir), start, end))


def route_attachments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each in-window attachment tagged with every bank whose name rule matches."""
    return pl.route_attachments(read_mail(spark, sf_dir), _config(spark, sf_dir))


def unrouted_attachments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """In-window attachments no bank rule routes, counted by file extension."""
    cfg = _config(spark, sf_dir)
    att = scan_attachments(filter_sent_window(read_mail(spark, sf_dir)), with_content=False)
    unrouted = unique_attachments(att).filter(F.size(matching_banks(F.col("file_name"), cfg.rules)) == 0)
    return unrouted.groupBy(file_extension(F.col("file_name")).alias("extension")).agg(
        F.count(F.lit(1)).alias("n_attachments"),
        F.countDistinct("message_id").alias("n_messages"),
        F.count_if(F.coalesce(F.col("n_bytes"), F.lit(0)) == 0).alias("n_empty"),
    )


def stage_by_bank(spark: SparkSession, sf_dir: str, out: Optional[str] = None, **settings) -> DataFrame:
    """One copy per bank and file name, written to a staging folder partitioned by bank."""
    cfg = _config(spark, sf_dir, **settings)
    staged = pl.staged_attachments(read_mail(spark, sf_dir), cfg)
    path = _folder(spark, "stage_by_bank", out) + "/staged"
    sinks.stage_by_bank(staged, path)
    return sinks.read_like(staged, path).select("bank", "pdf_name", "message_id", "sent_on", "pos", "content")


def fetch_credits(spark: SparkSession, sf_dir: str, out: Optional[str] = None, **settings) -> DataFrame:
    """The collection job: stage routed attachments and count routed, kept and overwritten per bank."""
    cfg = _config(spark, sf_dir, **settings)
    mail = read_mail(spark, sf_dir)
    path = _folder(spark, "fetch_credits", out) + "/staged"
    kept = pl.staged_attachments(mail, cfg)
    sinks.stage_by_bank(kept, path)
    staged = sinks.read_like(kept, path).groupBy("bank").agg(F.count(F.lit(1)).alias("n_staged"))
    routed = pl.route_attachments(mail, cfg).groupBy("bank").agg(F.count(F.lit(1)).alias("n_routed"))
    banks = F.broadcast(read_bank_rules(spark, sf_dir).select("bank"))
    zero = F.lit(0).cast("bigint")
    joined = banks.join(routed, "bank", "left").join(staged, "bank", "left")
    n_routed = F.coalesce(F.col("n_routed"), zero)
    n_staged = F.coalesce(F.col("n_staged"), zero)
    return joined.select(
        "bank", n_routed.alias("n_routed"), n_staged.alias("n_staged"), (n_routed - n_staged).alias("n_overwritten")
    )


def scb_container_members(spark: SparkSession, sf_dir: str, **settings) -> DataFrame:
    """Each staged SCB container opened into its embedded files, or one 'container' error row."""
    cfg = _config(spark, sf_dir, **settings)
    staged = pl.staged_attachments(read_mail(spark, sf_dir), cfg, [pl.CONTAINER_BANK])
    return pl.container_members(staged, cfg)


def scb_advices(spark: SparkSession, sf_dir: str, **settings) -> DataFrame:
    """Advice files of the SCB containers, one per embedded name."""
    return pl.scb_advices(scb_container_members(spark, sf_dir, **settings))


def decode_documents(spark: SparkSession, sf_dir: str, **settings) -> DataFrame:
    """Text of every staged document of a parsing bank, or why it cannot be read."""
    cfg = _config(spark, sf_dir, **settings)
    return pl.documents(read_mail(spark, sf_dir), cfg).decoded.select("bank", "pdf_name", "text", "error")


def credit_documents(spark: SparkSession, sf_dir: str, **settings) -> DataFrame:
    """The documents each parsing bank parses: the 'received' set of the report."""
    cfg = _config(spark, sf_dir, **settings)
    return pl.documents(read_mail(spark, sf_dir), cfg).credit.select("bank", "pdf_name", "text", "error")


# ---------------------------------------------------------------- extraction


_extracted = inputs.extraction


def _extract_bank(spark: SparkSession, sf_dir: str, bank: str, **settings) -> DataFrame:
    return pl.records_of(_extracted(spark, sf_dir, [bank], **settings))


def extract_hsbc(spark: SparkSession, sf_dir: str, **settings) -> DataFrame:
    """HSBC credit records that pass every required rule."""
    return _extract_bank(spark, sf_dir, "HSBC", **settings)


def extract_bbl(spark: SparkSession, sf_dir: str, **settings) -> DataFrame:
    """BBL credit records that pass every required rule."""
    return _extract_bank(spark, sf_dir, "BBL", **settings)


def extract_scb(spark: SparkSession, sf_dir: str, **settings) -> DataFrame:
    """SCB credit records (from container advices) that pass every required rule."""
    return _extract_bank(spark, sf_dir, "SCB", **settings)


def extract_prb(spark: SparkSession, sf_dir: str, **settings) -> DataFrame:
    """PRB credit records that pass every required rule."""
    return _extract_bank(spark, sf_dir, "PRB", **settings)


def _write_extraction(spark: SparkSession, sf_dir: str, name: str, out: Optional[str], **kw) -> tuple[str, DataFrame]:
    """Extract every parsing bank once and store it; later steps read the stored table."""
    out = _folder(spark, name, out)
    return out, sinks.write_records(_extracted(spark, sf_dir, **kw), out + "/extraction")


def lc_rejects(spark: SparkSession, sf_dir: str, out: Optional[str] = None, **settings) -> DataFrame:
    """Documents set aside, with every failed required rule; written next to the records."""
    out, extracted = _write_extraction(spark, sf_dir, "lc_rejects", out, **settings)
    sinks.write_records(pl.records_of(extracted), out + "/records")
    return sinks.write_records(pl.rejects_of(extracted), out + "/rejects")


def lc_records_combined(spark: SparkSession, sf_dir: str, out: Optional[str] = None, **settings) -> DataFrame:
    """Exported banks' records together in report order, written in that order."""
    wanted = _config(spark, sf_dir).exported
    out, extracted = _write_extraction(spark, sf_dir, "lc_records_combined", out, banks=wanted, **settings)
    ordered = order_records(pl.records_of(extracted), _banks(spark, sf_dir, "exported"))
    sinks.write_records(ordered, out + "/records")
    return ordered


def _summary(spark: SparkSession, sf_dir: str, flag: str) -> DataFrame:
    banks = _banks(spark, sf_dir, flag)
    # The counts and the sample of rejected names both read one stored copy
    # of the slim outcome, so the documents are extracted once.
    cfg = _config(spark, sf_dir)
    wanted = cfg.exported if flag == "exported" else cfg.parsed
    outcome = stash(spark, _extracted(spark, sf_dir, wanted).select("bank", "pdf_name", "errors"), "parse_outcome")
    accepted = outcome.filter(F.size("errors") == 0)
    return parse_summary(accepted, pl.rejects_of(outcome), banks)


def parse_summary_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per exported bank: credits received, parsed, incomplete and a sample of incomplete names."""
    return _summary(spark, sf_dir, "exported")


def summary_all_parsed_banks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The per-bank summary over every parsing bank."""
    return _summary(spark, sf_dir, "parsed")


def typed_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accepted credit records of all parsing banks as typed values."""
    return to_typed(pl.records_of(_extracted(spark, sf_dir)))


def drop_folder_listing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credit files of the logistics drop folder, by the case-sensitive name glob."""
    return listing_in_folder(read_drop_folder(spark, sf_dir), LOGISTICS_FOLDER, LOGISTICS_GLOB)


def extract_logistics_files(files: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Decode listed logistics files and run the logistics layout over them.

    ``files`` has ``path, pdf_name, content``.  Returns one row per path
    with the 25-column record and ``errors`` (a decoding error or the failed
    required rules), settled so records and rejects each run the rules once.
    ``carry`` keeps more columns of the listing, or the decoded ``text``.
    """
    listed = ("path", "pdf_name", *(c for c in carry if c != "text"))
    decoded = decode(files.select(*listed, F.lit("HSBC").alias("bank"), "content"), keep=(*listed, "bank"))
    keep = ("path", "pdf_name", *carry)
    extracted = apply_layouts(decoded, {"HSBC": logistics_layout()}, keep=(*keep, "error"))
    cols = [c for c in LOGISTICS_COLUMNS if c not in ("pdf_name", "bank")]
    return settle(unreadable_as_rejects(extracted, cols, keep))


def logistics_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every logistics drop file decoded and run through the logistics layout."""
    return extract_logistics_files(drop_folder_listing(spark, sf_dir))


def extract_logistics(spark: SparkSession, sf_dir: str, out: Optional[str] = None) -> DataFrame:
    """Logistics records of the drop folder's credit files; rejected files are written with reasons."""
    return _store_logistics(spark, drop_folder_listing(spark, sf_dir), out)


def extract_folder(spark: SparkSession, folder: str, glob: str = LOGISTICS_GLOB, out: Optional[str] = None) -> DataFrame:
    """Logistics records of the files that lie in ``folder`` and match ``glob``, as ``extract_logistics`` gives them."""
    files = scan_documents(spark, folder, glob).withColumn("pdf_name", document_name(F.col("path")))
    return _store_logistics(spark, files, out)


def _store_logistics(spark: SparkSession, files: DataFrame, out: Optional[str]) -> DataFrame:
    out = _folder(spark, "extract_logistics", out)
    stored = sinks.write_records(extract_logistics_files(files), out + "/extraction")
    records = stored.filter(F.size("errors") == 0).select(*LOGISTICS_COLUMNS)
    sinks.write_records(records, out + "/records", fmt="csv")
    sinks.write_records(stored.filter(F.size("errors") > 0).select("path", "pdf_name", "errors"), out + "/rejects")
    return records


# The bank whose layout the files of a folder have, and the banks' folders.
CREDIT_FOLDERS = {LOGISTICS_FOLDER: "HSBC", "BBL": "BBL", "PRB": "PRB"}


def document_folders_run(spark: SparkSession, root: str, rules: DataFrame, out: Optional[str] = None) -> DataFrame:
    """The whole run over folders of credit files on disk: records, rejects and the per-bank report.

    A file below ``root`` belongs to the bank that CREDIT_FOLDERS names for its folder, and
    is received when its name matches that bank's parse filter in ``rules`` (as in
    ``bank_rules``).  Returns one row per received path: the record, NULL but for name
    and bank if rejected, and ``errors``.  Under ``out`` go ``records``, ``rejects`` and
    ``summary``; a second run replaces them.
    """
    cfg = pl.RunConfig(rules=load_bank_rules(rules))
    banks = sorted(set(CREDIT_FOLDERS.values()) & set(cfg.parsed))
    globs = [r.parse_glob for r in cfg.rules if r.bank in banks and r.parse_glob]
    files = scan_documents(spark, root, globs, recursive=True, ignore_case=True)
    bank = F.create_map(*[F.lit(x) for pair in CREDIT_FOLDERS.items() for x in pair])[folder_name(F.col("path"))]
    named = files.select("path", document_name(F.col("path")).alias("pdf_name"), bank.alias("bank"), "content")
    received = named.where(passes_parse_glob(F.col("bank"), F.col("pdf_name"), cfg.rules))
    docs = decode(received, cfg.max_bytes, keep=("path", "pdf_name", "bank"))
    read = pl.extract_documents(docs, cfg, banks, carry=("path",))
    accepted = F.size("errors") == 0
    record = [c if c in ("pdf_name", "bank") else F.when(accepted, F.col(c)).alias(c) for c in LC_COLUMNS]
    out = _folder(spark, "document_folders_run", out)
    stored = sinks.write_records(read.select("path", *record, "errors"), out + "/extraction")
    sinks.write_records(stored.where(accepted).select("path", *LC_COLUMNS), out + "/records")
    sinks.write_records(stored.where(~accepted).select("path", "bank", "pdf_name", "errors"), out + "/rejects")
    ranks = rules.where(F.col("bank").isin(banks)).select("bank", "report_rank")
    sinks.write_records(parse_summary(pl.records_of(stored), pl.rejects_of(stored), ranks), out + "/summary")
    return stored


# ---------------------------------------------------------------- whole runs


def _timed_run(spark: SparkSession, sf_dir: str, name: str, out: Optional[str] = None, **kw):
    """Stage, extract and store a run; return (folder, extraction, per-bank seconds and rows)."""
    cfg = _config(spark, sf_dir, **kw)
    mail = read_mail(spark, sf_dir)
    out = _folder(spark, name, out)
    # Every routed bank is staged (acknowledgements too); later steps read the
    # staged store instead of re-deriving it from the mail.
    kept = pl.staged_attachments(mail, cfg)
    sinks.stage_by_bank(kept, out + "/staged")
    staged = sinks.read_like(kept, out + "/staged").select(
        "bank", "pdf_name", "message_id", "sent_on", "pos", "content"
    )
    docs = pl.documents_from_staged(staged, cfg)
    metrics = []
    for bank in cfg.parsed:
        started = time.monotonic()
        # Rows written are counted while writing, not by reading the output again.
        written = Observation(f"written_{bank}_{uuid.uuid4().hex[:8]}")
        extraction = pl.extract_documents(docs.credit, cfg, [bank]).observe(
            written, F.count(F.lit(1)).alias("rows")
        )
        sinks.write_partitions(extraction, out + "/extraction", "bank")
        metrics.append((bank, int(time.monotonic() - started), int(written.get.get("rows") or 0)))
    extracted = sinks.read_like(pl.extract_documents(docs.credit, cfg), out + "/extraction")
    return cfg, out, extracted, metrics


def run_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole seconds of wall time and rows written for each parsing bank in one run."""
    _, _, _, metrics = _timed_run(spark, sf_dir, "run_metrics")
    return spark.createDataFrame(metrics, "bank string, sec_to_parse bigint, rows_written bigint")


def lc_report_run(spark: SparkSession, sf_dir: str, **kw) -> DataFrame:
    """The whole batch run: staging, records, rejects, report, published to the run's history."""
    report, out = _report_run(spark, sf_dir, "lc_report_run", **kw)
    _publish(spark, report, out + "/history", out.rsplit("/", 1)[-1], _dt.datetime.now(_dt.timezone.utc))
    return report


def _report_run(spark: SparkSession, sf_dir: str, name: str, **kw):
    cfg, out, extracted, metrics = _timed_run(spark, sf_dir, name, **kw)
    exported = _banks(spark, sf_dir, "exported")
    records = pl.records_of(extracted)
    sinks.write_records(order_records(records, exported), out + "/records")
    sinks.write_records(pl.rejects_of(extracted), out + "/rejects")
    seconds = spark.createDataFrame([(b, s) for b, s, _ in metrics], "bank string, sec_to_parse bigint")
    summary = parse_summary(records, pl.rejects_of(extracted), exported)
    report = summary.join(F.broadcast(seconds), "bank", "left").select(
        *SUMMARY_COLUMNS, F.coalesce(F.col("sec_to_parse"), F.lit(0).cast("bigint")).alias("sec_to_parse")
    )
    report = report.join(F.broadcast(exported), "bank").orderBy("report_rank").drop("report_rank")
    return sinks.write_records(report, out + "/summary"), out


def publish_summary(
    spark: SparkSession, sf_dir: str, run_id: Optional[str] = None, run_at: Optional[_dt.datetime] = None,
    history: Optional[str] = None,
) -> DataFrame:
    """Store one run's per-bank report in a run-history table, replacing only that run's partition."""
    report, out = _report_run(spark, sf_dir, "publish_summary")
    run_id = run_id or out.rsplit("/", 1)[-1]
    run_at = run_at or _dt.datetime.now(_dt.timezone.utc)
    return _publish(spark, report, history or out + "/history", run_id, run_at)


def _publish(spark: SparkSession, report: DataFrame, history: str, run_id: str, run_at: _dt.datetime) -> DataFrame:
    """Write a run's report into ``history`` as partition ``run_id``, replacing only that run."""
    tagged = report.select(
        F.lit(run_id).alias("run_id"), F.lit(run_at).cast("timestamp").alias("run_at"), *report.columns
    )
    sinks.write_partitions(tagged, history, "run_id")
    return sinks.read_like(tagged, history).select("run_id", "run_at", *SUMMARY_COLUMNS, "sec_to_parse")


# ---------------------------------------------------------------- stores kept across runs

BACKFILL_START = "2024-01-01"
BACKFILL_END = "2024-03-31"


def _days(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per calendar day of ``[start, end]``."""
    first, last = _dt.date.fromisoformat(start), _dt.date.fromisoformat(end)
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("sent_day"))


def _by_sent_day(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Rows plus one placeholder per day, so every day of the range gets its partition rewritten."""
    marked = rows.withColumn("placeholder", F.lit(False))
    blanks = days.select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema.fields if f.name != "sent_day"],
        "sent_day",
        F.lit(True).alias("placeholder"),
    )
    return marked.unionByName(blanks)


def backfill_window(
    spark: SparkSession,
    sf_dir: str,
    start: str = BACKFILL_START,
    end: str = BACKFILL_END,
    store: Optional[str] = None,
) -> DataFrame:
    """Re-run collection and parsing for one sent-date range and replace only that range's store.

    Records and rejects are stored partitioned by the UTC sent day of the
    surviving staged copy (for SCB, of its container).  Every day of the
    range is rewritten, including days that now have no rows (they keep a
    placeholder row that readers skip), and days outside the range are not
    touched, so repeating a backfill gives the same store.
    """
    store = store or run_dir(spark, "backfill_window")
    cfg = inputs.config(spark, sf_dir, start=start, end=end)
    docs = pl.documents(read_mail(spark, sf_dir), cfg)
    extracted = pl.extract_documents(docs.credit, cfg, carry=("sent_on",))
    dated = extracted.withColumn("sent_day", utc_date(F.col("sent_on"))).drop("sent_on")
    dated = stash(spark, dated, "backfill_extraction")  # both stores are written from it
    days = _days(spark, start, end)
    exported = [b for b in cfg.exported]
    records = dated.filter((F.size("errors") == 0) & F.col("bank").isin(exported)).select(*LC_COLUMNS, "sent_day")
    rejects = dated.filter(F.size("errors") > 0).select("bank", "pdf_name", "errors", "sent_day")
    sinks.write_partitions(_by_sent_day(records, days), store + "/records", "sent_day")
    sinks.write_partitions(_by_sent_day(rejects, days), store + "/rejects", "sent_day")
    stored = spark.read.parquet(store + "/records")
    in_range = stored.filter(
        ~F.col("placeholder")
        & (F.col("sent_day") >= F.lit(_dt.date.fromisoformat(start)))
        & (F.col("sent_day") <= F.lit(_dt.date.fromisoformat(end)))
    )
    return in_range.select("bank", "pdf_name", "sent_day", "dc_no")


def merge_new_records(spark: SparkSession, records: DataFrame, table: str, run_id: str) -> None:
    """Insert records whose ``(bank, pdf_name)`` the table lacks; stored keys are left as they are.

    Each run writes its own ``run_id`` partition with dynamic overwrite and
    compares against the other runs' partitions, so replaying a run after a
    failure rewrites the same rows and a repeated input inserts nothing.
    """
    tagged = records.withColumn("run_id", F.lit(run_id))
    if path_exists(spark, table):
        earlier = sinks.read_like(tagged, table).filter(F.col("run_id") != run_id).select("bank", "pdf_name")
        tagged = tagged.join(earlier, ["bank", "pdf_name"], "left_anti")
    sinks.write_partitions(tagged, table, "run_id")


def mail_to_records_upsert(spark: SparkSession, sf_dir: str, table: Optional[str] = None) -> DataFrame:
    """Merge a run's exported records into a persistent record table keyed by bank and name."""
    table = table or run_dir(spark, "mail_to_records_upsert") + "/records"
    records = pl.records_of(inputs.extraction(spark, sf_dir, inputs.config(spark, sf_dir).exported))
    merge_new_records(spark, records, table, uuid.uuid4().hex)
    return sinks.read_like(records, table).select(*LC_COLUMNS)
