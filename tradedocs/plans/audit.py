"""Intake and staging audits: what arrived, what routed, what survived.

These jobs answer operational questions about the mailbox and the staging
store (volumes per day and sender, late deliveries, re-sends, containers that
do not open).  They work on keys and sizes; attachment bytes are read only
where a job is about the bytes (containers, content variants).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradedocs.functions.dates import utc_date, utc_month
from tradedocs.functions.text import strip
from tradedocs.operators.routing import passes_parse_glob, route_by_filename
from tradedocs.plans import inputs
from tradedocs.plans import pipeline as pl
from tradedocs.session import stash
from tradedocs.sources.decode import decode_documents
from tradedocs.sources.mail import filter_sent_window
from tradedocs.sources.tables import read_bank_rules, read_mail

# Top senders reported by the heavy-hitter job.
TOP_SENDERS = 10

_MICROS_PER_HOUR = 3_600_000_000
LATE_AFTER_DAYS = 3


# SQL (DuckDB dialect, tables as views under their names) stating
# what the intake audits below return; tests compare the jobs with it.

ATTACHMENTS_PER_MESSAGE_SQL = """
WITH mail AS (SELECT * FROM lc_mail QUALIFY row_number() OVER (PARTITION BY message_id) = 1)
SELECT CAST(coalesce(len(attachments), 0) AS INTEGER) AS n_attachments, count(*) AS n_messages,
       count(*) FILTER (WHERE sent_on IS NULL) AS n_with_null_sent
FROM mail GROUP BY 1
"""

LATE_ARRIVALS_SQL = """
WITH mail AS (SELECT * FROM lc_mail QUALIFY row_number() OVER (PARTITION BY message_id) = 1)
SELECT message_id, sender, sent_on, received_on,
       CAST(floor((epoch_us(received_on) - epoch_us(sent_on)) / 3600000000) AS BIGINT) AS delay_hours,
       CAST(coalesce(len(attachments), 0) AS INTEGER) AS n_attachments
FROM mail
WHERE sent_on IS NOT NULL AND epoch_us(received_on) - epoch_us(sent_on) > 3 * 86400000000
"""

_ROUTED_SQL = """
WITH mail AS (SELECT * FROM lc_mail QUALIFY row_number() OVER (PARTITION BY message_id) = 1),
att AS (
  SELECT m.message_id, m.sent_on, m.sender, CAST(r.i AS INTEGER) AS pos,
         m.attachments[r.i + 1].file_name AS file_name
  FROM mail m, range(coalesce(len(m.attachments), 0)) r(i)
  WHERE CAST(timezone('UTC', m.sent_on) AS DATE) BETWEEN DATE '2023-09-01' AND DATE '2032-12-31'
), routed AS (
  SELECT a.*, b.bank FROM att a
  JOIN bank_rules b ON regexp_matches(a.file_name, '^(?:' || b.name_pattern || ')')
)
"""

ROUTE_OVERLAP_SQL = _ROUTED_SQL + """
SELECT file_name, list_sort(list(DISTINCT bank)) AS banks,
       count(DISTINCT (message_id, pos)) AS n_attachments
FROM routed GROUP BY file_name HAVING count(DISTINCT bank) >= 2
"""

DAILY_INTAKE_BY_BANK_SQL = _ROUTED_SQL + """
SELECT CAST(timezone('UTC', sent_on) AS DATE) AS sent_day, bank, count(*) AS n_attachments,
       count(DISTINCT file_name) AS n_names, count(DISTINCT message_id) AS n_messages
FROM routed GROUP BY 1, 2
"""

SENDER_INTAKE_SQL = _ROUTED_SQL + """
, keyed AS (
  SELECT *, lower(regexp_replace(sender, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS sender_key FROM mail
), per_sender AS (
  SELECT sender_key, count(*) AS n_messages, CAST(sum(coalesce(len(attachments), 0)) AS BIGINT) AS n_attachments,
         min(sent_on) AS first_sent, max(sent_on) AS last_sent
  FROM keyed GROUP BY 1
), per_routed AS (
  SELECT lower(regexp_replace(sender, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS sender_key,
         count(*) AS n_routed
  FROM routed GROUP BY 1
)
SELECT p.sender_key, p.n_messages, p.n_attachments, coalesce(r.n_routed, 0) AS n_routed,
       p.first_sent, p.last_sent
FROM per_sender p LEFT JOIN per_routed r USING (sender_key)
"""

CONFLICTING_RESENDS_SQL = """
WITH mail AS (SELECT * FROM lc_mail QUALIFY row_number() OVER (PARTITION BY message_id) = 1),
att AS (
  SELECT m.message_id, m.sent_on, CAST(r.i AS INTEGER) AS pos,
         m.attachments[r.i + 1].file_name AS file_name, m.attachments[r.i + 1].content AS content
  FROM mail m, range(coalesce(len(m.attachments), 0)) r(i)
  WHERE CAST(timezone('UTC', m.sent_on) AS DATE) BETWEEN DATE '2023-09-01' AND DATE '2032-12-31'
), routed AS (
  SELECT b.bank, a.* FROM att a
  JOIN bank_rules b ON regexp_matches(a.file_name, '^(?:' || b.name_pattern || ')')
), survivors AS (
  SELECT bank, file_name, message_id AS kept_message_id FROM routed
  QUALIFY row_number() OVER (PARTITION BY bank, file_name ORDER BY sent_on, message_id, pos DESC) = 1
), grouped AS (
  SELECT bank, file_name, count(*) AS n_copies,
         count(DISTINCT content) + CAST(count(*) FILTER (WHERE content IS NULL) > 0 AS BIGINT) AS n_variants,
         min(sent_on) AS first_sent, max(sent_on) AS last_sent
  FROM routed GROUP BY bank, file_name
)
SELECT g.*, s.kept_message_id FROM grouped g JOIN survivors s USING (bank, file_name)
WHERE g.n_variants >= 2
"""

APPROX_TOP_SENDERS_SQL = """
WITH mail AS (SELECT * FROM lc_mail QUALIFY row_number() OVER (PARTITION BY message_id) = 1)
SELECT lower(regexp_replace(sender, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS sender_key,
       count(*) AS est_messages
FROM mail GROUP BY 1 ORDER BY est_messages DESC, sender_key LIMIT 10
"""

ACKNOWLEDGEMENTS_MONTHLY_SQL = """
WITH att AS (
  SELECT m.message_id, m.sent_on, CAST(r.i AS INTEGER) AS pos, m.attachments[r.i + 1].file_name AS file_name
  FROM lc_mail m, range(coalesce(len(m.attachments), 0)) r(i)
  WHERE CAST(timezone('UTC', m.sent_on) AS DATE) BETWEEN DATE '2023-09-01' AND DATE '2032-12-31'
), staged AS (
  SELECT a.* FROM att a JOIN bank_rules b
    ON b.bank = 'MTB' AND regexp_matches(a.file_name, '^(?:' || b.name_pattern || ')')
  QUALIFY row_number() OVER (PARTITION BY a.file_name ORDER BY sent_on, message_id, pos DESC) = 1
)
SELECT CAST(date_trunc('month', timezone('UTC', sent_on)) AS DATE) AS sent_month,
       count(*) AS n_files, count(DISTINCT message_id) AS n_messages
FROM staged GROUP BY 1
"""


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)


def _per_bank(spark: SparkSession, sf_dir: str, *parts: DataFrame) -> DataFrame:
    """Left-join per-bank counts onto every bank of the rules, zero-filled."""
    out = F.broadcast(read_bank_rules(spark, sf_dir).select("bank", "report_rank"))
    names: list[str] = []
    for part in parts:
        out = out.join(part, "bank", "left")
        names.extend(c for c in part.columns if c != "bank")
    return out.orderBy("report_rank").select("bank", *[_zero(c) for c in names])


def unique_mail_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``message_id, sender, sent_on, received_on, n_attachments`` once per mail item.

    Repeated deliveries are identical rows, so de-duplicating on the id
    after dropping the attachment bytes shuffles only a few small columns.
    """
    mail = read_mail(spark, sf_dir)
    slim = mail.select(
        "message_id",
        "sender",
        "sent_on",
        "received_on",
        F.coalesce(F.size("attachments.file_name"), F.lit(0)).cast("int").alias("n_attachments"),
    )
    return slim.dropDuplicates(["message_id"])


def staging_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per bank: attachments routed, copies staged, names failing the parse filter, documents received.

    Everything is counted on keys: routing and staging without the bytes,
    and the parse filter over the names handed to decoding (SCB advices in
    place of their containers), which opens each container once.
    """
    cfg = inputs.config(spark, sf_dir)
    mail = read_mail(spark, sf_dir)
    routed = pl.route_attachments(mail, cfg).groupBy("bank").agg(F.count(F.lit(1)).alias("n_routed"))
    keys = inputs.staged_keys(spark, sf_dir)
    staged = keys.groupBy("bank").agg(
        F.count(F.lit(1)).alias("n_staged"),
        # Banks that are never parsed fail the parse filter with every name.
        F.count_if(~F.col("bank").isin(cfg.parsed)).alias("n_unparsed"),
    )
    names = pl.documents(mail, cfg).to_decode.select("bank", "pdf_name", "upstream_error")
    passes = passes_parse_glob(F.col("bank"), F.col("pdf_name"), cfg.rules)
    opened = F.col("upstream_error").isNull()
    checked = names.groupBy("bank").agg(
        F.count_if(opened & ~passes).alias("n_filtered"),
        F.count_if(~opened | passes).alias("n_received"),
    )
    out = _per_bank(spark, sf_dir, routed, staged, checked)
    return out.select(
        "bank",
        "n_routed",
        "n_staged",
        (F.col("n_filtered") + F.col("n_unparsed")).alias("n_name_filtered"),
        "n_received",
    )


def container_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per staged SCB container: whether it opened, its members, advices found and advices kept.

    The members are stored once without their bytes.  The advice kept for a name
    (lowest container name, then last member) is found by an aggregation over
    the advice names, and one more per container counts everything.
    """
    cfg = inputs.config(spark, sf_dir)
    staged = pl.staged_attachments(read_mail(spark, sf_dir), cfg, [pl.CONTAINER_BANK])
    members = pl.container_members(staged, cfg)
    is_advice = F.col("error").isNull() & F.coalesce(F.col("file_name").contains("ADV.pdf"), F.lit(False))
    named = stash(
        spark, members.select("parent_name", "member_pos", "file_name", "error", is_advice.alias("is_advice")), "members"
    )
    first = F.min(F.struct("parent_name", (-F.col("member_pos")).alias("from_last"))).alias("first")
    kept = named.filter("is_advice").groupBy("file_name").agg(first)
    kept = kept.groupBy(F.col("first.parent_name").alias("parent_name")).agg(F.count(F.lit(1)).alias("n_advices_kept"))
    per_parent = named.groupBy("parent_name").agg(
        F.count_if(F.col("error") == "container").alias("n_failed"),
        F.count_if(F.col("error").isNull()).alias("n_members"),
        F.count_if("is_advice").alias("n_advices"),
    ).join(kept, "parent_name", "left")
    containers = staged.select(F.col("pdf_name").alias("parent_name"))
    joined = containers.join(per_parent, "parent_name", "left")
    opened = F.coalesce(F.col("n_failed"), F.lit(0)) == 0
    return joined.select(
        "parent_name",
        opened.alias("opened"),
        F.when(opened, F.coalesce(F.col("n_members"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("n_members"),
        _zero("n_advices"),
        _zero("n_advices_kept"),
    )


def route_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attachment names routed to two or more banks, with the banks and how often."""
    routed = pl.route_attachments(read_mail(spark, sf_dir), inputs.config(spark, sf_dir))
    grouped = routed.groupBy("file_name").agg(
        F.sort_array(F.collect_set("bank")).alias("banks"),
        F.count_distinct("message_id", "pos").alias("n_attachments"),
    )
    return grouped.filter(F.size("banks") >= 2)


def document_size_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per parsing bank: documents handed to decoding, errors and byte sizes."""
    cfg = inputs.config(spark, sf_dir)
    docs = pl.documents(read_mail(spark, sf_dir), cfg)
    sized = docs.to_decode.filter(F.col("upstream_error").isNull()).withColumn("n_bytes", F.length("content").cast("bigint"))
    decoded = decode_documents(sized, cfg.max_bytes, cfg.decoder, keep=("bank", "pdf_name", "n_bytes"))
    return decoded.groupBy("bank").agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.count_if(F.col("error").isNotNull()).alias("n_errors"),
        F.min("n_bytes").alias("min_bytes"),
        F.max("n_bytes").alias("max_bytes"),
        F.sum("n_bytes").cast("bigint").alias("total_bytes"),
        F.avg("n_bytes").cast("double").alias("mean_bytes"),
    )


def attachments_per_message(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many mail items carry 0, 1, 2, ... attachments, and how many lack a sent time."""
    mail = unique_mail_keys(spark, sf_dir)
    return mail.groupBy("n_attachments").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("sent_on").isNull()).alias("n_with_null_sent"),
    )


def acknowledgements_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged MTB acknowledgements per UTC sent month: files and distinct mail items."""
    keys = inputs.staged_keys(spark, sf_dir, ["MTB"])
    return keys.groupBy(utc_month(F.col("sent_on")).alias("sent_month")).agg(
        F.count(F.lit(1)).alias("n_files"), F.count_distinct("message_id").alias("n_messages")
    )


def conflicting_resends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Names received more than once with different bytes, and which copy the staging kept.

    Contents are compared by their SHA-256 digest and length, so only 40
    bytes per attachment are shuffled; NULL content is a value of its own.
    """
    cfg = inputs.config(spark, sf_dir)
    routed = pl.routed_attachments(read_mail(spark, sf_dir), cfg).select(
        "bank",
        "file_name",
        "message_id",
        "pos",
        "sent_on",
        F.coalesce(
            F.concat(F.sha2("content", 256), F.lit(":"), F.length("content").cast("string")), F.lit("null")
        ).alias("digest"),
    ).dropDuplicates(["message_id", "pos", "bank"])
    grouped = routed.groupBy("bank", "file_name").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.count_distinct("digest").alias("n_variants"),
        F.min("sent_on").alias("first_sent"),
        F.max("sent_on").alias("last_sent"),
    ).filter(F.col("n_variants") >= 2)
    kept = inputs.staged_keys(spark, sf_dir).select(
        "bank", F.col("pdf_name").alias("file_name"), F.col("message_id").alias("kept_message_id")
    )
    return grouped.join(kept, ["bank", "file_name"], "left")


def daily_intake_by_bank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per UTC sent day and bank: routed attachments, distinct names and mail items."""
    routed = pl.route_attachments(read_mail(spark, sf_dir), inputs.config(spark, sf_dir))
    return routed.groupBy(utc_date(F.col("sent_on")).alias("sent_day"), "bank").agg(
        F.count(F.lit(1)).alias("n_attachments"),
        F.count_distinct("file_name").alias("n_names"),
        F.count_distinct("message_id").alias("n_messages"),
    )


def late_arrivals(spark: SparkSession, sf_dir: str, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Mail items delivered more than ``days`` days after they were sent."""
    mail = unique_mail_keys(spark, sf_dir)
    delay = F.unix_micros("received_on") - F.unix_micros("sent_on")
    late = mail.filter(F.col("sent_on").isNotNull() & (delay > F.lit(days * 24 * _MICROS_PER_HOUR)))
    return late.select(
        "message_id",
        "sender",
        "sent_on",
        "received_on",
        F.floor(delay / F.lit(_MICROS_PER_HOUR)).cast("bigint").alias("delay_hours"),
        "n_attachments",
    )


def sender_key(sender: F.Column) -> F.Column:
    """A sender address compared without case or surrounding whitespace."""
    return F.lower(strip(sender))


def sender_intake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per sender address (case-insensitive): items, attachments, routed credits, first and last sent."""
    cfg = inputs.config(spark, sf_dir)
    mail = unique_mail_keys(spark, sf_dir).withColumn("sender_key", sender_key(F.col("sender")))
    per_sender = mail.groupBy("sender_key").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum("n_attachments").cast("bigint").alias("n_attachments"),
        F.min("sent_on").alias("first_sent"),
        F.max("sent_on").alias("last_sent"),
    )
    raw = read_mail(spark, sf_dir)
    windowed = filter_sent_window(raw, cfg.start, cfg.end).select(
        "message_id", "sent_on", "attachments", sender_key(F.col("sender")).alias("sender_key")
    )
    att = windowed.select(
        "message_id", "sender_key", F.posexplode("attachments").alias("pos", "a")
    ).select("message_id", "sender_key", "pos", F.col("a.file_name").alias("file_name"))
    routed = (
        route_by_filename(att, cfg.rules)
        .dropDuplicates(["message_id", "pos", "bank"])
        .groupBy("sender_key")
        .agg(F.count(F.lit(1)).alias("n_routed"))
    )
    joined = per_sender.join(routed, "sender_key", "left")
    return joined.select(
        "sender_key", "n_messages", "n_attachments", _zero("n_routed"), "first_sent", "last_sent"
    )


def approx_top_senders(spark: SparkSession, sf_dir: str, k: int = TOP_SENDERS) -> DataFrame:
    """The ``k`` heaviest sender addresses by mail items.

    One aggregation pass with map-side partial counts: each task sends one
    row per distinct sender it saw, so a sender holding a large share of the
    mail costs one row per task.  Counts are exact, so they never undercount
    and every sender above ``1/k`` of the mail is in the top ``k``.
    """
    mail = unique_mail_keys(spark, sf_dir)
    counts = mail.groupBy(sender_key(F.col("sender")).alias("sender_key")).agg(
        F.count(F.lit(1)).alias("est_messages")
    )
    return counts.orderBy(F.col("est_messages").desc(), F.col("sender_key")).limit(k)


def lc_records_by_message(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each exported record, the mail item (and SCB container) that delivered it."""
    cfg = inputs.config(spark, sf_dir)
    lineage = ("message_id", "sent_on", "pos", "parent_name")
    extracted = inputs.extraction(spark, sf_dir, cfg.exported, carry=lineage)
    return extracted.filter(F.size("errors") == 0).select("bank", "pdf_name", *lineage)


def reject_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often each required rule fails per bank, and its share of the bank's documents."""
    extracted = inputs.extraction(spark, sf_dir).select("bank", "pdf_name", "errors")
    # One pass: accepted documents give one row with a NULL reason, so the
    # first row of every document counts it as received.
    exploded = extracted.select(
        "bank",
        "pdf_name",
        F.posexplode_outer(F.when(F.size("errors") > 0, F.col("errors"))).alias("i", "reason"),
    )
    grouped = exploded.groupBy("bank", "reason").agg(
        F.count_distinct("pdf_name").alias("n_documents"),
        F.count_if(F.coalesce(F.col("i"), F.lit(0)) == 0).alias("n_first"),
    )
    received = F.sum("n_first").over(Window.partitionBy("bank"))
    with_share = grouped.select("bank", "reason", "n_documents", received.alias("n_received"))
    return with_share.filter(F.col("reason").isNotNull()).select(
        "bank", "reason", "n_documents", (F.col("n_documents") / F.col("n_received")).cast("double").alias("share")
    )


def rejects_by_sender(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per sender address (case-insensitive), bank and failed rule: documents set aside.

    Each rejected document is traced to the mail item of its surviving staged
    copy (for SCB advices, of their container; a container that does not open
    is its own staged copy), so a desk can see which correspondents send
    incomplete credits and which rule they fail.
    """
    rejects = (
        inputs.extraction(spark, sf_dir, carry=("message_id",))
        .filter(F.size("errors") > 0)
        .select("bank", "pdf_name", "message_id", F.explode("errors").alias("reason"))
    )
    senders = unique_mail_keys(spark, sf_dir).select("message_id", sender_key(F.col("sender")).alias("sender_key"))
    traced = rejects.join(senders, "message_id")
    return traced.groupBy("sender_key", "bank", "reason").agg(F.count_distinct("pdf_name").alias("n_documents"))
