"""Mail items to attachments, and the sent-date collection window."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradedocs.functions.dates import utc_instant

DEFAULT_START = "2023-09-01"
DEFAULT_END = "2032-12-31"


def filter_sent_window(mail: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Items whose UTC sent date lies in ``[start, end]``; unreadable times are skipped.

    The bounds are instants compared with the bare column, so the predicate
    reaches the Parquet scan and prunes row groups by their statistics.
    """
    stop = _dt.date.fromisoformat(end) + _dt.timedelta(days=1)
    return mail.filter((F.col("sent_on") >= utc_instant(start)) & (F.col("sent_on") < utc_instant(stop)))


def unique_messages(mail: DataFrame) -> DataFrame:
    """One row per ``message_id``: repeated deliveries of an item are copies."""
    return mail.dropDuplicates(["message_id"])


def scan_attachments(mail: DataFrame, with_content: bool = True) -> DataFrame:
    """One row per attachment: ``message_id, sent_on, pos, file_name, n_bytes[, content]``.

    ``pos`` counts from 0 in mail order; items with no attachments give no
    rows.  Without ``content`` the rows are small enough to shuffle freely.
    """
    exploded = mail.select("message_id", "sent_on", F.posexplode("attachments").alias("pos", "a"))
    cols = [
        "message_id",
        "sent_on",
        F.col("pos").cast("int").alias("pos"),
        F.col("a.file_name").alias("file_name"),
        F.length("a.content").cast("bigint").alias("n_bytes"),
    ]
    if with_content:
        cols.append(F.col("a.content").alias("content"))
    return exploded.select(*cols)


def unique_attachments(attachments: DataFrame) -> DataFrame:
    """Attachments of repeated mail rows counted once."""
    return attachments.dropDuplicates(["message_id", "pos"])


def file_extension(name) -> F.Column:
    """Lower-cased text after the last dot of a file name; ``''`` when there is none."""
    return F.when(F.instr(name, ".") > 0, F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))
