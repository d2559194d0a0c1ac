"""Jobs whose result SQL can state, compared row for row with the SQL run in DuckDB over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tradedocs.plans import audit, jobs
from tradedocs.streaming import incremental

CASES = {
    "mail_attachments": (jobs.mail_attachments, jobs.MAIL_ATTACHMENTS_SQL),
    "mail_sent_window": (jobs.mail_sent_window, jobs.MAIL_SENT_WINDOW_SQL),
    "route_attachments": (jobs.route_attachments, jobs.ROUTE_ATTACHMENTS_SQL),
    "unrouted_attachments": (jobs.unrouted_attachments, jobs.UNROUTED_ATTACHMENTS_SQL),
    "stage_by_bank": (jobs.stage_by_bank, jobs.STAGE_BY_BANK_SQL),
    "drop_folder_listing": (jobs.drop_folder_listing, jobs.DROP_FOLDER_LISTING_SQL),
    "attachments_per_message": (audit.attachments_per_message, audit.ATTACHMENTS_PER_MESSAGE_SQL),
    "late_arrivals": (audit.late_arrivals, audit.LATE_ARRIVALS_SQL),
    "route_overlap": (audit.route_overlap, audit.ROUTE_OVERLAP_SQL),
    "daily_intake_by_bank": (audit.daily_intake_by_bank, audit.DAILY_INTAKE_BY_BANK_SQL),
    "sender_intake": (audit.sender_intake, audit.SENDER_INTAKE_SQL),
    "acknowledgements_monthly": (audit.acknowledgements_monthly, audit.ACKNOWLEDGEMENTS_MONTHLY_SQL),
    "stream_stage_by_bank": (incremental.stream_stage_by_bank, incremental.STREAM_STAGE_BY_BANK_SQL),
    "fetch_credits": (jobs.fetch_credits, jobs.FETCH_CREDITS_SQL),
    "conflicting_resends": (audit.conflicting_resends, audit.CONFLICTING_RESENDS_SQL),
    "approx_top_senders": (audit.approx_top_senders, audit.APPROX_TOP_SENDERS_SQL),
}

TABLES = ("lc_mail", "lc_drop", "bank_rules")


def _duck_rows(folder: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    rel = con.sql(f"SELECT {', '.join(columns)} FROM ({sql})")
    return [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _spark_rows(df):
    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return [tuple(_norm(v.asDict(recursive=True) if hasattr(v, "asDict") else v) for v in r) for r in df.select(*cols).collect()]


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("level", ["medium", "odd"])
def test_job_matches_duckdb_sql(spark, request, name, level):
    folder = request.getfixturevalue(level)
    job, sql = CASES[name]
    df = job(spark, folder)
    got = collections.Counter(_spark_rows(df))
    want = collections.Counter(_duck_rows(folder, sql, df.columns))
    assert got == want
