"""Incremental jobs: batches, restarts, replays and late copies on mail files built here.

The mail items below are made up for the tests; the document texts are the
hand-written credits of test_layouts.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.test_layouts import BBL_TEXT, HSBC_TEXT
from tradedocs.plans import jobs
from tradedocs.streaming import incremental

UTC = dt.timezone.utc
ATT = pa.list_(pa.struct([("file_name", pa.string()), ("content", pa.binary())]))
SCHEMA = pa.schema([
    ("message_id", pa.int64()), ("sent_on", pa.timestamp("us", tz="UTC")),
    ("received_on", pa.timestamp("us", tz="UTC")), ("sender", pa.string()), ("subject", pa.string()),
    ("attachments", ATT),
])


def _t(day, hour=0):
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


def _hsbc(n: int, extra: str = "") -> bytes:
    return (HSBC_TEXT.replace("DCDAK240001", f"DCDAK24{n:05d}") + extra).encode()


def _item(mid, sent, received, atts, sender="desk@bank.example"):
    return {"message_id": mid, "sent_on": sent, "received_on": received, "sender": sender,
            "subject": None, "attachments": [{"file_name": n, "content": c} for n, c in atts]}


def _land(folder, name, items):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(items, schema=SCHEMA), os.path.join(folder, name))


def _batch_folder(spark, small, folder, items):
    """A data folder holding the given mail and the standard routing rules."""
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(items, schema=SCHEMA), os.path.join(folder, "lc_mail.parquet"))
    spark.read.parquet(os.path.join(small, "bank_rules.parquet")).toPandas().to_parquet(
        os.path.join(folder, "bank_rules.parquet")
    )
    return folder


FIRST = [
    _item(1, _t(1), _t(1, 1), [("A1-T02.PDF", _hsbc(1)), ("B_SWIFT_1.PDF", BBL_TEXT.encode())]),
    _item(2, _t(2), _t(2, 1), [("A2-T02.PDF", _hsbc(2)), ("junk.png", b"\x89PNG")]),
    _item(2, _t(2), _t(2, 1), [("A2-T02.PDF", _hsbc(2)), ("junk.png", b"\x89PNG")]),  # repeated delivery
]
SECOND = [
    _item(3, _t(3), _t(3, 1), [("A3-T02.PDF", b"")]),  # empty file: a reject
    _item(4, None, _t(4, 1), [("A9-T02.PDF", _hsbc(9))]),  # unreadable sent time: skipped
]
THIRD = [
    # A re-send of A1 with an amendment line, and a late copy of A2 sent before the stored one.
    _item(5, _t(5), _t(5, 1), [("A1-T02.PDF", _hsbc(1, "AMENDMENT 1\n"))]),
    _item(6, _t(1), _t(6, 1), [("A2-T02.PDF", _hsbc(7))]),
    _item(7, _t(6), _t(6, 2), [("A4-T02.PDF", _hsbc(4))]),
]


def _records(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_equals_batch_when_delivered_at_once(spark, small, scratch_dir):
    items = FIRST + SECOND + THIRD
    folder = _batch_folder(spark, small, scratch_dir + "/data", items)
    batch = _records(jobs.lc_records_combined(spark, folder))
    stream = _records(incremental.ingest_incremental(spark, folder))
    assert stream == batch
    assert {r[0] for r in batch} == {"A1-T02.PDF", "A2-T02.PDF", "A4-T02.PDF", "B_SWIFT_1.PDF"}


def test_tables_stored_as_folders_of_files_are_streamed(spark, small, scratch_dir):
    folder = scratch_dir + "/data"
    parts = {"lc_mail": 3, "lc_drop": 2, "bank_rules": 1}
    for name, n in parts.items():
        spark.read.parquet(f"{small}/{name}.parquet").repartition(n).write.parquet(f"{folder}/{name}.parquet")
    for job in (
        incremental.ingest_incremental, incremental.incremental_rejects,
        incremental.stream_stage_by_bank, incremental.drop_folder_incremental,
    ):
        rows = sorted(map(repr, job(spark, folder).collect()))
        assert rows and rows == sorted(map(repr, job(spark, small).collect()))


def test_batches_restart_and_first_stored_copy_wins(spark, small, scratch_dir):
    landing, root = scratch_dir + "/landing", scratch_dir + "/stream"
    _land(landing, "m1.parquet", FIRST)
    _land(landing, "m2.parquet", SECOND)
    paths = incremental.run_mail_ingestion(spark, small, landing, "*.parquet", root, max_files=1)
    exported = spark.createDataFrame([("HSBC", 1), ("BBL", 2), ("SCB", 3)], "bank string, report_rank int")
    after_two = _records(incremental.stored_records(spark, paths, exported))
    # Restart: only the new file is processed.
    _land(landing, "m3.parquet", THIRD)
    incremental.run_mail_ingestion(spark, small, landing, "*.parquet", root, max_files=1)
    final = {r[0]: r for r in _records(incremental.stored_records(spark, paths, exported))}
    assert set(final) == {"A1-T02.PDF", "A2-T02.PDF", "A4-T02.PDF", "B_SWIFT_1.PDF"}
    # The stored A2 (message 2) is not displaced by the late copy sent earlier.
    assert final["A2-T02.PDF"][1] == "DCDAK2400002"
    assert {r[0] for r in after_two} <= set(final)
    rejects = incremental.stored_rejects(spark, paths).collect()
    assert [(r.bank, r.pdf_name, r.errors, r.message_id) for r in rejects] == [("HSBC", "A3-T02.PDF", ["empty"], 3)]
    summary = {r.bank: r for r in incremental.stored_summary(spark, paths).collect()}
    assert summary["HSBC"].lcs_received == 4 and summary["HSBC"].lcs_incomplete == 1
    # Running again with nothing new changes nothing.
    incremental.run_mail_ingestion(spark, small, landing, "*.parquet", root, max_files=1)
    assert {r[0]: r for r in _records(incremental.stored_records(spark, paths, exported))} == final


def test_replayed_batch_rewrites_only_itself(spark, small, scratch_dir):
    landing, root = scratch_dir + "/landing", scratch_dir + "/stream"
    _land(landing, "m1.parquet", FIRST)
    _land(landing, "m2.parquet", THIRD)
    paths = incremental.run_mail_ingestion(spark, small, landing, "*.parquet", root, max_files=1)
    before = sorted(map(tuple, spark.read.parquet(paths.table("extraction")).drop("errors").collect()))
    # Replay the second batch by hand, as a restart after a failed commit would.
    stored = spark.read.parquet(paths.table("staged")).filter(F.col("batch_id") == 1).drop("batch_id")
    batch = spark.createDataFrame(stored.collect(), stored.schema)
    cfg = incremental.inputs.config(spark, small)
    exported = incremental.inputs.banks(spark, small, "exported")
    incremental.process_mail_batch(spark, cfg, paths, exported)(batch, 1)
    after = sorted(map(tuple, spark.read.parquet(paths.table("extraction")).drop("errors").collect()))
    assert after == before


def test_first_copies_are_chosen_without_python_and_cut_down_before_the_shuffle(spark):
    new, copy = (True, None, None, None), lambda *order: (False, *order)
    rows = [
        ("HSBC", "a", *new), ("HSBC", "a", *copy(_t(2), 1, 0)), ("HSBC", "a", *copy(_t(1), 3, 0)),
        ("HSBC", "a", *copy(_t(1), 2, 0)), ("HSBC", "a", *copy(_t(1), 2, 1)), ("HSBC", "a", *copy(_t(1), 2, 1)),
        ("BBL", "a", *copy(_t(1), 1, 0)),  # known from an earlier batch
        ("BBL", "b", *new), ("BBL", "b", *copy(None, 1, 0)), ("BBL", "b", *copy(_t(9), 9, 0)),
        ("BBL", "c", *new), ("BBL", "c", *copy(None, 4, 0)),
    ]
    schema = "bank string, pdf_name string, new_name boolean, sent_on timestamp, message_id bigint, pos int"
    first = incremental.first_copies(spark.createDataFrame(rows, schema), incremental.SENT_ORDER)
    assert sorted((r.bank, r.pdf_name, r.message_id, r.pos) for r in first.collect()) == [
        ("BBL", "b", 9, 0), ("BBL", "c", 4, 0), ("HSBC", "a", 2, 1),
    ]
    plan = first._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("WindowGroupLimit") == 2 and "Pandas" not in plan


def test_odd_mail_in_many_batches(spark, small, scratch_dir):
    # made-up mail without attachments, names, bytes or arrival times, and one item delivered in every file
    nothing = _item(1, _t(1), _t(1, 1), [])
    odd = [
        nothing | {"attachments": None}, nothing,
        _item(2, _t(2), None, [(None, _hsbc(2)), ("A2-T02.PDF", _hsbc(2))]),
        _item(3, _t(2), _t(2, 1), [("A3-T02.PDF", None), ("A2-T02.PDF", _hsbc(3)), ("A3-T02.PDF", _hsbc(4))]),
    ]
    again = _item(4, _t(1), _t(1, 1), [("A2-T02.PDF", _hsbc(5)), ("A5-T02.PDF", None)])
    landing = scratch_dir + "/landing"
    for i, items in enumerate(([nothing], odd, [again, *odd], [again, again])):
        _land(landing, f"m{i}.parquet", items)
        os.utime(f"{landing}/m{i}.parquet", (1_700_000_000 + i,) * 2)
    mail = incremental.run_mail_ingestion(spark, small, landing, "*.parquet", scratch_dir + "/mail", max_files=1)
    stored = spark.read.parquet(mail.table("extraction")).collect()
    assert sorted((r.pdf_name, r.dc_no, r.errors, r.message_id, r.batch_id) for r in stored) == [
        ("A2-T02.PDF", "DCDAK2400002", [], 2, 1), ("A3-T02.PDF", "DCDAK2400004", [], 3, 1),
        ("A5-T02.PDF", None, ["empty"], 4, 2),
    ]
    staging = incremental.run_staging_stream(spark, small, landing, "*.parquet", scratch_dir + "/stage", max_files=1)
    rows = incremental.stored_staging(spark, staging).collect()
    assert sorted((r.pdf_name, r.message_id, r.pos, r.content) for r in rows) == [
        ("A2-T02.PDF", 3, 1, _hsbc(3)), ("A3-T02.PDF", 3, 2, _hsbc(4)), ("A5-T02.PDF", 4, 1, None),
    ]


def test_staging_stream_remembers_names_only_and_without_python(spark, small, scratch_dir):
    landing = scratch_dir + "/landing"
    _land(landing, "m1.parquet", FIRST)
    paths = incremental.run_staging_stream(spark, small, landing, "*.parquet", scratch_dir + "/stage")
    kept = spark.read.format("state-metadata").load(paths.checkpoint)
    assert [r.operatorName for r in kept.select("operatorName").distinct().collect()] == ["dedupe"]
    names = spark.read.format("statestore").load(paths.checkpoint).select("key.*").collect()
    assert sorted(map(tuple, names)) == [("BBL", "B_SWIFT_1.PDF"), ("HSBC", "A1-T02.PDF"), ("HSBC", "A2-T02.PDF")]


def test_staging_stream_keeps_first_arrival(spark, small, scratch_dir):
    landing, root = scratch_dir + "/landing", scratch_dir + "/stage"
    _land(landing, "m1.parquet", FIRST)
    _land(landing, "m3.parquet", THIRD)
    paths = incremental.run_staging_stream(spark, small, landing, "*.parquet", root, max_files=1)
    rows = {(r.bank, r.pdf_name): r for r in incremental.stored_staging(spark, paths).collect()}
    assert rows[("HSBC", "A2-T02.PDF")].message_id == 2
    assert rows[("HSBC", "A1-T02.PDF")].message_id == 1
    assert rows[("HSBC", "A1-T02.PDF")].content == _hsbc(1)
    # Restart with a new file: a known name stays, a new name is added.
    _land(landing, "m4.parquet", [_item(8, _t(7), _t(7, 1), [("A1-T02.PDF", b"x"), ("A5-T02.PDF", _hsbc(5))])])
    incremental.run_staging_stream(spark, small, landing, "*.parquet", root, max_files=1)
    again = {(r.bank, r.pdf_name): r.message_id for r in incremental.stored_staging(spark, paths).collect()}
    assert again[("HSBC", "A1-T02.PDF")] == 1 and again[("HSBC", "A5-T02.PDF")] == 8
    assert len(again) == len(rows) + 1
    # Nothing new: nothing changes.
    incremental.run_staging_stream(spark, small, landing, "*.parquet", root, max_files=1)
    assert {(r.bank, r.pdf_name): r.message_id for r in incremental.stored_staging(spark, paths).collect()} == again


def test_drop_folder_stream_processes_each_file_once(spark, small, scratch_dir):
    listing = spark.read.parquet(os.path.join(small, "lc_drop.parquet")).orderBy("modification_time").toPandas()
    landing = scratch_dir + "/drop"
    os.makedirs(landing)
    half = len(listing) // 2

    def land(frame, name):
        table = pa.Table.from_pandas(frame, preserve_index=False)
        pq.write_table(table, os.path.join(landing, name), coerce_timestamps="us", allow_truncated_timestamps=True)

    land(listing.iloc[:half], "l1.parquet")
    root = scratch_dir + "/stream"
    paths = incremental.run_drop_stream(spark, landing, "*.parquet", root)
    land(listing.iloc[half:], "l2.parquet")
    land(listing, "l3.parquet")  # the whole listing again
    incremental.run_drop_stream(spark, landing, "*.parquet", root)
    got = sorted(tuple(r) for r in incremental.stored_logistics(spark, paths).collect())
    want = sorted(
        tuple(r) for r in jobs.logistics_extraction(spark, small).filter(F.size("errors") == 0).select(
            "pdf_name", "dc_no", "applicant_name", "beneficiary_name", "port_load", "port_discharge"
        ).collect()
    )
    assert got == want
