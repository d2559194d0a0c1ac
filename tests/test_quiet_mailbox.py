"""Jobs over a mailbox with nothing in its collection window, and documents of unusual size.

The mail items are made up for the test.
"""

from __future__ import annotations

import pytest

from tests.test_incremental import _batch_folder, _hsbc, _item, _land, _t
from tradedocs.plans import acknowledgements, audit, jobs
from tradedocs.streaming import incremental

#: Items without a readable sent time lie outside every window.
OUTSIDE = [_item(1, None, _t(1), [("A1-T02.PDF", _hsbc(1))]), _item(2, None, _t(2), [])]


@pytest.fixture()
def quiet(spark, small, scratch_dir):
    return _batch_folder(spark, small, scratch_dir + "/data", OUTSIDE)


def test_stores_without_rows_read_back(spark, quiet):
    for job in (
        jobs.stage_by_bank, jobs.mail_to_records_upsert, incremental.ingest_incremental,
        incremental.incremental_rejects, incremental.stream_stage_by_bank,
    ):
        assert job(spark, quiet).collect() == [], job.__name__
    assert {r.n_routed + r.n_staged for r in jobs.fetch_credits(spark, quiet).collect()} == {0}
    assert {r.rows_written for r in jobs.run_metrics(spark, quiet).collect()} == {0}
    stored = jobs.publish_summary(spark, quiet, run_id="007").collect()
    assert {(r.run_id, r.lcs_received) for r in stored} == {("007", 0)}


def test_a_stream_goes_on_after_a_first_file_outside_the_window(spark, small, scratch_dir):
    landing, root = scratch_dir + "/landing", scratch_dir + "/stream"
    _land(landing, "m1.parquet", OUTSIDE)
    incremental.run_mail_ingestion(spark, small, landing, "*.parquet", root, max_files=1)
    _land(landing, "m2.parquet", [_item(3, _t(3), _t(3), [("A3-T02.PDF", _hsbc(3))])])
    paths = incremental.run_mail_ingestion(spark, small, landing, "*.parquet", root, max_files=1)
    exported = spark.createDataFrame([("HSBC", 1)], "bank string, report_rank int")
    assert [r.pdf_name for r in incremental.stored_records(spark, paths, exported).collect()] == ["A3-T02.PDF"]


def test_sizes_count_the_documents_that_are_decoded(spark, small, scratch_dir):
    items = [_item(1, _t(1), _t(1), [("00000001.pdf", b"not an archive"), ("A1-T02.PDF", b"12345"), ("A2-T02.PDF", b"")])]
    folder = _batch_folder(spark, small, scratch_dir + "/data", items)
    found = [(r.bank, r.n_documents, r.n_errors, r.total_bytes) for r in audit.document_size_profile(spark, folder).collect()]
    assert found == [("HSBC", 2, 1, 5)]


def test_long_acknowledgements_are_parsed(spark, small, scratch_dir):
    text = "REF: MTB/1\nAPPLICANT: OILS LIMITED\nAMOUNT: EUR 12\n" + "NOTE\n" * 400_000
    folder = _batch_folder(spark, small, scratch_dir + "/data", [_item(1, _t(1), _t(1), [("MTB1_ACK.PDF", text.encode())])])
    row = acknowledgements.extract_acknowledgements(spark, folder).first()
    assert (row.ack_ref, row.amount, row.errors) == ("MTB/1", "12", [])
