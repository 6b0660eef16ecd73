"""Streams resumed from their checkpoint give the same result as one batch pass."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from stayflow.streaming import feeds
from tests.oracle import assert_same


def _split_feed(src_dir, name, parts):
    """Copy a feed into a folder of ``parts`` files, the last one repeating some
    rows of the first (a redelivery) so repeats cross micro-batches."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    out = tempfile.mkdtemp(prefix="stayflow-feed-")
    folder = os.path.join(out, f"{name}.parquet")
    os.makedirs(folder)
    step = max(1, table.num_rows // parts)
    chunks = [table.slice(i * step, step if i < parts - 1 else table.num_rows) for i in range(parts)]
    chunks[-1] = pa.concat_tables([chunks[-1], chunks[0].slice(0, 50)])
    return out, folder, chunks


def test_feed_ingestion_restart_equals_batch(spark, sf001):
    out, folder, chunks = _split_feed(sf001, "booking_changes", 3)
    root = tempfile.mkdtemp(prefix="stayflow-stream-")
    for i, chunk in enumerate(chunks[:2]):
        pq.write_table(chunk, os.path.join(folder, f"part-{i}.parquet"))
    feeds.ingest_change_feeds(spark, out, f"{root}/tables", f"{root}/checkpoints", feeds=("booking_changes",),
                              max_files_per_trigger=1)
    pq.write_table(chunks[2], os.path.join(folder, "part-2.parquet"))
    feeds.ingest_change_feeds(spark, out, f"{root}/tables", f"{root}/checkpoints", feeds=("booking_changes",),
                              max_files_per_trigger=1)
    report = feeds.ingestion_report(spark, f"{root}/tables", feeds=("booking_changes",))
    assert_same(report, out, "SELECT 'booking_changes' AS feed, count(*)::BIGINT AS rows_read, "
                             "count(DISTINCT change_id)::BIGINT AS rows_written FROM booking_changes")
    table = feeds.ingested(spark, f"{root}/tables", "booking_changes")
    assert_same(table, out, "SELECT DISTINCT * FROM booking_changes")


def test_booking_changes_in_any_split_equal_serial(spark, sf001):
    """Files hold changes out of order, and the last one repeats some of the first."""
    from stayflow.plans import SIGNING_KEY
    from stayflow.sources import Tables
    from stayflow.streaming.booking_changes import current_bookings, record_booking_changes
    from tests.test_booking_changes import serial_apply

    out, folder, chunks = _split_feed(sf001, "booking_changes", 3)
    root = tempfile.mkdtemp(prefix="stayflow-stream-")
    for i, chunk in enumerate(reversed(chunks)):
        pq.write_table(chunk, os.path.join(folder, f"part-{i}.parquet"))
        record_booking_changes(spark, out, f"{root}/history", f"{root}/checkpoint", max_files_per_trigger=1)
    t = Tables(spark, sf001)
    result = current_bookings(spark, t.bookings, t.payments, f"{root}/history", SIGNING_KEY)
    outcomes, want_books, want_payments = serial_apply(sf001)
    assert {r.change_id: r.reject_reason for r in result.outcomes.collect()} == outcomes
    got = {r.id: (r.status, r.payment_status) for r in result.tables["bookings"].collect()}
    assert got == {k: (b["status"], b["payment_status"]) for k, b in want_books.items()}
    assert {r.id: r.status for r in result.tables["payments"].collect()} == {k: p["status"] for k, p in want_payments.items()}


def test_requests_answered_again_after_a_failure_count_once(spark, tmp_path):
    from stayflow.streaming.availability import answers
    rows = spark.createDataFrame([(1, True), (2, False)], "request_id bigint, available boolean")
    for _ in range(2):
        rows.write.mode("append").parquet(f"{tmp_path}/answers")
    assert sorted(answers(spark, f"{tmp_path}/answers").collect()) == [(1, True), (2, False)]


def test_streams_over_empty_feeds(spark, sf001):
    out, folder, chunks = _split_feed(sf001, "booking_changes", 1)
    pq.write_table(chunks[0].slice(0, 0), os.path.join(folder, "part-0.parquet"))
    root = tempfile.mkdtemp(prefix="stayflow-stream-")
    feeds.ingest_change_feeds(spark, out, f"{root}/tables", f"{root}/checkpoints", feeds=("booking_changes",))
    assert feeds.ingestion_report(spark, f"{root}/tables", feeds=("booking_changes",)).collect() == [("booking_changes", 0, 0)]


def test_snapshots_are_never_overwritten(spark, tmp_path):
    from pyspark.errors import AnalysisException
    from stayflow.sources.snapshots import read_snapshot, write_snapshot
    rows = spark.createDataFrame([(1, "a"), (2, None)], "id bigint, kind string")
    write_snapshot(rows, f"{tmp_path}/v1", partition_by=["kind"])
    assert sorted(read_snapshot(spark, f"{tmp_path}/v1", ["id", "kind"]).collect()) == [(1, "a"), (2, None)]
    assert os.path.exists(f"{tmp_path}/v1/_SUCCESS")
    with pytest.raises(AnalysisException):
        write_snapshot(rows.limit(0), f"{tmp_path}/v1")
