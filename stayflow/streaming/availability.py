"""Availability answers for booking requests arriving as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayflow.operators.availability import check_availability
from stayflow.streaming.common import distinct_by_key, read_feed_stream, run_stream


def stream_availability_checks(spark: SparkSession, source: str, cottages: DataFrame, bookings: DataFrame,
                               root: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Answer each new request against the stored cottages and bookings and append
    the answers to the table at ``root``. Requests repeated in the feed are answered
    once; those of a batch that is run again after a failure may be there twice."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        check_availability(batch, cottages, bookings).write.mode("append").parquet(root)

    requests = distinct_by_key(read_feed_stream(spark, source, "booking_requests", max_files_per_trigger), "request_id")
    run_stream(requests, handle, checkpoint, name="availability_checks")


def answers(spark: SparkSession, root: str) -> DataFrame:
    """One answer per request."""
    return spark.read.parquet(root).dropDuplicates(["request_id"])
