"""Bookings and payments kept current from the booking-change feed as a stream.

The stream appends each distinct change once to a history, and rewrites no
table. Current bookings and payments are the stored ones with the whole history
applied in ``seq`` order, so they are the same however the feed is split into
files, and a change that arrives late still applies at its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayflow.operators.booking_changes import apply_booking_changes
from stayflow.operators.changes import ChangeSet
from stayflow.sources.schemas import SCHEMAS
from stayflow.streaming.common import append_stream, distinct_by_key, read_feed_stream


def record_booking_changes(spark: SparkSession, source: str, history: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Append the changes that arrived since the last run to the table at ``history``."""
    changes = distinct_by_key(read_feed_stream(spark, source, "booking_changes", max_files_per_trigger), "change_id")
    append_stream(changes, history, checkpoint, name="booking_changes")


def current_bookings(spark: SparkSession, bookings: DataFrame, payments: DataFrame, history: str, key: str) -> ChangeSet:
    """Outcomes of all changes recorded so far, and the bookings and payments after them."""
    return apply_booking_changes(bookings, payments, spark.read.schema(SCHEMAS["booking_changes"]).parquet(history), key)
