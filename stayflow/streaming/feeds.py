"""Ingestion of the three change feeds into durable, de-duplicated tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.sources.schemas import FEED_KEYS, SCHEMAS
from stayflow.streaming.common import append_stream, distinct_by_key, read_feed_stream


def _row_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield pa.RecordBatch.from_pydict({"rows_read": pa.array([sum(b.num_rows for b in batches)], pa.int64())})


def ingest_change_feeds(spark: SparkSession, source: str, root: str, checkpoint_root: str,
                        feeds=tuple(FEED_KEYS), max_files_per_trigger: int | None = None) -> None:
    """Run (until all available input is consumed) two streams per feed: one
    appends each distinct change once to ``<root>/<feed>`` (repeated ids are
    dropped against streaming state), one records how many rows its tasks
    read, repeats included."""
    for name in feeds:
        key = FEED_KEYS[name]
        distinct = distinct_by_key(read_feed_stream(spark, source, name, max_files_per_trigger), key)
        append_stream(distinct, f"{root}/{name}", f"{checkpoint_root}/{name}", name=f"ingest_{name}")
        counted = read_feed_stream(spark, source, name, max_files_per_trigger).select(key).mapInArrow(_row_counts, "rows_read long")
        append_stream(counted, f"{root}/_metrics/{name}", f"{checkpoint_root}/{name}-read", name=f"read_{name}")


def ingested(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The de-duplicated table of one feed."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root}/{name}")


def ingestion_report(spark: SparkSession, root: str, feeds=tuple(FEED_KEYS)) -> DataFrame:
    """Per feed: rows read (repeats included) and distinct rows written."""
    def total(name: str) -> DataFrame:
        read = spark.read.schema("rows_read long").parquet(f"{root}/_metrics/{name}").agg(F.coalesce(F.sum("rows_read"), F.lit(0)).alias("rows_read"))
        written = ingested(spark, root, name).agg(F.count(F.lit(1)).alias("rows_written"))
        return read.join(written, F.lit(True)).select(F.lit(name).alias("feed"), "rows_read", "rows_written")  # a row each

    return reduce(DataFrame.unionByName, [total(name) for name in feeds])
