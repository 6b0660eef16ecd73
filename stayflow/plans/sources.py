"""Loading, publishing and auditing the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayflow.operators import audits
from stayflow.operators.changes import ChangeSet
from stayflow.plans.changes import publish
from stayflow.session import scratch_path
from stayflow.sources import Tables, legacy, loading
from stayflow.sources.schemas import RESERVATION_TABLES


def constraint_violations(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return audits.constraint_violations({name: t.read(name) for name in RESERVATION_TABLES})


def load_reservation_tables(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    return loading.load_reservation_tables(spark, path, store or scratch_path(spark, "reservation-snapshot"))


def publish_snapshot(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    return loading.publish_snapshot(spark, Tables(spark, path).bookings, store or scratch_path(spark, "bookings-snapshot"))


def conform_legacy_tables(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Convert the archive of older databases, publish its seven tables as one version, and report every converted row."""
    t = Tables(spark, path)
    stored = {name: t.read(name) for name in legacy.COLUMNS}
    archive = {name: spark.read.parquet(f"{path}/legacy_{name}.parquet") for name in ("entities", "bookings", "safari_bookings", "payments")}
    tables = legacy.conform_archive(archive, stored)
    result = ChangeSet(legacy.reference_report(tables, stored), {name: rows.drop("layout", "legacy_id") for name, rows in tables.items()})
    return publish(spark, result, "conform_legacy_tables", store)
