"""Typed scans of the stored tables and feeds."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stayflow.sources.csv_files import read_csv_table
from stayflow.sources.schemas import SCHEMAS


def table_path(path: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` under a folder: ``<path>/<name>.<fmt>``."""
    return f"{path.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Read one table with its declared schema (never inferred).

    Parquet is the default; JSON and CSV folders written with the same layout
    read the same way (lists in CSV: see :mod:`stayflow.sources.csv_files`). Filters and projections applied afterwards are pushed
    into the scan by the optimizer. The session is set to UTC and ANSI mode,
    which every job relies on.
    """
    from stayflow.session import configure
    configure(spark)
    if fmt == "csv":
        return read_csv_table(spark, table_path(path, name, fmt), SCHEMAS[name], options)
    reader = spark.read.schema(SCHEMAS[name]).format(fmt)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(table_path(path, name, fmt))


def load_tables(spark: SparkSession, path: str, names=None, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read several tables at once; returns ``{name: DataFrame}``."""
    return {name: read_table(spark, path, name, fmt) for name in (names or SCHEMAS)}


class Tables:
    """Lazy bundle of the tables under one folder: ``Tables(spark, path).bookings``.

    The session is set to the settings every job relies on (UTC, ANSI mode).
    """

    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet"):
        from stayflow.session import configure
        self.spark = configure(spark)
        self.path = path
        self.fmt = fmt

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path, name, self.fmt)

    users = cached_property(lambda self: self.read("users"))
    cottages = cached_property(lambda self: self.read("cottages"))
    packages = cached_property(lambda self: self.read("packages"))
    safari_types = cached_property(lambda self: self.read("safari_types"))
    bookings = cached_property(lambda self: self.read("bookings"))
    safari_bookings = cached_property(lambda self: self.read("safari_bookings"))
    payments = cached_property(lambda self: self.read("payments"))
    safari_enquiries = cached_property(lambda self: self.read("safari_enquiries"))
    booking_requests = cached_property(lambda self: self.read("booking_requests"))
    booking_changes = cached_property(lambda self: self.read("booking_changes"))
    entity_changes = cached_property(lambda self: self.read("entity_changes"))
    request_log = cached_property(lambda self: self.read("request_log"))
