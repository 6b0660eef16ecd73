"""Loading the stored reservation tables into one consistent snapshot.

Each table is read with its declared schema. Rows that break a required
column or key rule are quarantined (all copies of a repeated key); the rest
are written unchanged. The quarantine is written last: a snapshot is complete
once that table is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.session import materialize
from stayflow.sources.schemas import RESERVATION_TABLES, REQUIRED_COLUMNS
from stayflow.sources.snapshots import read_snapshot, write_snapshot
from stayflow.sources.tables import read_table

# Columns whose values must be unique for a row to be loaded, per table.
LOAD_KEYS = {name: ("id",) for name in RESERVATION_TABLES}
LOAD_KEYS["bookings"] = ("id", "booking_reference")


def required_for_load(name: str) -> tuple[str, ...]:
    """Key plus required columns; safari lines need every column but the creation time."""
    if name == "safari_bookings":
        return ("id", "booking_id", "safari_type_id", "participants", "date", "time_slot")
    return ("id",) + REQUIRED_COLUMNS[name]


def first_broken_rule(df: DataFrame, name: str) -> DataFrame:
    """``df`` plus ``_rule``: the first broken rule ('not_null:<col>' or
    'duplicate:<col>'), NULL for a row that loads."""
    rules = []
    flagged = df
    for column in required_for_load(name):
        rules.append((F.col(column).isNull(), f"not_null:{column}"))
    for i, column in enumerate(LOAD_KEYS[name]):
        repeated = (df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
                    .filter(F.col("_n") > 1).select(column, F.lit(True).alias(f"_dup{i}")))
        flagged = flagged.join(repeated, column, "left")
        rules.append((F.col(f"_dup{i}").isNotNull(), f"duplicate:{column}"))
    rule = None
    for cond, label in rules:
        rule = F.when(cond, F.lit(label)) if rule is None else rule.when(cond, F.lit(label))
    return flagged.withColumn("_rule", rule).select(*df.columns, "_rule")


def load_reservation_tables(spark: SparkSession, source: str, folder: str, fmt: str = "parquet") -> DataFrame:
    """Load the eight tables into the new folder ``folder`` and report per table
    how many rows were read, kept and quarantined."""
    quarantine = []
    for name in RESERVATION_TABLES:
        flagged = materialize(first_broken_rule(read_table(spark, source, name, fmt), name), name)
        write_snapshot(flagged.filter(F.col("_rule").isNull()).drop("_rule"), f"{folder}/{name}")
        quarantine.append(flagged.filter(F.col("_rule").isNotNull())
                          .select(F.lit(name).alias("table_name"), F.col("_rule").alias("rule"),
                                  F.to_json(F.struct(*[c for c in flagged.columns if c != "_rule"])).alias("row")))
    write_snapshot(reduce(DataFrame.unionByName, quarantine), f"{folder}/quarantine")

    def counts(name_of_count: str, read) -> DataFrame:
        return reduce(DataFrame.unionByName, [read(name).agg(F.count(F.lit(1)).alias(name_of_count))
                                              .withColumn("table_name", F.lit(name)) for name in RESERVATION_TABLES])

    # Counted at the source, so that a row lost on the way shows.
    found = counts("rows_read", lambda name: read_table(spark, source, name, fmt))
    kept = counts("rows_kept", lambda name: read_snapshot(spark, f"{folder}/{name}"))
    bad = read_snapshot(spark, f"{folder}/quarantine").groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_quarantined"))
    return (found.join(kept, "table_name").join(bad, "table_name", "left")
            .select("table_name", "rows_read", "rows_kept", F.coalesce("rows_quarantined", F.lit(0)).cast("bigint").alias("rows_quarantined")))


def publish_snapshot(spark: SparkSession, bookings: DataFrame, path: str) -> DataFrame:
    """Write bookings to the new folder ``path``, partitioned by creation month, and read them back."""
    write_snapshot(bookings.withColumn("created_month", F.date_format("created_at", "yyyy-MM")), path, partition_by=["created_month"])
    return read_snapshot(spark, path, bookings.columns)
