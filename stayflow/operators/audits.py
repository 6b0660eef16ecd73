"""Integrity audits of the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.sources.schemas import FOREIGN_KEYS, REQUIRED_COLUMNS, UNIQUE_COLUMNS

VIOLATION_COLUMNS = ("table_name", "rule", "column_name", "row_id", "value")


def _violation(df: DataFrame, table: str, rule: str, column: str, row_id, value) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                     row_id.cast("bigint").alias("row_id"), value.cast("string").alias("value"))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per broken primary key, uniqueness, required-column or
    foreign-key rule. Duplicated keys are found with a grouped count, so a
    heavily repeated key never gathers its rows in one task."""
    parts = []
    for name, df in tables.items():
        dup_ids = df.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
        parts.append(_violation(dup_ids, name, "primary_key", "id", F.col("id"), F.col("id")))
        for column in UNIQUE_COLUMNS.get(name, ()):
            shared = (df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
                      .filter(F.col("n") > 1).select(column))
            rows = df.select("id", column).join(shared, column)
            parts.append(_violation(rows, name, "unique", column, F.col("id"), F.col(column)))
        required = REQUIRED_COLUMNS.get(name, ())
        if required:
            # All required-column checks of a table in one scan.
            missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]),
                               lambda c: c.isNotNull())
            nulls = df.select("id", F.explode(missing).alias("_column"))
            parts.append(nulls.select(F.lit(name).alias("table_name"), F.lit("not_null").alias("rule"),
                                      F.col("_column").alias("column_name"), F.col("id").cast("bigint").alias("row_id"),
                                      F.lit(None).cast("string").alias("value")))
    for child, column, parent in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        # The same key set per parent, so plans that check several children reuse it.
        keys = tables[parent].select(F.col("id").alias("_parent_id")).distinct()
        orphans = (tables[child].filter(F.col(column).isNotNull())
                   .join(keys, F.col(column) == F.col("_parent_id"), "left_anti"))
        parts.append(_violation(orphans, child, "foreign_key", column, F.col("id"), F.col(column)))
    return reduce(DataFrame.unionByName, parts)
