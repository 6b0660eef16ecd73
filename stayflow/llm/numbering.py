"""Gapless numbers for the rows of each group, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayflow.session import materialize


def numbered(rows: DataFrame, group: str, order: list[str], name: str = "position", total: str = "total") -> DataFrame:
    """``rows`` plus ``name``, each row's place (from 0) in ``order`` within its ``group``, and ``total``, the group's rows.

    Rows are range-partitioned on both, so that a large group spans many tasks. Each row's running number
    is written once; only one row for each group and partition is then needed to turn it into a place.
    A null group is a group of its own. Rows that ``order`` doesn't tell apart are numbered in any order.
    """
    ranged = materialize(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                         .withColumn("__at", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("__at", 33)  # the partition, by the layout of these ids
    spans = ranged.groupBy(F.col(group).alias("__group"), part.alias("__part")).agg(F.min("__at").alias("__first"), F.count("*").alias("__n"))
    whole = Window.partitionBy("__group")
    before = whole.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("__group", "__part", (F.col("__first") - F.coalesce(F.sum("__n").over(before), F.lit(0))).alias("__shift"),
                         F.sum("__n").over(whole).alias(total))
    same = F.col(group).eqNullSafe(F.col("__group")) & (part == F.col("__part"))
    return ranged.join(spans, same).select(*rows.columns, (F.col("__at") - F.col("__shift")).alias(name), total)
