"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def position(*order: Column, partition_by=None) -> Column:
    """1-based rank in the given order (ties must be broken by the caller)."""
    w = Window.orderBy(*order)
    if partition_by is not None:
        w = Window.partitionBy(*([partition_by] if isinstance(partition_by, (str, Column)) else partition_by)).orderBy(*order)
    return F.row_number().over(w).cast("int")


def top_rows(df: DataFrame, order: list[Column], limit: int, offset: int = 0) -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` in ``order`` with a ``position`` column.

    ``orderBy().offset().limit()`` plans as a distributed top-k (each partition
    keeps its best ``offset+limit`` rows), so only a page reaches one task.
    """
    page = df.orderBy(*order)
    if offset:
        page = page.offset(offset)
    page = page.limit(limit)
    return page.withColumn("position", (F.lit(offset) + position(*order)).cast("int"))


def last_by_seq(changes: DataFrame, key: str | list[str], seq: str = "seq") -> DataFrame:
    """The change with the largest ``seq`` per key (last write wins).

    ``max_by`` over a struct is a hash aggregate with map-side partial
    aggregation, so a key holding many changes does not land whole in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in changes.columns if c not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(seq)).alias("_last"))
    return latest.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in others])


def distinct_by(df: DataFrame, key: str) -> DataFrame:
    """One row per key for feeds whose repeated rows are identical copies."""
    return df.dropDuplicates([key])


def active(df: DataFrame) -> DataFrame:
    """Rows whose ``is_active`` is true (NULL and false are inactive)."""
    return df.filter(F.col("is_active") == F.lit(True))


def last_value_before(df: DataFrame, key: str, order: str, value: Column, name: str,
                      span: int = 1 << 20) -> DataFrame:
    """``df`` plus ``name``: the last non-NULL ``value`` among rows of the same
    ``key`` with a smaller ``order`` (NULL when there is none).

    A plain window over ``key`` would put a busy key's rows in one task. Rows
    are instead cut into ranges of ``order`` of width ``span`` (orders are
    unique, so a range holds at most ``span`` rows): a window finds the last
    value inside the range, and a per-(key, range) aggregate followed by a
    window over the ranges carries the value in from earlier ranges. These are
    as many as the keys, so they are merged rather than broadcast.
    """
    d = df.withColumn("_range", F.floor(F.col(order) / F.lit(span)))
    inside = Window.partitionBy(key, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_local", F.last(value, ignorenulls=True).over(inside))
    per_range = d.groupBy(key, "_range").agg(
        F.max_by(value, F.when(value.isNotNull(), F.col(order))).alias("_range_last"))
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_range.select(key, "_range", F.last("_range_last", ignorenulls=True).over(earlier).alias("_carried"))
    return (d.join(carried.hint("merge"), [key, "_range"], "left")
            .withColumn(name, F.coalesce(F.col("_local"), F.col("_carried")))
            .drop("_range", "_local", "_carried"))


def rank_within(df: DataFrame, order: list[Column], key: str | None = None, name: str = "position",
                partitions: int | None = None, kind: str = "int") -> DataFrame:
    """``df`` plus ``name``: the 1-based rank of each row in ``order`` among rows
    with the same ``key`` (all rows when ``key`` is None). Ties must be broken
    by ``order`` itself. ``kind`` is the rank's type.

    A window over ``key`` would sort a busy key (or, without a key, the whole
    table) in one task. Rows are range-partitioned on (key, order) instead, so
    a busy key spans several partitions; each partition ranks its rows, and
    the counts of the same key in earlier partitions are added. The partition
    of every row is written once, so both steps see the same partitioning.
    """
    from stayflow.session import materialize
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [key] if key else []
    ranged = materialize(df.repartitionByRange(n, *[F.col(k) for k in keys], *order)
                         .withColumn("_part", F.spark_partition_id()), "ranked")
    local = Window.partitionBy(*keys, "_part").orderBy(*order)
    ranked = ranged.withColumn("_local", F.row_number().over(local))
    counts = ranged.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*keys).orderBy("_part") if keys else Window.orderBy("_part")) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (ranked.join(offsets, [*keys, "_part"])
            .select(*df.columns, (F.col("_local") + F.col("_offset")).cast(kind).alias(name)))
