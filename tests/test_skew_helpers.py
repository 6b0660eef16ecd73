"""Ranking and carry-forward helpers agree with plain windows when one key is hot."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from stayflow.operators.common import last_value_before, rank_within


def hot_rows(spark):
    """Made-up rows: key 1 holds most rows, with ties on ``v`` broken by ``id``."""
    return spark.range(3000).select(
        F.col("id"), F.when(F.col("id") % 10 < 8, F.lit(1)).otherwise(F.col("id") % 7 + 2).alias("k"),
        (F.col("id") % 13).alias("v"),
        F.when(F.col("id") % 5 == 0, F.col("id") * 2).alias("maybe"))


def test_rank_within_matches_window(spark):
    df = hot_rows(spark)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = rank_within(df, order, key="k", partitions=7)
    want = df.withColumn("p", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    assert got.join(want, "id").filter(F.col("position") != F.col("p")).count() == 0
    assert got.count() == 3000
    whole = rank_within(df, order, partitions=5)
    want_all = df.withColumn("p", F.row_number().over(Window.orderBy(*order)))
    assert whole.join(want_all, "id").filter(F.col("position") != F.col("p")).count() == 0


def test_last_value_before_matches_window(spark):
    df = hot_rows(spark)
    want = df.withColumn("w", F.last("maybe", ignorenulls=True).over(
        Window.partitionBy("k").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)))
    for span in (1, 64, 1 << 30):
        got = last_value_before(df, "k", "id", F.col("maybe"), "lv", span=span)
        assert got.join(want, "id").filter(~F.col("lv").eqNullSafe(F.col("w"))).count() == 0
