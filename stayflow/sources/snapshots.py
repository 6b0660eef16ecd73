"""Tables written to folders of their own, for readers to move on to once they are complete."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_snapshot(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a new version of a table, or as an export, to ``path``.

    ``path`` must not exist yet, so a version that is being read stays as it is. Spark adds
    ``_SUCCESS`` after all other files; a folder without it is incomplete. Rows are gathered by the
    partition columns first, so that a task writes few folders, and a folder with very many rows is
    split over tasks.
    """
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    rows.write.format(fmt).mode("errorifexists").partitionBy(*partition_by).save(path)


def read_snapshot(spark: SparkSession, path: str, columns: Sequence[str] = ("*",)) -> DataFrame:
    """A table written as Parquet by :func:`write_snapshot`, with ``columns`` only."""
    return spark.read.parquet(path).select(*columns)
