"""Spark session settings the jobs rely on.

All jobs assume UTC as the session time zone (timestamps are stored as UTC wall
clock) and ANSI mode (overflow and bad casts raise instead of producing NULL).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Of the rows that a Python worker gets at once. Counted by rows alone, long texts take hundreds of MB on both sides.
BATCH_BYTES = "8m"
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES,
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "stayflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    On a cluster, pass ``master=None`` semantics through spark-submit instead
    and only rely on :func:`configure` for the SQL settings.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the jobs depend on to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage. Only when it is unset
    (a local session, as in tests) a fresh local folder is made and registered.
    """
    context_dir = spark.sparkContext.getCheckpointDir()
    if context_dir:
        return context_dir
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name shared storage on a cluster")
    folder = tempfile.mkdtemp(prefix="stayflow-checkpoint-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the checkpoint directory for an
    intermediate table or a job's output root."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df, name: str = "stage"):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()`` but computes the plan once (an RDD
    checkpoint recomputes it unless cached), and later stages read a columnar,
    prunable table. The folder survives executor loss because it lives in
    shared storage.
    """
    spark = df.sparkSession
    target = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
