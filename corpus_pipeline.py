"""Prepare a document table for language-model training, stage by stage.

Each stage takes the Spark session, the documents its predecessor kept and the folder of all
tables, and returns a DataFrame that is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.llm import decontaminate, languages, line_dedup, ngram_join, packing
from stayflow.llm.encoding import default_tokenizer_file
from stayflow.session import configure, materialize


def identified_languages(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drop documents without a main language. As the first stage, it also applies the session settings that all rely on."""
    configure(spark)
    return languages.keep_identified(docs)


def distinct_lines(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Remove repeated lines; a document that consisted of nothing else goes with them."""
    kept = line_dedup.drop_repeated_lines(docs)
    kept = kept.filter((F.col("n_removed_lines") == 0) | (F.trim(F.replace("text", F.lit("\n"), F.lit(""))) != ""))
    changed = F.when(F.col("n_removed_lines") == 0, F.col("n_chars")).otherwise(F.length("text")) if "n_chars" in docs.columns else None
    return (kept if changed is None else kept.withColumn("n_chars", changed)).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Keep one document of each group whose sets of 5 words in a row overlap by 80%."""
    return ngram_join.drop_near_duplicates(docs, ngram=5, threshold=80).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{path}/benchmark.parquet")).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Boundary records of the training sequences."""
    return packing.with_checksums(packing.pack_documents(docs, default_tokenizer_file()))


STAGES = [
    ("language_id", identified_languages),
    ("line_dedup", distinct_lines),
    ("near_duplicates", distinct_documents),
    ("decontamination", without_benchmarks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, path), name)
    return docs
