"""The corpus pipeline on stored documents."""

import os
import sys

import pyarrow as pa
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages_keep_columns_and_only_filter(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    first, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, sf0001), name)
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left <= ids and len(left) > 0.7 * len(ids), name
        assert docs.columns == first or name == "packing"
        ids = left
    assert docs.columns[:2] == ["doc_id", "start"]


def test_extended_and_partly_rewritten_copies_go(spark):
    words = [f"w{i}" for i in range(500)]
    texts = [words, words + [f"more{i}" for i in range(100)], words[:200] + [f"new{i}" for i in range(45)] + words[245:], words[:350] + [f"other{i}" for i in range(150)]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.distinct_documents(spark, docs, "").collect()} == {0, 3}


def test_long_texts_reach_python_in_small_batches(spark):
    docs = spark.range(0, 4000, 1, 1).select(F.col("id").alias("doc_id"), F.expr("repeat('cottage ', 1000)").alias("text"), F.lit(None).cast("string").alias("lang"))
    corpus_pipeline.identified_languages(spark, docs, "")
    sizes = docs.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.nbytes]}) for b in batches), "n long").collect()
    assert sum(r.n for r in sizes) > 32_000_000 and max(r.n for r in sizes) < 10_000_000
