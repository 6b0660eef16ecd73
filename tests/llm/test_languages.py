"""Accuracy on held-out stored documents and on mixtures made up for the test."""

import os

from pyspark.sql import functions as F

from stayflow.llm.languages import document_languages, held_out, identify_languages, keep_identified


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    out = document_languages(spark, sf001)
    assert out.count() == docs.count()
    right = out.filter("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_mixtures_and_odd_texts(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labelled = docs.filter(~held_out())
    text = {r.lang: r.text for r in docs.filter(held_out() & (F.length("text") > 3000)).groupBy("lang").agg(F.first("text").alias("text")).collect()}
    mixed = text["de"][:2000] + "\n" + text["fr"][:1000]
    rows = [(1, mixed, "x"), (2, None, "y"), (3, "", None), (4, "12 !? 3", None), (5, "。 “”", None), (None, text["es"], None)]
    out = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang_pred string"), labelled).collect()}
    assert out[1].lang_pred == "de" and set(out[1].shares) == {"de", "fr"} and 0.55 < out[1].score < 0.8
    assert [out[i].lang_pred for i in (2, 3, 4, 5)] == ["und"] * 4 and out[4].score == 0
    assert out[None].lang_pred == "es" and set(out[None].shares) == {"es"}


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in identify_languages(docs, docs).collect()] == ["und"]
    assert keep_identified(docs).count() == 1 and keep_identified(docs.limit(0)).count() == 0
