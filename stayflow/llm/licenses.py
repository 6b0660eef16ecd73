"""Find licence notices in documents: exact phrases, and text blocks that contain most of a template.

The template search is a set-similarity join. Words are ordered by how rare they are in the corpus.
A block that holds enough of a template's words must hold one of its rarest few (the prefix); the
place of that word among the template's bounds how many can still match, and a block needs a
minimal length. Only what passes is compared word by word. Everything is built-in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.session import materialize

CONTAINMENT = 0.8   # share of a template's distinct words that a block must hold
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Usual wordings of notices: the label each stands for, its text, words that the notice must hold, and words that make it another one.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "", ""),
    ("mit", "Released under the MIT License.", "mit", ""),
    ("apache", "Licensed under the Apache License, Version 2.0", "apache", ""),
    ("gpl", "This work is licensed under the GNU General Public License, version 3.", "gnu general", "lesser affero"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License", "gnu", "lesser affero"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "", ""),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "", ""),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License.", "commons attribution", "noncommercial sharealike noderivatives"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0.", "by nc", "sa nd"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0.", "by sa", "nc"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work", "waived", ""),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mozilla", ""),
]


def _spaced(text: Column, keep: str = "") -> Column:
    """Lower-cased words with one space between; ``keep`` names a control character that stays."""
    low = r"\x00-\x09\x0B-\x2F" if keep else r"\x00-\x2F"
    return F.regexp_replace(F.lower(text), rf"[{low}\x3A-\x60\x7B-\x7F]+", " ")


def _word_count(spaced: Column) -> Column:
    """Words in a text that has two spaces to each word."""
    return ((F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit("")))) / 2).cast("long")


def phrase_places(words: Column, phrases: dict[str, str]) -> dict[str, Column]:
    """Columns on all places of ``phrases`` in a text of words, each with a space before and after it."""
    total, found = _word_count(words), []
    for phrase, label in phrases.items():
        size = phrase.count(" ") + 1
        wanted = f" {phrase.replace(' ', '  ')} "
        parts = F.split(words, wanted)
        found.append(F.when(words.contains(wanted), F.struct(
            (F.size(parts) - 1).cast("long").alias("n"), _word_count(F.get(parts, F.lit(0))).alias("first"),
            (total - size - _word_count(F.element_at(parts, -1))).alias("last"), F.lit(label).alias("label"))))
    return {"n_words": total, "places": F.array_compact(F.array(*found))}


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str, str, str]] = TEMPLATES, phrases: dict[str, str] = PHRASES,
                  containment: float = CONTAINMENT) -> DataFrame:
    """Report licence notices in documents (``doc_id``, ``text``).

    A phrase counts wherever its words stand in a row, over line ends too. A line matches a template if
    it holds ``containment`` of its distinct words, all that the template must hold and none that make it another licence. So that wrapped notices match, too, paragraphs of several
    lines are also searched in overlapping runs of words, twice as long as the longest template. Returns a row a document: ``doc_id``, ``n_words``,
    ``n_base`` (places of phrases), ``first_word`` and ``last_word`` (smallest and largest start of one, in words
    from 0; else null), ``base_labels`` (of phrases), ``labels`` (of templates, too; both sorted, comma-joined) and
    ``score`` (1 with a phrase, else the best containment that counts, else 0). A null text is empty. Each row
    of a repeated ``doc_id`` is reported by itself. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, label string, text string, must string, never string")
    named = lambda name: F.filter(F.split(name, " "), lambda word: word != "").alias(name)
    rows = rows.select("template", "label", F.split(F.trim(_spaced(F.col("text"))), " ").alias("words"), named("must"), named("never"))
    longest = rows.agg(F.max(F.size("words"))).first()[0] or 1
    rows = rows.select("template", "label", F.array_distinct("words").alias("wanted"), "must", "never")
    vocabulary = F.lit(sorted({w for r in rows.collect() for w in (*r.wanted, *r.never)}))
    need = F.ceil(F.size("wanted") * F.lit(containment)).cast("int")
    least = rows.agg(F.min(need)).first()[0] or 1

    # One pass over the texts: phrases, and per line or run of words those that any template has.
    text = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), _spaced(F.coalesce("text", F.lit("")), "\n").alias("text"))
    flat = F.trim(F.regexp_replace("text", "[ \n]+", " "))
    spaced = F.when(flat == "", "").otherwise(F.concat(F.lit(" "), F.replace(flat, F.lit(" "), F.lit("  ")), F.lit(" ")))
    text = text.select("row", "doc_id", "text", spaced.alias("words"))
    long_enough = F.filter(F.split("text", "\n"), lambda line: F.length(line) >= 2 * least - 1)
    paragraphs = F.filter(F.split("text", "\n ?(?:\n ?)+"), lambda p: F.trim(p).contains("\n"))
    runs = F.flatten(F.transform(F.transform(paragraphs, lambda p: F.split(p, "[ \n]+")), lambda words: F.transform(
        F.sequence(F.lit(0), F.greatest(F.ceil(F.size(words) / longest).cast("int") - 2, F.lit(0))), lambda i: F.slice(words, i * longest + 1, 2 * longest))))
    blocks = F.concat(F.transform(long_enough, lambda line: F.split(line, " ")), runs)
    blocks = F.filter(F.transform(blocks, lambda words: F.array_intersect(words, vocabulary)), lambda b: F.size(b) >= least)
    scanned = materialize(text.select("row", "doc_id", F.struct(*[c.alias(k) for k, c in phrase_places(F.col("words"), phrases).items()]).alias("base"),
                                      blocks.alias("blocks")), "license-blocks")

    blocks = scanned.select("row", F.posexplode("blocks").alias("block", "held"))
    common = blocks.select(F.explode("held").alias("word")).groupBy("word").count()
    ordered = (rows.select("template", "label", "must", "never", need.alias("need"), F.explode("wanted").alias("word")).join(common, "word", "left")
               .groupBy("template", "label", "must", "never", "need").agg(F.array_sort(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "word"))).alias("sorted"))
               .select("template", "label", "must", "never", "need", F.col("sorted.word").alias("wanted")))
    prefix = (ordered.select("*", F.posexplode("wanted").alias("at", "word")).filter(F.col("at") <= F.size("wanted") - F.col("need"))
              .groupBy("word").agg(F.collect_list(F.struct("template", "label", "must", "never", "need", "wanted", "at")).alias("templates")))
    held = blocks.select("row", "held", F.explode("held").alias("word")).join(F.broadcast(prefix), "word")  # a row for each template's rare words
    match = (held.select("row", "held", F.explode("templates").alias("t"))
             .filter((F.size("held") >= F.col("t.need")) & (F.size("t.wanted") - F.col("t.at") >= F.col("t.need")))
             .filter((F.size(F.array_except("t.must", "held")) == 0) & ~F.arrays_overlap("t.never", "held"))
             .select("row", "t.label", "t.need", (F.size(F.array_intersect("held", "t.wanted"))).alias("common"), F.size("t.wanted").alias("size"))
             .filter("common >= need"))
    match = match.groupBy("row").agg(F.collect_set("label").alias("found"), F.max(F.col("common") / F.col("size")).alias("best"))

    places = F.col("base.places")
    base_labels = F.array_distinct(places.label)
    labels = F.array_union(base_labels, F.coalesce("found", F.array().cast("array<string>")))
    return scanned.select("row", "doc_id", "base").join(match, "row", "left").select(
        "doc_id", "base.n_words", F.aggregate(places.n, F.lit(0).cast("long"), lambda a, x: a + x).alias("n_base"),
        F.array_min(places.first).alias("first_word"), F.array_max(places.last).alias("last_word"),
        F.array_join(F.array_sort(base_labels), ",").alias("base_labels"), F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, path: str) -> DataFrame:
    """Licence notices in all stored documents."""
    return scan_licenses(spark.read.parquet(f"{path}/documents.parquet"))
