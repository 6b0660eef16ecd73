"""Language proportions of documents, inferred as a mixture.

A table of n-gram frequencies per language is counted over all labelled documents. A document
is then seen as words drawn from several languages: expectation-maximisation estimates the
share of each from the words' n-gram likelihoods. The set of languages is chosen by likelihood
minus a penalty for each further language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.llm.words import CHUNK_BYTES, LOWER, U64, constants, split_words, text_chunks

UNDETERMINED = "und"
GRAM_BYTES = 4
BUCKETS = 1 << 15        # hashed n-grams a language
SMOOTHING = 0.5
ROUNDS = 8               # of expectation-maximisation for a language set
PENALTY = 3.0            # log-likelihood a further language must add, times the log of the word count
MIN_SHARE = 0.3          # smallest share of the main language in documents that are kept
_BYTES = np.arange(256)
LETTERS = (_BYTES >= 0x80) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))


def _grams(data: np.ndarray) -> np.ndarray:
    """Bucket of the n-gram that ends at each byte; what isn't a letter reads as a space, and has bucket ``BUCKETS``."""
    data = LOWER[data]
    letters = np.where(LETTERS[data], data, 0x20).astype(np.uint32)
    padded = np.concatenate([np.full(GRAM_BYTES - 1, 0x20, np.uint32), letters])
    code = np.zeros(len(data), np.uint32)
    for i in range(GRAM_BYTES):
        code = (code << np.uint32(8)) | padded[i:i + len(data)]
    buckets = ((code.astype(U64) * constants(1, 9)[0]) >> U64(64 - 15)).astype(np.int32)
    buckets[letters == 0x20] = BUCKETS
    return buckets


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts by language of all rows of a task."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for row, end, data, offsets in text_chunks(batch.column("text")):
            buckets = _grams(data)
            names, of = np.unique(langs[row:end].astype(str), return_inverse=True)
            of = np.repeat(of, np.diff(offsets))
            counts = np.bincount(of * (BUCKETS + 1) + buckets, minlength=len(names) * (BUCKETS + 1)).reshape(len(names), -1)
            for name, row_counts in zip(names, counts):
                totals[name] = totals.get(name, 0) + row_counts[:BUCKETS]
    for name, counts in totals.items():
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(at)), pa.array(at, pa.int32()), pa.array(counts[at], pa.int64())], ["lang", "gram", "n"])


def learn_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of the labelled documents (``text``, ``lang``), sorted, and log-probabilities of n-grams (a row each).

    The model's size is the number of languages times ``BUCKETS``, whatever the number of documents.
    """
    counts = (docs.filter("lang is not null and text is not null").select("text", "lang").mapInArrow(_counted, "lang string, gram int, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(names)), SMOOTHING)
    table[counts["gram"], np.searchsorted(names, counts["lang"])] += counts["n"]
    logs = np.log(table / table.sum(axis=0)) if names else table
    return names, np.vstack([logs, np.zeros((1, len(names)))]).astype(np.float32)


def _mixture(likelihood: np.ndarray, allowed: np.ndarray, first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text, and the log-likelihood they give."""
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        joint = likelihood * np.repeat(shares, counts, axis=0)
        joint /= joint.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(joint, first, axis=0) / counts[:, None]
    total = np.log((likelihood * np.repeat(shares, counts, axis=0)).sum(axis=1))
    return shares, np.add.reduceat(total, first)


def infer_shares(logs: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Share of each language (a column) in each text (a row); all zero where there are no letters."""
    words = split_words(data, offsets, LETTERS)
    out = np.zeros((len(offsets) - 1, logs.shape[1]), np.float32)
    rows = np.flatnonzero(words.counts)
    if not len(rows) or not logs.shape[1]:
        return out
    scores = np.add.reduceat(logs[_grams(data)], words.starts, axis=0)
    likelihood = np.maximum(np.exp(scores - scores.max(axis=1, keepdims=True)), 1e-9)
    first, counts = words.first[rows], words.counts[rows]
    shares, _ = _mixture(likelihood, np.ones((len(rows), logs.shape[1]), np.float32), first, counts)
    rank = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
    best = np.full(len(rows), -np.inf)
    for size in range(1, logs.shape[1] + 1):
        shares, total = _mixture(likelihood, (rank < size).astype(np.float32), first, counts)
        total = total - PENALTY * size * np.log(counts + 1)
        better = total > best
        if not better.any():
            break
        out[rows[better]], best[better] = shares[better], total[better]
    return out


def _inferred(batches: Iterable[pa.RecordBatch], names: list[str], logs: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [infer_shares(logs, data, offsets) for _, _, data, offsets in text_chunks(batch.column("text"), CHUNK_BYTES * 4 // max(4, len(names)))]
        shares = np.vstack(parts) if parts else np.zeros((0, len(names)))
        best = shares.argmax(axis=1) if names else np.zeros(len(shares), int)
        score = shares.max(axis=1) if names else np.zeros(len(shares))
        found, mixes = [], []
        texts = batch.column("text")
        for i, (top, value) in enumerate(zip(best, score)):
            # Bytes beyond ASCII are letters only in part.
            known = value > 0 and any(map(str.isalpha, texts[i].as_py()))
            found.append(names[top] if known else UNDETERMINED)
            mixes.append([(names[k], float(shares[i, k])) for k in np.flatnonzero(shares[i] > 0.005)] if known else [])
        score = np.where(np.array(found, object) == UNDETERMINED, 0, np.minimum(score, 1)).astype(float)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string()), pa.array(score, pa.float64()),
                                          pa.array(mixes, pa.map_(pa.string(), pa.float64()))], ["doc_id", "lang_pred", "score", "shares"])


def held_out() -> F.Column:
    """Whether a document is kept out of learning, by its ``doc_id``; a null id is not held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Infer the languages of documents (``doc_id``, ``text``) from labelled ones (``text``, ``lang``).

    Returns a row a document: ``doc_id``, ``lang_pred`` (the language with the largest share; ``und``
    if the text is null, has no letter, or nothing is labelled), ``score`` (its share, 0 for ``und``) and
    ``shares``, the share of every language found. Rows without a text or label teach nothing. Other columns are ignored.
    """
    names, logs = learn_languages(labelled)
    model = docs.sparkSession.sparkContext.broadcast((names, logs))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda b: _inferred(b, *model.value), "doc_id long, lang_pred string, score double, shares map<string,double>")


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """Languages of all stored documents, learned from those that aren't held out."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    found = identify_languages(docs, docs.filter(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "shares")


def keep_identified(docs: DataFrame) -> DataFrame:
    """Keep documents with one main language: it is known and has at least ``MIN_SHARE`` of the words.

    Where no document is labelled, nothing can be told and all stay.
    """
    labelled = docs.filter(~held_out())
    if labelled.filter("lang is not null and text is not null").isEmpty():
        return docs
    rejected = identify_languages(docs, labelled).filter((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < MIN_SHARE))
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti")
