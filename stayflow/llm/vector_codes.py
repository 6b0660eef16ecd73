"""Compress vectors to one small code for each of their parts, with codebooks found by Orchard's search.

Each codebook entry has a list of the others by distance. A search starts at some entry and walks down its
list. When it meets an entry nearer to the vector, it goes on with that one's list. It marks what it has seen,
and stops where the list passes twice the distance from the entry to the vector: by the triangle inequality
nothing beyond can be nearer. All arithmetic is on integers, so results don't depend on the order of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.session import materialize

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256           # steps of one unit
LARGEST = 1 << 26     # scaled components beyond this are set to it, so that sums of squares fit 64 bits
SLICE = 4096          # vectors searched at once
START_STEP = 8        # a search begins at the nearest of every eighth entry


class NeighbourLists:
    """Codebooks (part, entry, component) with, for each entry, those of its part sorted by distance from it."""

    def __init__(self, books: np.ndarray):
        self.books, (self.parts, self.count, width) = books, books.shape
        apart = ((books[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        near = np.argsort(apart, axis=2, kind="stable")
        self.apart = np.take_along_axis(apart, near, axis=2).ravel()
        self.near = near.ravel() + np.repeat(np.arange(self.parts) * self.count, self.count ** 2)  # numbered over all parts
        self.columns = list(np.ascontiguousarray(books.reshape(-1, width).T))

    def search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry to each part of each vector, and its squared distance; of equally near ones the first.

        All parts are searched in step. Each search starts from the nearest of a few fixed entries.
        """
        rows, parts, width = vectors.shape
        columns = list(np.ascontiguousarray(vectors.reshape(-1, width).T))
        tried = sum((vectors[:, :, None, i] - self.books[None, :, ::START_STEP, i]) ** 2 for i in range(width))
        found = (tried.argmin(axis=2) * START_STEP + np.arange(parts) * self.count).ravel()
        best = tried.min(axis=2).ravel()
        seen = np.zeros((rows * parts, self.count), bool)
        seen[:, ::START_STEP] = True
        seen = seen.ravel()
        active, at = np.arange(rows * parts), np.zeros(rows * parts, np.int64)
        while len(active):
            place = found.take(active) * self.count + at
            going = np.flatnonzero((at < self.count) & (self.apart.take(place, mode="clip") <= 4 * best.take(active)))  # squares: twice the distance
            active, at, place = active.take(going), at.take(going) + 1, place.take(going)
            other = self.near.take(place)
            mark = active * self.count + other % self.count
            new = np.flatnonzero(~seen.take(mark))
            seen[mark] = True
            row, entry = active.take(new), other.take(new)
            length = sum((x.take(row) - y.take(entry)) ** 2 for x, y in zip(columns, self.columns))
            nearest = best.take(row)
            better = np.flatnonzero((length < nearest) | ((length == nearest) & (entry < found.take(row))))
            row = row[better]
            found[row], best[row], at[new[better]] = entry[better], length[better], 0
        return found.reshape(rows, parts) % self.count, best.reshape(rows, parts)


def scaled(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of integers, rounded down."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    return np.clip(flat, -LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), -1)


def _searched(batches: Iterable[pa.RecordBatch], books: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of the batches with their vectors' parts, codes and squared distances."""
    lists = NeighbourLists(books)
    for whole in batches:
        for start in range(0, whole.num_rows, SLICE):
            batch = whole.slice(start, SLICE)
            parts = scaled(batch.column("vector")).reshape(batch.num_rows, len(books), -1)
            yield batch, parts, *lists.search(parts)


def _sums(batches: Iterable[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """What this task's vectors add to each entry: a table as large as the codebooks."""
    parts_count, entries, width = books.shape
    sums, counts = np.zeros((width, parts_count * entries), np.int64), np.zeros(parts_count * entries, np.int64)
    for _, parts, codes, _ in _searched(batches, books):
        slots = (codes + np.arange(parts_count) * entries).ravel()
        for i in range(width):
            np.add.at(sums[i], slots, parts[:, :, i].ravel())
        counts += np.bincount(slots, minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(sums[:, used].T.tolist(), pa.list_(pa.int64()))], ["slot", "n", "sums"])


def _codes(batches: Iterable[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch, _, codes, errors in _searched(batches, books):
        text = [row.tobytes().hex() for row in codes.astype(np.uint8)]
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(text, pa.string()), pa.array(errors.sum(axis=1))],
                                         ["vec_id", "label", "code", "error"])


def whole_vectors(embedding: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return embedding.isNotNull() & F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is larger


def learned_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray | None:
    """Codebooks as an array of part, entry and component; None without vectors.

    They begin as the parts of the vectors with the smallest ids. In each round every entry becomes the rounded-down mean
    of the parts nearest to it. All vectors count; only sums for each entry leave a task.
    """
    first = vectors.orderBy("vec_id", "vector").limit(entries).select("vector").toArrow().column(0)
    if not len(first):
        return None
    books = np.ascontiguousarray(scaled(first).reshape(len(first), parts, -1).transpose(1, 0, 2))
    for _ in range(rounds):
        found = vectors.select("vector").mapInArrow(lambda b, books=books: _sums(b, books), "slot long, n long, sums array<long>")
        width = books.shape[2]
        totals = found.groupBy("slot").agg(F.sum("n").alias("n"), *[F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(width)]).toArrow()
        means = np.stack([totals.column(f"s{i}").to_numpy() // totals.column("n").to_numpy() for i in range(width)], axis=1)
        books = books.copy()
        books.reshape(-1, width)[totals.column("slot").to_numpy()] = means
    return books


def vector_codes(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hexadecimal digits a part) and ``error`` (squared distance to what the code stands for)."""
    return vectors.select("vec_id", "label", "vector").mapInArrow(lambda b: _codes(b, books), "vec_id long, label long, code string, error long")


def compressed_vectors(vectors: DataFrame) -> DataFrame:
    """Codes of all vectors (``vec_id``, ``embedding``, ``label``) with a digest of the codebooks.

    All vectors must have the same length, a multiple of ``PARTS``. Those that are null or hold a null or non-finite component
    are left out. ``label_error`` sums up the errors of a label; null is one label. Repeated rows are
    coded, and counted, once each. Without vectors there are no rows. Other columns are ignored.
    """
    vectors = vectors.filter(whole_vectors(F.col("embedding"))).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").alias("vector"))
    books = learned_codebooks(vectors)
    if books is None:
        books = np.zeros((PARTS, 1, 1), np.int64)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = materialize(vector_codes(vectors, books), "vector-codes")
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, path: str) -> DataFrame:
    """All stored embeddings, compressed."""
    return compressed_vectors(spark.read.parquet(f"{path}/embeddings.parquet"))
