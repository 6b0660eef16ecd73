"""Find benchmark passages in documents by winnowed fingerprints.

Winnowing keeps, of every run of consecutive k-gram hashes, the smallest. Two texts that
share a span of ``SPAN`` words see the same run there and keep the same hash, so no such span
goes unnoticed. Kept hashes of documents are looked up among those of the benchmark; each hit
is then extended to the whole shared span by comparing hashes of full windows.

The benchmark goes to the tasks in slices of bounded size, one pass over the documents for
each, so that neither side has to fit anywhere as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.llm.words import ALPHANUMERIC, U64, Words, distinct, split_words, text_bytes, text_chunks, windows
from stayflow.session import materialize

SPAN = 13                 # consecutive words that count as shared text
GRAM = 5                  # words in a fingerprinted k-gram
MIN_SHARE = 20            # contaminated from one hit word in so many
SLICE_WORDS = 2_000_000   # benchmark words sent to the tasks at once, about 50 MB


def smallest_in_runs(values: np.ndarray, run: int) -> np.ndarray:
    """The minimum of every run of ``run`` consecutive values."""
    width = 1
    while width < run:
        step = min(width, run - width)
        values = np.minimum(values[:-step], values[step:]) if len(values) > step else values[:0]
        width += step
    return values


def fingerprints(hashes: np.ndarray, size: int) -> np.ndarray:
    """For every window of ``size`` words, the k-gram hash that winnowing keeps of it."""
    gram = min(GRAM, size)
    return smallest_in_runs(windows(hashes, gram), size - gram + 1)


class Benchmark:
    """Fingerprints and full windows of some items, by window size (items shorter than a span are one window)."""

    def __init__(self, items: list, words: Words):
        self.items, found = items, {}
        for i in range(len(items)):
            hashes = words.hashes[words.first[i]:words.first[i + 1]]
            if size := min(SPAN, len(hashes)):
                full = windows(hashes, size)
                found.setdefault(size, []).append((full, np.full(len(full), i), distinct(fingerprints(hashes, size))))
        self.windows = {}
        for size, parts in found.items():
            full, owner, prints = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(full, kind="stable")
            sketch = np.zeros(1 << 20, bool)  # most lookups end here
            sketch[prints & U64((1 << 20) - 1)] = True
            self.windows[size] = full[order], owner[order], distinct(prints), sketch


def _member(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def _hits(batches: Iterable[pa.RecordBatch], benchmark: Benchmark) -> Iterator[pa.RecordBatch]:
    """Word count, hit spans (start, end) and found items of every document."""
    for batch in batches:
        counts, spans, items = [], [[] for _ in range(batch.num_rows)], [set() for _ in range(batch.num_rows)]
        for row, _, data, offsets in text_chunks(batch.column("text")):
            words = split_words(data, offsets, ALPHANUMERIC)
            counts.append(words.counts)
            of = words.rows()
            for size, (full, owner, prints, sketch) in benchmark.windows.items():
                kept = fingerprints(words.hashes, size)
                at = np.flatnonzero(sketch[kept & U64((1 << 20) - 1)])
                at = at[_member(kept[at], prints) & (of[at] == of[at + size - 1])]
                for start in at[_member(windows(words.hashes, size)[at], full)] if len(at) else at:
                    doc = int(of[start])
                    first = int(start - words.first[doc])
                    own = spans[row + doc]
                    if own and own[-1]["end"] >= first >= own[-1]["start"]:
                        own[-1]["end"] = max(own[-1]["end"], first + size)
                    else:
                        own.append({"start": first, "end": first + size})
                    window = windows(words.hashes[start:start + size], size)[0]
                    items[row + doc].update(owner[np.searchsorted(full, window):np.searchsorted(full, window, "right")].tolist())
        yield pa.RecordBatch.from_arrays([
            batch.column("row_id"), batch.column("doc_id"), pa.array(np.concatenate(counts) if counts else [], pa.int64()),
            pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            pa.array([[benchmark.items[i] for i in sorted(x)] for x in items], pa.list_(pa.string())),
        ], ["row_id", "doc_id", "n_words", "spans", "items"])


def _report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unite the spans and items of all slices."""
    for batch in batches:
        hit, items, digests = [], [], []
        for groups, names in zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist()):
            end = total = 0
            for span in sorted((s["start"], s["end"]) for g in groups for s in g):
                total += max(0, span[1] - max(span[0], end))
                end = max(end, span[1])
            names = sorted({x for g in names for x in g})
            hit.append(total)
            items.append(names)
            digests.append(hashlib.sha256(",".join(names).encode()).hexdigest())
        counts = batch.column("n_words").to_numpy()
        hit = np.array(hit, np.int64)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("n_words"), pa.array(hit), pa.array([len(x) for x in items], pa.int64()), pa.array(digests),
            pa.array((hit > 0) & (MIN_SHARE * hit >= counts)), pa.array(items, pa.list_(pa.string())),
        ], ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "items"])


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Report which documents (``doc_id``, ``text``) hold passages of a benchmark (``item_id``, ``text``).

    A passage is ``SPAN`` consecutive words of an item, or all of a shorter item; words are runs of
    letters and digits, compared without ASCII case. Returns for each document row ``doc_id``,
    ``n_words``, ``n_hit`` (words inside passages), ``n_items``, ``items_sha256`` (of the sorted item
    ids, comma-joined), ``contaminated`` (a word in ``MIN_SHARE`` or more is hit) and ``items``. Null
    texts have no words. Repeated items count once; items with a null id count as ``null``. An empty
    benchmark hits nothing. Other columns are ignored.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    items = materialize(items.distinct(), "benchmark")
    size = items.agg(F.sum(F.length("text") / 2)).first()[0] or 0  # a word takes two characters at least
    slices = int(size // SLICE_WORDS) + 1
    docs = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("long"), "text")
    found = []
    for i in range(slices):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == i).orderBy("item_id").toArrow()
        words = split_words(*text_bytes(part.column("text")), ALPHANUMERIC)
        shared = spark.sparkContext.broadcast(Benchmark(part.column("item_id").to_pylist(), words))
        found.append(docs.mapInArrow(lambda b, s=shared: _hits(b, s.value),
                                     "row_id long, doc_id long, n_words long, spans array<struct<start:long,end:long>>, items array<string>"))
    if slices == 1:
        merged = found[0].select("doc_id", "n_words", F.array("spans").alias("spans"), F.array("items").alias("items"))
    else:
        rows = found[0]
        for other in found[1:]:
            rows = rows.unionByName(other)
        merged = rows.groupBy("row_id").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
                                            F.collect_list("spans").alias("spans"), F.collect_list("items").alias("items")).drop("row_id")
    return merged.mapInArrow(_report, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, items array<string>")


def contaminated_documents(spark: SparkSession, path: str) -> DataFrame:
    """Benchmark passages in all stored documents."""
    return find_benchmark_text(spark.read.parquet(f"{path}/documents.parquet"), spark.read.parquet(f"{path}/benchmark.parquet"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Remove the documents that hold benchmark text."""
    hit = find_benchmark_text(docs, benchmark).filter("contaminated").select("doc_id").distinct()
    return docs.join(hit, "doc_id", "left_anti")
