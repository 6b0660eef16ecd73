"""Pack documents into fixed-length training sequences: concatenate all tokens and cut.

The first pass tokenizes and writes each document's ids with its position in its partition.
Partition totals, summed up in order, give every document its place in the whole token stream;
the second pass cuts it at multiples of the sequence length. Only the last sequence needs padding.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.llm.encoding import default_tokenizer_file, shared_tokenizer, small_batches, word_encoder
from stayflow.session import materialize

SEQUENCE_LENGTH = 2048
END_ID = 1
TOKEN_SCHEMA = "doc_id long, part int, place long, n_tokens long, ids binary"


def binary_slices(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Cut an array into consecutive byte strings of so many values each."""
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int64) * values.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def _tokenized(batches: Iterable[pa.RecordBatch], definition: Broadcast, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, place, part = word_encoder(definition.value), 0, TaskContext.get().partitionId()
    for whole in batches:
        for batch in small_batches(whole):
            ids, counts = encoder.encode(batch.column("text"), end_id)
            kind = np.uint16 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.full(len(counts), part, np.int32)), pa.array(place + np.cumsum(counts) - counts),
                pa.array(counts), binary_slices(ids.astype(kind), counts)], ["doc_id", "part", "place", "n_tokens", "ids"])
            place += len(ids)
    encoder.forget()


def partition_starts(tokens: DataFrame) -> dict[int, int]:
    """Tokens before each partition: one number a partition, whatever the number of rows."""
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    return dict(zip([r.part for r in totals], np.append(0, np.cumsum([r.n for r in totals])).tolist()))


def _cut(batches: Iterable[pa.RecordBatch], starts: dict[int, int], length: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in small_batches(whole):
            counts, places = batch.column("n_tokens").to_numpy(), batch.column("place").to_numpy()
            begin = places + np.array([starts[p] for p in batch.column("part").to_pylist()], np.int64)
            pieces = (begin + counts - 1) // length - begin // length + 1
            of = np.repeat(np.arange(len(counts)), pieces)
            sequence = begin[of] // length + np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first, last = np.maximum(begin[of], sequence * length), np.minimum((begin + counts)[of], (sequence + 1) * length)
            blobs = batch.column("ids").to_pylist()
            ids = np.concatenate([np.frombuffer(b, np.uint16 if len(b) == 2 * n else np.uint32) for b, n in zip(blobs, counts)]).astype("<u4")
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(of)), pa.array(first - begin[of]), pa.array(last - first), pa.array(counts[of]),
                pa.array(sequence), pa.array(first - sequence * length), binary_slices(ids, last - first),
            ], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Cut the tokens of all documents (``doc_id``, ``text``) into sequences of ``length``.

    Returns one boundary record for each piece of a document: ``doc_id``, ``start`` (its tokens before
    the piece), ``length``, ``doc_tokens`` (with the closing ``end_id``), ``sequence_id``, ``offset`` in the
    sequence, and ``ids`` as little-endian 32-bit integers. A null or empty text is its ``end_id`` alone. Repeated
    rows are packed once each. No rows give no sequences. Other columns are ignored.
    """
    tokenizer = shared_tokenizer(docs.sparkSession, tokenizer_file)
    tokens = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda b: _tokenized(b, tokenizer, end_id), TOKEN_SCHEMA), "tokens")
    starts = partition_starts(tokens)
    return tokens.mapInArrow(functools.partial(_cut, starts=starts, length=length),
                             "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace each piece's ids by their CRC-32."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, path: str) -> DataFrame:
    """Boundary records of all stored documents, packed."""
    return with_checksums(pack_documents(spark.read.parquet(f"{path}/documents.parquet"), default_tokenizer_file()))
