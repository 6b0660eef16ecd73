"""Compressed files of token ids.

A file set is a Parquet folder. Each row holds the ids of some whole documents, cut into blocks that
are coded independently (see ``id_coder``) and carry a checksum each, so that damage stays within
a block and is noticed. Rows keep document ids and lengths, and follow ascending ``doc_id``.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.llm.encoding import default_tokenizer_file, shared_tokenizer, small_batches, word_encoder
from stayflow.llm.id_coder import BLOCK_IDS, decode_blocks, encode_blocks
from stayflow.llm.packing import binary_slices, partition_starts
from stayflow.session import scratch_path

END_ID = 2
ROW_IDS = 4_000_000   # ids coded together, unless a document is longer
FILE_SCHEMA = "part int, place long, vocabulary int, doc_ids array<long>, n_tokens array<long>, checksums array<long>, blocks array<binary>"


def _coded_row(part: int, place: int, vocabulary: int, docs: list, ids: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    blocks = -(-len(ids) // BLOCK_IDS)
    length = -(-len(ids) // blocks)
    matrix = np.append(ids, np.zeros(blocks * length - len(ids), ids.dtype)).reshape(blocks, length)
    sums = [zlib.crc32(row.astype("<u4").tobytes()) for row in matrix]
    values = [part, place, vocabulary, docs, counts.tolist(), sums, encode_blocks(matrix, vocabulary)]
    longs = pa.list_(pa.int64())
    kinds = [pa.int32(), pa.int64(), pa.int32(), longs, longs, longs, pa.list_(pa.binary())]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], [x.split()[0] for x in FILE_SCHEMA.split(", ")])


def _coded(batches: Iterable[pa.RecordBatch], definition: Broadcast, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, part, place = word_encoder(definition.value), TaskContext.get().partitionId(), 0
    vocabulary = encoder.tokenizer.get_vocab_size()
    docs, ids, counts, size = [], [], [], 0
    for whole in batches:
        for batch in small_batches(whole, 500):
            new, lengths = encoder.encode(batch.column("text"), end_id)
            docs += batch.column("doc_id").to_pylist()
            ids.append(new)
            counts.append(lengths)
            size += len(new)
            if size >= ROW_IDS:
                yield _coded_row(part, place, vocabulary, docs, np.concatenate(ids), np.concatenate(counts))
                place += size
                docs, ids, counts, size = [], [], [], 0
    if size:
        yield _coded_row(part, place, vocabulary, docs, np.concatenate(ids), np.concatenate(counts))
    encoder.forget()


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Tokenize all documents (``doc_id``, ``text``) into a new ``folder``, in ascending order of ``doc_id``.

    Every text is closed by ``end_id``; a null or empty one is that alone. Null ids come first, and repeated rows
    stay. Other columns are ignored.
    """
    tokenizer = shared_tokenizer(docs.sparkSession, tokenizer_file)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(lambda b: _coded(b, tokenizer, end_id), FILE_SCHEMA).write.mode("errorifexists").parquet(folder)


def _decoded(batches: Iterable[pa.RecordBatch], starts: dict[int, int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            counts = np.array(row["n_tokens"], np.int64)
            total, blocks = int(counts.sum()), len(row["blocks"])
            matrix = decode_blocks(row["blocks"], -(-total // blocks), row["vocabulary"]).astype("<u4")
            damaged = [i for i, (ids, known) in enumerate(zip(matrix, row["checksums"])) if zlib.crc32(ids.tobytes()) != known]
            if damaged:
                raise ValueError(f"token file row {row['part']}/{row['place']}: damaged blocks {damaged}")
            start = starts[row["part"]] + row["place"] + np.cumsum(counts) - counts
            yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(start), pa.array(counts),
                                              binary_slices(matrix.ravel()[:total], counts)], ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a file set: ``doc_id``, ``start`` (ids of all documents before), ``n_tokens`` and ``ids`` (little-endian, 32 bits)."""
    rows = spark.read.schema(FILE_SCHEMA).parquet(folder)
    starts = partition_starts(rows.select("part", F.explode("n_tokens").alias("n_tokens")))
    return rows.mapInArrow(functools.partial(_decoded, starts=starts), "doc_id long, start long, n_tokens long, ids binary")


def stored_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Token counts and checksums of all stored documents, written to files and read back."""
    folder = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{path}/documents.parquet"), folder, default_tokenizer_file())
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
