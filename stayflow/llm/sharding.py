"""Deal documents to shards of nearly equal bytes while documents with equal text stay together.

The sizes are balanced by Karmarkar-Karp differencing: every item begins as a partition of its own, with
all shards but one empty. The two partitions with the largest spread are combined again and again, one's
large shards with the other's small ones, so that differences cancel out. Spark first sums up the copies of each
text, then bundles all but the largest groups by hash, which leaves a number of items that doesn't grow
with the data. The dealt items are small tables again, so documents find their shard without a shuffle.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.llm.numbering import numbered
from stayflow.session import materialize

SHARDS = 8
BUNDLES = 1 << 14  # groups with less than this part of all bytes are bundled; at most twice as many items are dealt


def difference(sizes: Sequence[int], shards: int) -> list[int]:
    """The shard of each item by Karmarkar-Karp differencing."""
    parent = list(range(len(sizes)))  # of each set of items, the set that it went into

    def joined(a: int | None, b: int | None) -> int | None:
        if a is None or b is None:
            return b if a is None else a
        parent.append(len(parent))
        parent[a] = parent[b] = parent[-1]
        return parent[-1]

    # Each partition: its negated spread, a number to break ties, and (bytes, set of items) by ascending bytes.
    heap = [(-size if shards > 1 else 0, i, [(0, None)] * (shards - 1) + [(size, i)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, number, one), (_, _, other) = heapq.heappop(heap), heapq.heappop(heap)
        both = sorted(((x + y, joined(a, b)) for (x, a), (y, b) in zip(one, reversed(other))), key=lambda s: s[0])
        heapq.heappush(heap, (both[0][0] - both[-1][0], number, both))
    shard = [0] * len(parent)
    for i, (_, items) in enumerate(heap[0][2] if heap else []):
        if items is not None:
            shard[items] = i
    for i in range(len(parent) - 1, -1, -1):  # a set has a smaller number than the one that it went into
        shard[i] = shard[parent[i]] if parent[i] != i else shard[i]
    return shard[:len(sizes)]


def balanced_shards(docs: DataFrame, shards: int = SHARDS, bundles: int = BUNDLES) -> DataFrame:
    """Give every document a ``shard`` from 0 so that bytes are nearly equal and equal texts stay together.

    ``docs`` has ``size`` (bytes) and ``text_hash`` (64 bits; should two texts share one, they just stay together).
    No shard can be smaller than the largest group of equal texts in it. All rows and columns are kept; a column named
    ``shard`` is replaced. Equal input gives equal shards, however it is partitioned. No rows give no rows.
    """
    groups = materialize(docs.groupBy("text_hash").agg(F.sum("size").alias("size")), "text-groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") > total // bundles
    bundle = F.pmod("text_hash", F.lit(bundles))
    items = (groups.groupBy(large.alias("large"), F.when(large, F.col("text_hash")).otherwise(bundle).alias("item"))
             .agg(F.sum("size").alias("size")).orderBy("large", "item").collect())
    dealt = difference([i["size"] for i in items], shards)

    def table(is_large: bool, item: str, shard: str) -> DataFrame:
        rows = [(i["item"], s) for i, s in zip(items, dealt) if i["large"] == is_large]
        return F.broadcast(docs.sparkSession.createDataFrame(rows, f"{item} long, {shard} int"))

    return (docs.drop("shard").withColumn("__bundle", bundle)
            .join(table(True, "__large", "__own"), F.col("text_hash") == F.col("__large"), "left")
            .join(table(False, "__small", "__shared"), F.col("__bundle") == F.col("__small"), "left")
            .withColumn("shard", F.coalesce("__own", "__shared")).drop("__bundle", "__large", "__own", "__small", "__shared"))


def document_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shard of every stored document and its place there, by ``doc_id``. A null text has no bytes.

    ``law`` names what is kept equal. Shards balanced by bytes are dealt anew when their number changes, so ``grown_shard`` is null.
    """
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{path}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    placed = numbered(balanced_shards(materialize(docs, "text-sizes")), "shard", ["doc_id", "text_hash"], "slot")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
