"""Shards against the best possible split of small inputs, and against the rules they promise."""

import itertools
import os
import random
import zlib
from collections import defaultdict

import pytest

from stayflow.llm.sharding import balanced_shards, difference, document_shards


def spread(sizes, dealt, shards):
    totals = [sum(s for s, d in zip(sizes, dealt) if d == shard) for shard in range(shards)]
    return max(totals) - min(totals)


def test_known_differences():
    assert spread([8, 7, 6, 5, 4], difference([8, 7, 6, 5, 4], 2), 2) == 2  # the textbook result of this method
    assert difference([], 3) == [] and difference([5], 1) == [0] and difference([3, 4], 1) == [0, 0]
    assert sorted(difference([9, 9, 9], 3)) == [0, 1, 2]


def test_close_to_the_best_split():
    rng = random.Random(1)
    for _ in range(20):
        sizes = [rng.randrange(1, 100) for _ in range(8)]
        best = min(spread(sizes, dealt, 3) for dealt in itertools.product(range(3), repeat=8))
        assert best <= spread(sizes, difference(sizes, 3), 3) <= best + 40
    sizes = [rng.randrange(1, 10**6) for _ in range(3000)]
    assert spread(sizes, difference(sizes, 8), 8) < 100


def test_large_groups_leave_room_for_others(spark):
    """Two texts hold a quarter of all bytes each; bundles are so few that many texts share one."""
    rows = [(i, 100, h) for h in (7, 8) for i in range(500)] + [(i, 1 + i % 9, 1000 + i) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, text_hash long")
    found = balanced_shards(docs.withColumn("shard", docs.size * 0), 3, bundles=256).collect()
    assert len(found) == len(rows) and len({(r.text_hash, r.shard) for r in found}) == 20_002
    totals = defaultdict(int)
    for r in found:
        totals[r.shard] += r.size
    assert max(totals.values()) - min(totals.values()) < 50


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_documents(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    found = document_shards(spark, path).collect()
    shards, of = defaultdict(list), defaultdict(set)
    for r in found:
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id]), "bytes", None)
        shards[r.shard].append(r)
        of[texts[r.doc_id]].add(r.shard)
    assert sorted(r.doc_id for r in found) == sorted(texts) and set(map(len, of.values())) == {1}
    assert sorted(shards) == list(range(8))
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in shards.values())
    totals = [sum(r.size for r in rows) for rows in shards.values()]
    assert max(totals) - min(totals) <= 0.001 * sum(totals) or max(map(len, texts.values())) > sum(totals) / 8


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, size long, text_hash long")
    assert balanced_shards(docs).count() == 0
