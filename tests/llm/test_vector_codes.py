"""Vector codes against a plain version that compares every vector with every entry."""

import hashlib
import math
import os
from collections import defaultdict

import numpy as np
import pytest

from stayflow.llm.vector_codes import NeighbourLists, compressed_vectors, embedding_codes


def plain_codes(rows, parts=16, entries=64):
    """{vec_id: (code, error, label_error, digest)} in plain Python."""
    whole = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    width = len(whole[0][1]) // parts
    cut = lambda v: [tuple(math.floor(256 * x) for x in v[i * width:(i + 1) * width]) for i in range(parts)]
    vectors = {r[0]: cut(r[1]) for r in whole}
    books = [[vectors[i][p] for i in sorted(vectors)[:entries]] for p in range(parts)]

    def nearest(book, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(2):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for v in vectors.values():
                members[nearest(book, v[p])[1]].append(v[p])
            for i, found in members.items():
                book[i] = tuple(sum(x) // len(found) for x in zip(*found))
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = {i: [nearest(book, part) for book, part in zip(books, v)] for i, v in vectors.items()}
    errors = defaultdict(int)
    for i, _, label in whole:
        errors[label] += sum(d for d, _ in found[i])
    return {i: ("".join(f"{e:02x}" for _, e in found[i]), sum(d for d, _ in found[i]), errors[label], digest) for i, _, label in whole}


def test_search_finds_the_first_nearest_entry():
    rng = np.random.default_rng(1)
    for spread in (3, 1000):  # few values make many ties and equal entries
        books, vectors = rng.integers(-spread, spread, (2, 40, 3)), rng.integers(-spread, spread, (500, 2, 3))
        found, distance = NeighbourLists(books).search(vectors)
        distances = ((vectors[:, :, None] - books) ** 2).sum(axis=3)
        assert (found == distances.argmin(axis=2)).all() and (distance == distances.min(axis=2)).all()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_embeddings(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{path}/embeddings.parquet").collect()]
    found = {r.vec_id: tuple(r)[1:] for r in embedding_codes(spark, path).collect()}
    assert found == plain_codes(rows)


def test_odd_vectors(spark):
    rows = [(i, [float(i % 3)] * 32, None if i % 2 else 1) for i in range(9)]
    rows += [(10, None, 1), (11, [1.0] * 31 + [None], 1), (12, [float("nan")] * 32, 2), (13, [float("-inf")] * 32, 2)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, code string")
    assert {r.vec_id: tuple(r)[1:] for r in compressed_vectors(vectors).collect()} == plain_codes(rows)
    assert compressed_vectors(vectors.filter("vec_id > 9")).count() == 0
    assert compressed_vectors(vectors.filter("vec_id = 4").unionAll(vectors.filter("vec_id = 4"))).count() == 2
