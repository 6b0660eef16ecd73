"""Merkle trees against a plain recursive version on small rows."""

import hashlib
import os
import zlib

import pytest

from stayflow.llm.merkle import document_proofs, folded_root, merkle_paths, siblings


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes, fanout):
    """The root of a list of digests, and each one's siblings level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = i // fanout * fanout
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + fanout])))
        nodes = [sha("".join(nodes[i:i + fanout])) for i in range(0, len(nodes), fanout)]
        at = [i // fanout for i in at]
    return nodes[0], paths


def plain_manifest(leaves, fanout):
    """{key: (leaf, subroot, root, path)} for (key, group, leaf) rows."""
    groups = {}
    for key, group, leaf in sorted(leaves, key=lambda x: x[0]):
        groups.setdefault(group, []).append((key, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([leaf for _, leaf in groups[g]], fanout) for g in names]
    root, above = plain_tree([t[0] for t in trees], fanout)
    return {key: (leaf, t[0], root, path + up)
            for g, t, up in zip(names, trees, above) for (key, leaf), path in zip(groups[g], t[1])}


@pytest.mark.parametrize("fanout,levels", [(2, 1), (3, 2), (16, 2)])
def test_trees_of_many_sizes(spark, fanout, levels):
    sizes = {None: 5, "": 1, "a": 2, "B": 40, "é": 17, "z": 9}
    rows = [(1000 * n + i, g, sha(f"{g}{i}")) for n, (g, size) in enumerate(sizes.items()) for i in range(size)]
    leaves = spark.createDataFrame(rows[::-1], "id long, path_group string, leaf string").repartition(3)
    found = merkle_paths(leaves, "path_group", ["id"], fanout, levels)
    found = found.withColumns({"folded": folded_root(found.leaf, found.path), "all": siblings(found.path)}).collect()
    expected = plain_manifest(rows, fanout)
    assert len(found) == len(rows)
    for r in found:
        assert (r.leaf, r.subroot, r.root, [tuple(x) for x in r.path]) == expected[r.id]
        assert r.folded == r.root and r.all == "".join(x for pair in r.path for x in pair)


def test_single_row_and_no_rows(spark):
    leaves = spark.createDataFrame([(1, None, sha("x"))], "id long, g string, leaf string")
    (row,) = merkle_paths(leaves, "g", ["id"]).collect()
    assert row.root == row.subroot == row.leaf and row.path == []
    assert merkle_paths(leaves.limit(0), "g", ["id"]).count() == 0


def test_repeated_rows_are_leaves_of_their_own(spark):
    leaves = spark.createDataFrame([(1, "g", sha("x"))] * 3, "id long, g string, leaf string")
    assert {r.root for r in merkle_paths(leaves, "g", ["id"]).collect()} == {sha(sha("x") * 3)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_documents(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    spell = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: sha("".join(map(spell, (r.doc_id, r.source, r.lang, r.n_chars, text))))
    docs = {r.doc_id: r for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    expected = plain_manifest([(r.doc_id, r.source, leaf(r, r.text)) for r in docs.values()], 16)
    found = document_proofs(spark, path).collect()
    assert len(found) == len(docs) and any(not r.verified for r in found)
    for r in found:
        own, subroot, root, proof = expected[r.doc_id]
        text = docs[r.doc_id].text
        if text is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0:
            text = "".join(c.lower() if c.isascii() else c for c in text)
        node = leaf(docs[r.doc_id], text)
        for left, right in proof:
            node = sha(left + node + right)
        assert tuple(r) == (r.doc_id, own, subroot, root, sha("".join(a + b for a, b in proof)), node, node == root)
