"""Merkle manifest of a dataset: one digest that stands for every row, and a short proof for each.

Rows are leaves of a tree for each group (such as a source), and the groups' roots are leaves of one
more tree. A tree is built in aligned blocks. A block keeps each level as one string of hexadecimal digests, so
substrings of fixed width are the runs whose hashes make the next level, and what flanks a digest in
its run are the siblings that its proof needs. The blocks' own digests are the next round's leaves.
Proofs are put together on the way back from the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.llm.numbering import numbered
from stayflow.session import materialize

FANOUT = 16       # consecutive nodes hashed together
BLOCK_LEVELS = 2  # levels of a tree in one block, which thus holds 256 leaves
WIDTH = 64        # hexadecimal digits of a digest
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def row_digest(*values: Column) -> Column:
    """SHA-256 over values that each carry their length, so that no two different rows spell the same bytes."""
    def spelled(value: Column) -> Column:
        text = value.cast("string")
        return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))

    return F.sha2(F.concat(*map(spelled, values)), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to over its path of siblings."""
    return F.aggregate(path, leaf, lambda node, at: F.sha2(F.concat(at["left"], node, at["right"]), 256))


def siblings(path: Column) -> Column:
    """All digests of a path as one string."""
    return F.array_join(F.transform(path, lambda at: F.concat(at["left"], at["right"])), "")


def _next_level(level: Column, fanout: int) -> Column:
    run = fanout * WIDTH
    starts = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / run).cast("int"))
    return F.array_join(F.transform(starts, lambda i: F.sha2(F.substr(level, i * run + 1, F.lit(run)), 256)), "").cast("binary")


def _blocks(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Gather each aligned run of nodes (``tree``, ``total``, ``position``, ``digest``, ``kept``) in one row with its levels."""
    block = F.floor(F.col("position") / fanout ** levels).alias("block")
    blocks = (nodes.groupBy("tree", "total", block).agg(F.sort_array(F.collect_list(F.struct("position", "digest", "kept"))).alias("members"))
              .select("tree", "total", "block", F.col("members.kept").alias("kept"),
                      F.array_join("members.digest", "").cast("binary").alias("level0")))  # bytes: substrings of text are searched for
    for i in range(levels):
        blocks = blocks.withColumn(f"level{i + 1}", F.when(F.col("total") > fanout ** i, _next_level(F.col(f"level{i}"), fanout)))
    top = F.coalesce(*[F.col(f"level{i}") for i in range(levels, -1, -1)])
    return materialize(blocks.withColumn("digest", top.cast("string")), "merkle-blocks")


def _climb(nodes: DataFrame, fanout: int, levels: int) -> list[DataFrame]:
    """Block tables from the leaves up, until each tree is one block."""
    rounds = [_blocks(nodes, fanout, levels)]
    while rounds[-1].filter("block > 0").limit(1).count():
        above = F.ceil(F.col("total") / fanout ** levels).alias("total")
        rounds.append(_blocks(rounds[-1].select("tree", above, F.col("block").alias("position"), "digest", F.lit(None).cast("int").alias("kept")), fanout, levels))
    return rounds


def _paths(blocks: DataFrame, above: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Extend the paths of blocks (``above``: ``tree``, ``position``, ``path``, ``roots``) to their members."""
    def own(i: Column, level: int) -> Column:
        node = F.floor(i / fanout ** level).cast("int")
        place = F.pmod(node, F.lit(fanout))
        flank = lambda start, count: F.substr(F.col(f"level{level}"), start * WIDTH + 1, count * WIDTH).cast("string")
        return F.when(F.col("total") > fanout ** level, F.struct(flank(node - place, place).alias("left"), flank(node + 1, fanout - 1 - place).alias("right")))

    members = F.transform("kept", lambda kept, i: F.struct(
        (F.col("block") * fanout ** levels + i).alias("position"), F.substr("level0", i * WIDTH + 1, F.lit(WIDTH)).cast("string").alias("digest"), kept.alias("kept"),
        F.concat(F.filter(F.array(*[own(i, level) for level in range(levels)]), lambda at: at.isNotNull()), F.col("path")).alias("path")))
    above = above.select("tree", F.col("position").alias("block"), "path", "roots")
    return blocks.join(above, ["tree", "block"]).select("tree", "roots", F.inline(members))


def merkle_paths(leaves: DataFrame, group: str, order: list[str], fanout: int = FANOUT, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build a tree over the ``leaf`` digests of each ``group``, and one over the groups' roots.

    While a tree has several nodes, every ``fanout`` consecutive ones are replaced by the hash of their
    digests. Leaves follow ``order``, groups their own value, null first. Returns all columns of
    ``leaves`` with ``subroot``, ``root`` and ``path``: at each level up to the root, the siblings to the ``left`` and
    to the ``right``. Repeated rows are leaves of their own. No rows give no tree and no rows back.
    """
    placed = numbered(leaves, group, [*order, "leaf"])
    groups = placed.filter("position = 0").select(F.lit(0).alias("all"), F.col(group).alias("name"), F.col("total").alias("leaves"))
    groups = materialize(numbered(groups, "all", ["name"], "tree", "trees"), "merkle-groups")
    nodes = (placed.join(groups.select("name", "tree"), F.col(group).eqNullSafe(F.col("name")))
             .select("tree", "total", "position", F.col("leaf").alias("digest"), F.struct(*leaves.columns).alias("kept")))
    lower = _climb(nodes, fanout, levels)
    subroots = lower[-1].join(groups.select("tree", "trees"), "tree").select(
        F.lit(0).alias("tree"), F.col("trees").alias("total"), F.col("tree").alias("position"), "digest", F.lit(None).cast("int").alias("kept"))
    upper = _climb(subroots, fanout, levels)
    no_path = F.array().cast("array<struct<left:string,right:string>>").alias("path")
    found = upper[-1].select("tree", F.col("block").alias("position"), no_path, F.col("digest").alias("roots"))
    for blocks in reversed(upper):
        found = _paths(blocks, found, fanout, levels)
    found = found.select(F.col("position").alias("tree"), F.lit(0).cast("long").alias("position"), "path",
                         F.struct(F.col("digest").alias("subroot"), F.col("roots").alias("root")).alias("roots"))
    for blocks in reversed(lower):
        found = _paths(blocks, found, fanout, levels)
    return found.select("kept.*", "roots.*", "path")


def document_proofs(spark: SparkSession, path: str) -> DataFrame:
    """Proofs of all stored documents, tried on a copy in which every fifth text lost its capitals.

    ``proof_sha256`` is the hash of all siblings of a document. ``folded_root`` is the root that its row in
    the copy leads to, and ``verified`` says whether that is the dataset's.
    """
    docs = spark.read.parquet(f"{path}/documents.parquet").select(*FIELDS)
    changed = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    others = [F.col(name) for name in FIELDS[:-1]]
    copied = F.when(changed & F.col("text").rlike("[A-Z]"), row_digest(*others, F.translate("text", UPPER, UPPER.lower())))
    leaves = materialize(docs.select("doc_id", "source", row_digest(*others, F.col("text")).alias("leaf"), copied.alias("copied")), "merkle-leaves")
    found = merkle_paths(leaves, "source", ["doc_id"])
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("path")), 256).alias("proof_sha256"),
                        folded_root(F.coalesce("copied", "leaf"), F.col("path")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
