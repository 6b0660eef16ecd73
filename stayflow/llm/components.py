"""Connected groups of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (columns ``a``, ``b``) the smallest node it is connected with.

    Returns ``node``, ``component``. Each round hooks every node's larger neighbours
    to its smallest neighbour, then the node and its smaller neighbours likewise, until
    a round changes nothing: all edges then lead straight to a root. That takes a number of rounds near the logarithm
    of the longest path. Minima are aggregated before the shuffle and only edges are
    joined, so a node with very many neighbours is never gathered in one task.
    Self-loops, repeated edges and NULL nodes are ignored; no edges give no rows.
    """
    links = (edges.filter(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    links, before = materialize(links, "links"), None
    while (now := links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()) != before:
        before = now
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("root"))
        hooked = (both.filter("v > u").join(least, "u")
                  .select(F.col("v").alias("u"), F.col("root").alias("v")).distinct())
        least = hooked.groupBy("u").agg(F.min("v").alias("root"))
        inner = hooked.join(least, "u")
        links = materialize(inner.select("u", F.col("root").alias("v"))
                            .unionByName(inner.filter("v != root").select(F.col("v").alias("u"), F.col("root").alias("v")))
                            .distinct(), "links")
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
