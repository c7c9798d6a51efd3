"""Connected components of a large link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.staging import stage


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select("b", "a"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node around it."""
    ways = _both_ways(links)
    least = ways.groupBy("a").agg(F.min("b").alias("m"))
    return (ways.where("b > a").join(least, "a")
                .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is its component's least node.

    Each pass shuffles links only, takes time in proportion to them and writes
    its result to the checkpoint folder. The number of passes grows with the
    logarithm of the longest chain. Self-links and repeated links are ignored;
    an empty link table gives an empty result.
    """
    links = stage(links.where("a <> b").select("a", "b"), "links")
    before = None
    while True:
        links = stage(_small_star(_large_star(links)), "links")
        now = _digest(links)
        if now == before or not now[0]:
            break
        before = now
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.union(links.select("b", "b").distinct())
