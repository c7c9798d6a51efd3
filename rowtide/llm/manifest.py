"""A manifest of all rows of a table: one root digest, and a proof for each row.

The digests of the rows are the leaves of a tree. Runs of up to eight
neighbours are digested together until one node is left. The manifest stores,
level by level, which children each digest stands for; nothing else says where
a row belongs. A proof is found by going down from the root: the digits of the
row's rank choose a child at each level, and the digests beside it are kept.
Read backwards, they lead from the row up to the root.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.staging import stage

#: Neighbours digested together.
RUN = 8
#: Rows of a table that is sent to every executor.
SMALL = 100_000
PATH = "array<struct<left:string,right:string>>"


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf(*values: Column) -> Column:
    """Digest of a row's values, each with its length in bytes, so that no two rows read alike."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]))


@dataclass
class Forest:
    """What every digest stands for, in trees over ranked leaves.

    ``levels`` holds tables of ``digest, children`` from the leaves upwards;
    ``roots`` names every tree's top: ``tree, digest, height``.
    """

    levels: list[DataFrame]
    roots: DataFrame


def ranked(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``rank``, counting from 0 within each ``tree`` in the order of ``keys``, nulls first.

    Rows are sorted by ranges, so that no tree has to fit into one task; rows
    equal in all ``keys`` are spread by their place in the table.
    """
    rows = stage(rows.withColumn("row", F.monotonically_increasing_id()), "manifest-rows")
    order = ["tree", *keys, "row"]
    rows = stage(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("at", F.monotonically_increasing_id()).drop("row"), "manifest-order")
    part = F.shiftright("at", 33).alias("part")
    parts = rows.groupBy("tree", part).agg(F.count("*").alias("n"), F.min("at").alias("first"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return (rows.withColumn("part", part).join(F.broadcast(parts) if parts.count() < SMALL else parts, ["tree", "part"])
                .withColumn("rank", F.col("at") + F.col("shift")).drop("at", "part", "shift"))


def grow(nodes: DataFrame) -> Forest:
    """Digest ``nodes(tree, rank, digest)`` run by run until each tree has one node left."""
    nodes = nodes.select("tree", "rank", "digest")
    levels, tops = [], []
    while True:
        # a tree's only node has rank 0, and no node of rank 1 beside it
        runs = stage(nodes.groupBy("tree", F.floor(F.col("rank") / RUN).alias("rank")).agg(
            F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"].alias("children")), "manifest-runs")
        sizes = runs.groupBy("tree").agg(((F.max("rank") == 0) & (F.max(F.size("children")) == 1)).alias("single"))
        runs = runs.join(sizes, "tree")
        tops.append(runs.where("single").select("tree", F.col("children")[0].alias("digest"), F.lit(len(levels)).alias("height")))
        runs = runs.where("not single").select("tree", "rank", digest(F.array_join("children", "")).alias("digest"), "children")
        if runs.isEmpty():
            break
        levels.append(runs.select("digest", "children").dropDuplicates(["digest"]))
        nodes = runs.select("tree", "rank", "digest")
    return Forest(levels, stage(reduce(DataFrame.unionByName, tops), "manifest-roots"))


def beside(children: str, pos: Column) -> Column:
    """The children left and right of the one at ``pos``."""
    return F.struct(F.array_join(F.slice(children, F.lit(1), pos), "").alias("left"),
                    F.array_join(F.slice(children, pos + 2, F.lit(RUN)), "").alias("right"))


def descend(forest: Forest, starts: DataFrame, lowest: int) -> DataFrame:
    """The nodes at level ``lowest`` and the way to them: ``tree, rank, digest, height, subroot, path``.

    ``starts`` has the roots to go down from, with the path above them. Requests
    that share their first digits go down as one row per node. Roots of a
    height below ``lowest`` are returned as they are.
    """
    here = starts.withColumn("rank", F.lit(0).cast("long"))
    for level in range(len(forest.levels), lowest, -1):
        chosen = (here.where(F.col("height") == level).join(forest.levels[level - 1], "digest")
                      .select("tree", "rank", "subroot", "path", "children", F.posexplode("children").alias("pos", "digest")))
        here = here.where(F.col("height") < level).unionByName(chosen.select(
            "tree", (F.col("rank") * RUN + F.col("pos")).alias("rank"), "digest", F.lit(level - 1).alias("height"),
            "subroot", F.concat(F.array(beside("children", F.col("pos"))), "path").alias("path")))
    return here


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(path, leaf, lambda node, near: digest(F.concat(near["left"], node, near["right"])))


def siblings(path: Column) -> Column:
    """All digests of a proof in one text, from the leaf up and from left to right."""
    return F.array_join(F.transform(path, lambda near: F.concat(near["left"], near["right"])), "")


def prove(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``path``, the proof of each row's digest ``leaf``.

    Each ``group`` has a tree of its own, over its rows by ascending ``order``
    (nulls first, equal ones by digest); their roots, by the text of the group
    (null first), are the leaves of the tree that gives ``root``. A row's proof
    lists the digests left and right of its way to the root (see :func:`fold`).
    Repeated rows are leaves of their own; an empty table gives no rows. Other
    columns are kept, whatever their names; only ``subroot``, ``root`` and
    ``path`` are replaced.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    leaves = ranked(rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(order).alias("order"), F.col(leaf).alias("digest"), F.struct(*kept).alias("kept")), ["order", "digest"])
    groups = grow(leaves)
    tops = ranked(groups.roots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest", "height"), ["group"])
    whole = grow(tops)
    root = whole.roots.first()
    if root is None:
        return rows.select(*kept).select("*", *[F.lit(None).cast(t).alias(c) for c, t in
                                                (("subroot", "string"), ("root", "string"), ("path", PATH))])
    above = descend(whole, whole.roots.select("tree", "digest", "height", F.lit("").alias("subroot"),
                                              F.array().cast(PATH).alias("path")), 0)
    starts = tops.join(above.select("rank", "path"), "rank").select(
        F.col("group").alias("tree"), "digest", "height", F.col("digest").alias("subroot"), "path")
    asked = leaves.groupBy("tree", F.floor(F.col("rank") / RUN).alias("rank")).agg(
        F.collect_list(F.struct((F.col("rank") % RUN).cast("int").alias("pos"), "kept")).alias("asked"))
    runs = descend(groups, stage(starts, "manifest-starts"), 1)
    if groups.levels:
        runs = runs.join(groups.levels[0], "digest", "left")
    else:
        runs = runs.withColumn("children", F.array().cast("array<string>"))
    found = runs.join(asked, ["tree", "rank"]).select("height", "subroot", "path", "children", F.inline("asked"))
    way = F.when(F.col("height") == 0, F.col("path")).otherwise(
        F.concat(F.array(beside("children", F.col("pos"))), "path"))
    return found.select("kept.*", "subroot", F.lit(root.digest).alias("root"), way.alias("path"))
