"""Roots and proofs are those of a plain tree built in memory."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rowtide.llm import manifest


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """The root of ``nodes`` and for each the digests beside its way up."""
    ways = [[] for _ in nodes]
    places = [[i] for i in range(len(nodes))]  # the leaves under each node
    while len(nodes) > 1:
        above, under = [], []
        for at in range(0, len(nodes), 8):
            run = nodes[at:at + 8]
            for i in range(len(run)):
                for leaf in places[at + i]:
                    ways[leaf].append("".join(run[:i] + run[i + 1:]))
            above.append(digest("".join(run)))
            under.append([leaf for p in places[at:at + 8] for leaf in p])
        nodes, places = above, under
    return nodes[0], ways


@pytest.mark.parametrize("counts", [{"a": 1}, {None: 70, "": 1, "a": 8, "ab": 65, "é": 600, "z": 3, **dict.fromkeys("bcdef", 9)}])
def test_proofs_match_a_plain_tree(spark, counts):
    rng = random.Random(5)
    rows = []
    for lang, n in counts.items():
        rows += [(i or None, lang, digest(f"{lang} {i // 2 if n > 100 else i}"), "own") for i in range(n)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "id long, lang string, leaf string, tree string").repartition(3)
    got = manifest.prove(table, "lang", "id").withColumn("folded", manifest.fold(F.col("leaf"), F.col("path"))).withColumn(
        "beside", manifest.siblings(F.col("path"))).collect()
    groups = defaultdict(list)
    for i, lang, leaf, _ in rows:
        groups[lang].append((i is not None, i, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([leaf for *_, leaf in sorted(groups[g])]) for g in names]
    root, ways = plain_tree([top for top, _ in trees])
    want = sorted((str(g), leaf, top, root, "".join(own + above), "own")
                  for g, (top, inner), above in zip(names, trees, ways, strict=True)
                  for (*_, leaf), own in zip(sorted(groups[g]), inner, strict=True))
    assert sorted((str(r.lang), r.leaf, r.subroot, r.root, r.beside, r.tree) for r in got) == want
    assert {r.folded for r in got} == {root}


def test_empty_table_and_altered_rows(spark):
    table = spark.createDataFrame([(i, "x", f"text {i}") for i in range(20)], "id long, lang string, text string")
    rows = table.select("id", "lang", manifest.leaf(F.col("id"), F.col("text")).alias("leaf"))
    assert manifest.prove(rows.limit(0), "lang", "id").collect() == []
    other = manifest.leaf(F.col("id"), F.upper(F.lit("text 3")))
    proved = manifest.prove(rows, "lang", "id").select("root", manifest.fold(other, F.col("path")).alias("folded"))
    assert all(r.root != r.folded for r in proved.collect())


def test_leaves_tell_values_apart(spark):
    rows = [(None, ""), ("", None), ("1:a", ""), ("a", "b"), ("ab", ""), ("é", "-")]
    table = spark.createDataFrame(rows, "a string, b string").select(manifest.leaf(F.col("a"), F.col("b")).alias("leaf"))
    got = [r.leaf for r in table.collect()]
    written = ["-0:", "0:-", "3:1:a0:", "1:a1:b", "2:ab0:", "2:é1:-"]
    assert got == [digest(w) for w in written]
