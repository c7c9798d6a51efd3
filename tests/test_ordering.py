"""Range-split neighbour lookups equal plain per-key windows, across range boundaries."""

from __future__ import annotations

import random

from rowtide.operators import ordering, quality


def _rows(seed=9):
    rnd = random.Random(seed)
    rows, used = [], set()
    for _ in range(600):
        key = "hot" if rnd.random() < 0.35 else f"k{rnd.randint(0, 12)}"
        pos = rnd.randint(0, 200)
        if (key, pos) in used:
            continue
        used.add((key, pos))
        rows.append((key, pos, rnd.randint(-50, 50)))
    return rows


def test_with_neighbors_matches_sorted_lists(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, pos bigint, v int")
    out = ordering.with_neighbors(df, ["k"], "pos", ["v"], width=7).collect()
    got = {(r["k"], r["pos"]): (tuple(r["prev"]) if r["prev"] else None,
                                tuple(r["next"]) if r["next"] else None) for r in out}
    want = {}
    by_key = {}
    for k, pos, v in rows:
        by_key.setdefault(k, []).append((pos, v))
    for k, items in by_key.items():
        items.sort()
        for i, (pos, _) in enumerate(items):
            want[(k, pos)] = (items[i - 1] if i > 0 else None,
                              items[i + 1] if i + 1 < len(items) else None)
    assert got == want


def test_with_prior_max_matches_running_maximum(spark):
    rows = _rows(seed=4)
    df = spark.createDataFrame(rows, "k string, pos bigint, v int")
    out = ordering.with_prior_max(df, ["k"], "pos", "v", "m", width=5).collect()
    got = {(r["k"], r["pos"]): r["m"] for r in out}
    want = {}
    for k, pos, _ in rows:
        earlier = [v for k2, p2, v in rows if k2 == k and p2 < pos]
        want[(k, pos)] = max(earlier) if earlier else None
    assert got == want


def test_offset_gaps_across_ranges(spark):
    offsets = [0, 1, 2, 5, 6, 20, 21, 22, 40, 41, 41, 90]
    df = spark.createDataFrame([("t", 0, o) for o in offsets] + [("t", 1, 7), ("t", 1, 9)],
                               "topic string, partition int, offset bigint")
    got = sorted(tuple(r) for r in quality.offset_gaps(df, width=4).collect())
    assert got == [("t", 0, 3, 4, 2), ("t", 0, 7, 19, 13), ("t", 0, 23, 39, 17),
                   ("t", 0, 42, 89, 48), ("t", 1, 8, 8, 1)]
