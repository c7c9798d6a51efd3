"""Shards of equal size against a plain best-fit search."""

from __future__ import annotations

import random
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from rowtide.llm import sharding


@given(st.lists(st.integers(0, 50), max_size=120), st.sampled_from([None, 1, 5]))
def test_best_fit_decreasing_equals_linear_search(sizes, shards):
    rooms = [40] * (shards or 0)
    got = sharding.best_fit_decreasing(sizes, 40, shards)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fitting = [r for r in rooms if r >= sizes[i]]
        if fitting or shards:
            assert rooms[got[i]] == (min(fitting) if fitting else max(rooms))
        else:
            assert got[i] == len(rooms)
            rooms.append(40)
        rooms[got[i]] -= sizes[i]


def test_groups_stay_together_in_even_shards(spark):
    rng = random.Random(4)
    rows = [(i, rng.randrange(1, 900), rng.randrange(700)) for i in range(5000)] + [(9, 5, 3), (9, 5, 3), (None, 1, 2)]
    table = spark.createDataFrame(rows, "doc_id long, size long, group long").repartition(5)
    got = sharding.shard_rows(table, shards=8).collect()
    shards, sizes, slots = defaultdict(set), defaultdict(int), defaultdict(list)
    for r in got:
        shards[r.group].add(r.shard)
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(got) == len(rows) and all(len(s) == 1 for s in shards.values())
    assert len(sizes) == 8 and max(sizes.values()) < 1.01 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_rows(table.limit(0)).collect() == []


def test_fixed_capacity_opens_few_shards(spark):
    table = spark.createDataFrame([(i, 10 + i % 50) for i in range(1000)], "group long, size long")
    got = sharding.shard_rows(table, shards=None, capacity=500).groupBy("shard").sum("size").collect()
    assert max(r[1] for r in got) <= 500 and len(got) <= sum(10 + i % 50 for i in range(1000)) // 500 + 2
