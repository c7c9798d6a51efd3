"""Streamed product totals equal those over the last change of every order, after each run."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

from rowtide.streaming import sales, sinks

SHAPE = "server string, id int, seq long, op string, after struct<product_id:int,amount:double>"


def totals(changes):
    last = {}
    for server, i, seq, op, after in changes:
        if (server, i) not in last or seq > last[server, i][0]:
            last[server, i] = (seq, op, after)
    groups = defaultdict(list)
    for (server, _), (_, op, after) in last.items():
        if op != "d":
            groups[server, after[0]].append(after[1])
    return {k: (len(v), sum((Decimal(str(a)) for a in v if a is not None), Decimal(0))
                if any(a is not None for a in v) else None) for k, v in groups.items()}


def test_totals_follow_changes_deletes_and_replays(spark, tmp_path):
    rng = random.Random(8)
    changes = []
    for i in range(60):
        for seq in range(rng.randrange(1, 6)):
            gone = rng.random() < 0.2
            after = None if gone else (rng.choice([None, 1, 2, 3]), rng.choice([None, 10.25, 3.5, -1.0]))
            changes.append((rng.choice("ab") if i > 50 else "a", i, seq, "d" if gone else "u", after))
    changes += rng.choices(changes, k=30)  # deliveries made up for the test: repeated and out of order
    rng.shuffle(changes)
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for run in range(3):
        part = changes[run * 90:(run + 1) * 90]
        spark.createDataFrame(part, SHAPE).repartition(2).write.mode("append").parquet(source)
        stream = spark.readStream.schema(SHAPE).option("maxFilesPerTrigger", 1).parquet(source)
        sinks.drain(sales.keep_totals(stream, out, str(tmp_path / "checkpoint")))
        got = {(r.server, r.product_id): (r.orders, r.revenue) for r in sales.read_totals(spark, out).collect()}
        assert got == totals(changes[:(run + 1) * 90])
    newest = sinks.newest_batch(spark, out)
    before = {tuple(r) for r in sales.read_totals(spark, out, below=newest).collect()}
    assert before and newest >= 5


def test_a_batch_costs_no_call_per_order(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    orders = [(None if i % 50 == 0 else "a", None if i % 75 == 0 else i, 1, "c", (i % 3, 0.5)) for i in range(300)]
    spark.createDataFrame(orders, SHAPE).write.parquet(source)
    later = [(server, i, 2, "u", (7, 1.0)) for server, i, *_ in orders if server is None or i is None]
    for more in ([], later):
        if more:
            spark.createDataFrame(more, SHAPE).write.mode("append").parquet(source)
        query = sales.keep_totals(spark.readStream.schema(SHAPE).parquet(source), out, str(tmp_path / "checkpoint"))
        sinks.drain(query)
        assert all(not p["stateOperators"] for p in query.recentProgress)  # shares lie in tables, merged by Spark
    got = {(r.server, r.product_id): (r.orders, r.revenue) for r in sales.read_totals(spark, out).collect()}
    assert got == totals(orders + later)
