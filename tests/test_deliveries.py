"""Approximate delivery statistics stay within their stated error of the exact values."""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from rowtide.plans import deliveries
from rowtide.plans.inputs import all_changes
from rowtide.operators.quality import utc_day_of_ms


def test_lag_quantiles_are_present_values_near_the_exact_rank(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    lags = {}
    for r in deliveries._lagged(spark, folder).select("topic", "lag_ms").collect():
        lags.setdefault(r["topic"], []).append(r["lag_ms"])
    for r in deliveries.approx_lag_quantiles(spark, folder).collect():
        values = sorted(lags[r["topic"]])
        n = len(values)
        assert r["deliveries"] == n
        for q, got in ((0.5, r["p50_ms"]), (0.95, r["p95_ms"]), (0.99, r["p99_ms"])):
            assert got in values
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(k - exact) for k in ranks) <= 0.01 * n + 1


def test_changed_keys_estimate_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = {(r["topic"], r["day"]): (r["changes"], r["keys"]) for r in
             all_changes(spark, folder).withColumn("day", utc_day_of_ms(F.col("ts_ms")))
             .groupBy("topic", "day").agg(F.count_distinct("id", "seq").alias("changes"),
                                          F.count_distinct("id").alias("keys")).collect()}
    got = deliveries.approx_changed_keys_daily(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        changes, keys = exact[(r["topic"], r["day"])]
        assert r["changes"] == changes
        assert abs(r["approx_keys"] - keys) <= 0.05 * keys


def test_changed_keys_are_sketched_per_day_only(spark, data_root):
    df = deliveries.approx_changed_keys_daily(spark, os.path.join(data_root, "sf0.001"))
    steps = df._jdf.queryExecution().executedPlan().toString().splitlines()
    sketched = [s for s in steps if "approx_count_distinct" in s and "keys=[" in s]
    assert sketched and not any("seq#" in s.split("keys=[")[1].split("]")[0] for s in sketched)


def test_tombstone_checks_match_brute_force(spark, data_root):
    from rowtide.functions import serde
    from rowtide.plans.inputs import records, registry

    folder = os.path.join(data_root, "odd")
    position = ("topic", "partition", "offset")
    ops = {tuple(r[c] for c in position): r["op"] for r in all_changes(spark, folder).select(*position, "op").collect()}
    keyed = serde.decode_keys(records(spark, folder), registry(spark, folder))
    msgs = {}
    for r in keyed.select(*position, "key_id", F.col("value").isNull().alias("empty")).collect():
        at = tuple(r[c] for c in position)
        msgs[at] = (r["key_id"], "tombstone" if r["empty"] else ops.get(at, "undecodable"))
    logs = {}
    for (topic, part, off), (key, kind) in msgs.items():
        if key is not None:
            logs.setdefault((topic, part, key), []).append((off, kind))
    want = set()
    for (topic, part, key), log in logs.items():
        log.sort()
        for i, (off, kind) in enumerate(log):
            nxt = log[i + 1][1] if i + 1 < len(log) else None
            prv = log[i - 1][1] if i else None
            if kind == "d" and nxt != "tombstone":
                want.add((topic, part, off, key, "delete_without_tombstone"))
            if kind == "tombstone" and prv != "d":
                want.add((topic, part, off, key, "orphan_tombstone"))
    got = {tuple(r) for r in deliveries.tombstone_checks(spark, folder).select(
        "topic", "partition", "offset", "id", "problem").collect()}
    assert got == want and want


def test_out_of_order_changes_match_brute_force(spark, data_root):
    folder = os.path.join(data_root, "odd")
    logs = {}
    seen = set()
    for r in all_changes(spark, folder).collect():
        pos = (r["topic"], r["partition"], r["offset"])
        if pos in seen:
            continue
        seen.add(pos)
        logs.setdefault((r["topic"], r["partition"], r["id"]), []).append((r["offset"], r["seq"]))
    want = set()
    for (topic, part, key), log in logs.items():
        top = None
        for off, seq in sorted(log):
            if top is not None and seq <= top:
                want.add((topic, part, off, key, seq, top))
            top = seq if top is None else max(top, seq)
    got = {tuple(r) for r in deliveries.out_of_order_changes(spark, folder).select(
        "topic", "partition", "offset", "id", "seq", "max_prior_seq").collect()}
    assert got == want and want


def test_late_and_redelivered_changes_match_brute_force(spark, data_root):
    folder = os.path.join(data_root, "odd")
    seen, rows = set(), []
    for r in deliveries._lagged(spark, folder).collect():
        pos = (r["topic"], r["partition"], r["offset"])
        if pos not in seen:
            seen.add(pos)
            rows.append(r)
    first = {}
    offsets = {}
    for r in rows:
        k = (r["topic"], r["id"], r["seq"])
        first[k] = min(first.get(k, r["offset"]), r["offset"])
        offsets.setdefault(k, set()).add(r["offset"])
    want_late = {(r["topic"], r["partition"], r["offset"], r["lag_ms"],
                  r["offset"] > first[(r["topic"], r["id"], r["seq"])])
                 for r in rows if r["lag_ms"] > 600_000}
    got_late = {(r["topic"], r["partition"], r["offset"], r["lag_ms"], r["redelivery"])
                for r in deliveries.late_arrivals(spark, folder).collect()}
    assert got_late == want_late
    want_again = {k: (len(v), min(v), max(v)) for k, v in offsets.items() if len(v) >= 2}
    got_again = {(r["topic"], r["id"], r["seq"]): (r["deliveries"], r["first_offset"],
                                                   r["last_offset"])
                 for r in deliveries.redelivered_changes(spark, folder).collect()}
    assert got_again == want_again


def test_lag_stats_count_every_partition(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    want = {}
    seen = set()
    for r in all_changes(spark, folder).select("topic", "partition", "offset", "ts_ms",
                                               F.unix_millis("timestamp").alias("at")).collect():
        if (r["topic"], r["partition"], r["offset"]) not in seen:
            seen.add((r["topic"], r["partition"], r["offset"]))
            want.setdefault((r["topic"], r["ts_ms"] // 86_400_000), []).append(r["at"] - r["ts_ms"])
    got = {(r["topic"], (r["day"] - dt.date(1970, 1, 1)).days): r for r in
           deliveries.replication_lag_stats(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, lags in want.items():
        assert (got[k]["deliveries"], got[k]["max_lag_ms"], got[k]["min_lag_ms"]) == (len(lags), max(lags), min(lags))
        assert math.isclose(got[k]["avg_lag_ms"], sum(lags) / len(lags))
