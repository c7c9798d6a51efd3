"""Streaming jobs give the same rows as their batch forms once all input is taken."""

from __future__ import annotations

import os
from collections import Counter

from rowtide.plans import streams, topics


def _rows(df, cols):
    return Counter(tuple(repr(v) for v in r) for r in df.select(*cols).collect())


def test_tail_stream_shows_every_decoded_record(spark, data_root):
    folder = os.path.join(data_root, "odd")
    batch = topics.decode_by_id(spark, folder)
    shown = streams.tail_stream(spark, folder)
    assert _rows(shown, batch.columns) == _rows(batch, batch.columns)


def test_changelog_stream_matches_batch_decoding(spark, data_root):
    folder = os.path.join(data_root, "odd")
    log = streams.ingest_changelog(spark, folder)
    batch = topics.flatten_images(spark, folder)
    cols = [f"`{c}`" for c in log.columns if c != "processing_time"]
    latest = topics.decode_latest(spark, folder).where("ok").count()
    shown, want = _rows(log, cols), _rows(batch, cols)
    filled = {row: n for row, n in shown.items() if set(row) != {"None"}}
    assert sum(filled.values()) == latest > 0
    assert all(n <= want[row] for row, n in filled.items())
    records = spark.read.parquet(os.path.join(folder, "topic_records.parquet"))
    assert sum(shown.values()) == records.where("topic LIKE '%.shop.customers'").count()


def test_delta_changelog_fails_clearly_without_the_format(spark, data_root):
    import pytest

    try:
        spark.read.format("delta").load("/nonexistent-path-for-probe")
    except Exception as exc:
        if "DATA_SOURCE_NOT_FOUND" not in str(exc):
            pytest.skip("the Delta format is installed")
    with pytest.raises(streams.MissingFormat, match="delta"):
        streams.write_delta_changelog(spark, os.path.join(data_root, "odd"))


def test_streamed_replica_equals_batch_latest_state(spark, data_root, tmp_path):
    from rowtide.operators import changes as ch
    from rowtide.operators import replica
    from rowtide.plans.inputs import registry
    from rowtide.streaming import changelog, sinks

    folder = os.path.join(data_root, "odd")
    arrivals = str(tmp_path / "topic")
    spark.read.parquet(os.path.join(folder, "topic_records.parquet")).repartition(5).write.parquet(
        arrivals)
    reg = registry(spark, folder)
    stream = changelog.topic_stream(spark, arrivals, ch.CUSTOMERS, max_files_per_trigger=1)
    keys = ["server", "id"]
    query = sinks.upsert_replica(ch.changes(stream, reg, ch.CUSTOMERS), str(tmp_path / "replica"),
                                 str(tmp_path / "checkpoint"), keys, fold_every=2)
    sinks.drain(query)
    got = sinks.read_replica(spark, str(tmp_path / "replica"), keys)
    want = replica.latest_state(ch.changes(spark.read.parquet(arrivals), reg, ch.CUSTOMERS), keys)
    cols = want.columns
    assert _rows(got, cols) == _rows(want, cols)
    left = [r[0] for r in spark.read.parquet(str(tmp_path / "replica" / "changes")).select("batch_id").distinct().collect()]
    assert min(left) == 2 and sinks.last_fold(spark, str(tmp_path / "replica"))[0] == 3  # batches 0 and 1 are in both bases


def test_replica_survives_a_replay_and_another_fold_setting(spark, tmp_path):
    from rowtide.streaming import sinks

    shape = "id int, seq long, op string, after struct<id:int,name:string>"
    batches = [[(i, 1, "c", (i, "first")) for i in range(200)], [(7, 2, "u", (7, "second"))],
               [(7, 2, "u", (7, "second")), (8, 3, "d", None)], [(9, 4, "u", (9, "late")), (7, 1, "c", (7, "first"))]]
    source, replica = str(tmp_path / "in"), str(tmp_path / "replica")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, shape).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(shape).parquet(source)
        sinks.drain(sinks.upsert_replica(stream, replica, str(tmp_path / "checkpoint"), ["id"], fold_every=(3, 2, 1, 5)[i]))
    got = {r.id: r.name for r in sinks.read_replica(spark, replica, ["id"]).collect()}
    assert got == {i: {7: "second", 9: "late"}.get(i, "first") for i in range(200) if i != 8}
    assert spark.read.parquet(replica + "/changes").where("batch_id = 1").count() == 1


def test_change_activity_stream_counts_each_change_once(spark, data_root):
    from pyspark.sql import functions as F

    from rowtide.plans.inputs import all_changes

    folder = os.path.join(data_root, "odd")
    streamed = {(r["window_start"], r["topic"], r["op"]): r["changes"]
                for r in streams.change_activity(spark, folder).collect()}
    once = all_changes(spark, folder).dropDuplicates(["topic", "id", "seq"])
    hours = once.withColumn("h", F.window(F.timestamp_millis("ts_ms"), "1 hour").start)
    batch = {(r["h"], r["topic"], r["op"]): r["n"]
             for r in hours.groupBy("h", "topic", "op").agg(F.count("*").alias("n")).collect()}
    assert streamed == batch


def test_dedupe_stream_keeps_first_delivery_and_counts_rows(spark, data_root):
    from rowtide.plans.inputs import all_changes

    folder = os.path.join(data_root, "odd")
    got = {(r["topic"], r["id"], r["seq"]): (r["partition"], r["offset"], r["op"],
                                             r["deliveries"])
           for r in streams.dedupe_changes(spark, folder).collect()}
    want = {}
    for r in all_changes(spark, folder).collect():
        k = (r["topic"], r["id"], r["seq"])
        first, n = want.get(k, ((r["partition"], r["offset"], r["op"]), 0))
        if (r["partition"], r["offset"]) < first[:2]:
            first = (r["partition"], r["offset"], r["op"])
        want[k] = (first, n + 1)
    assert got == {k: (*f, n) for k, (f, n) in want.items()}


def test_edit_sessions_match_gap_rule(spark, data_root):
    import datetime as dt

    from rowtide.plans.inputs import all_changes

    folder = os.path.join(data_root, "odd")
    gap = 30 * 60 * 1000
    got = {(r["topic"], r["id"], r["session_start"], r["session_end"], r["changes"])
           for r in streams.edit_sessions(spark, folder).collect()}
    times = {}
    for r in all_changes(spark, folder).dropDuplicates(["topic", "id", "seq"]).collect():
        times.setdefault((r["topic"], r["id"]), []).append(r["ts_ms"])

    def ts(ms):
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)

    want = set()
    for (topic, key), values in times.items():
        values.sort()
        start, last, n = values[0], values[0], 1
        for v in values[1:]:
            if v - last < gap:
                last, n = v, n + 1
                continue
            want.add((topic, key, ts(start), ts(last + gap), n))
            start, last, n = v, v, 1
        want.add((topic, key, ts(start), ts(last + gap), n))
    assert got == want


def test_order_intake_windows(spark, data_root):
    import datetime as dt

    from rowtide.operators import changes as ch
    from rowtide.plans.inputs import order_changes

    folder = os.path.join(data_root, "odd")
    out = streams.order_intake_stream(spark, folder)
    assert dict(out.dtypes)["amount_sum"] == "double"
    got = {(r["window_start"], r["server"]): (r["new_orders"], r["amount_sum"])
           for r in out.collect()}
    want = {}
    for r in ch.distinct_changes(order_changes(spark, folder)).where("op = 'c'").collect():
        start = r["ts_ms"] - r["ts_ms"] % (15 * 60 * 1000)
        k = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=start), r["server"])
        n, total = want.get(k, (0, None))
        amount = r["after"]["amount"]
        if amount is not None:
            total = (total or 0.0) + float(amount)
        want[k] = (n + 1, total)
    assert set(got) == set(want)
    for k, (n, total) in want.items():
        assert got[k][0] == n
        assert (got[k][1] is None) == (total is None)
        if total is not None:
            assert abs(got[k][1] - total) < 1e-6 * max(1.0, abs(total))


def test_error_trend_counts_each_position_once(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = {(r.hour, r.topic, r.schema_id): (r.errors, r.messages) for r in streams.decode_error_trend(spark, folder).collect()}
    seen, want = set(), {}
    from rowtide.operators import changes as ch
    from rowtide.plans.inputs import records, registry

    for r in ch.decode_changes(records(spark, folder), registry(spark, folder), None).where("value is not null").collect():
        if (r.topic, r.partition, r.offset) not in seen:
            seen.add((r.topic, r.partition, r.offset))
            key = (r.timestamp.replace(minute=0, second=0, microsecond=0), r.topic,
                   None if r.error in ("too_short", "bad_magic") else r.schema_id)
            errors, messages = want.get(key, (0, 0))
            want[key] = (errors + (r.error is not None), messages + 1)
    assert got == {k: v for k, v in want.items() if v[0]} and len(got) > 3
