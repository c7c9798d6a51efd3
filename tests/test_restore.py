"""Restored tables, erased persons, undone periods, outages and table comparison."""

from __future__ import annotations

import datetime as dt
import os

from rowtide.operators import compare, corrections, outages
from rowtide.plans import restore

IMAGE = "struct<id:int,name:string,email:string,updated_at:string>"


def test_orders_follow_a_customer_that_was_set_aside(spark, tmp_path):
    t = "2026-03-04T10:22:31Z"
    customers = spark.createDataFrame(
        [("s", 1, "ok", None, None, t, None), ("s", 2, None, None, None, t, t), ("s", 3, "x" * 256, "é" * 255, None, t, t),
         ("s", 4, "time", None, None, "yesterday", t)],
        "server string, id int, name string, address string, phone_number string, created_at string, updated_at string")
    products = spark.createDataFrame([("s", 1, "p", 2.0), ("z", 2, "p", 2.0), ("s", 3, "p", 1e9)],
                                     "server string, id int, name string, price double").selectExpr(
        "*", "timestamp'2026-03-01' AS created_at", "timestamp'2026-03-01' AS updated_at")
    orders = [(1, 1, 1, t, 2.345), (2, None, None, None, None), (3, 2, 1, t, 1.0), (4, 3, 1, t, 1.0), (5, 4, 1, t, 1.0),
              (6, 9, 2, t, 1.0), (7, 1, 3, t, 1.0), (8, 1, 1, t, 1e8), (9, 1, 1, "2026-13-01", 1.0), (10, 1, 1, "2026-03-04 1", -1.005)]
    orders = spark.createDataFrame([("s", *o, t, t) for o in orders], "server string, id int, customer_id int, product_id int, "
                                   "order_date string, amount double, created_at string, updated_at string")
    target = str(tmp_path / "shop")
    restore.restore_tables(customers, products, orders, target)
    read = {n: spark.read.parquet(os.path.join(target, n)) for n in ("customers", "products", "orders", "set_aside")}
    assert {r.id for r in read["customers"].collect()} == {1}
    assert {(r.server, r.id) for r in read["products"].collect()} == {("s", 1), ("z", 2)}
    kept = {r.id: r for r in read["orders"].collect()}
    assert set(kept) == {1, 2}
    assert str(kept[1].amount) == "2.35" and kept[1].order_date == dt.datetime(2026, 3, 4, 10, 22, 31)
    aside = {(r.tbl, r.id): r.reason for r in read["set_aside"].collect()}
    assert len(aside) == read["set_aside"].count() == 3 + 1 + 8
    assert aside["orders", 3] == aside["orders", 5] == "customer_id without a row"
    assert aside["orders", 6] == "customer_id without a row, product_id without a row"
    assert aside["orders", 9] == "order_date not_a_time" and aside["customers", 2] == "name not_null"


def test_persons_are_erased_up_to_their_last_delete(spark):
    rows = [("t", 1, 1, "c", None, (1, "Ann", "a@x", "1")), ("t", 1, 5, "d", (1, "Ann", "a@x", "2"), None),
            ("t", 1, 3, "u", (1, "Ann", "a@x", "1"), (1, "Ann", "a@x", "2")),  # arrives after the delete
            ("t", 1, 8, "c", None, (1, "Bob", None, "3")), ("u", 1, 2, "c", None, (1, "Eve", "e@x", "1")),
            ("t", 1, 5, "d", (1, "Ann", "a@x", "2"), None)]
    changes = spark.createDataFrame(rows, f"topic string, id int, seq long, op string, before {IMAGE}, after {IMAGE}")
    got = corrections.erase_deleted(changes, ["topic", "id"]).collect()
    assert len(got) == len(rows)
    for r in got:
        old = r.topic == "t" and r.seq <= 5
        assert r.erased == old
        for image in filter(None, (r.before, r.after)):
            assert image.id == 1 and image.updated_at
            assert (image.name is None) == old and (image.email is None or not old)
        assert (r.before is None) == (r.op == "c") and (r.after is None) == (r.op == "d")


def test_a_period_is_rolled_back(spark):
    def image(i, name):
        return name and (i, name, None, "t")

    steps = {  # id: (seq, ts_ms, name before, name after); the period is 100 to 199
        1: [(1, 50, None, "a"), (2, 120, "a", "b"), (3, 130, "b", "c")], 2: [(1, 100, None, "a")],
        3: [(1, 50, None, "a"), (2, 199, "a", None)], 4: [(1, 50, None, "a"), (2, 150, "a", "b"), (3, 160, "b", "a")],
        5: [(1, 50, None, "a"), (2, 150, "a", "b"), (3, 200, "b", "c")], 6: [(1, 99, None, "a"), (2, 200, "a", "b")]}
    rows = [("s", i, seq, ms, image(i, a), image(i, b)) for i, changes in steps.items() for seq, ms, a, b in changes] * 2
    changes = spark.createDataFrame(rows, f"server string, id int, seq long, ts_ms long, before {IMAGE}, after {IMAGE}")
    got = {r.id: (r.op, r.before and r.before.name, r.after and r.after.name, r.changed_since)
           for r in corrections.roll_back(changes, ["server", "id"], 100, 200).collect()}
    assert got == {1: ("u", "c", "a", False), 2: ("d", "a", None, False), 3: ("c", None, "a", False), 5: ("u", "b", "a", True)}


def test_outages_match_trying_every_silence(spark):
    import random
    rng = random.Random(2)
    minute = 60_000
    rows = []
    for i in range(400):
        done = rng.randrange(0, 3000) * minute
        sent = done + rng.randrange(1, 50_000)
        for start, end in ((500, 640), (900, 905), (1400, 3005)):  # capture stood still, in minutes
            if start * minute <= sent < end * minute:
                sent = end * minute + rng.randrange(1000)
        rows.append((rng.choice(["a", "b"]), "t", i, 1, done, sent))
    rows += [(s, t, i, q, done, sent + 7 * minute) for s, t, i, q, done, sent in rows[:40]]
    changes = spark.createDataFrame(rows, "server string, topic string, id int, seq long, ts_ms long, sent long").selectExpr(
        "*", "timestamp_millis(sent) AS timestamp")
    first, want = {}, set()
    for server, _, i, _, done, sent in rows:
        first[server, i] = (done, min(sent, first.get((server, i), (0, sent))[1]))
    for server in "ab":
        times = sorted({r[5] for r in rows if r[0] == server})
        for a, b in zip(times, times[1:], strict=False):
            held = [(c, f) for (s, _), (c, f) in first.items() if s == server and a < c < b and f >= b]
            if any(b - c > 10 * minute for c, _ in held):
                want.add((server, a, b, len(held), max(f - c for c, f in held)))
    got = {(r.server, r.a, r.b, r.held_back, r.longest_wait_ms) for r in outages.capture_outages(changes).selectExpr(
        "*", "unix_millis(silent_from) AS a", "unix_millis(silent_to) AS b").collect()}
    assert got == want and len(want) >= 4


def test_tables_are_compared_row_by_row(spark):
    shape = "k int, a string, b int"
    should = spark.createDataFrame([(1, "x", 1), (2, "x", 1), (3, "x", None), (4, "x", None), (None, "x", 1), (6, None, 1)], shape)
    found = spark.createDataFrame([(1, "x", 1), (3, "x", None), (3, "x", None), (4, "x ", None), (5, "x", 1), (6, None, 1),
                                   (6, None, 1), (7, None, None), (7, None, None)], shape)
    got = {(r.k, r.problem, r.found_rows) for r in compare.differing_rows(should, found, ["k"]).collect()}
    assert got == {(2, "missing", 0), (None, "missing", 0), (3, "repeated", 2), (4, "different", 1), (5, "extra", 1),
                   (6, "repeated", 2), (7, "extra", 2)}
    assert compare.differing_rows(should, should, ["k"]).collect() == []
