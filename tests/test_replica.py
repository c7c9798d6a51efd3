"""Replica and history operators against brute-force versions on hand-built changes."""

from __future__ import annotations

import random

from rowtide.operators import changes, replica

IMAGE = "struct<id:int,name:string>"
SCHEMA = (f"topic string, partition int, offset bigint, server string, id int, op string, "
          f"seq bigint, ts_ms bigint, before {IMAGE}, after {IMAGE}")


def _changes(n_keys: int = 30, seed: int = 7):
    """Random change histories per key, then shuffled, with repeats and a hot key."""
    rnd = random.Random(seed)
    rows, offset = [], 0
    for key in range(n_keys):
        steps = 200 if key == 0 else rnd.randint(1, 6)
        live, name = False, None
        for seq in range(steps):
            if not live:
                op, before, name = "c", None, f"n{key}-{seq}"
                after, live = (key, name), True
            elif rnd.random() < 0.25:
                op, before, after, live = "d", (key, name), None, False
            else:
                new = name if rnd.random() < 0.2 else f"n{key}-{seq}"
                op, before, after, name = "u", (key, name), (key, new), new
            row = ("s.shop.customers", key % 3, offset, "s", key, op, seq * 10,
                   1_000_000 + seq * 60_000, before, after)
            rows.append(row)
            if rnd.random() < 0.1:
                rows.append(row)
                rows.append(row[:1] + (row[1], offset + 100_000) + row[3:])
            offset += 1
    rnd.shuffle(rows)
    return rows


def _latest_brute(rows):
    last = {}
    for r in rows:
        k = (r[3], r[4])
        if k not in last or r[6] > last[k][6]:
            last[k] = r
    return {(k[0], k[1], r[9][1]) for k, r in last.items() if r[5] != "d"}


def test_latest_state_matches_brute_force(spark):
    rows = _changes()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {(r["server"], r["id"], r["name"]) for r in replica.latest_state(df).collect()}
    assert got == _latest_brute(rows)


def test_latest_state_as_of_ignores_later_changes(spark):
    rows = _changes(seed=11)
    cut = 1_000_000 + 3 * 60_000
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r["server"], r["id"], r["name"])
           for r in replica.latest_state(df, as_of_ms=cut).collect()}
    assert got == _latest_brute([r for r in rows if r[7] <= cut])


def test_row_history_versions_and_intervals(spark):
    rows = _changes(seed=3)
    df = changes.distinct_changes(spark.createDataFrame(rows, SCHEMA))
    got = {(r["id"], r["seq"], r["valid_from"].timestamp() * 1000 if r["valid_from"] else None,
            r["valid_to"].timestamp() * 1000 if r["valid_to"] else None, r["is_current"])
           for r in replica.row_history(df).collect()}
    per_key = {}
    for r in {x[3:] for x in rows}:
        per_key.setdefault(r[1], []).append(r)
    want = set()
    for key, hist in per_key.items():
        hist.sort(key=lambda r: r[3])
        for i, r in enumerate(hist):
            if r[2] == "d":
                continue
            nxt = hist[i + 1][4] if i + 1 < len(hist) else None
            want.add((key, r[3], float(r[4]), float(nxt) if nxt is not None else None,
                      nxt is None))
    assert got == want


def test_daily_states_equal_end_of_day_replicas(spark):
    rows = [r[:7] + (r[7] * 600 + 1_772_000_000_000,) + r[8:] for r in _changes(seed=21)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(str(r["day"]), r["server"], r["id"], r["name"])
           for r in replica.daily_states(df).collect()}
    day_ms = 86_400_000
    first, last = min(r[7] for r in rows) // day_ms, max(r[7] for r in rows) // day_ms
    import datetime as dt

    want = set()
    for d in range(first, last + 1):
        day = (dt.date(1970, 1, 1) + dt.timedelta(days=d)).isoformat()
        cut = (d + 1) * day_ms - 1
        want |= {(day, *row) for row in _latest_brute([r for r in rows if r[7] <= cut])}
    assert got == want


AUDIT_IMAGE = "struct<id:int,name:string,note:string,updated_at:string>"


def test_column_changes_and_noop_updates(spark):
    rows = [
        ("t", 1, 1, 10, (1, "a", None, "u1"), (1, "A", None, "u2")),
        ("t", 1, 2, 20, (1, "A", None, "u2"), (1, "A", None, "u3")),
        ("t", 1, 3, 30, (1, "A", None, "u3"), (1, "A", None, "u3")),
        ("t", 2, 1, 10, (2, "b", "x", "u1"), (2, "b", None, "u1")),
        ("t", 2, 2, 20, (2, "b", None, "u1"), (2, "b ", "", "u1")),
    ]
    df = spark.createDataFrame(rows, f"topic string, id int, seq bigint, ts_ms bigint, "
                                     f"before {AUDIT_IMAGE}, after {AUDIT_IMAGE}")
    got = {(r["id"], r["seq"], r["column_name"], r["old_value"], r["new_value"])
           for r in replica.column_changes(df).collect()}
    assert got == {(1, 1, "name", "a", "A"), (1, 1, "updated_at", "u1", "u2"),
                   (1, 2, "updated_at", "u2", "u3"), (2, 1, "note", "x", None),
                   (2, 2, "name", "b", "b "), (2, 2, "note", None, "")}
    noops = {(r["id"], r["touches"], r["nones"], r["updates"])
             for r in replica.noop_updates(df).collect()}
    assert noops == {(1, 1, 1, 3)}


def test_customer_lifecycle_matches_brute_force(spark):
    rows = _changes(seed=13)
    df = changes.distinct_changes(spark.createDataFrame(rows, SCHEMA))
    got = {(r["id"], r["first_seen"].timestamp() * 1000, r["last_change"].timestamp() * 1000,
            r["versions"], r["deletes"], r["reinserts"], r["live"])
           for r in replica.customer_lifecycle(df).collect()}
    per_key = {}
    for r in {x[3:] for x in rows}:
        per_key.setdefault(r[1], []).append(r)
    want = set()
    for key, hist in per_key.items():
        hist.sort(key=lambda r: r[3])
        ops = [r[2] for r in hist]
        reinserts = sum(1 for i, op in enumerate(ops) if op == "c" and i and ops[i - 1] == "d")
        want.add((key, float(min(r[4] for r in hist)), float(max(r[4] for r in hist)),
                  sum(op in "rcu" for op in ops), ops.count("d"), reinserts, ops[-1] != "d"))
    assert got == want
    assert any(w[5] > 0 for w in want)


def test_apply_timestamps_defaults_and_refreshes(spark):
    from rowtide.functions import envelope

    image = "struct<id:int,name:string,created_at:string,updated_at:string>"
    ts = 1772841600000  # 2026-03-07T00:00:00Z
    clock = "2026-03-07T00:00:00Z"
    rows = [
        (1, "c", None, (1, "a", None, None)),
        (2, "c", None, (2, "b", "2026-01-01T00:00:00Z", None)),
        (3, "u", (3, "c", "t0", "t1"), (3, "C", "t0", "t1")),
        (4, "u", (4, "d", "t0", "t1"), (4, "D", "t0", "t2")),
        (5, "u", (5, "e", "t0", "t1"), (5, "e", "t0", "t2")),
        (6, "u", (6, "f", None, None), (6, "f", None, None)),
        (7, "u", (7, None, "t0", "t1"), (7, "", "t0", "t1")),
    ]
    df = spark.createDataFrame([(i, op, ts, b, a) for i, op, b, a in rows],
                               f"id int, op string, ts_ms bigint, before {image}, after {image}")
    got = {r["id"]: tuple(r["after"]) for r in envelope.apply_timestamps(df).collect()}
    assert got == {
        1: (1, "a", clock, clock),
        2: (2, "b", "2026-01-01T00:00:00Z", clock),
        3: (3, "C", "t0", clock),
        4: (4, "D", "t0", "t2"),
        5: (5, "e", "t0", "t2"),
        6: (6, "f", None, None),
        7: (7, "", "t0", clock),
    }
