"""As-of join against a brute-force match on random rows with a hot key and null keys."""

from __future__ import annotations

import random

from rowtide.operators import asof


def test_asof_join_matches_brute_force(spark):
    rnd = random.Random(5)
    right = []
    for seq in range(400):
        key = 0 if rnd.random() < 0.4 else rnd.randint(1, 8)
        right.append((key, rnd.randint(0, 20) * 1000, seq, f"v{seq}"))
    left = [(None if rnd.random() < 0.05 else (0 if rnd.random() < 0.4 else rnd.randint(1, 9)),
             rnd.randint(0, 20) * 1000, i) for i in range(300)]
    rdf = spark.createDataFrame(right, "k int, t bigint, seq bigint, v string")
    ldf = spark.createDataFrame(left, "k int, t bigint, lid int")
    out = asof.asof_join(ldf, rdf, ["k"], "t", "seq", ["v"], bucket=3000)
    got = {r["lid"]: (r["_m"]["seq"], r["_m"]["v"]) if r["_m"] else None for r in out.collect()}
    want = {}
    for k, t, lid in left:
        cands = [r for r in right if k is not None and r[0] == k and r[1] <= t]
        best = max(cands, key=lambda r: r[2]) if cands else None
        want[lid] = (best[2], best[3]) if best else None
    assert got == want


def test_orders_get_the_customer_as_of_their_time(spark, data_root):
    import os

    from rowtide.operators import changes as ch
    from rowtide.plans import replicas
    from rowtide.plans.inputs import customer_changes, order_changes

    folder = os.path.join(data_root, "odd")
    orders = ch.distinct_changes(order_changes(spark, folder)).where("op IN ('c', 'r')").collect()
    custs = {}
    for c in ch.distinct_changes(customer_changes(spark, folder)).collect():
        custs.setdefault((c["server"], c["id"]), []).append(c)
    want = {}
    for o in orders:
        cid = o["after"]["customer_id"]
        cands = [c for c in custs.get((o["server"], cid), []) if c["ts_ms"] <= o["ts_ms"]]
        best = max(cands, key=lambda c: c["seq"]) if cid is not None and cands else None
        live = best is not None and best["op"] != "d"
        want[(o["server"], o["id"], o["seq"])] = (
            cid, best["seq"] if live else None, best["after"]["name"] if live else None,
            best["after"]["address"] if live else None)
    got = {(r["server"], r["order_id"], r["order_seq"]):
           (r["customer_id"], r["customer_seq"], r["customer_name"], r["customer_address"])
           for r in replicas.orders_with_customer_as_of(spark, folder).collect()}
    assert got == want
