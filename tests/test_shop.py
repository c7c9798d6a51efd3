"""Sales per customer against a brute-force join and aggregation of the replicas."""

from __future__ import annotations

import os
from decimal import Decimal

from rowtide.plans import shop


def test_sales_summary_matches_brute_force(spark, data_root):
    folder = os.path.join(data_root, "odd")
    customers, orders, products = shop._replicas(spark, folder)
    names = {(r["server"], r["id"]): r["name"] for r in customers.collect()}
    priced = {(r["server"], r["id"]) for r in products.collect() if r["price"] is not None}
    want = {}
    for o in orders.collect():
        k = (o["server"], o["customer_id"])
        n, revenue, prods, priced_n = want.get(k, (0, None, set(), 0))
        if o["amount"] is not None:
            revenue = (revenue or Decimal("0")) + Decimal(str(o["amount"])).quantize(Decimal("0.01"))
        if o["product_id"] is not None:
            prods = prods | {o["product_id"]}
        priced_n += (o["server"], o["product_id"]) in priced
        want[k] = (n + 1, revenue, prods, priced_n)
    got = {(r["server"], r["customer_id"]): r for r in shop.sales_summary(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (n, revenue, prods, priced_n) in want.items():
        r = got[k]
        assert r["customer_name"] == names.get(k)
        assert (r["orders"], r["products"], r["priced_orders"]) == (n, len(prods), priced_n)
        assert r["revenue"] == revenue


def test_top_customers_rank_by_revenue_then_id(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = [r for r in shop.sales_summary(spark, folder).collect()
            if r["customer_id"] is not None and r["revenue"] is not None]
    want = {}
    for server in {r["server"] for r in rows}:
        ranked = sorted((r for r in rows if r["server"] == server),
                        key=lambda r: (-r["revenue"], r["customer_id"]))[:10]
        for i, r in enumerate(ranked, 1):
            want[(server, i)] = (r["customer_id"], r["revenue"], r["orders"])
    got = {(r["server"], r["rank"]): (r["customer_id"], r["revenue"], r["orders"])
           for r in shop.top_customers_by_revenue(spark, folder).collect()}
    assert got == want


def test_hot_keys_rank_by_changes_then_id(spark, data_root):
    from rowtide.plans import replicas
    from rowtide.plans.inputs import all_changes

    folder = os.path.join(data_root, "odd")
    per = {}
    for r in all_changes(spark, folder).select("topic", "id", "seq").distinct().collect():
        per.setdefault(r["topic"], {}).setdefault(r["id"], 0)
        per[r["topic"]][r["id"]] += 1
    want = {}
    for topic, counts in per.items():
        total = sum(counts.values())
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        for i, (key, n) in enumerate(ranked, 1):
            want[(topic, i)] = (key, n, round(n / total, 12))
    got = {(r["topic"], r["rank"]): (r["id"], r["changes"], round(r["share"], 12))
           for r in replicas.hot_keys_top_k(spark, folder).collect()}
    assert got == want


def test_revenue_by_day_matches_brute_force(spark, data_root):
    import datetime as dt

    from rowtide.operators import replica
    from rowtide.plans.inputs import order_changes

    folder = os.path.join(data_root, "odd")
    want = {}
    for o in replica.latest_state(order_changes(spark, folder)).collect():
        try:
            day = dt.datetime.fromisoformat(o["order_date"]).astimezone(dt.timezone.utc).date()
        except (TypeError, ValueError):
            day = None
        n, revenue, nulls = want.get((o["server"], day), (0, None, 0))
        if o["amount"] is None:
            nulls += 1
        else:
            revenue = (revenue or Decimal("0")) + Decimal(str(o["amount"])).quantize(Decimal("0.01"))
        want[(o["server"], day)] = (n + 1, revenue, nulls)
    got = {(r["server"], r["day"]): (r["orders"], r["revenue"], r["null_amounts"])
           for r in shop.revenue_by_day(spark, folder).collect()}
    assert got == want
