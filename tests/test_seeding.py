"""Generated rows, foreign-key assignment and table writes on small targets."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rowtide.plans import seeding
from rowtide.sources import tables as tb


def test_money_bounds_and_repeatability(spark):
    a = seeding.generate_rows(spark, "products", 500, seed=3).repartition(7)
    b = seeding.generate_rows(spark, "products", 500, seed=3).coalesce(1)
    rows = {r["id"]: r["price"] for r in a.collect()}
    assert rows == {r["id"]: r["price"] for r in b.collect()}
    assert sorted(rows) == list(range(1, 501))
    assert all(5 <= float(v) <= 200 and v == round(v, 2) for v in rows.values())
    amounts = [float(r["amount"]) for r in seeding.generate_rows(spark, "orders", 300).collect()]
    assert all(10 <= v <= 500 for v in amounts) and len(set(amounts)) > 200


def test_foreign_keys_exist_and_cover_parents(spark):
    parents = spark.createDataFrame(
        [("a", i) for i in (3, 5, 9)] + [("b", 100), ("b", 100)], "server string, id int")
    children = spark.createDataFrame(
        [(s, i) for s in ("a", "b") for i in range(1, 301)], "server string, id int")
    out = seeding.assign_foreign_keys(children, parents, "product_id", "id", 1, ["server"])
    rows = out.collect()
    assert len(rows) == 600
    assert {(r["server"], r["product_id"]) for r in rows} == {("a", 3), ("a", 5), ("a", 9),
                                                             ("b", 100)}
    lonely = spark.createDataFrame([("c", 1)], "server string, id int")
    with pytest.raises(ValueError, match="no parents"):
        seeding.assign_foreign_keys(lonely, parents, "product_id", "id", 1, ["server"]).count()


def test_ensure_write_and_read_tables(spark):
    target = tempfile.mkdtemp(prefix="shop-")
    first = {r["tbl"]: r["status"] for r in tb.ensure_tables(spark, target, tb.SHOP_SPECS).collect()}
    assert first == {"customers": "created", "products": "created", "orders": "created"}
    rows = seeding.generate_rows(spark, "products", 25)
    assert tb.write_table(rows, target, "products", batch_size=10) == 25
    again = {r["tbl"]: r["status"] for r in tb.ensure_tables(spark, target, tb.SHOP_SPECS).collect()}
    assert set(again.values()) == {"exists"}
    back = tb.read_table(spark, target, "products", ["id", "price"])
    assert sorted(tuple(r) for r in back.collect()) == sorted(
        tuple(r) for r in rows.select("id", "price").collect())


def test_seed_appends_orders_with_existing_parents(spark):
    target = tempfile.mkdtemp(prefix="seed-")
    orders = seeding.seed_source_tables(spark, target, n=12, seed=5).collect()
    assert len(orders) == 12
    customers = {r["id"] for r in tb.read_table(spark, target, "customers").collect()}
    products = {r["id"] for r in tb.read_table(spark, target, "products").collect()}
    assert all(o["customer_id"] in customers and o["product_id"] in products for o in orders)
    more = seeding.seed_source_tables(spark, target, n=12, seed=5).collect()
    assert min(r["id"] for r in more) == 13
    names = tb.read_table(spark, target, "customers").where(
        F.col("name").isNull() | (F.col("name") == "")).count()
    assert names == 0


def test_one_broken_table_does_not_stop_the_others(spark):
    target = tempfile.mkdtemp(prefix="broken-")
    tb.ensure_tables(spark, target, tb.SHOP_SPECS)
    os.makedirs(os.path.join(target, "customers"), exist_ok=True)
    with open(os.path.join(target, "customers", "part-bad.parquet"), "w") as f:
        f.write("made up for the test: not a Parquet file")
    with pytest.warns(UserWarning, match="customers"):
        orders = seeding.seed_source_tables(spark, target, n=5)
    assert orders.count() == 0
    assert tb.read_table(spark, target, "products").count() == 5


def test_orders_need_parents(spark, tmp_path):
    import pytest

    from rowtide.plans import seeding

    with pytest.raises(ValueError, match="'customers' is empty"):
        seeding.seed_source_tables(spark, str(tmp_path / "shop"), n=3, tables=("orders",))
