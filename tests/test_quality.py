"""Key, foreign-key and column-rule checks on hand-built rows with odd values."""

from __future__ import annotations

from decimal import Decimal

from rowtide.operators import quality


def test_primary_key_duplicates_nulls_and_copies(spark):
    df = spark.createDataFrame(
        [("s", 1, "a"), ("s", 1, "a"), ("s", 1, "b"), ("s", 2, "c"), ("s", None, "d"),
         ("s", None, "d"), ("t", 1, "a")],
        "server string, id int, name string")
    got = {(r["server"], r["id"], r["problem"], r["rows"], r["identical"])
           for r in quality.check_primary_key(df, ["id"], ["server"]).collect()}
    assert got == {("s", 1, "duplicate", 3, 1), ("s", None, "null", 2, 1)}


def test_foreign_keys_within_scope(spark):
    parent = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "server string, id int")
    child = spark.createDataFrame(
        [("a", 10, 1), ("a", 11, 3), ("b", 12, 3), ("b", 13, None), ("c", 14, 1)],
        "server string, id int, customer_id int")
    got = sorted(r["id"] for r in
                 quality.check_foreign_keys(child, parent, "customer_id", "id", ["server"]).collect())
    assert got == [11, 14]


def test_column_rules_report_each_broken_rule(spark):
    df = spark.createDataFrame(
        [(1, None, Decimal("5.00")), (2, "x" * 256, Decimal("99999999.99")),
         (3, "ok", None), (4, "é" * 255, Decimal("-1.00"))],
        "id int, name string, price decimal(12,2)")
    rules = [("name", "not_null", None), ("name", "too_long", 255),
             ("price", "out_of_range", 99999999.98)]
    got = sorted((r["id"], r["rule"]) for r in quality.check_columns(df, rules, ["id"]).collect())
    assert got == [(1, "not_null"), (2, "out_of_range"), (2, "too_long")]
