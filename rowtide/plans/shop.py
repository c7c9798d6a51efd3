"""Downstream analytics and integrity checks over the replicated shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.functions import envelope
from rowtide.operators import quality, replica
from rowtide.plans.inputs import customer_changes, order_changes
from rowtide.session import read_table, use_utc

MONEY = "decimal(20,2)"


def _replicas(spark: SparkSession, folder: str):
    customers = replica.latest_state(customer_changes(spark, folder))
    orders = replica.latest_state(order_changes(spark, folder))
    products = read_table(spark, folder, "shop_products")
    return customers, orders, products


def sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and products per customer and server, with the customer's name.

    Orders are pre-aggregated per (server, customer_id) before the customer
    join, so the guest account that owns a large share of orders reaches the
    join as one row.
    """
    customers, orders, products = _replicas(spark, folder)
    priced = (products.where(F.col("price").isNotNull())
                      .select("server", F.col("id").alias("product_id"))
                      .distinct().withColumn("_priced", F.lit(True)))
    per_order = orders.join(priced, ["server", "product_id"], "left")
    summary = per_order.groupBy("server", "customer_id").agg(
        F.count("*").alias("orders"),
        F.sum(F.round(F.col("amount"), 2).try_cast(MONEY)).cast(MONEY).alias("revenue"),
        F.count_distinct("product_id").alias("products"),
        F.count_if(F.coalesce("_priced", F.lit(False))).alias("priced_orders"))
    names = customers.select("server", F.col("id").alias("customer_id"),
                             F.col("name").alias("customer_name"))
    return (summary.join(names, ["server", "customer_id"], "left")
                   .select("server", "customer_id", "customer_name", "orders", "revenue",
                           "products", "priced_orders"))


def top_customers_by_revenue(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue on each server.

    ``row_number() <= k`` is planned as a window group limit: each task keeps
    only its top ``k`` per server before the shuffle.
    """
    s = sales_summary(spark, folder).where(
        F.col("customer_id").isNotNull() & F.col("revenue").isNotNull())
    ranked = s.withColumn("rank", F.row_number().over(
        Window.partitionBy("server").orderBy(F.desc("revenue"), F.asc("customer_id"))))
    return (ranked.where(F.col("rank") <= k)
                  .select("server", F.col("rank").cast("int"), "customer_id", "customer_name",
                          "revenue", "orders"))


def revenue_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily order count and revenue per server from the orders replica."""
    use_utc(spark)
    orders = replica.latest_state(order_changes(spark, folder))
    day = F.to_date(F.try_to_timestamp(F.col("order_date"), F.lit("yyyy-MM-dd'T'HH:mm:ssX")))
    return (orders.withColumn("day", day).groupBy("server", "day").agg(
        F.count("*").alias("orders"),
        F.sum(F.round(F.col("amount"), 2).try_cast(MONEY)).cast(MONEY).alias("revenue"),
        F.count_if(F.col("amount").isNull()).alias("null_amounts")))


CUSTOMER_RULES = [("name", "not_null", None), ("name", "too_long", 255),
                  ("address", "too_long", 255), ("phone_number", "too_long", 50)]
ORDER_RULES = [("amount", "out_of_range", 99999999.99)]
PRODUCT_RULES = [("name", "not_null", None), ("name", "too_long", 255),
                 ("price", "out_of_range", 99999999.99)]


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the replicas and product tables that break the source column rules."""
    customers, orders, products = _replicas(spark, folder)
    parts = [
        quality.check_columns(customers, CUSTOMER_RULES, ["server", "id"]).withColumn("tbl", F.lit("customers")),
        quality.check_columns(orders, ORDER_RULES, ["server", "id"]).withColumn("tbl", F.lit("orders")),
        quality.check_columns(products, PRODUCT_RULES, ["server", "id"]).withColumn("tbl", F.lit("products")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("tbl", "server", "id", "rule", "column_name", "value")


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose customer or product id has no parent on the same server."""
    customers, orders, products = _replicas(spark, folder)
    bad_c = quality.check_foreign_keys(orders, customers, "customer_id", "id", ["server"])
    bad_p = quality.check_foreign_keys(orders, products, "product_id", "id", ["server"])
    return (bad_c.select("server", "id", F.lit("customer_id").alias("fk_column"),
                         F.col("customer_id").alias("fk_value"))
            .unionByName(bad_p.select("server", "id", F.lit("product_id").alias("fk_column"),
                                      F.col("product_id").alias("fk_value"))))


def decimals_to_double(spark: SparkSession, folder: str) -> DataFrame:
    """The product table with its money column sent as double."""
    return envelope.decimals_to_double(read_table(spark, folder, "shop_products"))


# Equivalent SQL over the tables registered as views under their own names.

DECIMALS_TO_DOUBLE_SQL = """
SELECT id, name, CAST(price AS DOUBLE) AS price, created_at, updated_at, server
FROM shop_products
"""
