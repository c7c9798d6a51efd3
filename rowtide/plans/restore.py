"""Source tables rebuilt from their captured changes, and rows put right afterwards."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import changes as ch
from rowtide.operators import corrections, quality, replica
from rowtide.operators.outages import capture_outages as find_outages
from rowtide.plans.inputs import all_changes, customer_changes, order_changes
from rowtide.plans.shop import CUSTOMER_RULES, ORDER_RULES, PRODUCT_RULES
from rowtide.session import cut_lineage, job_root, read_table, use_utc

TIMES = ["created_at", "updated_at"]
SET_ASIDE = "set_aside"


def _checked(df: DataFrame, rules: list, times: list[str]) -> DataFrame:
    """``df`` with its times as timestamps and ``reasons``, the rules that each row breaks."""
    broken = quality.broken_rules(df, rules + [(c, "not_a_time", None) for c in times])
    reasons = F.transform(broken, lambda b: F.concat_ws(" ", b["column_name"], b["rule"]))
    return df.withColumn("reasons", reasons).withColumns({c: quality.iso_time(F.col(c)) for c in times})


def restore_tables(customers: DataFrame, products: DataFrame, orders: DataFrame, target: str) -> None:
    """Write the rows that keep the source's rules to tables in ``target``, the others to ``set_aside``.

    Orders are checked against the customers and products already written, so
    an order whose customer was set aside follows it. Every row ends up once:
    in its table, or in ``set_aside`` with all its reasons.
    """
    spark = orders.sparkSession

    def keep(name: str, rows: DataFrame) -> None:
        rows = cut_lineage(rows)  # read twice below
        rows.where(F.size("reasons") == 0).drop("reasons").write.parquet(os.path.join(target, name))
        (rows.where(F.size("reasons") > 0)
             .select(F.lit(name).alias("tbl"), "server", "id", F.array_join("reasons", ", ").alias("reason"))
             .write.mode("append").parquet(os.path.join(target, SET_ASIDE)))

    keep("customers", _checked(customers, CUSTOMER_RULES, TIMES))
    keep("products", _checked(products, PRODUCT_RULES, []))
    rows = cut_lineage(_checked(orders, ORDER_RULES, ["order_date", *TIMES])
                       .withColumn("amount", F.round("amount", 2).try_cast("decimal(10,2)")))
    for fk, parent in (("customer_id", "customers"), ("product_id", "products")):
        lost = quality.missing_parents(rows, spark.read.parquet(os.path.join(target, parent)), fk, "id", ["server"])
        reason = F.when(F.col("_lost"), F.array(F.lit(f"{fk} without a row"))).otherwise(F.array().cast("array<string>"))
        rows = (rows.join(lost.withColumn("_lost", F.lit(True)), ["server", fk], "left")
                    .withColumn("reasons", F.concat("reasons", reason)).drop("_lost"))
    keep("orders", rows)


def restore_shop_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every shop's tables restored from its topics; returns the restored orders."""
    use_utc(spark)
    target = job_root(spark, "restored-shops")
    restore_tables(replica.latest_state(customer_changes(spark, folder)), read_table(spark, folder, "shop_products"),
                   replica.latest_state(order_changes(spark, folder)), target)
    return spark.read.parquet(os.path.join(target, "orders")).select(
        "server", "id", "customer_id", "product_id", "order_date", "amount", *TIMES)


def erase_deleted_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The customers change log without the personal data of deleted customers, written as a table."""
    use_utc(spark)
    target = os.path.join(job_root(spark, "erased-changes"), "changes")
    once = ch.distinct_positions(customer_changes(spark, folder))
    corrections.erase_deleted(once, ["topic", "id"]).select(
        "topic", "partition", "offset", "id", "op", "seq", "ts_ms", "erased", "before", "after").write.parquet(target)
    return spark.read.parquet(target)


def _ms(day: dt.date) -> int:
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp() * 1000)


def roll_back_period(spark: SparkSession, folder: str, from_day: dt.date = dt.date(2026, 3, 20),
                     to_day: dt.date = dt.date(2026, 3, 22)) -> DataFrame:
    """The changes that return customers to how they stood before the days of a faulty deployment."""
    return corrections.roll_back(customer_changes(spark, folder), ["server", "id"], _ms(from_day), _ms(to_day))


def capture_outages(spark: SparkSession, folder: str) -> DataFrame:
    """When the capture of each server stood still, and the changes that had to wait."""
    return find_outages(all_changes(spark, folder))
