"""Batch replication and audit jobs over the decoded change topics."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.functions import envelope, serde
from rowtide.operators import asof, replica
from rowtide.operators import changes as ch
from rowtide.plans.inputs import customer_changes, order_changes, records, registry
from rowtide.session import job_root
from rowtide.sources import registry as reg

AS_OF = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)


def epoch_ms(moment: dt.datetime) -> int:
    return int(moment.timestamp() * 1000)


def latest_state_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Each live customer row's last image, per server."""
    return replica.latest_state(customer_changes(spark, folder))


def latest_state_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each live order row's last image, per server."""
    return replica.latest_state(order_changes(spark, folder))


def latest_state_as_of(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Customer rows as they stood at ``as_of``."""
    return replica.latest_state(customer_changes(spark, folder), as_of_ms=epoch_ms(as_of))


def _distinct_customer_changes(spark, folder):
    return ch.distinct_changes(customer_changes(spark, folder))


def row_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every customer row with its validity interval."""
    return replica.row_history(_distinct_customer_changes(spark, folder))


def column_changes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per changed column of each customer update."""
    ups = _distinct_customer_changes(spark, folder).where(F.col("op") == "u")
    return replica.column_changes(ups)


def field_change_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """How often each customer column changes, per topic."""
    return column_changes(spark, folder).groupBy("topic", "column_name").agg(
        F.count("*").alias("changes"), F.count_distinct("id").alias("rows_affected"),
        F.count_if(F.col("new_value").isNull()).alias("to_null"),
        F.count_if(F.col("old_value").isNull()).alias("from_null"))


def noop_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Updates that only touch updated_at, or change nothing, per customer row."""
    ups = _distinct_customer_changes(spark, folder).where(F.col("op") == "u")
    return replica.noop_updates(ups)


def customer_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer row: first and last change, versions, deletes, re-inserts, liveness."""
    return replica.customer_lifecycle(_distinct_customer_changes(spark, folder))


def apply_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Inserts and updates with creation and update times filled as the source does."""
    cu = _distinct_customer_changes(spark, folder).where(F.col("op").isin("c", "u"))
    return envelope.apply_timestamps(cu).select("topic", "id", "seq", "after")


def align_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Customer changes of both schema versions in one table, by field name.

    Each version is decoded into its own writer shape, then the two are
    unioned by name, nested fields included, with nulls for what a version lacks.
    """
    recs = ch.topics_like(records(spark, folder), ch.CUSTOMERS)
    r = registry(spark, folder)
    like = f"%{ch.CUSTOMERS}-value"
    texts = reg.schema_texts(r, like)
    parts = []
    for sid, text in sorted(texts.items()):
        decoded = serde.decode_by_id(recs, r, subject_like=like, reader_schema=text)
        parts.append(decoded.where((F.col("schema_id") == sid) & F.col("error").isNull()))
    aligned = envelope_align(*parts)
    return aligned.select("topic", "partition", "offset", "schema_id", "op", "seq",
                          "before", "after")


def envelope_align(*dfs: DataFrame) -> DataFrame:
    """Union records of different schema versions by name; missing fields become null."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def hot_keys_top_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` rows changed most often per topic, with their share of the topic's changes."""
    from rowtide.plans.inputs import all_changes
    changes = all_changes(spark, folder)
    per_id = changes.groupBy("topic", "id").agg(F.count_distinct("seq").alias("changes"))
    totals = per_id.groupBy("topic").agg(F.sum("changes").alias("_total"))
    ranked = per_id.withColumn("rank", F.row_number().over(
        Window.partitionBy("topic").orderBy(F.desc("changes"), F.asc("id"))))
    top = ranked.where(F.col("rank") <= k)
    return (top.join(totals, "topic")
               .select("topic", F.col("rank").cast("int"), "id", "changes",
                       (F.col("changes") / F.col("_total")).alias("share")))


def daily_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The customers replica at the end of each day, written one folder per day."""
    states = replica.daily_states(customer_changes(spark, folder))
    path = os.path.join(job_root(spark, "daily_snapshots"), "snapshots")
    states.write.mode("errorifexists").partitionBy("day").parquet(path)
    back = spark.read.parquet(path)
    return back.select("day", *[c for c in states.columns if c != "day"])


def orders_with_customer_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each new order with its customer row as it stood when the order was placed."""
    orders = ch.distinct_changes(order_changes(spark, folder)).where(F.col("op").isin("c", "r"))
    customers = ch.distinct_changes(customer_changes(spark, folder))
    left = orders.select("server", F.col("id").alias("order_id"), F.col("seq").alias("order_seq"),
                         F.col("after.customer_id").alias("customer_id"),
                         F.col("after.amount").alias("amount"), "ts_ms")
    right = customers.select("server", F.col("id").alias("customer_id"), "seq", "ts_ms", "op",
                             F.col("after.name").alias("name"),
                             F.col("after.address").alias("address"))
    joined = asof.asof_join(left, right, ["server", "customer_id"], "ts_ms", "seq",
                            ["op", "name", "address"])
    live = F.col("_m.op") != "d"
    return joined.select(
        "server", "order_id", "order_seq", "customer_id", "amount",
        F.when(live, F.col("_m.seq")).alias("customer_seq"),
        F.when(live, F.col("_m.name")).alias("customer_name"),
        F.when(live, F.col("_m.address")).alias("customer_address"))
