"""Jobs about how changes were delivered: lag, lateness, repeats, order and keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.functions import serde
from rowtide.operators import changes as ch
from rowtide.operators import ordering, quality
from rowtide.operators.quality import utc_day_of_ms
from rowtide.plans.inputs import all_changes, records, registry, table_suffixes

POSITION = ["topic", "partition", "offset"]
LATE_MS = 600_000


def _lagged(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivered change once per position, with its capture lag in milliseconds."""
    return (ch.distinct_positions(all_changes(spark, folder))
              .withColumn("lag_ms", F.unix_millis("timestamp") - F.col("ts_ms")))


def replication_lag_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Capture lag per topic and UTC day of the source commit."""
    return (_lagged(spark, folder).withColumn("day", utc_day_of_ms(F.col("ts_ms")))
            .groupBy("topic", "day").agg(
                F.count("*").alias("deliveries"), F.avg("lag_ms").alias("avg_lag_ms"),
                F.max("lag_ms").alias("max_lag_ms"), F.min("lag_ms").alias("min_lag_ms")))


def approx_lag_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 capture lag per topic; each is a lag present in the data.

    ``percentile_approx`` keeps a fixed-size sketch per group and merges
    sketches across tasks, so no group is ever sorted whole.
    """
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy)
    return (_lagged(spark, folder).groupBy("topic")
            .agg(F.count("*").alias("deliveries"), q.alias("_q"))
            .select("topic", "deliveries", F.col("_q")[0].alias("p50_ms"),
                    F.col("_q")[1].alias("p95_ms"), F.col("_q")[2].alias("p99_ms")))


def approx_changed_keys_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct changes and approximate distinct changed rows per topic and day.

    The row estimate is a HyperLogLog++ sketch with 2% relative standard
    deviation (under 5% error at 95% confidence), merged across tasks. Repeated
    deliveries are put together first, so that there is one sketch per topic
    and day in each task, not one per change.
    """
    dated = all_changes(spark, folder).withColumn("day", utc_day_of_ms(F.col("ts_ms")))
    once = dated.select("topic", "day", "id", "seq").distinct()
    return once.groupBy("topic", "day").agg(
        F.count_if(F.col("id").isNotNull() & F.col("seq").isNotNull()).alias("changes"),
        F.approx_count_distinct("id", rsd=0.02).alias("approx_keys"))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries more than ten minutes after their source commit, flagging redeliveries."""
    lagged = _lagged(spark, folder)
    first = F.min("offset").over(Window.partitionBy("topic", "id", "seq"))
    return (lagged.withColumn("_first", first)
                  .where(F.col("lag_ms") > LATE_MS)
                  .select(*POSITION, "id", "seq", "op", "ts_ms", "timestamp", "lag_ms",
                          (F.col("offset") > F.col("_first")).alias("redelivery")))


def redelivered_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes delivered at two or more offsets, with the span and whether bytes matched."""
    recs = records(spark, folder)
    reg = registry(spark, folder)
    parts = [ch.changes(recs, reg, s).select("topic", "partition", "offset", "timestamp",
                                             F.sha2("value", 256).alias("value"), "id", "seq")
             for s in table_suffixes(reg)]
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    per = ch.distinct_positions(df).groupBy("topic", "id", "seq").agg(
        F.count_distinct("offset").alias("deliveries"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        (F.min("value") == F.max("value")).alias("same_value"))
    return per.where(F.col("deliveries") >= 2)


def out_of_order_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries whose seq does not exceed an earlier delivery's of the same row and partition."""
    df = ch.distinct_positions(all_changes(spark, folder))
    prior = ordering.with_prior_max(df, ["topic", "partition", "id"], "offset", "seq",
                                    "max_prior_seq")
    return (prior.where(F.col("seq") <= F.col("max_prior_seq"))
                 .select(*POSITION, "id", "seq", "max_prior_seq"))


def _keyed_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every change once per position, with its key id and image ids."""
    recs = serde.decode_keys(records(spark, folder), registry(spark, folder))
    reg = registry(spark, folder)
    parts = [ch.changes(recs, reg, s).select(
                *POSITION, "key_id", "id", F.col("before.id").alias("before_id"),
                F.col("after.id").alias("after_id"))
             for s in table_suffixes(reg)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return ch.distinct_positions(out)


def key_value_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Changes whose key does not name the row their images carry."""
    df = _keyed_changes(spark, folder)
    problem = (F.when(F.col("key_id").isNull(), F.lit("no_key"))
                .when(F.col("key_id") != F.col("id"), F.lit("key_differs"))
                .when(F.col("before_id") != F.col("after_id"), F.lit("images_differ")))
    return (df.withColumn("problem", problem).where(F.col("problem").isNotNull())
              .select(*POSITION, "key_id", F.col("id").alias("image_id"), "problem"))


def tombstone_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Deletes without their tombstone and tombstones without a delete.

    Messages belong together by their key, also those that hold no change.
    """
    reg = registry(spark, folder)
    keyed = serde.decode_keys(ch.distinct_positions(records(spark, folder)), reg)
    kind = (F.when(F.col("value").isNull(), "tombstone")
             .when(F.col("error").isNull(), F.col("op")).otherwise("undecodable"))
    kinds = ch.decode_changes(keyed, reg, suffix=None).select(
        *POSITION, F.col("key_id").alias("id"), kind.alias("kind"))
    return quality.tombstone_checks(kinds.where(F.col("id").isNotNull()))
