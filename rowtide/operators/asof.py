"""As-of join: attach to each row the latest matching row at or before its time.

For every left row the match is the right row with the same keys, time at or
before the left row's time, and the highest ``order`` value. Spark has no
as-of join operator, so it is composed from windows and aggregations that stay
balanced under hot keys: time is cut into buckets, a window inside each
``(keys, bucket)`` finds matches in the same bucket, and a per-key table of
one row per bucket carries the best match of all earlier buckets forward.
Both parts are exact; their maximum is the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_MS = 3_600_000


def asof_join(left: DataFrame, right: DataFrame, keys: list[str], time: str, order: str,
              cols: list[str], bucket: int = DEFAULT_BUCKET_MS, out: str = "_m") -> DataFrame:
    """Add struct ``out`` = ``(order, *cols)`` of the matching right row, or null.

    A right row at exactly the left row's time matches. Left rows with a null
    key never match and are passed through without entering a window.
    """
    b = F.floor(F.col(time) / F.lit(bucket)).cast("bigint")
    rec = F.struct(F.col(order).alias(order), *[F.col(c) for c in cols])
    lcols = left.columns
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    keyed_left = left.where(~null_key)
    unmatched = left.where(null_key).withColumn(out, F.lit(None).cast(
        right.select(rec.alias("r")).schema["r"].dataType))

    r = right.select(*keys, F.col(time).alias("_t"), b.alias("_b"), F.lit(0).alias("_side"),
                     rec.alias("_r"))
    lrow = F.struct(*[F.col(c) for c in lcols])
    l_ = keyed_left.select(*keys, F.col(time).alias("_t"), b.alias("_b"), F.lit(1).alias("_side"),
                           F.lit(None).cast(r.schema["_r"].dataType).alias("_r"), lrow.alias("_l"))
    both = r.withColumn("_l", F.lit(None).cast(l_.schema["_l"].dataType)).unionByName(l_)

    # One shuffle by (keys, bucket) serves both the running match inside each
    # bucket and the bucket's best right row (the largest running maximum);
    # the per-bucket rows come from the same partitions, so the input is
    # shuffled and computed once, and the running frame streams without
    # buffering a hot bucket.
    running = (Window.partitionBy(*keys, "_b").orderBy("_t", "_side")
                     .rowsBetween(Window.unboundedPreceding, 0))
    windowed = both.withColumn("_in", F.max("_r").over(running))
    inside = windowed.where(F.col("_side") == 1)
    per_bucket = windowed.groupBy(*keys, "_b").agg(F.max("_in").alias("_bm"))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumn("_carry", F.max("_bm").over(earlier)).drop("_bm")

    matched = (inside.join(carry, [*keys, "_b"], "left")
                     .select(*[F.col("_l")[c].alias(c) for c in lcols],
                             F.greatest("_in", "_carry").alias(out)))
    return matched.unionByName(unmatched)
