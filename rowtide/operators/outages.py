"""Times in which the capture of a server stood still while its tables changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.ordering import with_neighbors

#: A change that waited longer than this makes a silence an outage.
PATIENCE_MS = 600_000
HOUR = 3_600_000_000


def capture_outages(changes: DataFrame, patience_ms: int = PATIENCE_MS) -> DataFrame:
    """``server, silent_from, silent_to, held_back, longest_wait_ms``: one row per outage.

    A silence lies between two neighbouring broker times of a server's changes.
    Changes committed within it were held back until it ended; if one of them
    waited longer than ``patience_ms`` for that end, it is an outage. Quiet
    times without commits are none. Repeated deliveries count as one change,
    with the first one's time.

    Only silences longer than ``patience_ms`` can be outages. They are listed
    under each hour that they touch, so that changes meet only those of their
    own hour.
    """
    at = changes.select("server", F.unix_micros("timestamp").alias("at")).distinct()
    silences = (with_neighbors(at, ["server"], "at", [], width=24 * HOUR, prev=False)
                .select("server", F.col("at").alias("a"), F.col("next.at").alias("b"))
                .where(F.col("b") - F.col("a") > patience_ms * 1000)
                .withColumn("hour", F.explode(F.sequence(F.floor(F.col("a") / HOUR), F.floor(F.col("b") / HOUR)))))
    once = (changes.groupBy("server", "topic", "id", "seq")
                   .agg(F.min("ts_ms").alias("ts_ms"), F.min(F.unix_micros("timestamp")).alias("first"))
                   .withColumn("at", F.col("ts_ms") * 1000).withColumn("hour", F.floor(F.col("at") / HOUR)))
    held = once.join(silences, ["server", "hour"]).where("at > a and at < b and first >= b")
    return (held.groupBy("server", "a", "b").agg(
                F.count("*").alias("held_back"), F.min("ts_ms").alias("earliest"),
                F.max(F.floor(F.col("first") / 1000) - F.col("ts_ms")).alias("longest_wait_ms"))
            .where(F.col("b") - F.col("earliest") * 1000 > patience_ms * 1000)
            .select("server", F.timestamp_micros("a").alias("silent_from"), F.timestamp_micros("b").alias("silent_to"),
                    "held_back", "longest_wait_ms"))
