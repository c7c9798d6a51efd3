"""Change-log streams: captured topics in, decoded changes out.

Every builder returns a streaming DataFrame; the sinks in
:mod:`rowtide.streaming.sinks` run it. The registry is a static table joined
to the stream (its schema texts are a fixed, small set collected once at
start), and the Avro datum is decoded in Arrow batches per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions import envelope, frames, serde
from rowtide.operators import changes as ch
from rowtide.operators import quality
from rowtide.sources import topics as src

IMAGE_FIELDS = ["id", "name", "address", "phone_number", "created_at", "updated_at", "email"]


def topic_stream(spark: SparkSession, source, suffix: str | None = None,
                 topics: list[str] | None = None, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Raw messages of the topics ending in ``suffix`` (or named in ``topics``), from the
    earliest offset, failing if unread input has disappeared."""
    stream = src.read_topic_stream(spark, source, topics, starting="earliest",
                                   fail_on_data_loss=True,
                                   max_files_per_trigger=max_files_per_trigger)
    return ch.topics_like(stream, suffix)


def flat_changelog(stream: DataFrame, registry: DataFrame,
                   subject_like: str = "%.shop.customers-value") -> DataFrame:
    """One row per message: flattened ``before.*``/``after.*`` values and ``processing_time``.

    Messages are read with each topic's latest value schema, resolved once
    when the query starts; a message whose frame names another id, or whose
    payload does not decode fully, keeps all image columns null.
    """
    decoded = serde.decode_latest(stream, registry, subject_like=subject_like)
    flat = envelope.flatten_images(decoded.select("before", "after"))
    return envelope.stamp_processing_time(flat)


def split_envelopes(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Changes decoded by their own writer schema, and the dead letters beside them.

    ``decoded`` is the output of :func:`rowtide.operators.changes.decode_changes`.
    The first frame holds one row per change with position, broker time,
    writer schema id, envelope and ``processing_time``; the second holds every
    message that is neither a change nor a tombstone, with a reason and its
    first 10 bytes in hex.
    """
    good, bad = quality.split_dead_letters(decoded)
    good = envelope.stamp_processing_time(good.select(
        *frames.POSITION, "timestamp", "schema_id", *serde.ENVELOPE))
    return good, bad.select(*frames.POSITION, "timestamp", "reason", "head")


def table_routed_changes(stream: DataFrame, registry: DataFrame) -> DataFrame:
    """Changes of every topic with the server, database and table parts of their topic."""
    decoded = ch.changes(stream, registry, suffix=None)
    parts = F.split(F.col("topic"), r"\.")
    return decoded.select(parts[0].alias("server"), parts[1].alias("db"), parts[2].alias("tbl"),
                          "partition", "offset", "op", "seq", "ts_ms", "id")
