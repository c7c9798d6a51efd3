"""Jobs over raw topic messages: frames, positions, registry lookups and decoding.

Each function takes a Spark session and the folder holding the tables and
returns the job's result as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.functions import envelope, frames, serde
from rowtide.operators import changes as ch
from rowtide.operators import quality
from rowtide.plans.inputs import customer_changes, records, registry, table_suffixes
from rowtide.sources import registry as reg
from rowtide.session import job_root
from rowtide.sources import topics as src

POSITION = frames.POSITION
IMAGE = ("struct<id:int,name:string,address:string,phone_number:string,"
         "created_at:string,updated_at:string,email:string>")


def split_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Magic byte, schema-id bytes and payload of every message value."""
    return frames.split_frame(records(spark, folder)).select(
        *POSITION, "magic", "id_bytes", "payload")


def classify_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Frame status of every message, decided before any decoding."""
    return frames.classify_frames(records(spark, folder)).select(*POSITION, "frame_status")


def schema_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Writer schema ids named by each message's value and key frames."""
    return records(spark, folder).select(
        *POSITION, frames.schema_id("value").alias("schema_id"),
        frames.schema_id("key").alias("key_schema_id"))


def attach_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Registry entry of each framed value's writer schema, flagging unknown ids."""
    return reg.attach_schemas(records(spark, folder), registry(spark, folder)).select(
        *POSITION, "schema_id", "subject", "version", "schema_json", "known")


def latest_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Each registry subject's newest schema."""
    return reg.latest_schemas(registry(spark, folder))


def decode_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Customers messages decoded by their own writer schema, with an error label."""
    recs = ch.topics_like(records(spark, folder), ch.CUSTOMERS).where(F.col("value").isNotNull())
    out = serde.decode_by_id(recs, registry(spark, folder))
    return out.select(*POSITION, "schema_id", *serde.ENVELOPE, "error")


def decode_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Customers messages decoded with the latest value schema, nulls where that fails."""
    recs = ch.topics_like(records(spark, folder), ch.CUSTOMERS)
    out = serde.decode_latest(recs, registry(spark, folder))
    return out.select(*POSITION, "ok", *serde.ENVELOPE)


def decode_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Row id carried by each message's framed Avro key."""
    return serde.decode_keys(records(spark, folder), registry(spark, folder)).select(
        *POSITION, "key_id")


def dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that hold no decodable change, with reason and leading bytes (not written)."""
    decoded = ch.decode_changes(records(spark, folder), registry(spark, folder), suffix=None)
    return quality.split_dead_letters(decoded)[1].select(*POSITION, "timestamp", "reason", "head")


def split_dead_letters(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Decoded changes and dead letters written as tables from one decode; dead letters read back.

    Changes go to one folder per captured table, ``changes/<db>.<table>``, with
    that table's own columns. The decoded messages are kept (memory, then disk)
    while both outputs are written, so each message is decoded once; a lost
    cached block is simply decoded again. ``path`` defaults to a fresh job folder.
    """
    root = path or job_root(spark, "dead-letters")
    recs, reg = records(spark, folder), registry(spark, folder)
    suffixes = table_suffixes(reg)
    letters = os.path.join(root, "dead_letters")
    for suffix in suffixes:
        decoded = ch.decode_changes(recs, reg, suffix).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good, bad = quality.split_dead_letters(decoded)
            good.write.parquet(os.path.join(root, "changes", suffix.lstrip(".")))
            bad.select(*POSITION, "timestamp", "reason", "head").write.mode("append").parquet(letters)
        finally:
            decoded.unpersist()
    unknown = recs
    for suffix in suffixes:
        unknown = unknown.where(~F.col("topic").endswith(suffix))
    bad = quality.split_dead_letters(ch.decode_changes(unknown, reg, suffix=None))[1]
    bad.select(*POSITION, "timestamp", "reason", "head").write.mode("append").parquet(letters)
    return spark.read.parquet(letters)


def dead_letter_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Undecodable messages per topic and reason."""
    bad = dead_letters(spark, folder).dropDuplicates(POSITION)
    return bad.groupBy("topic", "reason").agg(
        F.count("*").alias("messages"), F.min("timestamp").alias("first_offset_ts"),
        F.max("timestamp").alias("last_offset_ts"))


def handle_tombstones(spark: SparkSession, folder: str) -> DataFrame:
    """Tombstones turned into deletes, flagged when they merely repeat a delete."""
    recs = ch.topics_like(records(spark, folder), ch.CUSTOMERS)
    return quality.handle_tombstones(recs, registry(spark, folder), "delete").select(
        *POSITION, "key_id", "op", "follows_delete")


def expand_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope fields of each customers change as top-level columns."""
    decoded = customer_changes(spark, folder).select(
        F.struct("before", "after", "op", "seq", "ts_ms").alias("envelope"))
    return envelope.expand_envelope(decoded, "envelope")[0]


def select_images(spark: SparkSession, folder: str) -> DataFrame:
    """Before and after images of each customers change plus its position."""
    return envelope.select_images(customer_changes(spark, folder), keep=POSITION)


def flatten_images(spark: SparkSession, folder: str) -> DataFrame:
    """Before and after fields as flat columns named ``side.field``."""
    return envelope.flatten_images(customer_changes(spark, folder))


def stamp_processing_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every message's position with a fixed processing clock."""
    import datetime as dt
    clock = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    return envelope.stamp_processing_time(records(spark, folder).select(*POSITION), clock)


def filter_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of the included database and tables only."""
    return frames.filter_tables(records(spark, folder), "shop", "shop.customers,")


def route_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Server, database, table and registry subjects of each distinct topic."""
    return frames.route_topics(records(spark, folder).select("topic").distinct())


def replay_topic_range(spark: SparkSession, folder: str, topic: str | None = None,
                       start: int | None = None, end: int | None = None) -> DataFrame:
    """Messages of ``topic`` with ``start <= offset < end`` in every partition, as a table.

    Without a topic, the first topic of the table in name order is replayed.
    """
    source = src.table_source(folder)
    if topic is None:
        topic = spark.read.parquet(source).agg(F.min("topic")).first()[0]
    return src.read_topic(spark, source, [topic], start, end)


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 messages in (topic, partition, offset, timestamp) order."""
    return src.preview(records(spark, folder), 20, [*POSITION, "timestamp"])


def topic_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: counts, offset range, tombstones, bytes and times."""
    return quality.topic_stats(records(spark, folder))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing offset ranges of every topic partition."""
    return quality.offset_gaps(records(spark, folder))


def schema_version_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per topic, writer schema id and broker day."""
    return quality.schema_version_usage(records(spark, folder), registry(spark, folder))


# Equivalent SQL over the tables registered as views under their own names.
# Frames are read through hex(): byte i of a value is hex characters 2i-1..2i.

CLASSIFY_FRAMES_SQL = """
SELECT topic, partition, "offset",
       CASE WHEN value IS NULL THEN 'tombstone'
            WHEN octet_length(value) < 5 THEN 'too_short'
            WHEN substring(hex(value), 1, 2) <> '00' THEN 'bad_magic'
            ELSE 'ok' END AS frame_status
FROM topic_records
"""

SCHEMA_ID_SQL = """
SELECT topic, partition, "offset",
       CASE WHEN octet_length(value) >= 5
            THEN ('0x' || substring(hex(value), 3, 8))::UBIGINT::BIGINT END AS schema_id,
       CASE WHEN octet_length(key) >= 5
            THEN ('0x' || substring(hex(key), 3, 8))::UBIGINT::BIGINT END AS key_schema_id
FROM topic_records
"""

ATTACH_SCHEMAS_SQL = """
WITH framed AS (
  SELECT topic, partition, "offset",
         ('0x' || substring(hex(value), 3, 8))::UBIGINT::BIGINT AS schema_id,
         topic || '-value' AS subject
  FROM topic_records
  WHERE octet_length(value) >= 5 AND substring(hex(value), 1, 2) = '00'
), known AS (
  SELECT DISTINCT subject, schema_id, version, schema_json FROM registry_schemas
)
SELECT f.topic, f.partition, f."offset", f.schema_id, f.subject, k.version, k.schema_json,
       k.subject IS NOT NULL AS known
FROM framed f LEFT JOIN known k ON f.subject = k.subject AND f.schema_id = k.schema_id
"""

LATEST_SCHEMAS_SQL = """
SELECT DISTINCT r.subject, r.version, r.schema_id, r.schema_json
FROM registry_schemas r
JOIN (SELECT subject, max(version) AS version FROM registry_schemas GROUP BY subject) m
  ON r.subject = m.subject AND r.version = m.version
"""

TOPIC_STATS_SQL = """
SELECT topic, partition,
       count(*) AS messages,
       count(DISTINCT "offset") AS distinct_offsets,
       min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) FILTER (WHERE value IS NULL) AS tombstones,
       coalesce(sum(octet_length(key)), 0) AS key_bytes,
       coalesce(sum(octet_length(value)), 0) AS value_bytes,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM topic_records
GROUP BY topic, partition
"""

OFFSET_GAPS_SQL = """
WITH present AS (SELECT DISTINCT topic, partition, "offset" FROM topic_records),
nexts AS (
  SELECT topic, partition, "offset" AS a,
         lead("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS b
  FROM present
)
SELECT topic, partition, a + 1 AS gap_start, b - 1 AS gap_end, b - a - 1 AS missing
FROM nexts WHERE b > a + 1
"""

SCHEMA_VERSION_USAGE_SQL = """
WITH once AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", value, "timestamp"
  FROM topic_records
), framed AS (
  SELECT topic, ('0x' || substring(hex(value), 3, 8))::UBIGINT::BIGINT AS schema_id,
         CAST(timezone('UTC', "timestamp") AS DATE) AS day
  FROM once
  WHERE octet_length(value) >= 5 AND substring(hex(value), 1, 2) = '00'
)
SELECT f.topic, f.schema_id, f.day, count(*) AS messages,
       bool_or(EXISTS (SELECT 1 FROM registry_schemas r
                       WHERE r.subject = f.topic || '-value' AND r.schema_id = f.schema_id)) AS known
FROM framed f
GROUP BY f.topic, f.schema_id, f.day
"""

FILTER_TABLES_SQL = """
SELECT key, value, topic, partition, "offset", "timestamp", timestampType
FROM topic_records
WHERE split_part(topic, '.', 2) IN ('shop')
  AND split_part(topic, '.', 2) || '.' || split_part(topic, '.', 3) IN ('shop.customers')
"""

ROUTE_TOPICS_SQL = """
SELECT DISTINCT topic,
       split_part(topic, '.', 1) AS server, split_part(topic, '.', 2) AS db,
       split_part(topic, '.', 3) AS tbl,
       topic || '-value' AS value_subject, topic || '-key' AS key_subject
FROM topic_records
"""

REPLAY_TOPIC_RANGE_SQL = """
SELECT key, value, topic, partition, "offset", "timestamp", timestampType
FROM topic_records
WHERE topic = (SELECT min(topic) FROM topic_records)
"""

PREVIEW_SQL = """
SELECT key, value, topic, partition, "offset", "timestamp", timestampType
FROM topic_records
ORDER BY topic, partition, "offset", "timestamp"
LIMIT 20
"""

SPLIT_FRAME_SQL = """
SELECT topic, partition, "offset",
       unhex(substring(hex(value), 1, 2)) AS magic,
       unhex(substring(hex(value), 3, 8)) AS id_bytes,
       unhex(substring(hex(value), 11)) AS payload
FROM topic_records
"""
