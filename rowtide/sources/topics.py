"""Topic sources and sinks.

A *topic source* is either a Kafka cluster (``{"kafka.bootstrap.servers": ...}``)
or a Parquet folder/file holding the columns of Spark's Kafka source. The
folder form is how captured topics are replayed offline and how this library
publishes messages when no broker is configured; both go through the same
DataFrame readers, so filters on topic, partition and offset reach the scan.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.operators.numbering import number_sorted

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])
COLUMNS = [f.name for f in RECORD_SCHEMA.fields]


def table_source(folder: str, name: str = "topic_records") -> str:
    """Path of a Parquet topic table inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def _is_kafka(source) -> bool:
    return isinstance(source, dict) and "kafka.bootstrap.servers" in source


def read_topic_stream(spark: SparkSession, source, topics: list[str] | None = None,
                      starting: str = "earliest", fail_on_data_loss: bool = True,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topics`` (all by default) as a stream of raw messages.

    On Kafka this sets ``subscribe``, ``startingOffsets`` and ``failOnDataLoss``.
    On a Parquet folder new files are new messages; the file source's
    checkpointed file log gives the same exactly-once replay, and a file that
    disappears before it is read fails the query when ``fail_on_data_loss``.
    """
    if _is_kafka(source):
        reader = spark.readStream.format("kafka").options(**source)
        reader = reader.option("startingOffsets", starting).option(
            "failOnDataLoss", str(fail_on_data_loss).lower())
        if topics:
            reader = reader.option("subscribe", ",".join(topics))
        else:
            reader = reader.option("subscribePattern", ".*")
        return reader.load().select(*COLUMNS)
    reader = spark.readStream.schema(RECORD_SCHEMA).option(
        "ignoreMissingFiles", str(not fail_on_data_loss).lower())
    if starting != "earliest":
        raise ValueError("a folder of messages can only be read from its earliest file")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name = _stream_location(spark, source)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    df = reader.parquet(folder)
    return df if not topics else df.where(F.col("topic").isin(topics))


def _stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream watches a folder. A topic table stored as one Parquet file
    is watched through its parent folder, filtered to that file name."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isFile():
        return place.getParent().toString(), place.getName()
    return path, None


def offset_options(partitions: dict[str, int], start: int | None, end: int | None) -> dict[str, str]:
    """Kafka's options for offsets ``start <= offset < end`` in each of a topic's partitions.

    ``partitions`` has every topic's number of partitions, as Kafka wants each one named.
    """
    bounds = {"startingOffsets": start, "endingOffsets": end}
    return {name: json.dumps({t: dict.fromkeys(map(str, range(n)), at) for t, n in partitions.items()})
            for name, at in bounds.items() if at is not None}


def read_topic(spark: SparkSession, source, topics: list[str], start: int | None = None,
               end: int | None = None, partitions: dict[str, int] | None = None) -> DataFrame:
    """Replay ``topics`` as a table: offsets ``start <= offset < end`` of every partition.

    Defaults are the earliest and latest offsets. On Parquet the bounds become
    pushed-down filters. On Kafka only these offsets are read if ``partitions``
    has every topic's number of partitions; else the rest is dropped after reading.
    """
    if _is_kafka(source):
        reader = spark.read.format("kafka").options(**source).option("subscribe", ",".join(topics))
        reader = reader.options(**offset_options(partitions or {}, start, end)) if partitions else reader
        df = reader.load().select(*COLUMNS)
        if start is not None:
            df = df.where(F.col("offset") >= F.lit(start))
        if end is not None:
            df = df.where(F.col("offset") < F.lit(end))
        return df
    df = spark.read.schema(RECORD_SCHEMA).parquet(source).where(F.col("topic").isin(topics))
    if start is not None:
        df = df.where(F.col("offset") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("offset") < F.lit(end))
    return df


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` when given (a top-k, not a full sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def partition_for(key, partitions: int):
    """Partition chosen by key hash, so one key always lands in one partition."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def messages_from_hex(encoded: DataFrame) -> DataFrame:
    """Hex-encoded ``topic, id, seq, kind, key, value`` rows as binary topic messages.

    ``kind_order`` puts a change before the tombstone that follows it.
    """
    return encoded.select(
        "topic", "id", "seq", F.unhex("key").alias("key"), F.unhex("value").alias("value"),
        F.when(F.col("kind") == "tombstone", 1).otherwise(0).alias("kind_order"))


def publish_changes(messages: DataFrame, target: str | dict, partitions: int = 4,
                    order: list[str] | None = None) -> int:
    """Write ``topic, key, value`` messages to their topics; return the number written.

    The partition is a hash of the key, and offsets continue each partition's
    log in ``order`` (which must be total), so a key's messages keep their order. On Kafka the broker assigns offsets.
    """
    if _is_kafka(target):
        (messages.select("topic", "key", "value").write.format("kafka")
                 .options(**target).save())
        return messages.count()
    order = order or ["seq", "id", "kind_order"]
    spark = messages.sparkSession
    staged = messages.withColumn("partition", partition_for(F.col("key"), partitions))
    existing = _existing_ends(spark, target)
    numbered = number_sorted(staged, ["topic", "partition"], order, "_n")
    if existing is not None:
        numbered = numbered.join(existing, ["topic", "partition"], "left")
        base = F.coalesce(F.col("_end"), F.lit(0))
    else:
        base = F.lit(0)
    out = (numbered.withColumn("offset", (base + F.col("_n")).cast("bigint"))
                   .withColumn("timestamp", F.current_timestamp())
                   .withColumn("timestampType", F.lit(0))
                   .select(*COLUMNS))
    out.write.mode("append").partitionBy("topic").parquet(target)
    return spark.read.parquet(target).count() if existing is None else out.count()


def _existing_ends(spark: SparkSession, target: str) -> DataFrame | None:
    """Next free offset of every partition already in a topic folder."""
    try:
        done = spark.read.parquet(target)
    except Exception:  # no topic folder yet: every log starts at offset 0
        return None
    return done.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_end"))


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """Messages of a topic folder written by :func:`publish_changes`."""
    return spark.read.parquet(target)
