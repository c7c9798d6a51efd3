"""Schema-registry frames and topic names, all as built-in column expressions.

A frame is one message key or value: byte 0 is the magic byte ``0x00``, bytes
1-4 hold the writer schema id as an unsigned big-endian integer, and the rest
is one Avro datum with no embedded schema. Everything here is evaluated by the
JVM inside whole-stage code generation; nothing crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FRAME_OK = "ok"
TOMBSTONE = "tombstone"
TOO_SHORT = "too_short"
BAD_MAGIC = "bad_magic"
HEADER_BYTES = 5

ZERO_BYTE = b"\x00"
POSITION = ["topic", "partition", "offset"]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def magic_byte(col="value") -> Column:
    return F.substring(_c(col), 1, 1)


def id_bytes(col="value") -> Column:
    return F.substring(_c(col), 2, 4)


def payload(col="value") -> Column:
    return F.expr(f"substr({col}, 6)") if isinstance(col, str) else F.substr(col, F.lit(6))


def frame_status(col="value") -> Column:
    """``tombstone``, ``too_short``, ``bad_magic`` or ``ok``, checked in that order."""
    v = _c(col)
    return (F.when(v.isNull(), F.lit(TOMBSTONE))
            .when(F.length(v) < HEADER_BYTES, F.lit(TOO_SHORT))
            .when(magic_byte(v) != F.lit(bytearray(ZERO_BYTE)), F.lit(BAD_MAGIC))
            .otherwise(F.lit(FRAME_OK)))


def schema_id(col="value") -> Column:
    """Bytes 2-5 as an unsigned 32-bit big-endian integer; null when fewer than 5 bytes.

    ``substring`` does not fail on short input (``00 01`` would read as id 1),
    so the length is tested first.
    """
    v = _c(col)
    return F.when(F.length(v) >= HEADER_BYTES,
                  F.conv(F.hex(id_bytes(v)), 16, 10).cast("bigint"))


def split_frame(df: DataFrame, col: str = "value") -> DataFrame:
    """Add ``magic``, ``id_bytes`` and ``payload`` (all binary) cut from ``col``."""
    return (df.withColumn("magic", magic_byte(col))
              .withColumn("id_bytes", id_bytes(col))
              .withColumn("payload", payload(col)))


def classify_frames(df: DataFrame, col: str = "value") -> DataFrame:
    """Label each message with ``frame_status`` before any decoding."""
    return df.withColumn("frame_status", frame_status(col))


def head_hex(col="value", n: int = 10) -> Column:
    """First ``n`` bytes as lower-case hex, for dead-letter inspection."""
    return F.lower(F.hex(F.substring(_c(col), 1, n)))


def topic_part(topic: Column, i: int) -> Column:
    """The ``i``-th (1-based) dot-separated part of a topic name."""
    return F.split_part(topic, F.lit("."), F.lit(i))


def server_of(topic="topic") -> Column:
    return topic_part(_c(topic), 1)


def route_topic(server: Column, db: Column, table: Column) -> Column:
    """Topic name ``<server>.<db>.<table>``, as the capture names them."""
    return F.concat_ws(".", server, db, table)


def route_topics(df: DataFrame, topic: str = "topic") -> DataFrame:
    """Split topics into server, db and tbl and derive both registry subjects."""
    t = F.col(topic)
    return (df.select(t.alias("topic"),
                      topic_part(t, 1).alias("server"),
                      topic_part(t, 2).alias("db"),
                      topic_part(t, 3).alias("tbl"))
              .withColumn("value_subject", F.concat(F.col("topic"), F.lit("-value")))
              .withColumn("key_subject", F.concat(F.col("topic"), F.lit("-key"))))


def parse_include_list(text: str) -> list[str]:
    """Comma-separated include list; empty entries (such as a trailing comma) are ignored."""
    return [part.strip() for part in (text or "").split(",") if part.strip()]


def filter_tables(df: DataFrame, databases: str, tables: str, topic: str = "topic") -> DataFrame:
    """Keep messages whose topic ``server.db.tbl`` has db and db.tbl in the include lists.

    Matching is exact and case-sensitive. The lists become literal ``IN``
    predicates, so on a Parquet topic they reach the scan.
    """
    dbs = parse_include_list(databases)
    tbls = parse_include_list(tables)
    t = F.col(topic)
    db = topic_part(t, 2)
    qualified = F.concat_ws(".", db, topic_part(t, 3))
    return df.where(db.isin(dbs) & qualified.isin(tbls))
