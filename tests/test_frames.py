"""Frame splitting, classification and schema ids on hand-built messages."""

from __future__ import annotations

from pyspark.sql import types as T

from rowtide.functions import frames

SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# Made-up frames: well formed, tombstone, short, wrong magic, and an id above 2**31.
ROWS = [
    ("t", 0, 0, None, bytearray(b"\x00\x00\x00\x01\x02abc")),
    ("t", 0, 1, bytearray(b"\x00\x00\x00\x00\x02\x04"), None),
    ("t", 0, 2, None, bytearray(b"\x00\x00\x01")),
    ("t", 0, 3, None, bytearray(b"\x01\x00\x00\x00\x05xy")),
    ("t", 0, 4, None, bytearray(b"\x00\xff\xff\xff\xfe")),
    ("t", 0, 4, None, bytearray(b"\x00\xff\xff\xff\xfe")),
    ("t", 0, 5, None, bytearray(b"")),
]


def _df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_classify_frames(spark):
    got = {(r["offset"], r["frame_status"])
           for r in frames.classify_frames(_df(spark)).collect()}
    assert got == {(0, "ok"), (1, "tombstone"), (2, "too_short"), (3, "bad_magic"),
                   (4, "ok"), (5, "too_short")}


def test_schema_id_is_unsigned_big_endian(spark):
    df = _df(spark).select("offset", frames.schema_id("value").alias("v"),
                           frames.schema_id("key").alias("k"))
    got = sorted((r["offset"], r["v"], r["k"]) for r in df.collect())
    assert got == [(0, 258, None), (1, None, 2), (2, None, None), (3, 5, None),
                   (4, 4294967294, None), (4, 4294967294, None), (5, None, None)]


def test_split_frame_keeps_the_bytes_that_exist(spark):
    out = {r["offset"]: r for r in frames.split_frame(_df(spark)).collect()}
    assert bytes(out[0]["magic"]) == b"\x00"
    assert bytes(out[0]["id_bytes"]) == b"\x00\x00\x01\x02"
    assert bytes(out[0]["payload"]) == b"abc"
    assert out[1]["magic"] is None and out[1]["payload"] is None
    assert bytes(out[2]["id_bytes"]) == b"\x00\x01" and bytes(out[2]["payload"]) == b""
    assert bytes(out[5]["magic"]) == b""


def test_route_and_split_topic_names(spark):
    df = spark.createDataFrame([("shard07.shop.orders",)], "topic string")
    row = frames.route_topics(df).collect()[0].asDict()
    assert "shard07" in row.values() and "shop" in row.values() and "orders" in row.values()


def test_tombstone_modes(spark):
    from rowtide.operators import quality

    df = _df(spark)
    registry = spark.createDataFrame([], "subject string, version int, schema_id bigint, "
                                         "schema_json string")
    assert quality.handle_tombstones(df, registry, "keep").count() == len(ROWS)
    assert quality.handle_tombstones(df, registry, "drop").count() == len(ROWS) - 1
    import pytest

    with pytest.raises(ValueError):
        quality.handle_tombstones(df, registry, "purge")
