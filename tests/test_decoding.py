"""Decoding framed messages by writer schema id, with schema evolution and dead letters."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import types as T

from rowtide.functions import avro, serde
from rowtide.operators import quality

# Two made-up versions of one table's change envelope; v2 adds a nullable email.
ROW_V1 = {"type": "record", "name": "Row", "fields": [
    {"name": "id", "type": "int"}, {"name": "name", "type": "string"}]}
ROW_V2 = {"type": "record", "name": "Row", "fields": [
    {"name": "id", "type": "int"}, {"name": "name", "type": "string"},
    {"name": "email", "type": ["null", "string"], "default": None}]}


def _envelope(row):
    return {"type": "record", "name": "Change", "fields": [
        {"name": "before", "type": ["null", row], "default": None},
        {"name": "after", "type": ["null", "Row"], "default": None},
        {"name": "op", "type": "string"}, {"name": "seq", "type": "long"},
        {"name": "ts_ms", "type": "long"}]}


V1, V2 = json.dumps(_envelope(ROW_V1)), json.dumps(_envelope(ROW_V2))


def _frame(schema_id, schema, value):
    body = avro.encode_datum(avro.compile_writer(avro.parse_schema(schema)), value)
    return bytearray(b"\x00" + schema_id.to_bytes(4, "big") + body)


def test_decode_by_id_reads_old_versions_into_the_newest_shape(spark):
    registry = spark.createDataFrame(
        [("s1.db.t-value", 1, 11, V1), ("s1.db.t-value", 2, 12, V2)],
        "subject string, version int, schema_id bigint, schema_json string")
    v1 = _frame(11, V1, {"before": None, "after": {"id": 1, "name": "a"}, "op": "c", "seq": 1,
                         "ts_ms": 10})
    v2 = _frame(12, V2, {"before": {"id": 2, "name": "b", "email": None},
                         "after": {"id": 2, "name": "b", "email": "b@example.test"}, "op": "u",
                         "seq": 2, "ts_ms": 20})
    # Made-up broken messages: cut-off payload, unknown id, wrong topic, bad magic, short.
    rows = [("s1.db.t", 0, 0, v1), ("s1.db.t", 0, 1, v2), ("s1.db.t", 0, 2, v2[:-4]),
            ("s1.db.t", 0, 3, bytearray(b"\x00\x00\x00\x00\x63") + v2[5:]),
            ("s2.db.t", 0, 0, v2), ("s1.db.t", 0, 4, bytearray(b"\x07") + v2[1:]),
            ("s1.db.t", 0, 5, bytearray(b"\x00\x00")), ("s1.db.t", 0, 6, None)]
    df = spark.createDataFrame(rows, T.StructType([
        T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()), T.StructField("value", T.BinaryType())]))
    decoded = serde.decode_by_id(df, registry, subject_like="%.db.t-value")
    out = {(r["topic"], r["offset"]): r for r in decoded.collect()}
    assert out[("s1.db.t", 0)]["error"] is None
    assert out[("s1.db.t", 0)]["after"].asDict() == {"id": 1, "name": "a", "email": None}
    assert out[("s1.db.t", 1)]["after"]["email"] == "b@example.test"
    assert out[("s1.db.t", 1)]["op"] == "u" and out[("s1.db.t", 1)]["seq"] == 2
    errors = {k: r["error"] for k, r in out.items()}
    assert errors[("s1.db.t", 2)] == "corrupt_payload"
    assert errors[("s1.db.t", 3)] == "unknown_schema"
    assert errors[("s2.db.t", 0)] == "unknown_schema"
    assert errors[("s1.db.t", 4)] == "bad_magic"
    assert errors[("s1.db.t", 5)] == "too_short"
    assert errors[("s1.db.t", 6)] == "tombstone"
    good, bad = quality.split_dead_letters(decoded)
    assert sorted(r["offset"] for r in good.collect()) == [0, 1]
    dead = {(r["topic"], r["offset"]): (r["reason"], r["head"]) for r in bad.collect()}
    assert len(dead) == 5 and ("s1.db.t", 6) not in dead
    assert dead[("s1.db.t", 5)] == ("too_short", "0000")
    assert dead[("s1.db.t", 4)] == ("bad_magic", bytes(rows[5][3][:10]).hex())


def test_messages_of_a_schema_are_decoded_together(monkeypatch):
    def change(i, name):
        row = {"id": i, "name": name}
        return {"before": row if i % 3 == 0 else None, "after": row if i % 5 else None, "op": "u", "seq": i * 2**33 - 70, "ts_ms": -i}

    values = [(sid, change(i, "Zoë ✓" * (i % 40))) for i in range(300) for sid in (11, 12)]
    for sid, value in values:
        for image in ("before", "after"):
            if value[image] and sid == 12:
                value[image] = value[image] | {"email": None if value["seq"] % 4 else "z@example.test"}
    texts = {11: V1, 12: V2}
    bodies = [bytes(_frame(sid, texts[sid], value)[5:]) for sid, value in values]
    # Made-up broken messages: cut off, one byte too many, text that is not UTF-8, and no payload at all.
    broken = [bodies[9][:-1], bodies[9] + b"\x00", bodies[9].replace("✓".encode(), b"\xff\xff\xff"), b"", None]
    one_by_one = []
    decode_datum = avro.decode_datum
    monkeypatch.setattr(avro, "decode_datum", lambda reader, data: one_by_one.append(data) or decode_datum(reader, data))
    decode = serde.decoder(texts, serde.reader_type_of(V2)).func
    got = decode(pa.array([sid for sid, _ in values] + [values[9][0]] * 5), pa.array(bodies + broken, pa.binary())).to_pylist()
    emails = {"email": None}
    for (_, value), row in zip(values, got, strict=False):
        images = {k: value[k] and emails | value[k] for k in ("before", "after")}
        assert row == {"value": value | images, "error": None}
    assert [r and r["error"] for r in got[-5:]] == ["corrupt_payload"] * 4 + [None]
    assert one_by_one == broken[:4]


def test_dead_letter_split_accounts_for_every_row(spark, data_root, tmp_path):
    import os

    from rowtide.plans import topics

    folder = os.path.join(data_root, "odd")
    out = str(tmp_path / "split")
    bad = topics.split_dead_letters(spark, folder, out).count()
    orders = spark.read.parquet(os.path.join(out, "changes", "shop.orders"))
    assert orders.where("after.customer_id is not null and after.amount is not null").count() > 0
    good = orders.count() + spark.read.parquet(os.path.join(out, "changes", "shop.customers")).count()
    recs = spark.read.parquet(os.path.join(folder, "topic_records.parquet"))
    stones = recs.where("value IS NULL").count()
    assert good + bad + stones == recs.count()
    assert bad > 0 and good > 0


def test_fail_fast_stops_whatever_is_selected(spark, data_root):
    import os

    import pytest

    from rowtide.functions import serde
    from rowtide.plans.inputs import records, registry

    folder = os.path.join(data_root, "odd")
    recs = records(spark, folder).where("topic like '%.shop.customers' and value is not null")
    decoded = serde.decode_by_id(recs, registry(spark, folder), mode="FAILFAST")
    for column in ("after", "op", "error"):
        with pytest.raises(Exception, match="undecodable message in"):
            decoded.select(column).collect()
