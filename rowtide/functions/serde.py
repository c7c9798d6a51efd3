"""Decoding and encoding framed Avro messages as Spark jobs.

Frame checks, schema-id parsing and the registry lookup are built-in
expressions and a broadcast join. Only the Avro datum itself is handed to
Python, in Arrow batches, through :func:`decoder` and :func:`encoder`; those
UDFs carry the few distinct writer schemas in their closure and compile each
once per task. Every decoded message is read into one Spark shape (the newest
registered schema), with fields an older writer lacks left null.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type

from rowtide.functions import avro, avro_columns, frames
from rowtide.sources import registry as reg

# Python workers may start from another directory; ship the codec with the UDF.
cloudpickle.register_pickle_by_value(avro)
cloudpickle.register_pickle_by_value(avro_columns)

UNKNOWN_SCHEMA = "unknown_schema"
CORRUPT_PAYLOAD = "corrupt_payload"
ENVELOPE = ["op", "seq", "ts_ms", "before", "after"]


def decoder(schemas: dict[int, str], reader_type: T.StructType) -> callable:
    """Arrow UDF ``(schema_id, payload) -> struct<value, error>``.

    ``value`` has ``reader_type``; fields a writer schema lacks are null, and
    fields it has that the reader lacks are dropped. A null payload gives a
    null result; a payload that fails or leaves bytes over gives
    ``error = 'corrupt_payload'``. Messages of one schema are decoded together
    where :mod:`rowtide.functions.avro_columns` can read them, else one by one.
    """
    out_type = T.StructType([T.StructField("value", reader_type, True),
                             T.StructField("error", T.StringType(), True)])
    arrow_type = to_arrow_type(out_type)
    texts = dict(schemas)

    def one_by_one(ids: pa.Array, payloads: pa.Array) -> pa.Array:
        readers = {}
        out = []
        append = out.append
        for sid, data in zip(ids.to_pylist(), payloads.to_pylist()):
            if data is None or sid is None:
                append(None)
                continue
            reader = readers.get(sid)
            if reader is None:
                text = texts.get(sid)
                if text is None:
                    append({"value": None, "error": UNKNOWN_SCHEMA})
                    continue
                reader = readers[sid] = avro.compile_reader(avro.parse_schema(text))
            try:
                append({"value": avro.decode_datum(reader, data), "error": None})
            except avro.AvroError:
                append({"value": None, "error": CORRUPT_PAYLOAD})
        return pa.array(out, type=arrow_type)

    def decode(ids: pa.Array, payloads: pa.Array) -> pa.Array:
        value_type = arrow_type.field("value").type
        known = pc.if_else(payloads.is_valid(), ids, None)
        rest = np.ones(len(ids), bool)
        parts, places = [], []
        for sid in known.unique().drop_null().to_pylist():
            node = avro.parse_schema(texts[sid]) if sid in texts else None
            if node is None or not avro_columns.readable(node, value_type):
                continue
            rows = np.flatnonzero(pc.equal(known, sid).fill_null(False))
            values, done = avro_columns.read(node, value_type, payloads.take(pa.array(rows)))
            parts.append(pa.StructArray.from_arrays(
                [values, pa.nulls(len(rows), pa.string())], fields=list(arrow_type)).filter(pa.array(done)))
            places.append(rows[done])
            rest[rows[done]] = False
        left = np.flatnonzero(rest)
        parts.append(one_by_one(ids.take(pa.array(left)), payloads.take(pa.array(left))))
        order = np.argsort(np.concatenate([*places, left]))
        return pa.concat_arrays(parts).take(pa.array(order))

    return arrow_udf(decode, out_type).asNondeterministic()


def encoder(schema_json: str, value_type: T.DataType) -> callable:
    """Arrow UDF ``struct -> binary``: the Avro datum of each row, null for null."""
    text = schema_json

    def encode(values: pa.Array) -> pa.Array:
        writer = avro.compile_writer(avro.parse_schema(text))
        return pa.array([None if v is None else avro.encode_datum(writer, v)
                         for v in values.to_pylist()], type=pa.binary())

    return arrow_udf(encode, T.BinaryType())


def reader_type_of(schema_json: str) -> T.StructType:
    return avro.spark_type(avro.parse_schema(schema_json))


def header(schema_id: int) -> Column:
    """The 5-byte frame header for a schema id, as a binary literal."""
    return F.lit(bytearray(b"\x00" + int(schema_id).to_bytes(4, "big")))


def _decode(df: DataFrame, registry: DataFrame, col: str, subject_suffix: str,
            subject_like: str, reader_schema: str | None,
            only_ids: Column | None = None) -> tuple[DataFrame, T.StructType]:
    """Shared body: frame checks, registry join, datum decoding, error labels."""
    schemas = reg.schema_texts(registry, subject_like)
    if reader_schema is None:
        reader_schema = reg.newest_schema(registry, subject_like)[1]
    rtype = reader_type_of(reader_schema)
    pairs = (reg.registered_ids(registry).where(F.col("subject").like(subject_like))
                .select(F.col("subject").alias("_psubject"), F.col("schema_id").alias("_sid"),
                        F.lit(True).alias("_known")))
    v = F.col(col)
    framed = (df.withColumn("_status", frames.frame_status(v))
                .withColumn("schema_id", frames.schema_id(v))
                .withColumn("_subject", F.concat(F.col("topic"), F.lit(subject_suffix))))
    joined = framed.join(pairs, (F.col("_subject") == F.col("_psubject"))
                         & (F.col("schema_id") == F.col("_sid")), "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    if only_ids is not None:
        known = F.coalesce(known & only_ids, F.lit(False))
    decodable = (F.col("_status") == frames.FRAME_OK) & known
    udf = decoder(schemas, rtype)
    decoded = joined.withColumn(
        "_d", udf(F.col("schema_id"), F.when(decodable, frames.payload(v))))
    error = (F.when(F.col("_status") != frames.FRAME_OK, F.col("_status"))
              .when(~known, F.lit(UNKNOWN_SCHEMA))
              .otherwise(F.col("_d.error")))
    out = (decoded.withColumn("error", error)
                  .withColumn("_value", F.col("_d.value"))
                  .drop("_d", "_status", "_subject", "_psubject", "_sid", "_known"))
    return out, rtype


def decode_by_id(df: DataFrame, registry: DataFrame, col: str = "value",
                 subject_like: str = "%.shop.customers-value",
                 reader_schema: str | None = None, mode: str = "PERMISSIVE") -> DataFrame:
    """Decode each message with the writer schema its frame names.

    Adds ``schema_id``, the envelope fields (read into ``reader_schema``, by
    default the newest registered one) and ``error``: null for a change, else
    ``too_short``, ``bad_magic``, ``unknown_schema`` (id not registered for
    ``topic + '-value'``) or ``corrupt_payload``. ``mode='FAILFAST'`` stops the
    job at the first such row instead.
    """
    out, rtype = _decode(df, registry, col, "-value", subject_like, reader_schema)
    failure = F.lit(None)
    if mode.upper() == "FAILFAST":  # in every decoded column, as a job may select any of them
        failure = F.raise_error(F.concat(
            F.lit("undecodable message in "), F.col("topic"), F.lit(" partition "),
            F.col("partition").cast("string"), F.lit(" offset "),
            F.col("offset").cast("string"), F.lit(": "), F.col("error")))
    for f in rtype.fields:
        out = out.withColumn(f.name, F.when(F.col("error").isNull(), F.col("_value")[f.name])
                             .otherwise(failure))
    if mode.upper() == "FAILFAST":
        out = out.withColumn("error", F.when(F.col("error").isNotNull(), failure))
    return out.drop("_value")


def decode_latest(df: DataFrame, registry: DataFrame, col: str = "value",
                  subject_like: str = "%.shop.customers-value") -> DataFrame:
    """Decode with each topic's latest value schema, as a stream resolved once at start does.

    A message is decoded only when its frame names that latest id and its
    payload decodes fully; otherwise ``ok`` is false and the envelope is null.
    The latest ids are resolved once, on the driver, from the registry.
    """
    latest = (reg.latest_schemas(registry).where(F.col("subject").like(subject_like))
                 .select(F.col("subject").alias("_lsubject"),
                         F.col("schema_id").alias("_latest")))
    newest = reg.newest_schema(registry, subject_like)[1]
    with_latest = df.join(latest, F.concat(df["topic"], F.lit("-value")) == latest["_lsubject"],
                          "left")
    out, rtype = _decode(with_latest, registry, col, "-value", subject_like, newest,
                         only_ids=F.col("schema_id") == F.col("_latest"))
    out = out.withColumn("ok", F.col("error").isNull())
    for f in rtype.fields:
        out = out.withColumn(f.name, F.when(F.col("ok"), F.col("_value")[f.name]))
    return out.drop("_value", "_lsubject", "_latest")


def decode_keys(df: DataFrame, registry: DataFrame, col: str = "key",
                subject_like: str = "%-key", field: str = "id") -> DataFrame:
    """Add ``key_id``: the ``field`` of each framed Avro key, null when it does not decode."""
    key_schema = reg.newest_schema(registry, subject_like)[1]
    out, _ = _decode(df, registry, col, "-key", subject_like, key_schema)
    return (out.withColumn("key_id", F.when(F.col("error").isNull(), F.col("_value")[field]))
               .drop("_value", "error", "schema_id"))


def encode_column(value: Column, schema_id: int, schema_json: str,
                  value_type: T.DataType) -> Column:
    """Frame header plus Avro datum of a struct column; null stays null."""
    datum = encoder(schema_json, value_type)(value)
    return F.when(value.isNotNull(), F.concat(header(schema_id), datum))
