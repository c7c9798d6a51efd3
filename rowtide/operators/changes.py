"""The decoded change stream that replication, auditing and analytics share.

A *change* is a message whose value is a well-formed frame naming a schema
registered for ``topic + '-value'`` and whose payload decodes fully with it.
Its row key is ``(topic, id)``, the id taken from the after image, else the
before image. Older versions are read into the newest shape.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions import frames, serde
from rowtide.sources import registry as reg

CUSTOMERS = ".shop.customers"
ORDERS = ".shop.orders"


def envelope_with_ids(schema_json: str) -> str:
    """An envelope schema whose row images hold only the row's id."""
    def cut(node):
        if isinstance(node, list):
            return [cut(n) for n in node]
        if isinstance(node, dict) and node.get("type") == "record":
            return node | {"fields": [f for f in node["fields"] if f["name"] == "id"]}
        return node

    schema = json.loads(schema_json)
    return json.dumps(schema | {"fields": [f | {"type": cut(f["type"])} for f in schema["fields"]]})


def topics_like(records: DataFrame, suffix: str | None) -> DataFrame:
    """Messages of the topics ending in ``suffix`` (all topics for None).

    ``endswith`` becomes a string predicate that Parquet can use for
    row-group skipping on the topic column.
    """
    return records if suffix is None else records.where(F.col("topic").endswith(suffix))


def decode_changes(records: DataFrame, registry: DataFrame, suffix: str = CUSTOMERS,
                   reader_schema: str | None = None) -> DataFrame:
    """Every message of the suffix's topics, decoded by id, with ``error`` and ``id``.

    With ``suffix=None`` every topic is decoded with its own writer schemas and
    the images keep only their ``id``, as tables may differ in everything else.
    """
    if suffix is None and reader_schema is None:
        reader_schema = envelope_with_ids(reg.newest_schema(registry, "%-value")[1])
    like = f"%{suffix}-value" if suffix else "%-value"
    out = serde.decode_by_id(topics_like(records, suffix), registry,
                             subject_like=like, reader_schema=reader_schema)
    return (out.withColumn("id", F.coalesce(F.col("after.id"), F.col("before.id")))
               .withColumn("server", frames.server_of("topic")))


def changes(records: DataFrame, registry: DataFrame, suffix: str = CUSTOMERS,
            reader_schema: str | None = None) -> DataFrame:
    """Only the messages that are changes; one row per input row, repeats included."""
    return decode_changes(records, registry, suffix, reader_schema).where(
        F.col("error").isNull()).drop("error")


def distinct_positions(df: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``: the topic's copies are identical."""
    return df.dropDuplicates(frames.POSITION)


def distinct_changes(df: DataFrame) -> DataFrame:
    """One row per ``(topic, id, seq)``, the delivery at the smallest (partition, offset).

    Redeliveries and repeated rows carry the same change. A grouped ``min`` over
    a struct aggregates partially before the shuffle, so a hot key costs one
    row per map task, not all of its deliveries in one reducer.
    """
    cols = [c for c in df.columns if c not in ("topic", "id", "seq")]
    first = F.min(F.struct("partition", "offset", *[c for c in cols
                                                   if c not in ("partition", "offset")]))
    return (df.groupBy("topic", "id", "seq").agg(first.alias("_f"))
              .select("topic", "id", "seq", *[F.col("_f")[c].alias(c) for c in cols]))
