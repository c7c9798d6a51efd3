"""The schema registry as a table: ``(subject, version, schema_id, schema_json)``.

Subjects are ``<topic>-value`` and ``<topic>-key``; one schema text keeps one
global id under every subject. The registry is metadata: it grows with the
number of tables and schema versions, not with the number of messages, so the
jobs read it once per run and, where a decoder needs the schema text itself,
bring the distinct schemas of the tables it reads to the driver.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions import frames


def latest_schemas(registry: DataFrame) -> DataFrame:
    """Each subject's highest version, with its id and schema text.

    ``max_by`` aggregates partially on the map side, so a subject with many
    versions costs one row per task before the shuffle.
    """
    best = F.max_by(F.struct("version", "schema_id", "schema_json"), "version")
    return (registry.groupBy("subject").agg(best.alias("s"))
                    .select("subject", "s.version", "s.schema_id", "s.schema_json"))


def registered_ids(registry: DataFrame) -> DataFrame:
    """Distinct ``(subject, schema_id)`` pairs with their newest version and text."""
    best = F.max_by(F.struct("version", "schema_json"), "version")
    return (registry.groupBy("subject", "schema_id").agg(best.alias("s"))
                    .select("subject", "schema_id", "s.version", "s.schema_json"))


def attach_schemas(records: DataFrame, registry: DataFrame, col: str = "value",
                   subject_suffix: str = "-value") -> DataFrame:
    """Look up each well-formed frame's writer schema for its topic's subject.

    Keeps rows whose ``col`` is a frame (at least 5 bytes, magic byte 0) and
    adds ``schema_id``, ``subject``, ``version``, ``schema_json`` and ``known``.
    The registry side is tiny, so the planner broadcasts it by its measured size
    and the message side is never shuffled.
    """
    framed = (records.where(frames.frame_status(col) == frames.FRAME_OK)
                     .withColumn("schema_id", frames.schema_id(col))
                     .withColumn("subject", F.concat(F.col("topic"), F.lit(subject_suffix))))
    reg = registered_ids(registry)
    return (framed.join(reg, ["subject", "schema_id"], "left")
                  .withColumn("known", F.col("schema_json").isNotNull()))


def schema_texts(registry: DataFrame, subject_like: str | None = None) -> dict[int, str]:
    """Distinct ``schema_id -> schema_json`` for subjects matching a SQL LIKE pattern."""
    reg = registry if subject_like is None else registry.where(F.col("subject").like(subject_like))
    rows = reg.select("schema_id", "schema_json").distinct().collect()
    return {int(r.schema_id): r.schema_json for r in rows}


def newest_schema(registry: DataFrame, subject_like: str) -> tuple[int, str]:
    """Id and text of the highest version among the subjects matching ``subject_like``.

    Servers that capture the same table register the same schema texts, so the
    newest one is the shape every version of that table can be read into.
    """
    row = (registry.where(F.col("subject").like(subject_like))
                   .orderBy(F.desc("version"), F.desc("schema_id"))
                   .select("schema_id", "schema_json").first())
    if row is None:
        raise ValueError(f"no registered schema matches {subject_like!r}")
    return int(row.schema_id), row.schema_json


def field_names(schema_json: str, path: tuple[str, ...] = ()) -> list[str]:
    """Field names of a record schema, or of a nested record reached by ``path``."""
    node = json.loads(schema_json)
    for name in path:
        field = next(f for f in node["fields"] if f["name"] == name)
        node = field["type"]
        if isinstance(node, list):
            node = next(b for b in node if b != "null")
    return [f["name"] for f in node["fields"]]
