"""Checks on topics and tables: positions, gaps, dead letters, keys and column rules.

These report problems and never block or rewrite data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions import frames, serde
from rowtide.operators import ordering
from rowtide.sources import registry as reg

POSITION = frames.POSITION


def topic_stats(records: DataFrame) -> DataFrame:
    """Per (topic, partition): messages, distinct offsets, offset range, tombstones, bytes, times."""
    return records.groupBy("topic", "partition").agg(
        F.count("*").alias("messages"),
        F.count_distinct("offset").alias("distinct_offsets"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count_if(F.col("value").isNull()).alias("tombstones"),
        F.coalesce(F.sum(F.length("key")), F.lit(0)).cast("bigint").alias("key_bytes"),
        F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))


def offset_gaps(records: DataFrame, width: int = ordering.DEFAULT_WIDTH) -> DataFrame:
    """Missing offset ranges between consecutive present offsets of each partition.

    Offsets below the smallest present one are not a gap (the log may have
    been truncated). Runs per offset range, so one busy partition is spread
    over many tasks.
    """
    present = records.select("topic", "partition", "offset").distinct()
    linked = ordering.with_neighbors(present, ["topic", "partition"], "offset", [], width,
                                     prev=False)
    nxt = F.col("next.offset")
    return (linked.where(nxt > F.col("offset") + 1)
                  .select("topic", "partition",
                          (F.col("offset") + 1).alias("gap_start"),
                          (nxt - 1).alias("gap_end"),
                          (nxt - F.col("offset") - 1).alias("missing")))


def split_dead_letters(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded messages into changes and dead letters; tombstones go to neither.

    Both sides filter one decoded plan on its ``error`` column; persist
    ``decoded`` (or write it once with ``foreachBatch``) to decode only once.
    """
    good = decoded.where(F.col("error").isNull())
    bad = (decoded.where(F.col("error") != frames.TOMBSTONE)
                  .withColumn("reason", F.col("error"))
                  .withColumn("head", frames.head_hex("value", 10)))
    return good, bad


TOMBSTONE_MODES = ("drop", "keep", "delete")


def handle_tombstones(records: DataFrame, registry: DataFrame, mode: str = "drop",
                      value_subjects: str = "%.shop.customers-value") -> DataFrame:
    """Tombstones (null values) dropped, kept as they are, or turned into deletes.

    ``drop`` removes them from the messages, ``keep`` passes the messages on
    unchanged, and ``delete`` returns one delete per tombstone (see
    :func:`tombstones_as_deletes`).
    """
    if mode == "drop":
        return records.where(F.col("value").isNotNull())
    if mode == "keep":
        return records
    if mode == "delete":
        return tombstones_as_deletes(records, registry, value_subjects)
    raise ValueError(f"tombstone mode must be one of {TOMBSTONE_MODES}, not {mode!r}")


def tombstones_as_deletes(records: DataFrame, registry: DataFrame,
                          value_subjects: str = "%.shop.customers-value",
                          width: int = ordering.DEFAULT_WIDTH) -> DataFrame:
    """Each tombstone as a delete of its key, flagged when it just follows a delete.

    ``follows_delete`` is true when the previous message of the same topic,
    partition and key id (in offset order) is a ``d`` change; such a tombstone
    adds no deletion of its own.
    """
    keyed = serde.decode_keys(records, registry)
    decoded = serde.decode_by_id(keyed, registry, subject_like=value_subjects)
    kinds = (decoded.select(*POSITION, "key_id",
                            F.when(F.col("value").isNull(), F.lit("tombstone"))
                             .when(F.col("error").isNull(), F.col("op")).alias("kind"))
                    .dropDuplicates(POSITION))
    linked = ordering.with_neighbors(kinds.where(F.col("key_id").isNotNull()),
                                     ["topic", "partition", "key_id"], "offset", ["kind"],
                                     width, next_=False)
    flags = linked.where(F.col("kind") == "tombstone").select(
        *POSITION, F.coalesce(F.col("prev.kind") == "d", F.lit(False)).alias("follows_delete"))
    stones = keyed.where(F.col("value").isNull()).select(*POSITION, "key_id")
    return (stones.join(flags, POSITION, "left")
                  .select(*POSITION, "key_id", F.lit("d").alias("op"),
                          F.coalesce("follows_delete", F.lit(False)).alias("follows_delete")))


def tombstone_checks(kinds: DataFrame, width: int = ordering.DEFAULT_WIDTH) -> DataFrame:
    """Deletes not followed by their tombstone and tombstones not following a delete.

    ``kinds`` holds one row per position with ``id`` (the row key) and
    ``kind``: the change's op, or ``tombstone``.
    """
    linked = ordering.with_neighbors(kinds, ["topic", "partition", "id"], "offset", ["kind"],
                                     width)
    lonely_delete = (F.col("kind") == "d") & ~F.coalesce(F.col("next.kind") == "tombstone",
                                                         F.lit(False))
    orphan = (F.col("kind") == "tombstone") & ~F.coalesce(F.col("prev.kind") == "d", F.lit(False))
    return (linked.where(lonely_delete | orphan)
                  .select(*POSITION, "id",
                          F.when(lonely_delete, F.lit("delete_without_tombstone"))
                           .otherwise(F.lit("orphan_tombstone")).alias("problem")))


def schema_version_usage(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Messages per topic, writer schema id and UTC day of the broker timestamp.

    The registry lookup joins the aggregate, which has one row per topic, id
    and day, not the messages.
    """
    framed = (records.where(frames.frame_status("value") == frames.FRAME_OK)
                     .select(*POSITION, frames.schema_id("value").alias("schema_id"),
                             utc_day_of_timestamp(F.col("timestamp")).alias("day"))
                     .dropDuplicates(POSITION))
    usage = framed.groupBy("topic", "schema_id", "day").agg(F.count("*").alias("messages"))
    known = reg.registered_ids(registry).select(
        F.col("subject").alias("_subject"), F.col("schema_id").alias("_sid"),
        F.lit(True).alias("_known"))
    joined = usage.join(known, (F.concat(F.col("topic"), F.lit("-value")) == F.col("_subject"))
                        & (F.col("schema_id") == F.col("_sid")), "left")
    return joined.select("topic", "schema_id", "day", "messages",
                         F.coalesce("_known", F.lit(False)).alias("known"))


def utc_day_of_timestamp(ts) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_day_of_ms(ms) -> F.Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int"))


def check_primary_key(df: DataFrame, keys: list[str], scope: list[str]) -> DataFrame:
    """Key values within each ``scope`` group that occur more than once or are null.

    ``identical`` is the key's row count minus its distinct rows: the exact
    copies among them.
    """
    all_cols = df.columns
    per_row = df.groupBy(*scope, *keys, *[c for c in all_cols if c not in scope + keys]).agg(
        F.count("*").alias("_copies"))
    per_key = per_row.groupBy(*scope, *keys).agg(
        F.sum("_copies").alias("rows"), F.count("*").alias("_distinct"))
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    return (per_key.where((F.col("rows") > 1) | null_key)
                   .select(*scope, *keys,
                           F.when(null_key, F.lit("null")).otherwise(F.lit("duplicate")).alias("problem"),
                           "rows", (F.col("rows") - F.col("_distinct")).alias("identical")))


def missing_parents(child: DataFrame, parent: DataFrame, fk: str, pk: str,
                    scope: list[str]) -> DataFrame:
    """``scope, fk``: the non-null foreign keys of ``child`` that match no ``pk`` in their scope.

    Each key is looked up once, however many rows hold it.
    """
    asked = child.where(F.col(fk).isNotNull()).select(*scope, fk).distinct()
    return asked.join(parent.select(*scope, F.col(pk).alias(fk)), [*scope, fk], "left_anti")


def check_foreign_keys(child: DataFrame, parent: DataFrame, fk: str, pk: str,
                       scope: list[str]) -> DataFrame:
    """Child rows whose non-null ``fk`` matches no parent ``pk`` in the same scope."""
    return child.join(missing_parents(child, parent, fk, pk, scope), [*scope, fk], "left_semi")


def broken_rules(df: DataFrame, rules: list[tuple[str, str, object]]) -> Column:
    """The rules that a row breaks, as an array of ``rule, column_name, value``.

    ``rules`` holds ``(column, rule, limit)``: ``not_null``, ``too_long``
    (more than ``limit`` characters), ``out_of_range`` (absolute value above
    ``limit`` once rounded to 2 places) or ``not_a_time`` (text that is no
    ISO-8601 time).
    """
    checks = []
    for column, rule, limit in rules:
        c = df[column]
        if rule == "not_null":
            broken = c.isNull()
        elif rule == "too_long":
            broken = F.char_length(c) > F.lit(limit)
        elif rule == "out_of_range":
            broken = F.abs(F.round(c.cast("double"), 2)) > F.lit(float(limit))
        elif rule == "not_a_time":
            broken = c.isNotNull() & iso_time(c).isNull()
        else:
            raise ValueError(f"unknown rule {rule!r}")
        checks.append(F.when(F.coalesce(broken, F.lit(False)),
                             F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                                      c.cast("string").alias("value"))))
    return F.array_compact(F.array(*checks))


ISO_TIME = r"^\d{4}-\d\d-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?$"


def iso_time(text: Column) -> Column:
    """The timestamp that an ISO-8601 text names, in the session's time zone if it has none; else null."""
    return F.when(text.rlike(ISO_TIME), text.try_cast("timestamp"))


def check_columns(df: DataFrame, rules: list[tuple[str, str, object]],
                  keys: list[str]) -> DataFrame:
    """One row per row and broken rule (see :func:`broken_rules`), with the offending value as text.

    All checks of a row are gathered in one array and unrolled with ``inline``;
    nothing is shuffled.
    """
    return df.select(*keys, F.inline(broken_rules(df, rules)))
