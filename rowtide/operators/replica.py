"""Replication and audit views derived from decoded changes.

Every operator takes the change rows of :mod:`rowtide.operators.changes`
(``topic, partition, offset, op, seq, ts_ms, before, after, id, server``) and is
indifferent to row order, repeats and redeliveries. Per-key "last change"
questions are grouped aggregations of ``max(struct(seq, ...))``, which combine
on the map side, so a hot key never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.operators import ordering

DAY_MS = 86_400_000


def _image_fields(df: DataFrame, side: str = "after") -> list[str]:
    return [f.name for f in df.schema[side].dataType.fields]


def last_changes(changes: DataFrame, keys: list[str], order: str = "seq") -> DataFrame:
    """Each key's change with the highest ``order``, deletes included.

    The last change is chosen before deletes are removed, so a delete hides
    every older image of its key. Redeliveries of one change tie on ``order``
    and carry the same content.
    """
    last = F.max(F.struct(F.col(order).alias("_o"), "op", "after", "ts_ms"))
    return changes.groupBy(*keys).agg(last.alias("_last")).select(
        *keys, F.col("_last._o").alias(order), "_last.op", "_last.after", "_last.ts_ms")


def latest_state(changes: DataFrame, keys: list[str] | None = None,
                 order: str = "seq", as_of_ms: int | None = None) -> DataFrame:
    """Replica of the source table: each live key's last after image.

    ``as_of_ms`` restricts the input to changes committed at or before that
    epoch millisecond, which gives the table as it stood at that moment.
    """
    keys = keys or ["server", "id"]
    if as_of_ms is not None:
        changes = changes.where(F.col("ts_ms") <= F.lit(as_of_ms))
    fields = _image_fields(changes)
    last = last_changes(changes, keys, order)
    return (last.where(F.col("op") != "d")
                .select(*keys, *[F.col("after")[f].alias(f) for f in fields if f not in keys]))


def row_history(changes: DataFrame, keys: list[str] | None = None,
                width: int = ordering.DEFAULT_WIDTH) -> DataFrame:
    """One row per version with ``[valid_from, valid_to)``; a delete closes the last one.

    Input must hold each change once (see ``distinct_changes``).
    """
    keys = keys or ["server", "id"]
    fields = _image_fields(changes)
    linked = ordering.with_neighbors(changes, keys, "seq", ["ts_ms"], width, prev=False)
    return (linked.where(F.col("op") != "d")
                  .select(*keys, *[F.col("after")[f].alias(f) for f in fields if f not in keys],
                          "seq", "op",
                          F.timestamp_millis("ts_ms").alias("valid_from"),
                          F.timestamp_millis(F.col("next.ts_ms")).alias("valid_to"))
                  .withColumn("is_current", F.col("valid_to").isNull()))


def _as_text(col) -> F.Column:
    return F.when(col.isNotNull(), col.cast("string"))


def column_changes(updates: DataFrame, keys: list[str] | None = None,
                   skip: tuple[str, ...] = ("id",)) -> DataFrame:
    """One row per update and changed field, with old and new values as text.

    Nulls equal each other and differ from any value; text compares exactly.
    Each update is unrolled with ``inline`` over a filtered array, so no
    update is shuffled or joined.
    """
    keys = keys or ["topic", "id", "seq", "ts_ms"]
    fields = [f for f in _image_fields(updates) if f not in skip]
    pairs = F.array(*[F.struct(F.lit(f).alias("column_name"),
                               _as_text(F.col("before")[f]).alias("old_value"),
                               _as_text(F.col("after")[f]).alias("new_value"))
                      for f in fields])
    changed = F.filter(pairs, lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))
    return updates.select(*keys, F.inline(changed))


def image_differences(df: DataFrame, skip: tuple[str, ...] = ("id",)) -> DataFrame:
    """Add ``changed_fields``: the image fields other than ``skip`` that differ."""
    fields = [f for f in _image_fields(df) if f not in skip]
    names = F.array(*[F.when(~F.col("before")[f].eqNullSafe(F.col("after")[f]), F.lit(f))
                      for f in fields])
    return df.withColumn("changed_fields", F.array_compact(names))


def noop_updates(updates: DataFrame) -> DataFrame:
    """Per ``(topic, id)``: updates that touch only ``updated_at`` and updates that change nothing."""
    diff = image_differences(updates)
    touch = (F.size("changed_fields") == 1) & F.array_contains("changed_fields", "updated_at")
    none = F.size("changed_fields") == 0
    return (diff.groupBy("topic", "id")
                .agg(F.count_if(touch).alias("touches"), F.count_if(none).alias("nones"),
                     F.count("*").alias("updates"))
                .where((F.col("touches") > 0) | (F.col("nones") > 0)))


def customer_lifecycle(changes: DataFrame, keys: list[str] | None = None,
                       width: int = ordering.DEFAULT_WIDTH) -> DataFrame:
    """Per key: first and last change time, versions, deletes, re-inserts and liveness.

    A re-insert is a ``c`` whose previous change (by ``seq``) is a delete.
    """
    keys = keys or ["server", "id"]
    linked = ordering.with_neighbors(changes, keys, "seq", ["op"], width, next_=False)
    reinsert = (F.col("op") == "c") & (F.col("prev.op") == "d")
    last = F.max(F.struct("seq", "op"))
    return (linked.groupBy(*keys).agg(
                F.timestamp_millis(F.min("ts_ms")).alias("first_seen"),
                F.timestamp_millis(F.max("ts_ms")).alias("last_change"),
                F.count_if(F.col("op").isin("r", "c", "u")).alias("versions"),
                F.count_if(F.col("op") == "d").alias("deletes"),
                F.count_if(reinsert).alias("reinserts"),
                last.alias("_last"))
            .withColumn("live", F.col("_last.op") != "d").drop("_last"))


def daily_states(changes: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The replica at the end of every UTC day from the first to the last change.

    Day ``D``'s state is the previous day's state merged with ``D``'s changes:
    per key and day the highest-``seq`` change is found by partial aggregation,
    a running maximum over the key's days carries it forward, and each state
    is repeated for the days until the key's next change. The per-key window
    holds one row per day with changes, however hot the key.
    """
    keys = keys or ["server", "id"]
    fields = _image_fields(changes)
    dated = changes.withColumn("_day", F.floor(F.col("ts_ms") / DAY_MS).cast("int"))
    last_day = dated.agg(F.max("_day")).first()[0]  # one summary value for the driver
    per_day = dated.groupBy(*keys, "_day").agg(F.max(F.struct("seq", "op", "after")).alias("_m"))
    wk = Window.partitionBy(*keys).orderBy("_day")
    state = (per_day.withColumn("_s", F.max("_m").over(wk.rowsBetween(Window.unboundedPreceding, 0)))
                    .withColumn("_next_day", F.lead("_day").over(wk)))
    until = F.coalesce(F.col("_next_day") - 1, F.lit(last_day))
    return (state.where(F.col("_s.op") != "d")
                 .select(F.explode(F.sequence(F.col("_day"), until)).alias("_d"), *keys, "_s")
                 .select(F.date_from_unix_date("_d").alias("day"), *keys,
                         *[F.col("_s.after")[f].alias(f) for f in fields if f not in keys]))
