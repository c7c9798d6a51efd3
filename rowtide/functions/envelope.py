"""Shaping decoded change envelopes: expand, select, flatten, stamp and retype.

All of these are projections, so they run unchanged on batch tables and on
streams and fuse into the surrounding code-generated stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def expand_envelope(df: DataFrame, col: str) -> tuple[DataFrame, T.StructType]:
    """Promote the fields of struct column ``col`` to columns; return them and their schema."""
    out = df.select(f"{col}.*")
    return out, out.schema


def select_images(df: DataFrame, keep=()) -> DataFrame:
    """Keep ``before`` and ``after`` and the ``keep`` columns; drop everything else."""
    return df.select("before", "after", *keep)


def flatten_images(df: DataFrame, sep: str = ".", keep=(),
                   sides: tuple[str, ...] = ("before", "after")) -> DataFrame:
    """One column per image field, named ``side + sep + field``: before fields first.

    A null image gives nulls in all of its columns. With the default separator
    the dot is part of the column name, so readers quote it with backticks.
    """
    cols = []
    for side in sides:
        for f in df.schema[side].dataType.fields:
            cols.append(F.col(side).getField(f.name).alias(f"{side}{sep}{f.name}"))
    return df.select(*cols, *keep)


def stamp_processing_time(df: DataFrame, clock: dt.datetime | None = None) -> DataFrame:
    """Append ``processing_time``: the batch's start time, or a fixed ``clock``.

    ``current_timestamp()`` is folded to one constant per query or micro-batch,
    so every row of a batch carries the same value.
    """
    stamp = F.current_timestamp() if clock is None else F.lit(clock).cast("timestamp")
    return df.withColumn("processing_time", stamp)


def decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every top-level decimal column to double, as the capture sends money values."""
    return df.select(*[F.col(f.name).cast("double").alias(f.name)
                       if isinstance(f.dataType, T.DecimalType) else F.col(f.name)
                       for f in df.schema.fields])


def iso_seconds(ms: Column) -> Column:
    """Epoch milliseconds rendered ``YYYY-MM-DDTHH:MM:SSZ`` (UTC session)."""
    return F.date_format(F.timestamp_millis(ms), ISO_SECONDS)


def apply_timestamps(changes: DataFrame, created: str = "created_at",
                     updated: str = "updated_at", clock: Column | None = None) -> DataFrame:
    """Fill creation and update times the way the source table's defaults do.

    On insert (``c``) a null ``created``/``updated`` in the after image becomes
    the clock. On update (``u``) ``updated`` is refreshed to the clock when some
    other field really changed (nulls equal, text exact), unless the update
    already set a new ``updated`` value itself. The clock defaults to the
    change's commit time.
    """
    clock = iso_seconds(F.col("ts_ms")) if clock is None else clock
    fields = [f.name for f in changes.schema["after"].dataType.fields]
    before, after = F.col("before"), F.col("after")
    other_changed = F.lit(False)
    for f in fields:
        if f != updated:
            other_changed = other_changed | ~before[f].eqNullSafe(after[f])
    set_updated = ~before[updated].eqNullSafe(after[updated])
    is_c, is_u = F.col("op") == "c", F.col("op") == "u"
    new_updated = (F.when(is_c, F.coalesce(after[updated], clock))
                    .when(is_u & other_changed & ~set_updated, clock)
                    .otherwise(after[updated]))
    new_created = F.when(is_c, F.coalesce(after[created], clock)).otherwise(after[created])
    return changes.withColumn(
        "after", after.withField(created, new_created).withField(updated, new_updated))
