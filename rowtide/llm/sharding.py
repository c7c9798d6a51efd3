"""Shards of equal size from groups of rows that must stay together.

Groups enter largest first, each into the shard with the least room that still
holds it. Only a bounded number of items is packed on the driver: groups above
a small share of the whole are packed one by one, all others in parcels formed
by a hash of the group.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.staging import stage

PARCELS = 1 << 14
#: Entries per leaf of the tree of rooms before it splits.
LEAF = 512


class Rooms:
    """``(room, shard)`` entries in order, in a balanced tree of two levels."""

    def __init__(self) -> None:
        self.leaves: list[list[tuple[int, int]]] = []
        self.highest: list[tuple[int, int]] = []

    def add(self, entry: tuple[int, int]) -> None:
        if not self.leaves:
            self.leaves, self.highest = [[entry]], [entry]
            return
        i = min(bisect_left(self.highest, entry), len(self.leaves) - 1)
        leaf = self.leaves[i]
        insort(leaf, entry)
        if len(leaf) > LEAF:
            self.leaves[i:i + 1] = [leaf[:LEAF // 2], leaf[LEAF // 2:]]
            self.highest[i:i + 1] = [leaf[LEAF // 2 - 1], leaf[-1]]
        else:
            self.highest[i] = leaf[-1]

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the entry with the least room of at least ``size``."""
        i = bisect_left(self.highest, (size, -1))
        return self._pop(i, bisect_left(self.leaves[i], (size, -1))) if i < len(self.leaves) else None

    def take_most(self) -> tuple[int, int]:
        return self._pop(len(self.leaves) - 1, len(self.leaves[-1]) - 1)

    def _pop(self, i: int, at: int) -> tuple[int, int]:
        leaf = self.leaves[i]
        entry = leaf.pop(at)
        if leaf:
            self.highest[i] = leaf[-1]
        else:
            del self.leaves[i], self.highest[i]
        return entry


def best_fit_decreasing(sizes: list[int], capacity: int, shards: int | None = None) -> list[int]:
    """A shard for each size; shards hold ``capacity`` and are opened as needed.

    With a fixed number of ``shards`` an item that fits nowhere goes to the one
    with the most room. Without it, an item above the capacity gets a shard of
    its own. Items of equal size keep their order.
    """
    rooms, opened, out = Rooms(), shards or 0, [0] * len(sizes)
    for s in range(opened):
        rooms.add((capacity, s))
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = rooms.take(sizes[i])
        if found is None and shards:
            found = rooms.take_most()
        if found is None:
            found = (capacity, opened)
            opened += 1
        room, out[i] = found
        if shards or room >= sizes[i]:
            rooms.add((room - sizes[i], out[i]))
    return out


def shard_rows(rows: DataFrame, shards: int | None = 8, capacity: int | None = None) -> DataFrame:
    """``rows(group, size, ...)`` with ``shard`` and a gapless ``slot`` within it.

    ``group`` is a long; rows that share it get the same shard, also if that
    makes it larger than the others. Give either ``shards``, to split the whole
    evenly, or ``capacity``, to open as few shards of that size as best fit
    needs. Groups far below the capacity travel in parcels, so packing costs the
    driver a bounded number of items at any table size.
    """
    spark = rows.sparkSession
    rows = stage(rows, "sized-rows")
    total = rows.agg(F.sum("size")).first()[0] or 0
    capacity = capacity or -(-total // shards)
    parcels = max(PARCELS, 64 * total // max(1, capacity)) if not shards else PARCELS
    parcel = F.pmod(F.xxhash64("group"), F.lit(parcels))
    large = F.sum("size") > total / parcels
    items = (rows.groupBy("group").agg(F.sum("size").alias("size"), large.alias("alone"))
             .groupBy("alone", F.when(F.col("alone"), F.col("group")).otherwise(parcel).alias("item"))
             .agg(F.sum("size").alias("size")).orderBy("alone", "item").toArrow())
    where = best_fit_decreasing(items["size"].to_pylist(), capacity, shards)
    items = items.drop_columns("size").append_column("shard", pa.array(where, pa.int32()))

    def chosen(alone: bool, key: str, out: str) -> DataFrame:
        part = items.filter(pa.compute.equal(items["alone"], alone)).drop_columns("alone")
        return F.broadcast(spark.createDataFrame(part.rename_columns([key, out]), f"{key} long, {out} int"))

    placed = (rows.withColumn("parcel", parcel).join(chosen(True, "group", "own_shard"), "group", "left")
              .join(chosen(False, "parcel", "parcel_shard"), "parcel", "left")
              .withColumn("shard", F.coalesce("own_shard", "parcel_shard"))
              .select(*rows.columns, "shard"))
    return with_slots(placed)


def with_slots(rows: DataFrame) -> DataFrame:
    """Add ``slot``: 0, 1, ... within each ``shard``, without gathering a shard's rows.

    Each task counts its own rows per shard as it writes them; a table of one
    row per task and shard then shifts the counts.
    """
    from pyspark.sql import Window

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            place = np.empty(len(shards), np.int64)
            for s in np.unique(shards).tolist():
                own = np.flatnonzero(shards == s)
                place[own] = seen.get(s, 0) + np.arange(len(own))
                seen[s] = seen.get(s, 0) + len(own)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(shards), task, np.int32)), pa.array(place)],
                [*batch.schema.names, "task", "place"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    written = stage(rows.mapInArrow(counted, f"{schema}, task int, place long"), "placed-rows")
    before = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (written.groupBy("shard", "task").agg(F.count("*").alias("n"))
              .select("shard", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift")))
    return (written.join(shifts, ["shard", "task"]).withColumn("slot", F.col("shift") + F.col("place"))
            .select(*rows.columns, "slot"))
