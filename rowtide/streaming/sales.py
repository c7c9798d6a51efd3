"""Order count and revenue per product, kept current while orders change.

Each order's last known share is kept in a replica table beside the totals,
deleted orders included, so that a late update does not bring them back. A
micro-batch takes back the shares that its orders had before it and adds those
they have after it. It then writes the totals anew, one row per product, from
those of the batch before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.session import remove_own
from rowtide.streaming import sinks

MONEY = "decimal(20,2)"
TOTALS = f"server string, product_id int, orders long, priced long, revenue {MONEY}"
ORDER = ["server", "id"]


def order_shares(changes: DataFrame) -> DataFrame:
    """Order changes with only ``product_id`` and ``amount``, rounded to 2 places, in their after image."""
    amount = F.round("after.amount", 2).try_cast(MONEY)
    return changes.select(*ORDER, "seq", "op", F.struct("after.product_id", amount.alias("amount")).alias("after"))


def share_moves(known: DataFrame, changed: DataFrame) -> DataFrame:
    """``server, product_id, amount, sign``: shares added (1) and taken back (-1) by changed orders.

    ``known`` has the changes of all orders so far; the one with the highest
    ``seq`` decides.
    """
    same = [known[k].eqNullSafe(changed[k]) for k in ORDER]
    before = sinks.merge_last(known.join(changed, same, "left_semi"), ORDER)
    after = sinks.merge_last(before.unionByName(changed), ORDER)
    moved = before.withColumn("sign", F.lit(-1)).unionByName(after.withColumn("sign", F.lit(1)))
    return moved.where("op != 'd'").select("server", "after.product_id", "after.amount", "sign")


def add_moves(totals: DataFrame, moves: DataFrame) -> DataFrame:
    """Totals after ``moves``; products left without orders have no row."""
    amount = F.col("amount")
    added = moves.groupBy("server", "product_id").agg(
        F.sum("sign").alias("orders"), F.sum(F.when(amount.isNotNull(), F.col("sign"))).alias("priced"),
        F.sum(F.when(F.col("sign") > 0, amount).otherwise(-amount)).cast(MONEY).alias("revenue"))
    return (totals.unionByName(added).groupBy("server", "product_id")
                  .agg(F.sum("orders").alias("orders"), F.coalesce(F.sum("priced"), F.lit(0)).alias("priced"),
                       F.sum("revenue").cast(MONEY).alias("revenue"))
                  .where("orders > 0")
                  .withColumn("revenue", F.when(F.col("priced") > 0, F.col("revenue"))))


def keep_totals(changes: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                name: str | None = None) -> StreamingQuery:
    """Write the totals after every micro-batch of order changes to ``path/batch_id=N``.

    A replayed batch starts from the totals before it and writes the same ones
    again. Totals that two later batches have replaced are removed if this run
    wrote them.
    """
    spark = changes.sparkSession
    orders = os.path.join(path, "orders")
    merge = sinks.replica_merger(spark, orders, ORDER)
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = os.path.join(path, f"{sinks.BATCH}={batch_id}")
        changed = merge(batch, batch_id)
        known = sinks.replica_rows(spark, orders, ORDER, below=batch_id, last=batch_id - 1)
        totals = add_moves(read_totals(spark, path, below=batch_id), share_moves(known, changed))
        totals.write.mode("overwrite").parquet(folder)
        written.append(folder)
        if len(written) > 3:  # readers may still be at the totals before
            remove_own(spark, written.pop(0))

    writer = order_shares(changes).writeStream.outputMode("append").foreachBatch(write)
    if name:
        writer = writer.queryName(name)
    return sinks.start(writer, checkpoint, available_now)


def read_totals(spark: SparkSession, path: str, below: int | None = None) -> DataFrame:
    """The totals of the newest micro-batch, or of the newest before ``below``."""
    newest = sinks.newest_batch(spark, path, below)
    if newest is None:
        return spark.createDataFrame([], TOTALS)
    return spark.read.schema(TOTALS).parquet(os.path.join(path, f"{sinks.BATCH}={newest}"))
