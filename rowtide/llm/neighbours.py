"""Each document beside the one that follows it by descending id, at any table size."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _edges(docs: DataFrame, doc_id: str, ranges: int) -> np.ndarray:
    """The largest id of each of about ``ranges`` even id ranges, ascending."""
    ids = docs.select(doc_id).where(F.col(doc_id).isNotNull()).repartitionByRange(ranges, doc_id)
    found = ids.groupBy(F.spark_partition_id()).agg(F.max(doc_id)).collect()
    return np.array(sorted(r[1] for r in found), np.int64)


def in_order(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, text, range, guest`` so that a task meets each document before its successor.

    Partitions hold whole ranges, sorted by descending id (equal ids by text,
    null ids last). The first document of the following range, and after the
    last range the very first document, ends each range as a guest. Only ids are
    sorted to find the ranges; texts are shuffled once.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    edges = _edges(docs, "doc_id", 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    first_null = docs.where("doc_id is null").agg(F.min(F.xxhash64("text"))).first()[0]

    @F.pandas_udf("array<int>")
    def ranges(ids: pd.Series) -> pd.Series:
        """The range of each id, then the negative of one more than the range it visits."""
        own = np.searchsorted(edges, ids.to_numpy(np.int64)) + 1
        last = 1 if first_null is None else 0
        return pd.Series([[o, -(last if o == len(edges) else o + 1) - 1] if first else [o]
                          for o, first in zip(own.tolist(), np.isin(ids, edges).tolist(), strict=True)], dtype=object)

    opens = F.xxhash64("text") == F.lit(first_null)
    unnamed = F.when(opens, F.array(F.lit(0), F.lit(-2 if len(edges) else -1))).otherwise(F.array(F.lit(0)))
    place = F.when(F.col("doc_id").isNull(), unnamed).otherwise(ranges(F.coalesce("doc_id", F.lit(0))))
    spread = docs.withColumn("place", F.explode(place))
    guest = F.col("place") < 0
    return (spread.select("doc_id", "text", F.when(guest, -F.col("place") - 1).otherwise(F.col("place")).alias("range"),
                          guest.alias("guest"))
            .repartition("range").withColumn("order", F.xxhash64("text"))
            .sortWithinPartitions("range", "guest", F.desc_nulls_last("doc_id"), "order", "text").drop("order"))
