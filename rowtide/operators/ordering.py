"""Per-key ordered lookups that stay balanced when one key holds a large share of rows.

``lag``/``lead`` over ``Window.partitionBy(key)`` send every row of a key to one
task. Change logs have hot keys (a shared guest account, a busy product), so
the helpers here split each key's rows into ranges of the ordering column
(``seq`` and ``offset`` are log positions, so a range of width ``w`` holds at
most ``w`` rows of any key). They run the window inside each range, then stitch
ranges together with a per-key table of one row per non-empty range, built by
partial aggregation. The results equal the plain window's exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Default range width for log positions; bounds the rows one window task sorts.
DEFAULT_WIDTH = 1 << 20


def _bucket(order: str, width: int) -> Column:
    return F.floor(F.col(order) / F.lit(width)).cast("bigint")


def with_neighbors(df: DataFrame, keys: list[str], order: str, cols: list[str],
                   width: int = DEFAULT_WIDTH, prev: bool = True,
                   next_: bool = True) -> DataFrame:
    """Add ``prev`` and ``next`` structs: the neighbouring row's ``order`` and ``cols``.

    Within each key, rows are ordered by ``order`` (which must be unique per
    key). ``prev`` is null for a key's first row and ``next`` for its last.
    """
    fields = [order, *[c for c in cols if c != order]]
    rec = F.struct(*[F.col(c) for c in fields])
    b = "_bucket"
    part = df.withColumn(b, _bucket(order, width))
    w = Window.partitionBy(*keys, b).orderBy(order)
    if prev:
        part = part.withColumn("_prev", F.lag(rec).over(w))
    if next_:
        part = part.withColumn("_next", F.lead(rec).over(w))
    edges = part.groupBy(*keys, b).agg(F.min(rec).alias("_first"), F.max(rec).alias("_last"))
    wk = Window.partitionBy(*keys).orderBy(b)
    edge_cols = []
    if prev:
        edges = edges.withColumn("_carry_prev", F.lag("_last").over(wk))
        edge_cols.append("_carry_prev")
    if next_:
        edges = edges.withColumn("_carry_next", F.lead("_first").over(wk))
        edge_cols.append("_carry_next")
    out = part.join(edges.select(*keys, b, *edge_cols), [*keys, b], "left")
    if prev:
        out = out.withColumn("prev", F.coalesce("_prev", "_carry_prev"))
    if next_:
        out = out.withColumn("next", F.coalesce("_next", "_carry_next"))
    return out.drop(b, "_prev", "_next", "_carry_prev", "_carry_next")


def with_prior_max(df: DataFrame, keys: list[str], order: str, col: str, out: str,
                   width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out``: the largest ``col`` among the key's rows strictly before this one."""
    b = "_bucket"
    part = df.withColumn(b, _bucket(order, width))
    w = (Window.partitionBy(*keys, b).orderBy(order)
               .rowsBetween(Window.unboundedPreceding, -1))
    part = part.withColumn("_in", F.max(col).over(w))
    maxima = part.groupBy(*keys, b).agg(F.max(col).alias("_bmax"))
    wk = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    maxima = maxima.withColumn("_carry", F.max("_bmax").over(wk)).drop("_bmax")
    res = part.join(maxima, [*keys, b], "left")
    return (res.withColumn(out, F.greatest("_in", "_carry"))
               .drop(b, "_in", "_carry"))
