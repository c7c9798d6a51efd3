"""Loading the captured topics and registry, and the decoded change sets the jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators import changes as ch
from rowtide.session import read_table, use_utc


def records(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return spread(read_table(spark, folder, "topic_records"))


def registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "registry_schemas")


#: Bytes of one ordinary scan split; a table below it may be a single row group.
ONE_SPLIT = 128 << 20


def spread(df: DataFrame) -> DataFrame:
    """Spread a table smaller than one scan split over the cores before Python decoding.

    Such a table would decode in one task. The shuffle moves at most
    ``ONE_SPLIT`` bytes on any cluster; every larger table is read where it lies.
    """
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism) if size < ONE_SPLIT else df


def customer_changes(spark: SparkSession, folder: str) -> DataFrame:
    return ch.changes(records(spark, folder), registry(spark, folder), ch.CUSTOMERS)


def order_changes(spark: SparkSession, folder: str) -> DataFrame:
    return ch.changes(records(spark, folder), registry(spark, folder), ch.ORDERS)


def all_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of every captured table, in one common shape.

    Each table family is decoded into its own newest schema; the images differ
    between tables, so only the envelope fields and ``id`` are kept.
    """
    cols = ["topic", "partition", "offset", "timestamp", "schema_id", "op", "seq", "ts_ms",
            "id", "server"]
    recs = records(spark, folder)
    reg = registry(spark, folder)
    parts = [ch.changes(recs, reg, suffix).select(*cols) for suffix in table_suffixes(reg)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_suffixes(reg: DataFrame) -> list[str]:
    """``.db.table`` suffixes of every captured table named in the registry's value subjects."""
    from pyspark.sql import functions as F
    rows = (reg.where(F.col("subject").endswith("-value"))
               .select(F.regexp_extract("subject", r"^[^.]*(\..*)-value$", 1).alias("s"))
               .distinct().collect())
    return sorted(r.s for r in rows if r.s)
