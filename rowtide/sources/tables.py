"""Source tables: scanning, creating and appending to them.

A *target* is either a JDBC connection (a dict with ``url`` and the driver's
connection properties) or a folder whose sub-folders are Parquet tables, which
is how the shop tables are kept when they are staged outside the database.
Both go through Spark's own readers and writers.
"""

from __future__ import annotations

import os
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The shop tables' column types, as the source database declares them.
SHOP_SPECS = {
    "customers": "id INT, name VARCHAR(255) NOT NULL, address VARCHAR(255), "
                 "phone_number VARCHAR(50), email VARCHAR(255), "
                 "created_at TIMESTAMP, updated_at TIMESTAMP",
    "products": "id INT, name VARCHAR(255) NOT NULL, price DECIMAL(10,2), "
                "created_at TIMESTAMP, updated_at TIMESTAMP",
    "orders": "id INT, customer_id INT, product_id INT, order_date TIMESTAMP, "
              "amount DECIMAL(10,2), created_at TIMESTAMP, updated_at TIMESTAMP",
}


def _is_jdbc(target) -> bool:
    return isinstance(target, dict) and "url" in target


def _props(target: dict) -> dict:
    return {k: v for k, v in target.items() if k != "url"}


def spec_columns(spec: str) -> list[str]:
    """The column definitions of a spec, split on commas outside parentheses."""
    return [p.strip() for p in re.split(r",(?![^()]*\))", spec)]


def _spark_type(kind: str) -> T.DataType:
    upper = kind.upper()
    if upper.startswith("VARCHAR") or upper == "TEXT":
        return T.StringType()
    if upper.startswith("DECIMAL"):
        precision, scale = re.findall(r"\d+", upper)
        return T.DecimalType(int(precision), int(scale))
    return {"INT": T.IntegerType(), "INTEGER": T.IntegerType(), "BIGINT": T.LongType(),
            "TIMESTAMP": T.TimestampType(), "DATE": T.DateType(),
            "DOUBLE": T.DoubleType()}[upper]


def spark_schema(spec: str) -> T.StructType:
    """Spark schema of a column spec; VARCHAR(n) becomes string, NOT NULL a non-null field."""
    fields = []
    for part in spec_columns(spec):
        words = part.split()
        not_null = "NOT" in [w.upper() for w in words[2:]]
        fields.append(T.StructField(words[0], _spark_type(words[1]), not not_null))
    return T.StructType(fields)


def table_exists(spark: SparkSession, target, table: str) -> bool:
    try:
        if _is_jdbc(target):
            spark.read.jdbc(target["url"], f"(SELECT * FROM {table} WHERE 1 = 0) probe",
                            properties=_props(target)).schema
        else:
            spark.read.parquet(os.path.join(target, table)).schema
        return True
    except AnalysisException:
        return False
    except Exception as exc:  # JDBC reports a missing table as a driver error
        if _is_jdbc(target) and "Py4JJavaError" in type(exc).__name__:
            return False
        raise


def create_table(spark: SparkSession, target, table: str, spec: str) -> None:
    """Create ``table`` with the columns of ``spec``; an existing table is left alone."""
    empty = spark.createDataFrame([], spark_schema(spec))
    if _is_jdbc(target):
        types = ", ".join(" ".join(p.split()[:2]) for p in spec_columns(spec))
        (empty.write.mode("ignore").option("createTableColumnTypes", types)
              .jdbc(target["url"], table, properties=_props(target)))
    else:
        empty.write.mode("ignore").parquet(os.path.join(target, table))


def ensure_tables(spark: SparkSession, target, specs: dict[str, str]) -> DataFrame:
    """Create every missing table of ``specs``; report ``tbl, status, error`` per spec.

    Status is ``exists`` (left untouched), ``created`` or ``failed`` with the
    error text. One table's failure does not stop the others.
    """
    report = []
    for table, spec in specs.items():
        try:
            if table_exists(spark, target, table):
                report.append((table, "exists", None))
                continue
            create_table(spark, target, table, spec)
            report.append((table, "created", None))
        except Exception as exc:  # reported per table so the others still run
            report.append((table, "failed", str(exc).strip()))
    return spark.createDataFrame(report, "tbl string, status string, error string")


def write_table(df: DataFrame, target, table: str, batch_size: int = 1000) -> int:
    """Append ``df`` to ``table`` in batches of ``batch_size`` rows; return rows written.

    JDBC inserts go out as ``batch_size``-row batches from every partition in
    parallel; a folder table gets one file per partition. The row count is observed while writing, so the input is read once.
    """
    seen = Observation("rows_written")
    counted = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    if _is_jdbc(target):
        (counted.write.mode("append").option("batchsize", batch_size)
                .jdbc(target["url"], table, properties=_props(target)))
    else:
        counted.write.mode("append").parquet(os.path.join(target, table))
    return int(seen.get["rows"])


def read_table(spark: SparkSession, target, table: str, columns: list[str] | None = None,
               partition_column: str | None = None, lower: int | None = None,
               upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """Scan ``columns`` of ``table`` in parallel.

    Over JDBC the ``partition_column`` range ``[lower, upper)`` is cut into
    ``partitions`` strides; the first and last strides are open-ended, so rows
    outside the bounds are still read, each once. A Parquet table is split by
    its files and row groups and reads only the chosen columns.
    """
    if _is_jdbc(target):
        if partition_column:
            df = spark.read.jdbc(target["url"], table, column=partition_column,
                                 lowerBound=lower, upperBound=upper,
                                 numPartitions=partitions, properties=_props(target))
        else:
            df = spark.read.jdbc(target["url"], table, properties=_props(target))
    else:
        path = target if table is None else os.path.join(target, table)
        df = spark.read.parquet(path)
    return df.select(*columns) if columns else df
