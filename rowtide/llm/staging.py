"""Intermediate tables written once to the shared checkpoint folder and read back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from rowtide.session import job_root


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and return the table read back.

    Later jobs then neither repeat the work before this point nor depend on the
    executors that did it, and Spark knows the table's size when it plans joins.
    """
    path = os.path.join(job_root(df.sparkSession, name), "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
