"""Merging the small files of a running change log into large ones.

A stream with short micro-batches leaves many small files. :func:`compact`
copies the rows of those committed so far into few large files beside the log,
and then records in one step which files these stand for. Readers take every
file that no other one stands for, so they see each row exactly once at any
moment, also if a compaction stops half-way. The log's own files and its
checkpoint are not touched: the stream goes on as before, and the next
compaction takes up what it has added.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.session import subfolders

#: Bytes that one merged file aims at; a merged part below half of it is merged again.
FILE_BYTES = 256 << 20
STEPS = "path string, replaced boolean, bytes long"


def _steps(spark: SparkSession, merged: str) -> tuple[int, DataFrame]:
    """The number of recorded compactions and what they put in and replaced."""
    done = [n for n in subfolders(spark, os.path.join(merged, "steps"))]
    if not done:
        return 0, spark.createDataFrame([], STEPS)
    return len(done), spark.read.schema(STEPS).parquet(*[os.path.join(merged, "steps", n) for n in done])


def _visible(spark: SparkSession, log: str, merged: str) -> tuple[int, list[str], dict[str, int]]:
    """Recorded steps, committed files of the log not merged yet, and merged parts with their bytes.

    Only names of files come to the driver, as in every listing of a folder.
    """
    count, steps = _steps(spark, merged)  # before the log is listed: a later step replaces only listed files
    rows = steps.collect()
    replaced = {r.path for r in rows if r.replaced}
    try:
        files = spark.read.parquet(log).inputFiles()
    except AnalysisException:  # nothing committed yet
        files = []
    return (count, sorted(set(files) - replaced),
            {r.path: r.bytes for r in rows if not r.replaced and r.path not in replaced})


def _rows(spark: SparkSession, files: list[str]) -> DataFrame:
    return spark.read.option("mergeSchema", "true").parquet(*files)


def compact(spark: SparkSession, log: str, merged: str, file_bytes: int = FILE_BYTES) -> int:
    """Merge the committed files of the file-sink folder ``log``; return how many were merged.

    ``merged`` is a folder of the log's own for the merged files. Rows are
    copied as they are, repeated ones and those without any value included.
    With fewer than two files to merge nothing happens. Only one compaction of
    a log may run at a time: the second fails when it records its step.
    """
    count, files, parts = _visible(spark, log, merged)
    small = [p for p, size in parts.items() if size < file_bytes // 2]
    if len(files) + len(small) < 2:
        return 0
    rows = _rows(spark, [*files, *small])
    size = sum(parts[p] for p in small) + _bytes(spark, files)
    part = os.path.join(merged, "parts", uuid.uuid4().hex)
    rows.coalesce(max(1, round(size / file_bytes))).write.parquet(part)
    written = [(path, False, _bytes(spark, [path])) for path in spark.read.parquet(part).inputFiles()]
    step = written + [(path, True, 0) for path in [*files, *small]]
    spark.createDataFrame(step, STEPS).coalesce(1).write.mode("error").parquet(
        os.path.join(merged, "steps", f"{count:08d}"))
    return len(files) + len(small)


def _bytes(spark: SparkSession, files: list[str]) -> int:
    if not files:
        return 0
    return spark.read.format("binaryFile").load(files).agg(F.sum("length")).first()[0]


def read_compacted(spark: SparkSession, log: str, merged: str) -> DataFrame:
    """Every committed row of the log once, from merged files where there are any."""
    _, files, parts = _visible(spark, log, merged)
    return _rows(spark, [*files, *parts])
