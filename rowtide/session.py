"""Session-level helpers shared by the jobs: table loading, work folders, time zone."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def use_utc(spark: SparkSession) -> None:
    """All change times are UTC; render and bucket them in a UTC session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, replica tables and lineage cuts all live below it,
    so that a lost executor or a restarted driver finds them again.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master:
        root = tempfile.mkdtemp(prefix="rowtide-")  # one machine: every task sees its folders
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root


def job_root(spark: SparkSession, job: str, fresh: bool = True) -> str:
    """Folder that holds one job's output and checkpoint side by side.

    The job name fixes both paths, so a restart with the same name resumes
    from its own checkpoint. ``fresh=True`` adds a unique suffix for one-off runs.
    """
    name = f"{job}-{uuid.uuid4().hex[:12]}" if fresh else job
    return os.path.join(checkpoint_root(spark), "rowtide", name)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and forget its plan."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system and path object for ``path``, which may lie in any store."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the finished tables in ``path``, those with Spark's success mark; none if it is missing."""
    files, where = file_system(spark, path)
    if not files.exists(where):
        return []
    return [s.getPath().getName() for s in files.listStatus(where)
            if s.isDirectory() and files.exists(spark._jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))]


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself wrote in this run."""
    files, where = file_system(spark, path)
    files.delete(where, True)
