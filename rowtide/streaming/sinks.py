"""Streaming sinks with exactly-once results on plain Parquet folders.

* :func:`append_parquet` is Spark's file sink: each micro-batch's files are
  listed in the folder's ``_spark_metadata`` log only once the batch commits,
  and readers of the folder see committed files only.
* :func:`write_updates` keeps the rows an ``update``-mode stateful query emits,
  one folder per micro-batch id. A replayed batch overwrites its own folder, so
  the result stays the same; :func:`read_updates` takes each key's row from the
  newest batch, which is the final value of the aggregate.
* :func:`upsert_replica` keeps a replica table that remembers deletes with
  their ``seq``. Each micro-batch writes only the keys it changes; every so many
  batches they are folded into a new base table. Merging is a grouped ``max`` of
  ``(seq, op, image)``, so replays, repeats and late arrivals change nothing.

Every folder lives under a job folder (see :func:`rowtide.session.job_root`)
next to its checkpoint.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from rowtide.session import remove_own, subfolders

BATCH = "batch_id"
FOLDS = "folds"
#: Micro-batches between two complete base tables of a replica.
FOLD_EVERY = 50


def start(writer, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Start a configured writer with its checkpoint and trigger."""
    writer = writer.option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def drain(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait until the query has processed all available input and stopped.

    With a timeout the query is stopped when it runs out, and a
    :class:`TimeoutError` reports it rather than leaving a partial result to
    be read as if it were whole. A failed query re-raises its error.
    """
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} still running after {timeout_s}s; "
                           "its output is incomplete")
    if query.exception() is not None:
        raise query.exception()


def stop_after_batches(query: StreamingQuery, batches: int, timeout_s: float | None = None) -> int:
    """Stop ``query`` once it has committed ``batches`` micro-batches (or has ended).

    Returns the number of committed batches seen. A stop between batches loses
    nothing: the next start with the same checkpoint continues after the last
    committed batch, and a batch cut off mid-way is redone from its offsets.
    """
    import time

    deadline = time.time() + timeout_s if timeout_s else None
    done = 0
    while query.isActive:
        if deadline and time.time() > deadline:
            query.stop()
            raise TimeoutError(f"only {done} of {batches} micro-batches after {timeout_s}s")
        progress = query.lastProgress
        done = 0 if progress is None else int(progress["batchId"]) + 1
        if done >= batches:
            break
        time.sleep(0.2)
    query.stop()
    if query.exception() is not None:
        raise query.exception()
    return done


def append_parquet(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
                   available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder through the file sink."""
    writer = df.writeStream.format("parquet").outputMode("append").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return start(writer, checkpoint, available_now)


def read_committed(spark: SparkSession, path: str, merge_schema: bool = True) -> DataFrame:
    """Committed rows of a file-sink folder.

    Spark reads the folder through its ``_spark_metadata`` log, so files of an
    unfinished or failed batch are not seen. ``merge_schema`` unions the
    schemas of files written before and after a column was added.
    """
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)


def newest_batch(spark: SparkSession, path: str, below: int | None = None) -> int | None:
    """The highest id of a completely written ``path/batch_id=N``, before ``below`` if given."""
    done = [int(n.partition("=")[2]) for n in subfolders(spark, path) if n.startswith(f"{BATCH}=")]
    return max((b for b in done if below is None or b < below), default=None)


def write_updates(df: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                  name: str | None = None) -> StreamingQuery:
    """Keep each micro-batch's updated aggregate rows in ``path/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"{BATCH}={batch_id}"))

    writer = df.writeStream.outputMode("update").foreachBatch(write)
    if name:
        writer = writer.queryName(name)
    return start(writer, checkpoint, available_now)


def read_updates(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest row of every key over all written batches."""
    df = spark.read.parquet(path)
    cols = [c for c in df.columns if c not in (*keys, BATCH)]
    newest = F.max_by(F.struct(*cols), F.col(BATCH))
    return df.groupBy(*keys).agg(newest.alias("_n")).select(*keys, *[F.col("_n")[c].alias(c)
                                                                     for c in cols])


def merge_last(rows: DataFrame, keys: list[str], image: str = "after") -> DataFrame:
    """Per key, the row with the highest ``seq``; deletes kept with their ``seq``."""
    last = F.max(F.struct("seq", "op", image))
    return rows.groupBy(*keys).agg(last.alias("_l")).select(
        *keys, F.col("_l.seq").alias("seq"), F.col("_l.op").alias("op"),
        F.col(f"_l.{image}").alias(image))


def last_fold(spark: SparkSession, path: str, below: int | None = None) -> tuple[int, str | None]:
    """The newest batch folded into a complete base table (before ``below``) and its folder.

    ``(-1, None)`` if there is none.
    """
    try:
        folds = spark.read.schema(f"{BATCH} long, base string").parquet(os.path.join(path, FOLDS))
    except AnalysisException:
        return -1, None
    newest = folds.where(F.lit(below is None) | (F.col(BATCH) < F.lit(below or 0))).agg(F.max(F.struct(BATCH, "base")))
    found = newest.first()[0]
    return (-1, None) if found is None else tuple(found)


def replica_rows(spark: SparkSession, path: str, keys: list[str], below: int | None = None,
                 last: int | None = None) -> DataFrame:
    """Changes that make up a replica: the newest base (folded before batch ``below``) and the batches after it.

    ``last`` is the last batch to read.
    """
    folded, base = last_fold(spark, path, below)
    read = F.col(BATCH) > folded if last is None else F.col(BATCH).between(folded + 1, last)
    rows = spark.read.parquet(os.path.join(path, "changes")).where(read).select(*keys, "seq", "op", "after")
    return rows.unionByName(spark.read.parquet(os.path.join(path, "base", base))) if base else rows


def replica_state(spark: SparkSession, path: str, keys: list[str], below: int | None = None) -> DataFrame:
    """Every key's last change, deletes included: the newest base and the batches after it."""
    return merge_last(replica_rows(spark, path, keys, below), keys)


def replica_merger(spark: SparkSession, path: str, keys: list[str],
                   fold_every: int = FOLD_EVERY) -> Callable[[DataFrame, int], DataFrame]:
    """A function that merges a micro-batch into the replica at ``path`` and returns the rows it wrote.

    A batch writes one row per key it changes, to a folder named by its id; a
    replayed batch overwrites that folder with the same rows. After every
    ``fold_every`` batches all rows so far are merged into a new base table,
    which counts once its completion is recorded; a replayed batch writes
    another one, so that readers never miss the one they know. ``fold_every``
    may change between restarts: it decides only how many batches a reader
    merges. Folders that this run wrote are removed once the base before the
    newest one holds their rows.
    """
    written: dict[str, int] = {}

    def merge(batch: DataFrame, batch_id: int) -> DataFrame:
        folder = os.path.join(path, "changes", f"{BATCH}={batch_id}")
        merge_last(batch.select(*keys, "seq", "op", "after"), keys).write.mode("overwrite").parquet(folder)
        written[folder] = batch_id
        if (batch_id + 1) % fold_every == 0:
            older, old_base = last_fold(spark, path, below=batch_id)
            base = f"{batch_id}-{uuid.uuid4().hex[:8]}"
            replica_state(spark, path, keys, below=batch_id).write.parquet(os.path.join(path, "base", base))
            spark.createDataFrame([(batch_id, base)], f"{BATCH} long, base string").coalesce(1).write.mode(
                "append").parquet(os.path.join(path, FOLDS))
            for covered in [f for f, b in written.items() if b <= older and f != os.path.join(path, "base", old_base or "")]:
                remove_own(spark, covered)
                del written[covered]
            written[os.path.join(path, "base", base)] = batch_id
        return spark.read.parquet(folder)

    return merge


def upsert_replica(changes: DataFrame, path: str, checkpoint: str, keys: list[str],
                   available_now: bool = True, name: str | None = None,
                   fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Merge every micro-batch of changes into the replica table at ``path`` (see :func:`replica_merger`)."""
    merge = replica_merger(changes.sparkSession, path, keys, fold_every)

    def write(batch: DataFrame, batch_id: int) -> None:
        merge(batch, batch_id)

    writer = changes.writeStream.outputMode("append").foreachBatch(write)
    if name:
        writer = writer.queryName(name)
    return start(writer, checkpoint, available_now)


def read_replica(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The replica as of the newest written batch: live keys and their images."""
    state = replica_state(spark, path, keys)
    fields = [f.name for f in state.schema["after"].dataType.fields if f.name not in keys]
    return state.where(F.col("op") != "d").select(*keys, *[F.col("after")[f].alias(f)
                                                            for f in fields])


def write_outputs(df: DataFrame, outputs: dict, checkpoint: str, available_now: bool = True,
                  name: str | None = None) -> StreamingQuery:
    """Write several tables from one stream, each micro-batch computed once.

    ``outputs`` maps a folder to a function from the batch to that folder's
    rows. The batch is persisted while its outputs are written, and each goes
    to ``folder/batch_id=N`` so a replayed batch overwrites its own files.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for path, select in outputs.items():
                select(batch).write.mode("overwrite").parquet(
                    os.path.join(path, f"{BATCH}={batch_id}"))
        finally:
            batch.unpersist()

    writer = df.writeStream.outputMode("append").foreachBatch(write)
    if name:
        writer = writer.queryName(name)
    return start(writer, checkpoint, available_now)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows written by :func:`write_outputs` to one folder."""
    return spark.read.parquet(path).drop(BATCH)
