"""Streaming jobs over the captured topics, run to completion and read back.

Each job reads the topic table as a stream from its earliest offset, writes
through a checkpointed sink into a job folder under ``spark.checkpoint.dir``,
drains all available input (``availableNow``), stops, and returns the
committed output read back as a table. The job name fixes the output and
checkpoint folders; ``fresh=True`` runs a new instance each call.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions import serde

from rowtide.operators import changes as ch
from rowtide.plans.inputs import registry
from rowtide.session import job_root, read_table, use_utc
from rowtide.sources import topics as src
from rowtide.streaming import analytics, changelog, compaction, sales, sinks

REPLICA_KEYS = ["server", "id"]


def _paths(spark: SparkSession, job: str, fresh: bool) -> tuple[str, str]:
    root = job_root(spark, job, fresh)
    return os.path.join(root, "output"), os.path.join(root, "checkpoint")


def run_changelog(spark: SparkSession, source, reg: DataFrame, job: str = "changelog",
                  fresh: bool = False, timeout_s: float | None = None,
                  max_files_per_trigger: int | None = None) -> str:
    """Append the flattened customers change log of ``source`` and return its folder.

    With the same ``job`` name a second run resumes from the checkpoint and
    appends only messages the first run did not commit.
    """
    query, output = start_changelog(spark, source, reg, job, fresh, max_files_per_trigger)
    sinks.drain(query, timeout_s)
    return output


def start_changelog(spark: SparkSession, source, reg: DataFrame, job: str, fresh: bool = False,
                    max_files_per_trigger: int | None = None):
    """Start the customers change-log stream of ``job``; return the query and its folder."""
    output, checkpoint = _paths(spark, job, fresh)
    stream = changelog.topic_stream(spark, source, ch.CUSTOMERS,
                                    max_files_per_trigger=max_files_per_trigger)
    query = sinks.append_parquet(changelog.flat_changelog(stream, reg), output, checkpoint)
    return query, output


def stop_changelog_after(spark: SparkSession, source, reg: DataFrame, job: str, batches: int = 1,
                         max_files_per_trigger: int = 1) -> str:
    """Run the change log of ``job`` for ``batches`` committed micro-batches, then stop it.

    Used for planned stops (a deployment, a resize); running the job again
    with the same name resumes from its checkpoint.
    """
    query, output = start_changelog(spark, source, reg, job, False, max_files_per_trigger)
    sinks.stop_after_batches(query, batches)
    return output


def resume_changelog(spark: SparkSession, source, reg: DataFrame, job: str) -> DataFrame:
    """Restart the change log of ``job`` from its checkpoint, drain all input and read the log.

    The job name fixes output and checkpoint folders, so messages committed
    before the stop are not written again and none after it are skipped.
    """
    output = run_changelog(spark, source, reg, job=job, fresh=False)
    return sinks.read_committed(spark, output)


def compact_changelog(spark: SparkSession, job: str) -> str:
    """Merge the small files of the change log of ``job``; return the folder of merged files."""
    root = job_root(spark, job, False)
    merged = os.path.join(root, "merged")
    compaction.compact(spark, os.path.join(root, "output"), merged)
    return merged


def ingest_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Customers topics streamed into an append-only Parquet change log, read back."""
    use_utc(spark)
    output = run_changelog(spark, src.table_source(folder), registry(spark, folder),
                           fresh=True)
    return sinks.read_committed(spark, output)


def drain_and_read_back(spark: SparkSession, folder: str) -> DataFrame:
    """The change-log stream run until all available input is committed, then read."""
    use_utc(spark)
    output = run_changelog(spark, src.table_source(folder), registry(spark, folder),
                           job="drained-changelog", fresh=True)
    return sinks.read_committed(spark, output)


def write_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The flattened change stream through the Parquet file sink, committed rows read back."""
    return ingest_changelog(spark, folder)


def ingest_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Customers changes decoded by their own schema; dead letters written beside them."""
    use_utc(spark)
    reg = registry(spark, folder)
    root = job_root(spark, "envelopes", True)
    log, dead = os.path.join(root, "changes"), os.path.join(root, "dead_letters")
    stream = changelog.topic_stream(spark, src.table_source(folder), ch.CUSTOMERS)
    decoded = ch.decode_changes(stream, reg, ch.CUSTOMERS)

    def good(batch: DataFrame) -> DataFrame:
        return changelog.split_envelopes(batch)[0]

    def bad(batch: DataFrame) -> DataFrame:
        return changelog.split_envelopes(batch)[1]

    query = sinks.write_outputs(decoded, {log: good, dead: bad},
                                os.path.join(root, "checkpoint"))
    sinks.drain(query)
    return sinks.read_batches(spark, log)


def run_replica(spark: SparkSession, source, reg: DataFrame, suffix: str, job: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge all changes that ``source`` has by now into the replica of ``job`` and read it.

    With the same ``job`` name a second run resumes from the checkpoint.
    """
    root = job_root(spark, job, False)
    stream = changelog.topic_stream(spark, source, suffix, max_files_per_trigger=max_files_per_trigger)
    query = sinks.upsert_replica(ch.changes(stream, reg, suffix), os.path.join(root, "replica"),
                                 os.path.join(root, "checkpoint"), REPLICA_KEYS)
    sinks.drain(query)
    return sinks.read_replica(spark, os.path.join(root, "replica"), REPLICA_KEYS)


def _replicate(spark: SparkSession, folder: str, suffix: str, job: str) -> DataFrame:
    use_utc(spark)
    return run_replica(spark, src.table_source(folder), registry(spark, folder), suffix,
                       os.path.basename(job_root(spark, job)))


def replicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """A current copy of every captured customers table, kept from the change stream."""
    return _replicate(spark, folder, ch.CUSTOMERS, "replica-customers")


def replicate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """A current copy of every captured orders table, kept from the change stream."""
    return _replicate(spark, folder, ch.ORDERS, "replica-orders")


def run_product_sales(spark: SparkSession, source, reg: DataFrame, job: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Take all orders that ``source`` has by now into the totals of ``job`` and read them."""
    output, checkpoint = _paths(spark, job, False)
    stream = changelog.topic_stream(spark, source, ch.ORDERS, max_files_per_trigger=max_files_per_trigger)
    sinks.drain(sales.keep_totals(ch.changes(stream, reg, ch.ORDERS), output, checkpoint))
    return sales.read_totals(spark, output)


def live_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Live orders and their revenue per product and server, kept from the order stream."""
    use_utc(spark)
    job = os.path.basename(job_root(spark, "product-sales"))
    totals = run_product_sales(spark, src.table_source(folder), registry(spark, folder), job)
    names = read_table(spark, folder, "shop_products").select(
        "server", F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return totals.join(names, ["server", "product_id"], "left").select(
        "server", "product_id", "product_name", "orders", "revenue")


def split_topics_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of all topics routed into one folder per source table, read back as one."""
    use_utc(spark)
    output, checkpoint = _paths(spark, "by-table", True)
    stream = changelog.topic_stream(spark, src.table_source(folder))
    routed = changelog.table_routed_changes(stream, registry(spark, folder))
    query = sinks.append_parquet(routed, output, checkpoint, partition_by=["server", "db", "tbl"])
    sinks.drain(query)
    return sinks.read_committed(spark, output).select(
        "server", "db", "tbl", "partition", "offset", "op", "seq", "ts_ms", "id")


def _stateful(spark: SparkSession, folder: str, suffix: str | None, job: str, build,
              keys: list[str]) -> DataFrame:
    use_utc(spark)
    output, checkpoint = _paths(spark, job, True)
    stream = changelog.topic_stream(spark, src.table_source(folder), suffix)
    changes = ch.changes(stream, registry(spark, folder), suffix)
    query = sinks.write_updates(build(changes), output, checkpoint)
    sinks.drain(query)
    return sinks.read_updates(spark, output, keys)


def change_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Changes per topic and operation in hourly windows of change time, from the stream."""
    out = _stateful(spark, folder, None, "change-activity", analytics.change_activity,
                    ["window_start", "topic", "op"])
    return out.select("window_start", "window_end", "topic", "op", "changes")


def decode_error_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Undecodable messages per hour, topic and schema id, counted as they arrive."""
    use_utc(spark)
    output, checkpoint = _paths(spark, "decode-errors", True)
    decoded = ch.decode_changes(changelog.topic_stream(spark, src.table_source(folder)), registry(spark, folder), None)
    sinks.drain(sinks.write_updates(analytics.error_trend(decoded), output, checkpoint))
    return sinks.read_updates(spark, output, ["hour", "topic", "schema_id"]).where("errors > 0")


def dedupe_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every change once, with its first delivery and how many times it was delivered."""
    out = _stateful(spark, folder, None, "dedupe", analytics.delivery_counts,
                    ["topic", "id", "seq"])
    return out.select("topic", "id", "seq", "partition", "offset", "timestamp", "op", "ts_ms",
                      "deliveries")


def edit_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of changes to one row, split by 30 quiet minutes.

    Session windows emit a session only in append mode, once the watermark
    passes its end, so sessions still open when the input ends would never
    appear. The stream therefore lands each change once (deduplicated within
    the watermark) in a checkpointed change log, and the same session-window
    aggregation then runs over the committed log, open sessions included. A
    long-running deployment runs :func:`analytics.edit_sessions` on the stream
    itself with ``append_parquet``.
    """
    use_utc(spark)
    output, checkpoint = _paths(spark, "edit-sessions", True)
    stream = changelog.topic_stream(spark, src.table_source(folder))
    changes = ch.changes(stream, registry(spark, folder), suffix=None)
    once = analytics.distinct_deliveries(changes.select("topic", "id", "seq", "ts_ms"))
    sinks.drain(sinks.append_parquet(once, output, checkpoint))
    landed = sinks.read_committed(spark, output)
    return analytics.edit_sessions(landed).select(
        "topic", "id", "session_start", "session_end", "changes")


def order_intake_stream(spark: SparkSession, folder: str) -> DataFrame:
    """New orders and their amount per server in 15-minute windows, from the stream."""
    out = _stateful(spark, folder, ch.ORDERS, "order-intake", analytics.order_intake,
                    ["window_start", "server"])
    return out.select("window_start", "server", "new_orders", "amount_sum")


class MissingFormat(RuntimeError):
    """A table format the job needs is not installed in this Spark session."""


def require_format(spark: SparkSession, fmt: str) -> None:
    """Fail before any write when Spark has no data source named ``fmt``."""
    from pyspark.errors import AnalysisException

    probe = os.path.join(job_root(spark, f"probe-{fmt}", True), "absent")
    try:
        spark.read.format(fmt).load(probe)
    except AnalysisException as exc:
        if (exc.getCondition() or "").startswith("DATA_SOURCE_NOT_FOUND"):
            raise MissingFormat(f"table format {fmt!r} is not available in this Spark "
                                f"session; add its package to write the change log") from exc
    except Exception as exc:  # some sources report a missing class as a JVM error
        if "ClassNotFound" in str(exc) or "DATA_SOURCE_NOT_FOUND" in str(exc):
            raise MissingFormat(f"table format {fmt!r} is not available") from exc


def write_delta_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The change log appended to a Delta table with a checkpoint, read at its latest version.

    Each micro-batch is one Delta commit, and the checkpoint records which
    batches are committed, so a restart writes every batch once.
    """
    require_format(spark, "delta")
    use_utc(spark)
    output, checkpoint = _paths(spark, "delta-changelog", True)
    stream = changelog.topic_stream(spark, src.table_source(folder), ch.CUSTOMERS)
    flat = changelog.flat_changelog(stream, registry(spark, folder))
    writer = flat.writeStream.format("delta").outputMode("append").option("path", output)
    sinks.drain(sinks.start(writer, checkpoint))
    return spark.read.format("delta").load(output)


def tail_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded customers records as they arrive, kept in a display folder and read back.

    Each micro-batch's decoded rows are appended to a committed file-sink
    folder that an operator can list or tail; nothing is gathered on the
    driver.
    """
    use_utc(spark)
    output, checkpoint = _paths(spark, "tail", True)
    stream = changelog.topic_stream(spark, src.table_source(folder), ch.CUSTOMERS)
    decoded = serde.decode_by_id(stream.where(F.col("value").isNotNull()), registry(spark, folder))
    shown = decoded.select("topic", "partition", "offset", "schema_id", *serde.ENVELOPE, "error")
    sinks.drain(sinks.append_parquet(shown, output, checkpoint))
    return sinks.read_committed(spark, output)


def read_topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Raw messages of all topics delivered as a stream, landed and read back unchanged."""
    output, checkpoint = _paths(spark, "raw-topics", True)
    stream = changelog.topic_stream(spark, src.table_source(folder))
    sinks.drain(sinks.append_parquet(stream, output, checkpoint))
    return sinks.read_committed(spark, output).select(*src.COLUMNS)
