"""From raw documents to packed training sequences, one written table per stage.

``run`` applies the stages in order. Each reads what the one before it kept and
returns the columns of ``documents``; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import credentials, decontamination, packing, simhash, toxicity
from rowtide.llm.jobs import tokenizer_path
from rowtide.llm.staging import stage
from rowtide.session import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity grammar, fitted on the folder's labels, does not reject."""
    grammar = toxicity.fit(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), grammar) < toxicity.THRESHOLD).select(COLUMNS)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest id, if any row has one.

    Each row counts by itself, so different texts stay although they lack an id or share one.
    """
    rows = stage(docs.select(COLUMNS).withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    groups = simhash.near_duplicates(rows.withColumn("key", key), doc_id="key", width=3, radius=3)
    first = groups.where("doc_id.row = component_id.row").select("doc_id.row")
    return rows.join(first, "row", "left_semi").select(COLUMNS)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no item of the folder's benchmark."""
    found = decontamination.find_leaks(docs, read_table(spark, folder, "benchmark"))
    return found.where(F.size("leaks") == 0).select(COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    found = credentials.find_secrets(docs)
    return (found.withColumn("text", credentials.redact(F.col("text"), F.col("spans")))
            .withColumn("n_chars", F.when(F.size("spans") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents and their places in the training sequences."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, writing each result before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return docs
