"""Corpus jobs over a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import (
    credentials, decontamination, fingerprints, lm_scoring, packing, pieces, sharding, simhash, toxicity, url_rules, warc)
from rowtide.session import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_path(name: str = WORD_TOKENIZER) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def credential_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per certain kind, and the positions of all of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = credentials.find_secrets(docs, keep_text=False)
    kinds = F.transform("base", lambda s: s["kind"])
    return found.select(
        "doc_id", *[(F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}")
                    for k in credentials.BASE],
        F.sha2(credentials.written(F.col("base")), 256).alias("base_sha256"), credentials.written(F.col("spans")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the near-duplicate group it belongs to."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), width=3, radius=3)


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, item_id, share``: benchmark items contained in documents, also re-parameterised ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.pack(read_table(spark, folder, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the ids whose labels were held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    grammar = toxicity.fit(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"),
                         toxicity.toxicity(F.col("text"), grammar).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


#: Example rules: verdict, host and path beginning.
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path, the rule that decides about its URL, and the verdict."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge(pages, url_rules.rule_table(spark, URL_RULES)).select(
        "page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from normalised WARC archives, with equal payloads stored once."""
    pages = warc.archive_pages(read_table(spark, folder, "pages"))
    return pages.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, compared with an edited version and the next document."""
    return fingerprints.compare_in_order(read_table(spark, folder, "documents"))


def masked_lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, words, log_likelihood, per_word`` under a model trained on all documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    vocabulary = lm_scoring.count_words(docs)
    scored = lm_scoring.score_documents(docs, vocabulary, lm_scoring.train(docs, vocabulary))
    return scored.withColumn("per_word", F.try_divide("log_likelihood", "words"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of eight with nearly equal bytes; equal texts stay together."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("group"))
    return sharding.shard_rows(rows, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    model = tokenizer_path(PIECE_MODEL)
    rows = pieces.decode(pieces.encode(read_table(spark, folder, "documents"), model), model)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))
