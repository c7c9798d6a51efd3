"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

import corpus_pipeline


def test_different_texts_stay_without_ids_of_their_own(spark):
    texts = ["the harbour wakes early and gulls follow every boat out to sea",
             "seven engineers argued about the bridge until the river rose",
             "bread needs flour water salt and more patience than most people have",
             "old maps show a road where the forest stands today"]
    ids = [None, None, 4, 4]
    rows = [(i, t, "en", "made up", len(t)) for i, t in zip(ids, texts, strict=True)]
    copies = [(9, texts[0], "en", "made up", 1), (7, texts[0], "en", "made up", 1), (None, texts[1], "en", "made up", 1)]
    docs = spark.createDataFrame(rows + copies, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_copy(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id or 0) for r in kept) == sorted(zip(texts, [7, 0, 4, 4], strict=True))
