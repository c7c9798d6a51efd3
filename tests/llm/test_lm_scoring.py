"""The masked model prefers texts in their own order over shuffled ones."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowtide.llm import lm_scoring


def sentence(rng):
    return " ".join(f"the {rng.choice(['cat', 'dog', 'bird'])} {rng.choice(['sees', 'hears'])} a {rng.choice(['tree', 'house'])}"
                    for _ in range(rng.randrange(3, 20)))


@pytest.fixture(scope="module")
def fitted(spark):
    rng = random.Random(7)
    docs = spark.createDataFrame([(i, sentence(rng)) for i in range(1500)] + [(-1, None), (-2, " ")], "doc_id long, text string")
    vocabulary = lm_scoring.count_words(docs)
    return vocabulary, lm_scoring.train(docs.coalesce(2), vocabulary)


def test_held_out_texts_score_above_their_shuffled_versions(fitted):
    rng = random.Random(8)
    wins = 0
    for _ in range(100):
        words = sentence(rng).split()
        mixed = rng.sample(words, len(words))
        wins += lm_scoring.score_text(" ".join(words), *fitted)[1] > lm_scoring.score_text(" ".join(mixed), *fitted)[1]
    assert wins > 95


def test_probabilities_sum_to_one(fitted):
    vocabulary, network = fitted
    _, logs = network.predict(lm_scoring.windows(vocabulary.read("the cat sees")[0]))
    assert np.allclose(np.exp(logs).sum(1), 1, atol=1e-4)


def test_long_texts_score_alike_in_blocks(fitted):
    vocabulary, network = fitted
    text = "the cat sees a tree " * 8000
    classes, shares = vocabulary.read(text)
    whole = network.predict(lm_scoring.windows(classes))[1][np.arange(len(classes)), classes].sum(dtype=float) + shares
    assert lm_scoring.score_text(text, *fitted)[1] == pytest.approx(whole, rel=1e-4)


def test_odd_texts(spark, fitted):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "unseen wörds")], "doc_id long, text string")
    got = {r.doc_id: r.s for r in docs.select("doc_id", lm_scoring.score(F.col("text"), *fitted).alias("s")).collect()}
    assert got[1] == got[2] == (0, 0.0) and got[3].words == 2 and got[3].log_likelihood < 0
    empty = docs.limit(0)
    lm_scoring.train(empty, lm_scoring.count_words(empty))


def test_short_texts_take_part_in_training(spark):
    docs = spark.createDataFrame([(1, "one"), (2, "two words"), (3, "three short words")], "doc_id long, text string")
    vocabulary = lm_scoring.count_words(docs)
    untrained = lm_scoring.train(docs.limit(0), vocabulary)
    for doc_id in (1, 2, 3):
        trained = lm_scoring.train(docs.where(f"doc_id = {doc_id}"), vocabulary)
        assert not np.allclose(trained.flat(), untrained.flat())


def test_every_word_has_its_own_count_and_classes_grow(spark, fitted):
    many = spark.range(60_000).select("id", F.repeat(F.concat(F.lit("w"), "id", F.lit("end ")), 3).alias("text"))
    few = spark.createDataFrame([(-1, "twice-end\u00a0twice-end"), (-1, "once-end"), (None, " ")], "id long, text string")
    docs = many.union(few)
    vocabulary = lm_scoring.count_words(docs)
    assert len(vocabulary.sizes) > len(fitted[0].sizes)
    scored = lm_scoring.score_documents(few.union(few.where("text = 'once-end'")).union(
        spark.createDataFrame([(5, "twice-end")], "id long, text string")), vocabulary, lm_scoring.Network(len(vocabulary.sizes)))
    got = sorted((r.id or 0, r.words, round(r.log_likelihood, 4)) for r in scored.collect())
    once, twice = got[0][2], got[-1][2]
    assert [g[:2] for g in got] == [(-1, 1), (-1, 1), (-1, 2), (0, 0), (5, 1)]
    assert twice - once == pytest.approx(np.log(2), abs=1e-3)


def test_only_words_that_are_not_common_are_joined(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "COMMON", 40)
    text = " ".join(f"word{i} " * (60 - i) for i in range(60))
    docs = spark.createDataFrame([(1, text), (2, "word50 word50"), (3, "word1 word59 unseen")], "doc_id long, text string")
    vocabulary = lm_scoring.count_words(docs)
    network = lm_scoring.Network(len(vocabulary.sizes))
    rare = {r.doc_id: set(r.s.rare) for r in docs.select("doc_id", lm_scoring.judged(F.col("text"), vocabulary, network).alias("s")).collect()}
    assert rare[2] == {"word50"} and rare[3] == {"word59", "unseen"} and len(rare[1]) == 20
    few = {r.doc_id: r.log_likelihood for r in lm_scoring.score_documents(docs, vocabulary, network).collect()}
    monkeypatch.setattr(lm_scoring, "COMMON", 1000)
    all_common = lm_scoring.count_words(docs)
    assert few == pytest.approx({r.doc_id: r.log_likelihood for r in lm_scoring.score_documents(docs, all_common, network).collect()})
