"""The clause grammar on made-up sentences, and held-out accuracy of a fitted one."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from rowtide.llm import toxicity


def weight(text):
    return toxicity.Grammar().weigh(text)[0]


def test_context_changes_a_clause():
    assert weight("you idiot") > weight("an idiot") > weight("he said an idiot") > 0
    assert weight("not an idiot") < weight("an idiot")
    assert weight("we will kill you") > 0 == weight("we will kill time")
    assert weight("we will not kill you") == 0 == weight("will you come, kill the light")
    assert weight("") == weight("nice day") == 0


def test_learns_inflected_insults_and_keeps_clean_texts(spark):
    rng = random.Random(3)

    def word():
        return "".join(rng.choices("abcdeghilmnorst", k=rng.randrange(3, 8)))

    common = [word() for _ in range(300)]
    docs, labels = [], []
    for i in range(3000):
        words = rng.choices(common, k=rng.randrange(20, 120))
        if toxic := i % 7 == 0:
            words[3:3] = ["zorp" + word()]
            words.append("zorp" + word())
        docs.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*docs, (None, "no id"), (9000, None), (9001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([*labels, labels[0], (9001, None), (None, 1)], "doc_id long, toxic int")
    grammar = toxicity.fit(docs, labels)
    rows = docs.withColumn("score", toxicity.toxicity(F.col("text"), grammar)).where(
        toxicity.held_out(F.col("doc_id"))).join(labels.dropDuplicates(["doc_id"]), "doc_id").collect()
    assert len(rows) > 800
    assert all(0 <= r.score <= 1 for r in rows)
    right = sum((r.score >= toxicity.THRESHOLD) == (r.toxic == 1) for r in rows if r.toxic is not None)
    assert right > 0.98 * len(rows)


def test_without_labels_the_built_in_grammar_stays(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    grammar = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert grammar.words == toxicity.Grammar().words
    assert grammar.score(*map(float, grammar.weigh("you stupid pathetic idiot"))) >= toxicity.THRESHOLD
