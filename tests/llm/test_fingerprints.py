"""Weighted samples estimate generalised Jaccard similarity; neighbours follow descending ids."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np

from rowtide.llm import fingerprints


def jaccard(a, b):
    a, b = ({w: n * len(w) for w, n in Counter(t.split()).items()} for t in (a, b))
    return sum(min(a.get(w, 0), b.get(w, 0)) for w in a | b) / sum(max(a.get(w, 0), b.get(w, 0)) for w in a | b)


def test_collision_rate_is_generalised_jaccard():
    rng = random.Random(5)
    words = ["w" * rng.randrange(1, 9) + str(i) for i in range(60)]
    draw = fingerprints.Sampler(4096)
    for k in (0, 10, 40, 80):
        a = rng.choices(words, k=80)
        b = a[k:] + rng.choices(words, k=rng.randrange(1, 60))
        a, b = " ".join(a), " ".join(b)
        assert abs(fingerprints.likeness(draw.sample(a), draw.sample(b)) - jaccard(a, b)) < 0.04


def test_samples_do_not_depend_on_what_came_before(monkeypatch):
    texts = [" ".join(f"w{i * j % 97}" for j in range(50)) for i in range(40)]
    want = [fingerprints.Sampler(16).sample(t) for t in texts]
    monkeypatch.setattr(fingerprints, "REMEMBERED", 120)
    draw = fingerprints.Sampler(16)
    assert all(np.array_equal(draw.sample(t), w) for t, w in zip(texts, want, strict=True))


def test_neighbours_by_descending_id(spark):
    rng = random.Random(6)
    docs = {i: " ".join(f"w{rng.randrange(50)}" for _ in range(rng.randrange(0, 30))) for i in rng.sample(range(-500, 10**6), 300)}
    docs[-10**12] = None
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r for r in fingerprints.compare_in_order(table).collect()}
    order = sorted(docs, reverse=True)
    assert set(got) == set(docs)
    for i, j in zip(order, order[1:] + order[:1], strict=True):
        a, b = docs[i] or "", docs[j] or ""
        cut = len(a) // 3
        assert got[i].edited_sha256 == hashlib.sha256((a[:len(a) - cut] + b[:cut]).encode()).hexdigest()
        assert (got[i].near_next == 1.0) == (got[i].fingerprint == got[j].fingerprint)


def test_odd_tables(spark):
    one = spark.createDataFrame([(1, "only text")], "doc_id long, text string")
    assert [r.near_next for r in fingerprints.compare_in_order(one).collect()] == [1.0]
    assert fingerprints.compare_in_order(one.limit(0)).collect() == []
    odd = spark.createDataFrame([(None, "a b"), (None, "c"), (3, "d"), (3, "d"), (2, None)], "doc_id long, text string")
    assert fingerprints.compare_in_order(odd).count() == 5
    nulls = spark.createDataFrame([(None, "a b"), (None, "c")], "doc_id long, text string")
    assert fingerprints.compare_in_order(nulls).count() == 2
