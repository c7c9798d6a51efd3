"""Spelling variants are those that comparing every word with every other gives."""

from __future__ import annotations

import random
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from rowtide.llm import spelling


def near(a: str, b: str) -> bool:
    """One inserted, deleted or replaced letter apart, by trying every place."""
    if len(a) > len(b):
        a, b = b, a
    cut = {b[:i] + b[i + 1:] for i in range(len(b))}
    if len(a) < len(b):
        return a in cut
    return sum(x != y for x, y in zip(a, b, strict=True)) == 1


def grouped(counts: dict[str, int]) -> set:
    forms, rows = {}, {}
    for w, n in counts.items():
        around = [v for v in counts if near(w, v)]
        best = min(around, key=lambda v: (-counts[v], v), default=None)
        form = best if best and counts[best] >= 10 * n else None
        rows[w], forms[w] = (form, n, len(around), counts.get(form)), form
    out = set()
    for w, (form, n, around, form_n) in rows.items():
        root = w
        while forms[root]:
            root = forms[root]
        out.add((w, form, root, n, around, form_n))
    return out


@given(st.text("abé", min_size=1, max_size=6), st.text("abé", min_size=1, max_size=6))
def test_one_edit(a, b):
    assert (spelling.one_edit(a, b) >= 0) == (len(a) <= len(b) and near(a, b))


def test_variants_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "TILE", 20)  # so that small blocks are cut into tiles, too
    rng = random.Random(4)
    counts = {}
    for _ in range(60):
        word = "".join(rng.choices("abcÿé", k=rng.randrange(3, 14)))
        n = 10 ** rng.randrange(4)
        for _ in range(12):
            counts[word] = n
            at, kind = rng.randrange(len(word)), rng.randrange(3)
            word = word[:at] + rng.choice("abé") * (kind > 0) + word[at + (kind < 2):] or "a"
            n = max(1, n // rng.choice([1, 10, 11]))
    counts |= {"aaaaaaa" + x + y: 2 for x in "abcdefgh" for y in "abcdefgh"}  # one large block
    counts = {w: n for w, n in counts.items() if len(w) > 2}
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, near string").repartition(5)
    got = [tuple(r) for r in spelling.group_variants(words).collect()]
    assert len(got) == len(counts)
    assert set(got) == grouped(counts)
    assert spelling.group_variants(words.limit(0)).collect() == []


def test_words_of_odd_texts(spark):
    texts = [None, "", "Straßen-Straßen ÉTÉabcd été", "a1bcdefghĀijklmnop", "x" * 100_000, "ÀBCDEFG àbcdefg"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = {r.word: r.n for r in spelling.count_words(docs).collect()}
    assert got == Counter({"straßen": 2, "ÉtÉabcd": 1, "bcdefgh": 1, "ijklmnop": 1, "x" * 100_000: 1, "Àbcdefg": 1, "àbcdefg": 1})


def test_words_that_occur_once_are_left_out(spark):
    texts = ["rareword twofold", "twofold often often", "Twofold " + "again " * 3 + "misspelt", "misspelt"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)
    got = {r.word: r.n for r in spelling.count_words(docs, rarest=spelling.RAREST).collect()}
    assert got == {"twofold": 3, "misspelt": 2}


def test_very_long_words(spark):
    long = "ab" * 20_011 + "a" * 6_670
    words = spark.createDataFrame([(long, 30), (long[:-1], 2), (long[:-1] + "c", 3)], "word string, n long")
    got = {r.n: (r.n_near, r.form_n) for r in spelling.group_variants(words).collect()}
    assert got == {30: (2, None), 2: (2, 30), 3: (2, 30)}
