"""Fingerprints and near-duplicate groups against brute force."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm import simhash


def plain_fingerprint(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(fps, links):
    root = {f: f for f in fps}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {f: find(f) for f in fps}


def brute_links(fps, radius):
    return [(a, b) for a in fps for b in fps if a < b and (a ^ b).bit_count() <= radius]


@pytest.mark.parametrize("text", ["", None, " \t\n", "One", "one two", "a b c", "a b c d", "É È é è x y",
                                  "the the the the the the", "x\x0by\x0cz w " * 50])
def test_fingerprint_of_odd_texts(text):
    assert simhash.text_fingerprint(text, 3) == plain_fingerprint(text)


@given(st.text(alphabet="aB \n\té", max_size=60), st.integers(1, 5))
def test_fingerprint_equals_plain_version(text, width):
    assert simhash.text_fingerprint(text, width) == plain_fingerprint(text, width)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.integers(0, 63), max_size=5), min_size=2, max_size=60), st.integers(0, 4))
def test_links_connect_all_close_fingerprints(flips, radius):
    fps = sorted({sum(1 << b for b in set(f)) ^ 0x9E3779B97F4A7C15 for f in flips})
    keys = simhash.variants(np.array(fps, np.uint64), radius)
    rows = sorted({(int(k), f) for f, ks in zip(fps, keys, strict=True) for k in ks})
    a, b = simhash.links_in_order(*np.array(rows, np.uint64).T, radius)
    links = set(zip(a.tolist(), b.tolist(), strict=True))
    assert all((x ^ y).bit_count() <= radius for x, y in links)
    assert groups(fps, links) == groups(fps, brute_links(fps, radius))


def test_long_run_links_in_linear_number():
    rng = np.random.default_rng(1)
    fps = np.unique(rng.integers(0, 1 << 12, 3000).astype(np.uint64))
    keys = simhash.variants(fps, 3)
    flat = np.stack([keys.ravel(), np.repeat(fps, keys.shape[1])], 1)
    flat = flat[np.lexsort((flat[:, 1], flat[:, 0]))]
    a, b = simhash.links_in_order(flat[:, 0], flat[:, 1], 3)
    assert len(set(groups(fps.tolist(), zip(a.tolist(), b.tolist(), strict=True)).values())) == 1
    assert (np.bitwise_count(a ^ b) <= 3).all()


def test_near_duplicates_of_odd_rows(spark):
    base = "one two three four five six seven eight nine ten eleven twelve " * 30
    rows = [(5, base), (3, base), (3, base), (9, base + "end"), (None, ""), (7, None), (8, "entirely other words here")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fp string")
    got = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicates(docs).collect()}
    fps = sorted({plain_fingerprint(t) for _, t in rows})
    root = groups(fps, brute_links(fps, 3))
    for i, t in rows:
        f = plain_fingerprint(t)
        peers = [j for j, u in rows if j is not None and root[plain_fingerprint(u)] == root[f]]
        assert got[i, f"{f:016x}"] == min(peers)
    assert simhash.near_duplicates(docs).count() == len(rows)
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def test_components_follow_long_chains(spark):
    from rowtide.llm.components import connected
    links = [(i, i + 1) for i in range(100, 160)] + [(7, 7), (5, 3), (5, 4), (4, 5)]
    got = {r.node: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, 3: 3, 4: 3, 5: 3}
