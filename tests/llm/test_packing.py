"""Packed sequences give back every document's ids, with little padding."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rowtide.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@given(st.lists(st.integers(1, 64), max_size=80))
def test_pieces_take_the_tightest_open_sequence(lengths):
    tree, rooms = packing.OpenSequences(64), {}
    for n in lengths:
        fitting = [r for r in rooms.values() if r >= n]
        sequence, offset = tree.place(n)
        assert 64 - offset == (min(fitting) if fitting else 64)
        assert rooms.get(sequence, 64) == 64 - offset
        rooms[sequence] = 64 - offset - n


def test_round_trip_of_odd_texts(spark, tokenizer):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer)
    rng = random.Random(1)
    words = ["It's", "naïve", "x<|endoftext|>y", "ΣΑΣ", "12km", "<|ENDOFTEXT|>", "end.,", "3.14!?", "É.", "a\u00a0b", "e\u0301", "\u2028", "\x1c!", "don't", "日本語", "😀"]
    texts = [None, "", " \n", "one", "Mixed CASE\tWords\r\n", "the same", "the same",
             *(" ".join(rng.choices(words, k=rng.randrange(200))) for _ in range(40)), " ".join(rng.choices(words, k=9000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack(docs, tokenizer, size=256).collect()
    ids, places = defaultdict(dict), defaultdict(list)
    for r in rows:
        ids[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        places[r.sequence_id].append((r.offset, len(r.ids) // 4))
    for i, text in enumerate(texts):
        whole = [x for _, part in sorted(ids[i].items()) for x in part]
        assert whole == [*plain.encode(text or "", add_special_tokens=False).ids, 2]
    for pieces in places.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert packing.pack(docs.limit(0), tokenizer).collect() == []


def test_little_padding(spark, tokenizer):
    rng = random.Random(2)
    docs = spark.createDataFrame([(i, "word " * rng.randrange(1, 300)) for i in range(2000)], "doc_id long, text string")
    rows = packing.pack(docs.coalesce(1), tokenizer, size=512).collect()
    assert sum(len(r.ids) // 4 for r in rows) > 0.99 * 512 * len({r.sequence_id for r in rows})
