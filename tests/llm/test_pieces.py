"""Piece ids and decoded texts are those of the sentencepiece library."""

from __future__ import annotations

import os
import random
import tracemalloc

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rowtide.llm import pieces


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model):
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_file=model)


@pytest.fixture(scope="module")
def own(model):
    return pieces.pieces_of(model)


@given(st.text(st.sampled_from("  ▁aehnt.,(-'\n\t\0Éß日😀́<s>/0x"), max_size=40))
def test_any_text_gets_the_ids_of_the_library(own, library, text):
    ids = memoryview(own.encode(text)).cast("i").tolist()
    assert ids == library.encode(text, add_eos=True)
    assert own.decode(ids) == library.decode(ids)


def test_pieces_in_random_order(own, library):
    rng = random.Random(3)
    names = [n.replace("▁", " ") for n in own.ids]
    for _ in range(3000):
        text = "".join(rng.choices(names, k=rng.randrange(1, 9)))
        assert memoryview(own.encode(text)).cast("i").tolist() == library.encode(text, add_eos=True)


def test_table_of_odd_texts(spark, model, library):
    texts = [None, "", " ", "\n", "the same", "the same", " " * 3000 + "x", "ab" * 60_000, "word " * 40_000, "naïve 日本語 ▁ </s>"]
    docs = spark.createDataFrame([(i if i else None, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    encoded = pieces.encode(docs, model)
    got = {r.doc_id: (r.ids, r.text) for r in pieces.decode(encoded, model).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_eos=True)
        assert got[i or None] == (ids, library.decode(ids))
    assert pieces.encode(docs.limit(0), model).collect() == []
    lists = spark.createDataFrame([(1, None), (2, [])], "doc_id long, ids array<int>")
    assert [r.text for r in pieces.decode(lists, model).orderBy("doc_id").collect()] == [None, ""]


def test_remembered_words_take_little_memory():
    known = pieces.Known(lambda word: [1] * 4)
    tracemalloc.start()
    for i in range(300_000):
        known[f"word{i}"]
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 30 << 20


def test_other_models_are_refused(tmp_path):
    from sentencepiece import sentencepiece_model_pb2 as messages
    unigram = messages.ModelProto()
    unigram.trainer_spec.model_type = messages.TrainerSpec.UNIGRAM
    (tmp_path / "unigram.model").write_bytes(unigram.SerializeToString())
    with pytest.raises(ValueError, match="byte-pair"):
        pieces.Pieces(str(tmp_path / "unigram.model"))
