"""Benchmark items found in documents, verbatim and re-parameterised."""

from __future__ import annotations

import random

from rowtide.llm.decontamination import Index, find_leaks

ITEM = ("A train leaves the old station with 12 wagons and travels 300 km to the coast. "
        "Each wagon of the 12 holds exactly 40 crates, and Anna counts them twice. How many crates does Anna count?")
OTHER = "Translate the following proverb into plain words and explain where people still use it today, if anywhere."


def leaks(text, share=0.8):
    return [i for i, _ in Index([(1, ITEM), (2, OTHER), (3, "too short"), (4, None)], share).leaks(text)]


def test_finds_verbatim_and_changed_parameters():
    filler = "many unrelated words stand around the passage here " * 20
    assert leaks(filler + ITEM + filler) == [1]
    changed = ITEM.replace("12", "17").replace("300 km", "45 miles").replace("40", "6").replace("Anna", "Boris")
    assert leaks(filler + changed) == [1]
    assert leaks(ITEM.upper()) == leaks(ITEM.lower()) == leaks(ITEM.title()) == [1]
    assert leaks(ITEM + OTHER) == [1, 2]


def test_ignores_other_texts():
    assert leaks(None) == leaks("") == leaks("one two") == []
    assert leaks(" ".join(ITEM.split()[:12])) == []
    assert leaks(" ".join(sorted(ITEM.split()))) == []


def test_slots_must_fit_together():
    item = "take 5 of 7 red apples then 5 of 7 green ones then 5 of 7 blue ones then rest"
    index = Index([(1, item)], 0.8)
    assert index.leaks(item.replace("5", "8").replace("7", "9"))
    assert not index.leaks("take 1 of 2 red apples then 3 of 4 green ones then 5 of 6 blue ones then rest")


def test_finds_items_with_repeated_phrases():
    apples = ("On Monday two friends pick fruit. How many apples does Tom have? They rest under a tall tree. "
              "How many apples does Ann have? Then both go home.")
    numbers = "Sort these numbers: 4, 8, 15, 16, 23, 42, 7, 9, 31 and 5 into ascending order"
    index = Index([(1, apples), (2, numbers)])
    assert index.leaks("Before it. " + apples + " after it") == [(1, 1.0)]
    assert index.leaks(apples.replace("Tom", "Ben").replace("tall tree", "very tall tree")) != []
    assert index.leaks("Before it. " + numbers + " after it") == [(2, 1.0)]


def test_skipping_texts_without_anchors_changes_nothing():
    rng = random.Random(5)
    for size in range(9, 60):
        words = ["".join(rng.choices("abcdefgh", k=rng.randrange(3, 8))) for _ in range(size)]
        words[size // 2] = "extraordinarily"
        quoted = [f"\u201c{w}\u201d" for w in words]
        item = " ".join(words)
        index, whole = Index([(1, item)]), Index([(1, item)])
        whole.anchors = None
        assert index.anchors
        for text in (item.replace("extraordinarily", "other"), " ".join(quoted), " ".join(words[size // 5:])):
            assert index.leaks(text) == whole.leaks(text)
        assert index.leaks(" ".join(quoted)) == [(1, 1.0)]


def test_blocks_give_the_same_result(spark):
    docs = spark.createDataFrame([(1, ITEM, "x"), (2, None, "y"), (3, OTHER + ITEM, "z")], "doc_id long, text string, leaks string")
    items = spark.createDataFrame([(1, ITEM), (2, OTHER), (2, OTHER), (None, None)], "item_id long, text string")
    for size in (40, 10**6):
        got = {r.doc_id: sorted(x.item_id for x in r.leaks) for r in find_leaks(docs, items, block_chars=size).collect()}
        assert got == {1: [1], 2: [], 3: [1, 2]}
    assert find_leaks(docs, items.limit(0)).where("size(leaks) > 0").count() == 0
