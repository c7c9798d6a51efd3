"""Documents that contain benchmark items, also with other numbers, names or units.

Texts are turned into templates: numbers, units after numbers and names become
typed placeholders, other words lose their case. Since names are known by their
capital only, a second template keeps them as words, for copies in another case. An item leaks into a document
if enough of the item's template windows occur there and the placeholders fit:
one value of the item always stands for the same value of the document.
"""

from __future__ import annotations

import math
import re
import string
from fractions import Fraction

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5
SHARE = 0.8
#: Characters of benchmark text that are indexed and sent to the executors at a time.
BLOCK_CHARS = 32_000_000

NUMBER = re.compile(r"[+\-$€£]?\d[\d.,:/]*(%|[A-Za-zµ°]{1,3})?$")
UNITS = {"mm", "cm", "m", "km", "g", "kg", "mg", "t", "s", "ms", "min", "h", "hours", "minutes", "seconds", "days",
         "weeks", "months", "years", "l", "ml", "meters", "metres", "miles", "feet", "inches", "pounds", "dollars",
         "euros", "cents", "percent", "%", "km/h", "mph", "degrees"}
EDGES = string.punctuation.replace("%", "").replace("$", "") + "«»„“”‘’…–—¿¡"
WIDE_EDGES = [c.encode() for c in EDGES if not c.isascii()]
SPACED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
NUM, UNIT, NAME = (np.uint64(xxhash.xxh64_intdigest(s)) for s in ("<number>", "<unit>", "<name>"))
#: Words whose codes a worker remembers before it starts afresh.
REMEMBERED = 200_000
IS_NUMBER, IS_UNIT, IS_NAME, ENDS, WORDLESS = 1, 2, 4, 8, 16


class Vocabulary(dict):
    """Raw word -> index into ``codes`` and ``flags``, filled as words are met."""

    def __init__(self) -> None:
        self.codes: list[int] = []
        self.flags: list[int] = []

    def __missing__(self, raw: str) -> int:
        word = raw.strip(EDGES)
        flags = ENDS * raw.rstrip("\"')»”’").endswith((".", "!", "?", ":")) | WORDLESS * (not word)
        if NUMBER.match(word):
            flags |= IS_NUMBER
        elif word.lower() in UNITS:
            flags |= IS_UNIT
        elif word[:1].isupper() and not (len(word) > 1 and word.isupper()):
            flags |= IS_NAME
        self.codes.append(xxhash.xxh64_intdigest(word.casefold()))
        self.flags.append(flags)
        self[raw] = at = len(self.codes) - 1
        return at


_vocabulary = Vocabulary()


def template(text: str) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Words of a text, their template codes with and without placeholders for names, and which are placeholders."""
    global _vocabulary
    if len(_vocabulary) > REMEMBERED:
        _vocabulary = Vocabulary()
    words = text.split()
    seen = [_vocabulary[w] for w in words]
    flags = np.array([_vocabulary.flags[i] for i in seen], np.uint8)
    codes = np.array([_vocabulary.codes[i] for i in seen], np.uint64)
    kept = (flags & WORDLESS) == 0
    if not kept.all():
        words, flags, codes = [w for w, k in zip(words, kept, strict=True) if k], flags[kept], codes[kept]
    if not len(flags):
        return words, codes, codes, kept[:0]
    before = np.r_[np.uint8(ENDS), flags[:-1]]
    number = (flags & IS_NUMBER) > 0
    unit = ((flags & IS_UNIT) > 0) & ((before & IS_NUMBER) > 0)
    name = ((flags & IS_NAME) > 0) & ((before & ENDS) == 0)
    named = np.where(number, NUM, np.where(unit, UNIT, codes))
    return words, np.where(name & ~number & ~unit, NAME, named), named, number | unit | name


def window_hashes(codes: np.ndarray) -> np.ndarray:
    """One hash per run of ``WINDOW`` template words; none for shorter texts."""
    n = len(codes) - WINDOW + 1
    total = np.zeros(max(n, 0), np.uint64)
    for k in range(WINDOW if n > 0 else 0):
        total = total * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + n]
    return total ^ (total >> np.uint64(29))


def template_windows(codes: np.ndarray, named: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the windows of both templates; windows without names are listed once."""
    first, second = window_hashes(codes), window_hashes(named)
    other = np.flatnonzero(first != second)
    return np.r_[first, second[other]], np.r_[np.arange(len(first)), other]


def plain_words(text: str) -> list[bytes]:
    """Words of a text without regard to case and punctuation."""
    raw = text.casefold().encode()
    if not raw.isascii():
        for mark in WIDE_EDGES:
            raw = raw.replace(mark, b" ")
    return raw.translate(SPACED).split()


def least_windows(size: int, share: float) -> int:
    """The smallest whole number that is at least ``share`` of ``size``, with ``share`` as it is written."""
    return math.ceil(Fraction(str(share)) * size)


class Index:
    """The template windows of a set of benchmark items, for look-up by hash.

    A text that holds ``share`` of an item's windows holds at least one of any
    larger choice than the rest. One plain word of each window so chosen is kept
    as an anchor, and texts without any anchor need no closer look.
    """

    def __init__(self, items: list[tuple[int, str]], share: float = SHARE) -> None:
        self.items = [(item_id, *template(text or "")) for item_id, text in items]
        found = [template_windows(codes, named) for _, _, codes, named, _ in self.items]
        self.sizes = [max(len(codes) - WINDOW + 1, 0) for _, _, codes, _, _ in self.items]
        self.needed = [least_windows(n, share) for n in self.sizes]
        flat = np.concatenate([np.array([], np.uint64), *[h for h, _ in found]])
        order = np.argsort(flat, kind="stable")
        self.hashes = flat[order]
        self.owner = np.repeat(np.arange(len(found)), [len(h) for h, _ in found])[order]
        self.place = np.concatenate([np.array([], int), *[p for _, p in found]])[order].astype(int)
        self.shift = np.uint64(44)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.hashes >> self.shift] = True

        self.anchors: set[bytes] | None = set()
        for (_, words, _, _, slots), size, needed in zip(self.items, self.sizes, self.needed, strict=True):
            plain = [max((max(plain_words(w), key=len, default=b"") for w, slot in
                          zip(words[i:i + WINDOW], slots[i:i + WINDOW], strict=True) if not slot), key=len, default=b"")
                     for i in range(size)]
            longest = sorted(filter(None, plain), key=len, reverse=True)[:size - needed + 1]
            if size and len(longest) <= size - needed:
                self.anchors = None
                break
            self.anchors.update(longest)

    def leaks(self, text: str | None) -> list[tuple[int, float]]:
        """``(item_id, share of its windows found)`` for the items that a text contains."""
        if self.anchors is not None and self.anchors.isdisjoint(plain_words(text or "")):
            return []
        words, codes, named, _ = template(text or "")
        hashes, places = template_windows(codes, named)
        maybe = np.flatnonzero(self.seen[hashes >> self.shift])
        low, high = (np.searchsorted(self.hashes, hashes[maybe], side) for side in ("left", "right"))
        maybe, low, times = maybe[low < high], low[low < high], (high - low)[low < high]
        k = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        at, owner, place = np.repeat(places[maybe], times), self.owner[k], self.place[k]
        order = np.argsort(owner, kind="stable")
        out = []
        for hits in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1):
            if len(hits) and len(hits) >= self.needed[item := owner[hits[0]]]:
                most = self._consistent(item, at[hits], place[hits], words)
                if most >= self.needed[item]:
                    out.append((self.items[item][0], most / self.sizes[item]))
        return sorted(out, key=lambda x: (x[0] is None, x[0]))

    def _consistent(self, item: int, at: np.ndarray, place: np.ndarray, words: list[str]) -> int:
        """Most windows of an item found in one passage whose placeholders fit together.

        A copy keeps the distance between places in the text and in the item, but for
        words put in or left out. So each distance is tried, the most frequent first,
        and windows at other distances, up to the item's length, fill the gaps.
        """
        _, own, _, _, slots = self.items[item]
        order = np.argsort(at - place, kind="stable")
        at, place = at[order], place[order]
        shifts, counts = np.unique(at - place, return_counts=True)
        low, high = (np.searchsorted(at - place, shifts + d, side) for d, side in ((-len(own), "left"), (len(own), "right")))
        best = 0
        for i in np.argsort(-counts, kind="stable"):
            near = slice(low[i], high[i])
            if best == self.sizes[item]:
                break
            if len(np.unique(place[near])) <= best:
                continue
            taken: set[int] = set()
            there: dict[str, str] = {}
            back: dict[str, str] = {}
            first = np.lexsort((at[near], abs(at[near] - place[near] - shifts[i])))
            for x, y in zip(at[near][first].tolist(), place[near][first].tolist(), strict=True):
                if y in taken:
                    continue
                pairs = [(own[y + k].strip(EDGES).casefold(), words[x + k].strip(EDGES).casefold())
                         for k in range(WINDOW) if slots[y + k]]
                if all(there.get(a, b) == b and back.get(b, a) == a for a, b in pairs):
                    there.update(pairs)
                    back.update((b, a) for a, b in pairs)
                    taken.add(y)
            best = max(best, len(taken))
        return best


def benchmark_blocks(benchmark: DataFrame, item_id: str, text: str, block_chars: int, share: float) -> list[Index]:
    """Indexes over the whole benchmark, each built from about ``block_chars`` characters."""
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(text).alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = max(1, math.ceil(total / block_chars))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n))
    return [Index([tuple(r) for r in items.where(block == i).distinct().collect()], share) for i in range(n)]


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", out: str = "leaks",
               share: float = SHARE, item_id: str = "item_id", item_text: str = "text",
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with a column ``out``: array of ``(item_id, share)`` for the items each row contains.

    Documents are read once per benchmark block and never shuffled. Null and
    short texts contain nothing; items of fewer than five words are never found.
    A repeated item is listed once per id. An existing column ``out`` is replaced.
    """
    found = [_leaks(F.col(text), docs.sparkSession.sparkContext.broadcast(index))
             for index in benchmark_blocks(benchmark, item_id, item_text, block_chars, share)]
    return docs.withColumn(out, F.concat(*found))


def _leaks(text: Column, index: Broadcast) -> Column:
    @F.pandas_udf("array<struct<item_id: bigint, share: double>>")
    def leaks(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"item_id": i, "share": s} for i, s in index.value.leaks(t)] for t in texts],
                         dtype=object)
    return leaks(text)
