"""Words that differ by one letter, and the spelling that each rare word most likely stands for.

Words one edit apart have letter counts at a squared distance of one or two.
Matrix products of letter counts give these distances for whole blocks of words
at once; only pairs within reach are then compared letter by letter. A block
holds words of one length and the next that also agree in two of three parts,
as one edit leaves at least two parts of a word untouched.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.staging import stage

#: Fewest code points of a word, and fewest occurrences of a word in use.
SHORTEST, RAREST = 7, 2
#: A word's form occurs at least this many times as often.
TIMES = 10
#: Different words that a task counts before it passes them on.
COUNTED = 300_000
#: Words of a block that are compared in one task; larger blocks are cut into tiles.
TILE = 512
#: Words gathered before their blocks are multiplied, and words in one product.
GATHERED, PRODUCT = 50_000, 256
#: Words below this length have squared letter counts that single precision holds exactly.
EXACT = 2_000
#: Runs of letters in lower-cased UTF-8: a to z and U+00C0 to U+00FF.
LETTERS = rb"(?:[a-z]|\xc3[\x80-\xbf]){%d,}"


def count_words(docs: DataFrame, text: str = "text", shortest: int = SHORTEST, rarest: int = 1) -> DataFrame:
    """``word, n``: runs of Latin letters in whole texts, A to Z in lower case, and how often they occur.

    Only words of at least ``shortest`` code points that occur ``rarest`` times
    or more in all texts are returned. Null texts have none.
    """
    letters = re.compile(LETTERS % shortest)
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())], schema=schema)

        for batch in batches:
            for value in batch.column(0):
                if value.is_valid:
                    counts.update(letters.findall(value.as_buffer().to_pybytes().lower()))
                if len(counts) >= COUNTED:
                    yield rows()
                    counts.clear()
        yield rows()

    counts = docs.select(text).mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= rarest) if rarest > 1 else counts


def _blocks(words: DataFrame) -> DataFrame:
    """``block, base, word, n``: each word under the two parts that it keeps if the third has the edit.

    ``base`` is the length of the shorter word of a pair; longer words have one more letter.
    """
    size = F.length("word")
    keys = []
    for base in (size, size - 1):
        cuts = [F.lit(0), F.floor(base / 3), F.floor(base * 2 / 3), base]
        for part in range(3):
            start, end = cuts[part].cast("int"), (base - cuts[part + 1]).cast("int")
            kept = F.xxhash64(base, F.col("word").substr(F.lit(1), start), F.col("word").substr(size - end + 1, end))
            keys.append(F.struct((F.shiftleft(kept, 2) + part).alias("block"), base.alias("base")))
    return words.select(F.inline(F.array(*keys)), "word", "n")


def _tiled(blocks: DataFrame) -> DataFrame:
    """Cut blocks of more than ``TILE`` words into tiles, and pair every tile with each.

    A word alone in its block has no partner there and is left out.
    """
    shared = blocks.groupBy("block").agg(F.count("*").alias("size")).where("size > 1")
    tiles = F.ceil(F.col("size") / TILE).cast("int")
    own = F.pmod(F.xxhash64("word"), tiles).cast("int")
    return (blocks.join(shared, "block").withColumn("own", own)
                  .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
                  .select("block", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                          "own", "base", "word", "n"))


def one_edit(a: str, b: str) -> int:
    """Where ``b`` has another letter than ``a``, or one more; -1 if it takes more or less than one edit."""
    if len(a) > len(b):
        return -1
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    same = len(a) == len(b)
    return at if a[at + same:] == b[at + 1:] and (at < len(a) or not same) else -1


def _pairs(group: np.ndarray, part: np.ndarray, own: np.ndarray, split: np.ndarray, base: np.ndarray,
           words: list[str]) -> Iterator[tuple[int, int]]:
    """Places of words one edit apart within the groups, each pair in one group only."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8).astype(np.int64)
    letters = np.where(letters < 0xC0, letters - 97, letters - 0xC0 + 26)
    counts = np.bincount(np.repeat(np.arange(len(words)), sizes) * 90 + letters, minlength=len(words) * 90)
    exact = np.float32 if sizes.max() < EXACT else np.float64
    counts = counts.reshape(-1, 90).astype(exact)
    norms = (counts * counts).sum(1)
    distance = norms[:, None] + norms[None, :] - 2 * (counts @ counts.T)
    near = (distance <= 2) & (group[:, None] == group[None, :])
    near &= (sizes == base)[:, None] & ((sizes[None, :] > sizes[:, None]) | np.triu(np.ones(near.shape, bool), 1))
    near &= (own[:, None] != own[None, :]) | ~split[:, None]
    for i, j in zip(*(found.tolist() for found in np.nonzero(near)), strict=True):
        a, b = words[i], words[j]
        at = one_edit(a, b)
        if at >= 0:
            size, more = len(a), len(b) > len(a)
            first = sum(at > cut if more else at >= cut for cut in (size // 3, size * 2 // 3))
            if first == part[i]:
                yield i, j


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` in both directions for all words exactly one edit apart.

    ``words`` has each ``word`` once, of Latin letters in lower case and at
    least three of them, with its count ``n``. An edit inserts, deletes or
    replaces one code point.
    """
    schema = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])

    def compared(rows: pa.Table) -> pa.RecordBatch:
        block, low, high, own, base = (rows.column(i).to_numpy() for i in range(5))
        words, n = rows.column(5).to_pylist(), rows.column(6).to_pylist()
        starts = np.flatnonzero(np.r_[True, (block[1:] != block[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])])
        sizes = np.diff(np.r_[starts, len(words)])
        group = np.repeat(np.arange(len(starts)), sizes)
        use = np.flatnonzero(np.repeat(sizes > 1, sizes))
        out: tuple[list, list, list] = ([], [], [])
        at = 0
        while at < len(use):
            end = min(at + PRODUCT, len(use))
            while end < len(use) and group[use[end]] == group[use[end - 1]]:
                end += 1
            some = use[at:end]
            for i, j in _pairs(group[some], block[some] & 3, own[some], low[some] != high[some], base[some],
                               [words[k] for k in some]):
                i, j = some[i], some[j]
                out[0].extend((words[i], words[j]))
                out[1].extend((words[j], words[i]))
                out[2].extend((n[j], n[i]))
            at = end
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(out, schema, strict=True)], schema=schema)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < GATHERED:
                continue
            rows = pa.Table.from_batches(held)
            keys = [rows.column(i).to_numpy() for i in range(3)]
            other = np.flatnonzero(np.any([k != k[-1] for k in keys], axis=0))
            if len(other):  # the last group may go on in the next batch
                whole = int(other[-1]) + 1
                yield compared(rows.slice(0, whole))
                held = rows.slice(whole).to_batches()
        if held:
            yield compared(pa.Table.from_batches(held))

    order = ["block", "low", "high"]
    return (_tiled(_blocks(words)).repartition(*order).sortWithinPartitions(*order)
                                  .mapInArrow(near, "word string, near string, near_n long"))


def follow(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word that ``forms(word, form)`` leads to, step by step, from each word.

    Each pass doubles the steps taken. Forms must not lead in a circle.
    """
    roots = stage(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stage(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for counted words (see :func:`count_words`).

    ``n_near`` counts the words one edit away. The most frequent of them (the
    first in code-point order among equals) is the word's ``form`` if it occurs
    at least ``times`` as often, else the form is null. Following forms to the
    end gives ``root``, the word itself if it has no form.
    """
    words = stage(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.minus") >= F.lit(times) * F.col("n")
    found = stage(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.minus")).alias("form_n")), "word-forms")
    roots = follow(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
