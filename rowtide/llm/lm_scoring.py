"""Documents scored by a masked language model with a window on both sides.

Words fall into classes: frequent words are their own, others are grouped by
their ending. Both kinds grow in number with the vocabulary. A small network
predicts each word's class from its neighbours' classes; the word's share of its
class, counted over the whole corpus, gives the rest of its probability. A
document's score is the sum of the logarithms.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.staging import stage

#: Least number of frequent words, and of groups by ending.
LEAST = 32
REACH = 2
HIDDEN = 16
BATCH = 1024
#: Words that are looked up at once, rounded up to whole texts.
PORTION = 64 * BATCH
#: Most words whose own counts are sent to the executors; the counts of all others are joined.
COMMON = 1 << 16
#: Scores up to this size have exponentials that 32-bit numbers can hold and sum.
SAFE = 60
#: The class beyond both ends of a text.
PAD = 0


def ending_groups(words: pa.Array, groups: int) -> np.ndarray:
    """The group of each word, by its last three bytes."""
    _, ends, data = words.cast(pa.large_string()).buffers()
    ends = np.frombuffer(ends, np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    found = np.zeros(len(words), np.uint64)
    for k in range(1, 4):
        held = np.flatnonzero(ends[1:] - ends[:-1] >= k)
        found[held] |= data[ends[1:][held] - k].astype(np.uint64) << np.uint64(8 * k)
    return ((found * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(groups)).astype(np.int64)


@dataclass
class Vocabulary:
    """Classes of a corpus's words: its frequent words in order, and the log size of every group.

    ``counts`` is the table of all words, with how often each occurs and whether it
    is ``common``. Common words are the frequent ones and ``others``, whose log
    counts are in ``logs``.
    """

    frequent: list[str]
    groups: int
    sizes: np.ndarray
    counts: DataFrame | None = None
    others: list[str] = field(default_factory=list)
    logs: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"counts": None}

    def classes(self, words: list[str]) -> np.ndarray:
        """The class of each lower-case word."""
        listed = pa.array(words, pa.large_string())
        own = places(listed, self.frequent)
        return np.where(own >= 0, own + 1, ending_groups(listed, self.groups) + len(self.frequent) + 1)

    def shares(self, words: list[str], classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's log share of its class, and which words are not common: they count as if they occurred once."""
        own = places(pa.array(words, pa.large_string()), self.others)
        return np.append(self.logs, 0.0)[own] - self.sizes[classes], (own < 0) & (classes > len(self.frequent))

    def read(self, text: str) -> tuple[np.ndarray, float]:
        """Classes of a text's words, and the sum of their log shares."""
        words = text.lower().split()
        classes = self.classes(words)
        return classes, float(self.shares(words, classes)[0].sum())


def places(words: pa.Array, listed: list[str]) -> np.ndarray:
    """Where each word stands in a list; -1 for words that it lacks."""
    found = pc.index_in(words, value_set=pa.array(listed, pa.large_string()))
    return found.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)


def portions(texts: Iterable[str | None], size: int = PORTION) -> Iterator[tuple[list[str], list[int]]]:
    """The lower-case words of all texts, some texts at a time, and the number of words of each text."""
    words, lengths = [], []
    for text in texts:
        found = (text or "").lower().split()
        words += found
        lengths.append(len(found))
        if len(words) >= size:
            yield words, lengths
            words, lengths = [], []
    if lengths:
        yield words, lengths


def partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in some of the texts at a time."""
    for words, _ in portions((text for batch in batches for text in batch.column(0).to_pylist()), 4 * PORTION):
        found = pa.array(words, pa.string()).value_counts()
        yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "count"])


def count_words(docs: DataFrame, text: str = "text") -> Vocabulary:
    """Count the words of all texts.

    The numbers of frequent words and of groups by ending are the cube root of the
    number of different words. Only the common words, how many words have each count,
    and one sum per class leave the executors.
    """
    words = docs.select(text).mapInArrow(partial_counts, "word string, count long")
    counts = stage(words.groupBy("word").agg(F.sum("count").alias("count")), "word-counts")
    groups = max(LEAST, math.ceil(counts.count() ** (1 / 3)))
    top = counts.orderBy(F.desc("count"), "word").limit(groups).collect()
    frequent = [r.word for r in top]
    least, held = 1, 0
    for r in counts.groupBy("count").agg(F.count("*").alias("words")).orderBy(F.desc("count")).collect():
        held += r.words
        if held > COMMON:
            least = r["count"] + 1
            break
    own = F.col("word").isin(frequent)
    others = counts.where((F.col("count") >= least) & ~own).collect()
    vocabulary = Vocabulary(frequent, groups, np.zeros(1 + len(top) + groups),
                            counts.withColumn("common", (F.col("count") >= least) | own),
                            [r.word for r in others], np.log([r["count"] for r in others]))

    @F.pandas_udf("int")
    def class_of(words: pd.Series) -> pd.Series:
        return pd.Series(vocabulary.classes(words.tolist()))

    total = np.zeros(len(vocabulary.sizes))
    for r in counts.groupBy(class_of("word").alias("c")).agg(F.sum("count").alias("n")).collect():
        total[r.c] = r.n
    # A frequent word is all of its class; in a group, one count more is left for words that the corpus lacks.
    total[:1 + len(top)] = 0
    vocabulary.sizes = np.log(total + 1)
    return vocabulary


class Network:
    """Window network: embedded neighbours are summed, squashed and mapped to class scores.

    The last row of ``out`` is added to all scores: hidden values end in a one.
    """

    def __init__(self, classes: int, flat: np.ndarray | None = None) -> None:
        self.shapes = [(2 * REACH, classes, HIDDEN), (HIDDEN,), (HIDDEN + 1, classes)]
        sizes = [int(np.prod(s)) for s in self.shapes]
        if flat is None:
            flat = np.random.default_rng(0).normal(0, 0.1, sum(sizes))
        parts = np.split(np.asarray(flat, np.float32), np.cumsum(sizes)[:-1])
        self.embed, self.shift, self.out = (p.reshape(s).copy() for p, s in zip(parts, self.shapes, strict=True))
        self.ones = np.ones(classes, np.float32)

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in (self.embed, self.shift, self.out)])

    def weigh(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden values, and scores of the middle word's class whose exponentials can be summed."""
        hidden = np.ones((len(around), HIDDEN + 1), np.float32)
        hidden[:, :-1] = np.tanh(sum(self.embed[k][around[:, k]] for k in range(2 * REACH)) + self.shift)
        scores = hidden @ self.out
        if np.abs(self.out).sum(0).max() > SAFE:
            scores -= scores.max(1, keepdims=True)
        return hidden, scores

    def predict(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden values and log probabilities of the middle word's class."""
        hidden, scores = self.weigh(around)
        return hidden, scores - np.log(np.exp(scores) @ self.ones)[:, None]

    def judge(self, around: np.ndarray, middle: np.ndarray) -> np.ndarray:
        """The log probability of each middle word's own class."""
        _, scores = self.weigh(around)
        own = scores[np.arange(len(middle)), middle]
        return own - np.log(np.exp(scores, out=scores) @ self.ones)

    def learn(self, around: np.ndarray, middle: np.ndarray, past: list[np.ndarray], rate: float = 0.1) -> None:
        """One step of gradient descent with per-weight rates."""
        hidden, error = self.weigh(around)
        total = np.exp(error, out=error) @ self.ones
        error[np.arange(len(middle)), middle] -= total
        scale = 1 / (total * len(middle))[:, None]  # goes to the narrow factors of both products
        back = (error @ self.out[:-1].T) * scale * (1 - hidden[:, :-1] ** 2)
        rows = (around + np.arange(2 * REACH) * self.embed.shape[1]).T.ravel()
        backs = np.tile(back.T.astype(float), 2 * REACH)
        embed = np.stack([np.bincount(rows, b, self.embed.size // HIDDEN) for b in backs], 1)
        embed = embed.astype(np.float32).reshape(self.embed.shape)
        for weight, slope, square in zip((self.embed, self.shift, self.out),
                                         (embed, back.sum(0), (hidden * scale).T @ error), past, strict=True):
            square += slope * slope
            weight -= rate * slope / np.sqrt(square + 1e-8)


#: Where the neighbours of a word stand, seen from it.
AROUND = np.array([k for k in range(-REACH, REACH + 1) if k])


def pad(classes: np.ndarray, lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The classes of several texts with ``PAD`` around each text, and the place of every word there."""
    at = np.arange(len(classes)) + REACH * np.repeat(np.arange(1, len(lengths) + 1), lengths)
    padded = np.full(len(classes) + REACH * (len(lengths) + 1), PAD)
    padded[at] = classes
    return padded, at


def windows(classes: np.ndarray) -> np.ndarray:
    """The classes of the words around each word of a text; ``PAD`` beyond the ends."""
    padded, at = pad(classes, [len(classes)])
    return padded[at[:, None] + AROUND]


def train(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", rounds: int = 1) -> Network:
    """Train on every word of every document: each task learns from its own rows, then weights are averaged.

    Tasks count by their words. All documents take part in each round, and a
    table without words leaves the initial network.
    """
    size = len(vocabulary.sizes)
    network = Network(size)
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    for _ in range(rounds):
        start = network.flat()

        def learn(batches: Iterator[pa.RecordBatch], start: np.ndarray = start) -> Iterator[pa.RecordBatch]:
            own, words = Network(size, start), 0
            past = [np.full(s, 1e-4, np.float32) for s in own.shapes]
            texts = (body for batch in batches for body in batch.column(0).to_pylist())
            for found, lengths in portions(texts):
                _steps(own, sent.value.classes(found), lengths, past)
                words += len(found)
            if words:
                flat = own.flat().astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(flat))), pa.array(flat * words), pa.array(np.full(len(flat), words))],
                    ["at", "weighted", "words"])

        trained = (docs.select(text).mapInArrow(learn, "at long, weighted double, words long")
                   .groupBy("at").agg((F.sum("weighted") / F.sum("words")).alias("value")).orderBy("at").toPandas())
        if len(trained):
            network = Network(size, trained.value.to_numpy())
    return network


def _steps(network: Network, classes: np.ndarray, lengths: list[int], past: list[np.ndarray]) -> None:
    padded, at = pad(classes, lengths)
    order = np.random.default_rng(len(at)).permutation(at)
    for i in range(0, len(order), BATCH):
        part = order[i:i + BATCH]
        network.learn(padded[part[:, None] + AROUND], padded[part], past)


def score_words(words: list[str], lengths: list[int], vocabulary: Vocabulary,
                network: Network) -> tuple[np.ndarray, list[list[str]]]:
    """For each text, the summed log probability of its words given those around them, and its words that are not common."""
    classes = vocabulary.classes(words)
    logs, rare = vocabulary.shares(words, classes)
    padded, at = pad(classes, lengths)
    for i in range(0, len(at), BATCH):
        logs[i:i + BATCH] += network.judge(padded[at[i:i + BATCH, None] + AROUND], classes[i:i + BATCH])
    text = np.repeat(np.arange(len(lengths)), lengths)
    found = [words[i] for i in np.flatnonzero(rare)]
    ends = np.cumsum(np.bincount(text[rare], minlength=len(lengths))).tolist()
    return np.bincount(text, logs, len(lengths)), [found[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def score_text(text: str, vocabulary: Vocabulary, network: Network) -> tuple[int, float]:
    """``(words, summed log probability)`` of a text, as if words that are not common occurred once."""
    words = text.lower().split()
    return len(words), float(score_words(words, [len(words)], vocabulary, network)[0][0])


def score(text: Column, vocabulary: Vocabulary, network: Network) -> Column:
    """``score_text`` of a column; both values are 0 for null and blank texts."""
    return judged(text, vocabulary, network).dropFields("rare")


def judged(text: Column, vocabulary: Vocabulary, network: Network) -> Column:
    """``score`` with ``rare``, each text's words that are not common."""
    @F.pandas_udf("words long, log_likelihood double, rare array<string>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        rows = [row for words, lengths in portions(texts)
                for row in zip(lengths, *score_words(words, lengths, vocabulary, network), strict=True)]
        return pd.DataFrame(rows, columns=["words", "log_likelihood", "rare"])
    return scored(text)


def score_documents(docs: DataFrame, vocabulary: Vocabulary, network: Network, text: str = "text") -> DataFrame:
    """``docs`` without their texts, with ``words`` and ``log_likelihood``.

    Every word counts with its own number of occurrences: those of common words are
    sent to the executors, the others joined from the table of all words. Rows are
    told apart by a number of their own, so ids may repeat.
    """
    kept = [c for c in docs.columns if c != text]
    rows = stage(docs.select(*kept, F.monotonically_increasing_id().alias("_row"),
                             judged(F.col(text), vocabulary, network).alias("_s")), "scored-texts")
    rare = rows.select("_row", F.explode("_s.rare").alias("word"))
    own = (rare.join(vocabulary.counts.where("not common and count > 1"), "word")
           .groupBy("_row").agg(F.sum(F.log("count")).alias("_own")))
    total = F.col("_s.log_likelihood") + F.coalesce("_own", F.lit(0.0))
    return rows.join(own, "_row", "left").select(*kept, "_s.words", total.alias("log_likelihood"))
