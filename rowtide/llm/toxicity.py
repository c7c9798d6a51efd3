"""Toxic texts, scored by a weighted pattern grammar over clauses.

Small transducers read the words of a clause side by side: insults and threats
emit weight; a person addressed, a negation or reported speech changes what the
others emit. The insults and their weights are learned from labelled documents,
also as word beginnings, so that inflected and compound forms count too. A
document's summed clause weights become a probability.
"""

from __future__ import annotations

import string
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.staging import stage

#: Labelled rows used at most (about; drawn by a hash of the id) to fit a model.
FIT_ROWS = 8_000
THRESHOLD = 0.7
BEGINNINGS = range(4, 9)
SURPRISE = 25.0

WORDS = {
    "target": "you your you're u he she they them him her du ihr euch sie dich tu vous toi te tú vosotros usted ustedes",
    "will": "will gonna shall going must should werde werden vais va vamos voy",
    "harm": "kill hurt beat destroy shoot stab burn hang murder töten schlagen umbringen tuer tuerai frapper matar golpear",
    "not": "not no never isn't aren't don't nicht kein keine nie ne pas jamais nunca",
    "says": "said says wrote writes claimed called quoted quote sagte schrieb nannte dit écrit dijo escribió llamó",
}
CLASSES = {w: kind for kind, words in WORDS.items() for w in words.split()}
INSULTS = "idiot stupid moron scum loser trash pathetic worthless disgusting clown"
INSULT_WEIGHT = 2.0
THREAT_WEIGHT = 3.0
EDGES = string.punctuation + "«»„“”‘’…–—¿¡"
REMEMBERED = 200_000


def clause_weight(symbols: list[tuple[str | None, float]]) -> float:
    """Weight of one clause, read once by all transducers in step.

    Each symbol is a word class and an insult weight. A negation lasts for three
    words, reported speech and an addressed person until the clause ends. A
    threat is a will to harm; it counts once a person follows or was addressed.
    """
    total, negated, reported, target, will, threat = 0.0, 0, False, False, 0, False
    for kind, insult in symbols:
        damp = (0.3 if negated else 1.0) * (0.5 if reported else 1.0)
        total += insult * damp * (1.25 if target else 1.0)
        threat |= kind == "harm" and will > 0 and not negated
        target |= kind == "target"
        if threat and target:
            total += THREAT_WEIGHT * damp
            threat = False
        reported |= kind == "says"
        negated = 3 if kind == "not" else max(0, negated - 1)
        will = 3 if kind == "will" else max(0, will - 1)
    return total


@dataclass
class Grammar:
    """Insult weights by word and by word beginning, and the scale from weight to probability."""

    words: dict[str, float] = field(default_factory=lambda: dict.fromkeys(INSULTS.split(), INSULT_WEIGHT))
    beginnings: dict[str, float] = field(default_factory=dict)
    scale: tuple[float, float, float] = (-3.0, 2.0, 0.0)

    def __post_init__(self) -> None:
        self.seen: dict[str, tuple[str | None, float, bool]] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"seen": {}}

    def read(self, raw: str) -> tuple[str | None, float, bool]:
        """Class and insult weight of a lower-cased word, and whether it ends its clause."""
        word = raw.strip(EDGES)
        weight = max([self.words.get(word, 0.0), *(self.beginnings.get(word[:n], 0.0) for n in BEGINNINGS if len(word) >= n)])
        return CLASSES.get(word), weight, raw.endswith((".", ",", ";", ":", "!", "?"))

    def weigh(self, text: str) -> tuple[float, int]:
        """``(summed clause weights, words)`` of a text."""
        words = text.lower().split()
        if len(self.seen) > REMEMBERED:
            self.seen = {}
        for w in set(words).difference(self.seen):
            self.seen[w] = self.read(w)
        read = [self.seen[w] for w in words]
        if not any(weight or kind == "harm" for kind, weight, _ in read):
            return 0.0, len(words)
        total, clause = 0.0, []
        for kind, weight, ends in read:
            clause.append((kind, weight))
            if ends:
                total += clause_weight(clause)
                clause = []
        return total + clause_weight(clause), len(words)

    def score(self, weight: np.ndarray, words: np.ndarray) -> np.ndarray:
        a, b, c = self.scale
        return 1 / (1 + np.exp(-np.clip(a + b * np.log1p(weight) + c * np.log1p(words), -30, 30)))


def pieces(text: str) -> dict[str, int]:
    """How often each word, and each beginning of one (marked ``*``), occurs in a text."""
    out: Counter = Counter()
    for word, n in Counter(w.strip(EDGES) for w in text.lower().split()).items():
        if len(word) > 2:
            out[word] += n
            for k in BEGINNINGS:
                if len(word) > k:
                    out[word[:k] + "*"] += n
    return out


def learn_insults(rows: DataFrame) -> dict[str, float]:
    """Words and beginnings that mark ``toxic`` texts of ``rows(text, toxic)``, with weights.

    A weight is the log ratio of a piece's rates in toxic and other texts. Pieces
    stay if their spread over the texts is no chance (a log-likelihood ratio
    test, strict because very many pieces are tested).
    """
    @F.pandas_udf("map<string, int>")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series([pieces(t or "") for t in texts], dtype=object)

    counts = (rows.select("toxic", F.explode(counted("text")).alias("piece", "n"))
              .groupBy("piece").agg(F.sum(F.col("toxic") * F.col("n")).alias("bad"),
                                    F.sum((1 - F.col("toxic")) * F.col("n")).alias("good"),
                                    F.sum("toxic").alias("bad_docs"), F.sum(1 - F.col("toxic")).alias("good_docs")))
    sizes = {r.toxic: r for r in rows.groupBy("toxic").agg(
        F.count("*").alias("docs"), F.sum(F.size(F.split("text", r"\s+"))).alias("words")).collect()}
    if len(sizes) < 2:
        return {}
    share = sizes[1].docs / (sizes[0].docs + sizes[1].docs)
    bad, good = F.col("bad_docs"), F.col("good_docs")
    surprise = 2 * (bad * F.log(bad / ((bad + good) * share))
                    + F.when(good > 0, good * F.log(good / ((bad + good) * (1 - share)))).otherwise(0.0))
    weight = F.log((F.col("bad") + 0.5) / sizes[1].words) - F.log((F.col("good") + 0.5) / sizes[0].words)
    return {r.piece: r.weight for r in counts.where(bad >= 3)
            .where((surprise >= SURPRISE) & (bad > (bad + good) * share))
            .select("piece", F.least(weight, F.lit(5.0)).alias("weight")).where("weight > 0.7").collect()}


def fit_scale(weight: np.ndarray, words: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression of the label on log weight and log length, by Newton's method."""
    x = np.stack([np.ones(len(toxic)), np.log1p(weight), np.log1p(words)], 1)
    w, ridge = np.zeros(3), np.diag([1e-3, 0.1, 0.1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - toxic) + ridge @ w)
    return tuple(w.tolist())


def held_out(doc_id: Column) -> Column:
    """Rows whose labels are never learned from: a third of the ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
        toxic: str = "toxic", rows: int = FIT_ROWS) -> Grammar:
    """A grammar learned from at most about ``rows`` labelled documents.

    Insults are learned from two thirds of them, the scale from the rest, which
    the insults have not seen. Held-out ids, null labels and documents without a
    text are left out. Without toxic and other examples the built-in grammar stays.
    """
    known = (labels.where(~held_out(F.col(doc_id)) & F.col(toxic).isNotNull())
             .groupBy(F.col(doc_id).alias("doc_id")).agg(F.max(toxic).cast("long").alias("toxic")))
    share = rows / max(rows, known.count())
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    known = known.where(drawn < round(share * 1_000_000)).withColumn("scale", drawn % 3 == 0)
    texts = docs.where(F.col(text).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sample = stage(texts.join(F.broadcast(known), "doc_id"), "labelled-texts")
    learned = learn_insults(sample.where("not scale"))
    grammar = Grammar()
    if learned:
        grammar = Grammar({w: v for w, v in learned.items() if not w.endswith("*")} | {
            w: max(INSULT_WEIGHT, learned.get(w, 0.0)) for w in INSULTS.split()},
            {w[:-1]: v for w, v in learned.items() if w.endswith("*")})
    seen = sample.where("scale").select("toxic", weigh(F.col("text"), grammar).alias("w")).select("toxic", "w.*").toPandas()
    if seen.toxic.nunique() == 2:
        grammar.scale = fit_scale(seen.weight.to_numpy(), seen.words.to_numpy(), seen.toxic.to_numpy())
    return grammar


def weigh(text: Column, grammar: Grammar) -> Column:
    @F.pandas_udf("weight double, words long")
    def weighed(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([grammar.weigh(t or "") for t in texts], columns=["weight", "words"])
    return weighed(text)


def toxicity(text: Column, grammar: Grammar) -> Column:
    """Probability that a text is toxic; null and empty texts get that of a text without words."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        weight, words = np.array([grammar.weigh(t or "") for t in texts], float).reshape(-1, 2).T
        return pd.Series(grammar.score(weight, words))
    return scored(text)
