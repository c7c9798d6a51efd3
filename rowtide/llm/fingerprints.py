"""Document fingerprints by consistent weighted sampling.

Every word of a text weighs its number of letters times its occurrences. Each
of a fingerprint's samples picks one word and a quantised weight, from gamma
variates seeded by the word, such that two texts pick the same with a
probability equal to the generalised Jaccard similarity of their weights.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from rowtide.llm.neighbours import in_order

SAMPLES = 64
#: Words whose variates a worker remembers before it starts afresh.
REMEMBERED = 150_000
#: Different words of one text that are looked at together.
CHUNK = 8192
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A strong mix of 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Sampler:
    """Gamma variates per word, and the samples of texts drawn with them."""

    def __init__(self, samples: int) -> None:
        self.samples = samples
        self.steps = np.arange(1, 2 * samples + 1, dtype=np.uint64) * GOLDEN
        self.rows: dict[str, int] = {}
        self.seeds = np.empty(REMEMBERED + CHUNK, np.uint64)
        self.r, self.beta, self.log_c, self.once = (
            np.empty((REMEMBERED + CHUNK, samples), np.float32) for _ in range(4))

    def _drawn(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``r`` and ``log c`` of Gamma(2, 1), ``beta`` uniform: five uniforms from two mixed integers."""
        bits = _mixed(seeds[:, None] + self.steps)
        a, b = bits[:, :self.samples], bits[:, self.samples:]

        def uniform(x: np.ndarray, shift: int, width: int = 24) -> np.ndarray:
            part = (x >> np.uint64(shift)) & np.uint64((1 << width) - 1)
            return (part.astype(np.float32) + np.float32(0.5)) * np.float32(2.0 ** -width)
        r = -np.log(uniform(a, 40) * uniform(a, 16))
        c = -np.log(uniform(b, 40) * uniform(b, 16))
        return r, np.log(c), uniform(a ^ (b << np.uint64(8)), 0, 16)

    def _least(self, weight: np.ndarray, r: np.ndarray, beta: np.ndarray, log_c: np.ndarray) -> np.ndarray:
        step = np.floor(np.log(weight)[:, None] / r + beta)
        return log_c - r * (step - beta) - r

    def _look_up(self, words: list[str]) -> np.ndarray:
        new = [w for w in words if w not in self.rows]
        if new and len(self.rows) + len(new) > REMEMBERED:
            self.rows = {}
            new = words
        if new:
            seeds = np.array([xxhash.xxh64_intdigest(w) for w in new], np.uint64)
            r, log_c, beta = self._drawn(seeds)
            once = self._least(np.array([len(w) for w in new], np.float32), r, beta, log_c)
            start = len(self.rows)
            at = slice(start, start + len(new))
            self.seeds[at], self.r[at], self.beta[at], self.log_c[at], self.once[at] = seeds, r, beta, log_c, once
            self.rows.update(zip(new, range(start, start + len(new)), strict=True))
        return np.array([self.rows[w] for w in words])

    def sample(self, text: str) -> np.ndarray:
        """16 bits per sample that identify the word and weight it picked; all 0 without words."""
        counts = Counter(text.lower().split())
        if not counts:
            return np.zeros(self.samples, ">u2")
        words = list(counts)
        best = np.full(self.samples, np.inf, np.float32)
        found = np.zeros(self.samples, np.uint64)
        for i in range(0, len(words), CHUNK):
            part = words[i:i + CHUNK]
            at = self._look_up(part)
            n = np.array([counts[w] for w in part], np.float32)
            size = np.array([len(w) for w in part], np.float32)
            value = self.once[at]
            if len(more := np.flatnonzero(n > 1)):
                k = at[more]
                value[more] = self._least((n * size)[more], self.r[k], self.beta[k], self.log_c[k])
            pick = value.argmin(0)
            least = value[pick, np.arange(self.samples)]
            k, j = at[pick], np.arange(self.samples)
            step = np.floor(np.log((n * size)[pick]) / self.r[k, j] + self.beta[k, j]).astype(np.int64)
            better = least < best
            best = np.where(better, least, best)
            found = np.where(better, _mixed(self.seeds[k] ^ step.view(np.uint64) * GOLDEN), found)
        return (found >> np.uint64(48)).astype(">u2")


@lru_cache(maxsize=1)
def sampler(samples: int) -> Sampler:
    """The variates a worker has drawn so far, kept from one task to the next."""
    return Sampler(samples)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal samples: an estimate of the texts' generalised Jaccard similarity."""
    return float((a == b).mean())


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the beginning of ``following``."""
    cut = len(text) // 3
    return text[:len(text) - cut] + following[:cut]


def compare_in_order(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", samples: int = SAMPLES) -> DataFrame:
    """Each document's fingerprint beside that of an edited version and of the next document.

    The next document is the one with the next smaller id, after the last the
    first; the edited version has its last third replaced by the next text's
    beginning. A single document follows itself. Null texts count as empty;
    fingerprints are hexadecimal, four digits per sample.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw, before = sampler(samples), None
        for batch in batches:
            rows = []
            for doc, body, place, guest in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = draw.sample(body)
                if before and before[2] == place:
                    last, last_body, _, last_own = before
                    changed = edited(last_body, body)
                    other = draw.sample(changed)
                    rows.append((last, len(last_body), hashlib.sha256(changed.encode()).hexdigest(),
                                 last_own.tobytes().hex(), other.tobytes().hex(),
                                 likeness(last_own, other), likeness(last_own, own)))
                before = None if guest else (doc, body, place, own)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return in_order(docs, text, doc_id).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")
