"""Near-duplicate documents by SimHash fingerprints and ball hashing.

A fingerprint summarises a document's word shingles in 64 bits; close texts
differ in few bits. Two fingerprints at distance ``d`` have a value halfway
between them, so each fingerprint sends out every variant within half the
radius and close pairs meet at a common variant. An odd radius leaves one bit
over: the variants are then built four times, each time ignoring another
quarter of the bits, which may hold the odd one. Fingerprints that meet are
verified on all 64 bits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.components import connected
from rowtide.llm.staging import stage

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SEED = 42
#: The three quarters of a rotated fingerprint that its variants keep.
REST = np.uint64((1 << 48) - 1)
#: Rows that share a variant are compared one by one up to this many, by look-up beyond it.
FEW = 8


def text_fingerprint(text: str | None, width: int) -> int:
    """The unsigned fingerprint of one text; 0 if it has no words."""
    words = WORD.findall((text or "").encode().translate(LOWER))
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-width].tolist()] if len(words) > width else [0]
    stops = (ends[width - 1:] - 1).tolist() if len(words) > width else [len(joined)]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), 1 << 16):
        part = zip(starts[i:i + (1 << 16)], stops[i:i + (1 << 16)], strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in part], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, width: int = 3) -> Column:
    """Fingerprint of ``text`` over ``width``-word shingles, as the 64 bits of a long.

    Shingles count as often as they occur; a text with fewer words is one shingle.
    Null, empty and blank texts have fingerprint 0.
    """
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, width) for t in texts], "<u8").view("<i8"))
    return hashed(text)


def as_hex(fp: Column) -> Column:
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def turned(fps: np.ndarray, quarter: int) -> np.ndarray:
    """Fingerprints rotated so that the given quarter of their bits is on top."""
    by = np.uint64((3 - quarter) * 16)
    return (fps << by) | (fps >> (np.uint64(64) - by)) if by else fps


def variants(fps: np.ndarray, radius: int) -> np.ndarray:
    """All variants of each fingerprint, one row each, tagged with the quarter they ignore."""
    flips, odd = divmod(radius, 2)
    free = [1 << i for i in range(48 if odd else 64)]
    masks = np.array([sum(c) for k in range(flips + 1) for c in combinations(free, k)], np.uint64)
    if not odd:
        return fps[:, None] ^ masks
    return np.concatenate([((turned(fps, q)[:, None] ^ masks) & REST) | np.uint64(q << 48) for q in range(4)], 1)


def _lookup(values: np.ndarray, masks: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of sorted distinct ``values`` that differ by exactly one of ``masks``."""
    left, right = [], []
    for m in masks:
        other = values ^ np.uint64(m)
        at = np.minimum(np.searchsorted(values, other), len(values) - 1)
        hit = np.nonzero((values[at] == other) & (values < other))[0]
        left.append(hit)
        right.append(at[hit])
    return np.concatenate(left), np.concatenate(right)


def link_run(variant: int, fps: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect a long run of fingerprints sharing one variant, in linear time.

    With an even radius any two of them are close enough, so all link to the
    first. With an odd one, those equal in the ignored quarter, or one bit apart
    there, are close enough; with radius 3 also those three bits apart there
    and equal elsewhere. Every other close pair meets so at another variant.
    """
    fps = np.unique(fps)
    if radius % 2 == 0:
        return np.repeat(fps[:1], len(fps) - 1), fps[1:]
    seen = turned(fps, variant >> 48)
    bits = [1 << i for i in range(48, 64)]
    held, first, which = np.unique(seen & ~REST, return_index=True, return_inverse=True)
    x, y = _lookup(held, bits)
    a, b = [fps[first[which]], fps[first[x]]], [fps, fps[first[y]]]
    exact = np.flatnonzero((seen & REST) == np.uint64(variant) & REST)
    if radius == 3 and len(exact):
        exact = exact[np.argsort(seen[exact])]
        x, y = _lookup(seen[exact], [sum(c) for c in combinations(bits, 3)])
        a.append(fps[exact[x]])
        b.append(fps[exact[y]])
    a, b = np.concatenate(a), np.concatenate(b)
    return a[a != b], b[a != b]


def links_in_order(keys: np.ndarray, fps: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Verified links among rows sorted by variant, where each run of equal keys is complete."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.array([], int)
    sizes = np.diff(np.r_[starts, len(keys)])
    a, b = [], []
    for i in np.flatnonzero(sizes > FEW):
        run = fps[starts[i]:starts[i] + sizes[i]]
        x, y = link_run(int(keys[starts[i]]), run, radius)
        a.append(x)
        b.append(y)
    few = np.repeat(sizes <= FEW, sizes)
    for step in range(1, FEW):
        same = np.flatnonzero((keys[step:] == keys[:-step]) & few[step:])
        if not len(same):
            break
        x, y = fps[same], fps[same + step]
        near = (np.bitwise_count(x ^ y) <= radius) & (x != y)
        a.append(x[near])
        b.append(y[near])
    empty = np.array([], np.uint64)
    return np.concatenate([empty, *a]), np.concatenate([empty, *b])


def close_links(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``radius`` bits of each other.

    ``fingerprints`` has one long column of distinct values. The links have the
    same connected components as all close pairs, but number only a few per
    fingerprint, also inside large groups. ``radius`` is 0 to 4.
    """
    if radius not in range(5):
        raise ValueError("radius must be 0 to 4 bits")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for i in range(0, len(values), 1024):
                part = values[i:i + 1024]
                keys = variants(part, radius)
                fps = np.repeat(part, keys.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel().view(np.int64)), pa.array(fps.view(np.int64))], ["variant", "fp"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = fps = np.array([], np.uint64)

        def found(k: np.ndarray, f: np.ndarray) -> pa.RecordBatch:
            a, b = links_in_order(k, f, radius)
            pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], 1), axis=0).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            keys = np.r_[keys, batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)]
            fps = np.r_[fps, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)]
            if len(keys) and (cut := int(np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])[-1])):
                yield found(keys[:cut], fps[:cut])
                keys, fps = keys[cut:], fps[cut:]
        yield found(keys, fps)

    return (fingerprints.mapInArrow(spread, "variant long, fp long")
            .repartition("variant").sortWithinPartitions("variant", "fp")
            .mapInArrow(meet, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    width: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked; a
    component is everything reachable over links and is named after its smallest
    id (null if all its ids are null). Repeated rows and equal texts share a
    fingerprint and so a component. An empty table gives an empty result.
    """
    prints = stage(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), width).alias("fp")),
                   "fingerprints")
    own = stage(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected(close_links(own.select("fp"), radius))
    rooted = own.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    rooted = stage(rooted, "rooted-fingerprints")
    least = stage(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "component-ids")
    named = stage(rooted.join(least, "root").select("fp", "component_id"), "named-fingerprints")
    return prints.join(named, "fp").select("doc_id", as_hex(F.col("fp")).alias("fingerprint"), "component_id")
