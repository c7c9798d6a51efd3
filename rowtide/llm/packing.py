"""Token sequences of fixed length, packed from whole documents with little padding.

Documents are tokenised where they lie. Those longer than a sequence are first
cut into full sequences; the remaining pieces are placed longest first, each
into the open sequence with the least room that still holds it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from struct import pack as pack_ids

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE = 4096
END_ID = 2
#: Ids that a task gathers before it places their pieces.
GATHERED = 8_000_000
#: A punctuation mark after a letter or digit begins a word of its own.
MARK = re.compile(rb"(?<=[A-Za-z0-9])([.,;:!?])")
#: Words in each of the two generations that a worker remembers.
REMEMBERED = 400_000


def split_words(text: str) -> list[bytes]:
    """Lower-case words and punctuation, as few different ones as possible.

    Special tokens are recognised in their own case only, so texts that may hold one keep theirs.
    """
    body = text.encode()
    if b"<|" not in body:
        body = body.lower()
    return MARK.sub(rb" \1", body).split()


class Words:
    """UTF-8 words and their ids as little-endian unsigned 32-bit integers.

    The tokenizer drops case and white space and never joins what white space or
    a punctuation mark after a letter separates, so the ids of a text are those
    of its words; most words of a corpus are repeated. Two generations of words
    are kept, so that frequent ones are never lost.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.young: dict[bytes, bytes] = {}
        self.old: dict[bytes, bytes] = {}

    def learn(self, words: set[bytes]) -> None:
        """Make sure that ``young`` holds all of ``words``."""
        new = words.difference(self.young)
        if len(self.young) + len(new) > REMEMBERED:
            self.old, self.young, new = self.young, {}, words
        unknown = []
        for w in new:
            ids = self.old.get(w)
            if ids is None:
                unknown.append(w)
            else:
                self.young[w] = ids
        found = self.tokenizer.encode_batch_fast([w.decode() for w in unknown], add_special_tokens=False)
        for w, e in zip(unknown, found, strict=True):
            ids = e.ids
            self.young[w] = pack_ids(f"<{len(ids)}I", *ids)

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text, a few million characters at a time."""
        at = 0
        while at < len(texts):
            some, size = [], 0
            while at < len(texts) and size < 2_000_000:
                some.append(split_words(texts[at] or ""))
                size += len(texts[at] or "")
                at += 1
            self.learn(set().union(*some))
            for words in some:
                yield b"".join(map(self.young.__getitem__, words))


@lru_cache(maxsize=1)
def words_of(path: str) -> Words:
    """The words a worker has met so far, kept from one task to the next."""
    return Words(path)


class OpenSequences:
    """Open sequences by remaining room, in a segment tree that finds the tightest fit.

    Leaf ``r`` holds the sequences with exactly ``r`` tokens of room; an inner
    node knows whether any leaf below it holds one.
    """

    def __init__(self, size: int) -> None:
        self.size = size
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.held: list[list[int]] = [[] for _ in range(size + 1)]
        self.made = 0

    def _add(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node //= 2

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` that some open sequence has."""
        node = self.leaves + length
        while not self.count[node]:
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        return node - self.leaves

    def place(self, length: int) -> tuple[int, int]:
        """``(sequence, offset)`` for a piece; opens a new sequence if none has room."""
        room = self.tightest(length)
        if room is None:
            room, sequence = self.size, self.made
            self.made += 1
        else:
            sequence = self.held[room].pop()
            self._add(room, -1)
        if room > length:
            self.held[room - length].append(sequence)
            self._add(room - length, 1)
        return sequence, self.size - room


def pack(docs: DataFrame, tokenizer: str, text: str = "text", doc_id: str = "doc_id",
         size: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """One row per piece: ``doc_id, start, ids, doc_tokens, sequence_id, offset``.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    integers. ``tokenizer`` is the path of a tokenizer file that every executor
    sees. A document's ids end with ``end_id``, so a null or empty text is one
    token. Sequences never mix the rows of two input partitions; a task places
    pieces whenever it has gathered a few million ids and keeps sequences open
    in between, so its memory does not grow with its input. Repeated rows are
    packed as often as they occur.
    """
    if size < 1:
        raise ValueError("a sequence holds at least one token")
    end = end_id.to_bytes(4, "little")
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = words_of(tokenizer)
        first = TaskContext.get().partitionId() << 40
        open_, pieces, gathered = OpenSequences(size), [], 0

        def placed() -> Iterator[pa.RecordBatch]:
            pieces.sort(key=lambda p: -len(p[2]))
            for i in range(0, len(pieces), 4096):
                rows = [(*p, first + s, o) for p in pieces[i:i + 4096] for s, o in [open_.place(len(p[2]) // 4)]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
            pieces.clear()

        for batch in batches:
            ids_of = words.encode(batch.column(1).to_pylist())
            for doc, ids in zip(batch.column(0).to_pylist(), ids_of, strict=True):
                ids += end
                n = len(ids) // 4
                pieces += [(doc, at, ids[4 * at:4 * (at + size)], n) for at in range(0, n, size)]
                gathered += n
                if gathered >= GATHERED:
                    yield from placed()
                    gathered = 0
        yield from placed()

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(
        packed, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")
