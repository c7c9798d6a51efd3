"""Byte-pair encoding with a SentencePiece model, and its way back, for whole texts.

Joining pieces one pair at a time costs a search per join. Here each text is
read once from left to right instead. The encoding of every prefix of a text
ends in exactly one piece, and that piece is the only one that ends there and
may follow the last piece of the shorter prefix before it. A table of these
last pieces is filled from all pieces that an automaton finds in the text; the
ids are then read off the table from its end to its beginning.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
SPACES = re.compile(f"{SPACE}+")
#: A mark after a letter or digit, which no piece joins.
MARK = re.compile(r"(?<=[A-Za-z0-9])([.,;:!?()'\"\n-])")
#: Words that a worker remembers in each of two generations, and the longest of them.
REMEMBERED, LONGEST = 50_000, 32
#: Tested pairs of pieces that a worker remembers.
PAIRS = 250_000
#: Ids in one batch of results.
BATCH_IDS = 1_000_000


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("rowtide-each-byte", _each_byte)


def split_words(text: str) -> list[str]:
    """The parts of a text that can be encoded one by one: no piece goes beyond their ends."""
    text = SPACE + text.replace(" ", SPACE)
    text = SPACES.sub(r" \g<0>", text) if SPACE * 2 in text else text.replace(SPACE, " " + SPACE)
    return MARK.sub(r" \1", text).split(" ")


class Known(dict):
    """Words and their ids as native 32-bit integers, found when first asked for.

    Two generations are kept, so that frequent words are never lost.
    """

    def __init__(self, find: Callable[[str], list[int]]) -> None:
        super().__init__()
        self.find = find
        self.old: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.old.get(word)
        if ids is None:
            ids = array("i", self.find(word)).tobytes()
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.old = dict(self)
                self.clear()
            self[word] = ids
        return ids


class Fitting(dict):
    """Whether one piece may follow another, by both ids in one number; tested when first asked for."""

    def __init__(self, test: Callable[[int, int], bool]) -> None:
        super().__init__()
        self.test = test

    def __missing__(self, pair: int) -> bool:
        if len(self) >= PAIRS:
            self.clear()
        self[pair] = fits = self.test(pair >> 15, pair & 0x7FFF)
        return fits


class Pieces:
    """The pieces of one model: which ones a text is made of, and the text they make."""

    def __init__(self, path: str) -> None:
        import ahocorasick
        from sentencepiece import sentencepiece_model_pb2 as messages

        model = messages.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        kinds = messages.ModelProto.SentencePiece
        trainer, normalizer = model.trainer_spec, model.normalizer_spec
        if (trainer.model_type != messages.TrainerSpec.BPE or not trainer.byte_fallback
                or trainer.treat_whitespace_as_suffix or normalizer.precompiled_charsmap
                or normalizer.remove_extra_whitespaces or not normalizer.add_dummy_prefix
                or not normalizer.escape_whitespaces
                or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces)):
            raise ValueError("only byte-pair models with byte fallback that leave texts as they are can be used")
        self.names = [p.piece for p in model.pieces]
        self.scores = {p.piece: p.score for p in model.pieces if p.type == kinds.NORMAL}
        self.ids = {p: i for i, p in enumerate(self.names) if p in self.scores}
        if len(self.names) > 1 << 15:
            raise ValueError("models of more than 32,768 pieces cannot be used")
        if any(SPACE in p.lstrip(SPACE) or MARK.search(p) for p in self.ids):
            raise ValueError("pieces that go on beyond a word's end cannot be used")
        self.end = next(i for i, p in enumerate(self.names) if p == trainer.eos_piece)
        self.last = array("i", [self.end]).tobytes()
        self.first_byte = next(i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE)
        self.bytes = [p.piece.replace(SPACE, " ").encode() if p.type == kinds.NORMAL
                      else bytes([int(p.piece[3:5], 16)]) if p.type == kinds.BYTE
                      else trainer.unk_surface.encode() if p.type == kinds.UNKNOWN else b""
                      for p in model.pieces]
        self.matches = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece, i in self.ids.items():
            self.matches.add_word(piece, i)
        self.matches.make_automaton()
        self.sizes = [len(p) for p in self.names]
        self.fitting = Fitting(self.fit)
        self.known = Known(self.ids_of)
        self.halves: dict[str, tuple[str, str]] = {}

    def last_join(self, piece: str) -> tuple[str, str]:
        """The two pieces that a piece of several characters is joined from at last."""
        parts = list(piece)
        while len(parts) > 2:
            i = min((-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))
                    if a + b in self.scores)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]

    def fit(self, left: int, right: int) -> bool:
        """Whether the two pieces stay as they are when one follows the other.

        Goes back in time, undoing the later of the two last joins. They do not
        stay if at some time the parts that met could be joined before a join
        that did take place: one of a better score, or of the same score
        further to the left.
        """
        a, b = self.names[left], self.names[right]
        scores, halves = self.scores, self.halves
        bound, open_ = float("-inf"), False  # joins of a better score come first, of the same if open
        while True:
            joined = scores.get(a + b)
            if joined is not None and (joined > bound or open_ and joined == bound):
                return False
            # single characters are there from the start
            made = [scores[p] if len(p) > 1 else float("inf") for p in (a, b)]
            if made[0] == made[1] == float("inf"):
                return True
            later = 0 if made[0] < made[1] else 1
            piece = (a, b)[later]
            if piece not in halves:
                halves[piece] = self.last_join(piece)
            bound, open_ = made[later], later == 1
            if later == 0:
                a = halves[piece][1]
            else:
                b = halves[piece][0]

    def ids_of(self, word: str) -> list[int]:
        """The ids of a word, in time that grows with its length only."""
        last = [0] * (len(word) + 1)  # by place; 0 for an unknown character, and before the word at -1
        sizes, fitting = self.sizes, self.fitting
        for end, piece in self.matches.iter(word):
            if not last[end]:
                before = last[end - sizes[piece]]
                if not before or fitting[before << 15 | piece]:
                    last[end] = piece
        ids, at = [], len(word) - 1
        while at >= 0:
            piece = last[at]
            if piece:
                ids.append(piece)
                at -= sizes[piece]
            else:
                ids += [self.first_byte + b for b in reversed(word[at].encode())]
                at -= 1
        ids.reverse()
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as native 32-bit integers, with the end id."""
        words = split_words(text) if text else []
        return b"".join([*map(self.known.__getitem__, words), self.last])

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space put before its first word.

        Bytes that form no character become a replacement mark each.
        """
        text = b"".join(map(self.bytes.__getitem__, ids))
        if ids and self.names[ids[0]].startswith(SPACE):
            text = text[1:]
        return text.decode("utf-8", "rowtide-each-byte")


@lru_cache(maxsize=1)
def pieces_of(path: str) -> Pieces:
    """The model and the words a worker has met so far, kept from one task to the next."""
    return Pieces(path)


def encode(docs: DataFrame, model: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, ids``: every row's whole text as the ids of its pieces and the end id.

    ``model`` is the path of a SentencePiece model that every executor sees: a
    byte-pair model with byte fallback that leaves texts as they are, else a
    :class:`ValueError` says so. A null or empty text has the end id alone.
    Rows are encoded where they lie and each by itself, so repeated and null
    ids do no harm; other columns are left out.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def rows(docs: list, found: list[bytes]) -> pa.RecordBatch:
        ends = np.cumsum([0, *(len(ids) // 4 for ids in found)], dtype=np.int32)
        ids = pa.array(np.frombuffer(b"".join(found), np.int32))
        return pa.RecordBatch.from_arrays(
            [pa.array(docs, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), ids)], schema=schema)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(model)
        for batch in batches:
            docs, found, size = [], [], 0
            for doc, value in zip(batch.column(0), batch.column(1), strict=True):
                docs.append(doc.as_py())
                found.append(pieces.encode(value.as_py() or ""))
                size += len(found[-1])
                if size >= 4 * BATCH_IDS:
                    yield rows(docs, found)
                    docs, found, size = [], [], 0
            yield rows(docs, found)

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(encoded, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """The rows of ``encoded`` with ``text`` (replaced if there is one), the text of their ``ids``.

    Null ids give a null text, an empty list an empty one. An id that the model
    does not have stops the job.
    """
    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        pieces = pieces_of(model)
        return pa.array((None if ids is None else pieces.decode(ids) for ids in map(as_list, lists)), pa.string())

    return encoded.withColumn("text", text("ids"))


def as_list(ids: pa.ListScalar) -> list[int] | None:
    return None if ids.values is None else ids.values.to_numpy(zero_copy_only=False).tolist()
