"""Avro payloads of one writer schema, decoded by columns: many messages at a time.

Change events are records of optional numbers and texts. For these, one step
reads the same field of every message in an Arrow batch, which takes a small
part of the time of decoding message by message. A message whose payload these
steps do not use up exactly is left to :func:`rowtide.functions.avro.decode_datum`,
which tells a corrupt payload from an unusual one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: A position behind every payload; a message sent there is left to the other reader.
PAST = 1 << 40
#: Arrow types that a number or text may be read into, by its Avro type.
TARGETS = {"int": (pa.int32(), pa.int64()), "long": (pa.int64(),), "double": (pa.float64(),), "string": (pa.string(),)}


def optional(node: dict) -> int | None:
    """Where a union has its value, if its other branch is null."""
    kinds = [b["type"] for b in node["branches"]]
    return 1 - kinds.index("null") if len(kinds) == 2 and kinds.count("null") == 1 else None


def readable(node: dict, target: pa.DataType | None) -> bool:
    """Whether :func:`read` knows this parsed schema and the Arrow type (None: not wanted)."""
    if node["type"] == "union":
        return optional(node) is not None and readable(node["branches"][optional(node)], target)
    if node["type"] == "record":
        if target is not None and not pa.types.is_struct(target):
            return False
        wanted = {} if target is None else {f.name: f.type for f in target}
        return all(readable(f["type"], wanted.get(f["name"])) for f in node["fields"])
    known = TARGETS.get(node["type"], ())
    return "logicalType" not in node and bool(known) and (target is None or target in known)


class _Cursor:
    """The next unread byte of every message."""

    def __init__(self, payloads: pa.Array):
        whole = payloads.cast(pa.large_binary())
        _, offsets, data = whole.buffers()
        bounds = np.frombuffer(offsets, np.int64)[whole.offset:whole.offset + len(whole) + 1]
        self.data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(1, np.uint8)
        self.pos, self.end = bounds[:-1].copy(), bounds[1:]

    def bytes_at(self, places: np.ndarray) -> np.ndarray:
        return self.data[np.minimum(places, len(self.data) - 1)]

    def longs(self, rows: np.ndarray) -> np.ndarray:
        """The zig-zag number that follows in each of ``rows``, if it has up to 9 bytes."""
        pos, out = self.pos[rows], np.zeros(len(rows), np.int64)
        more = np.arange(len(rows))
        for shift in range(0, 63, 7):
            b = self.bytes_at(pos[more]).astype(np.int64)
            pos[more] += 1
            out[more] |= (b & 0x7F) << shift
            more = more[b > 0x7F]
            if not len(more):
                break
        pos[more] = PAST
        self.pos[rows] = pos
        return (out >> 1) ^ -(out & 1)

    def leave(self, rows: np.ndarray) -> None:
        self.pos[rows] = PAST


def _is_text(data: bytes) -> bool:
    try:
        return data.decode("utf-8") is not None
    except UnicodeDecodeError:
        return False


def _texts(cur: _Cursor, start: np.ndarray, size: np.ndarray, present: np.ndarray) -> pa.Array:
    """Text of ``size`` bytes from ``start`` where ``present``; messages with other bytes there are left."""
    size = np.where(present, size, 0)
    ends = np.cumsum(size)
    places = np.repeat(start - (ends - size), size) + np.arange(size.sum())
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    raw = pa.Array.from_buffers(pa.binary(), len(size), [
        pa.py_buffer(np.packbits(present, bitorder="little")), pa.py_buffer(offsets), pa.py_buffer(cur.data[places])])
    try:
        return raw.cast(pa.string())
    except pa.ArrowInvalid:
        cur.leave(np.array([i for i, v in enumerate(raw.to_pylist()) if v is not None and not _is_text(v)]))
        return pa.nulls(len(size), pa.string())


def _field(node: dict, target: pa.DataType | None, cur: _Cursor, rows: np.ndarray):
    """Read one field of ``rows``; return a function from the sound messages to its column."""
    kind, n = node["type"], len(cur.pos)
    if kind == "union":
        branch, value = cur.longs(rows), optional(node)
        cur.leave(rows[(branch != 0) & (branch != 1)])
        return _field(node["branches"][value], target, cur, rows[branch == value])
    present = np.zeros(n, bool)
    present[rows] = True
    if kind == "record":
        wanted = {} if target is None else {f.name: f.type for f in target}
        columns = {f["name"]: _field(f["type"], wanted.get(f["name"]), cur, rows) for f in node["fields"]}

        def record(sound):
            found = {name: column(sound) for name, column in columns.items()}
            return None if target is None else pa.StructArray.from_arrays(
                [found[f.name] if f.name in found else pa.nulls(n, f.type) for f in target],
                fields=list(target), mask=pa.array(~(present & sound)))
        return record
    if kind == "double":
        values = np.zeros(n, np.float64)
        values[rows] = cur.bytes_at(cur.pos[rows][:, None] + np.arange(8)).view("<f8")[:, 0]
        cur.pos[rows] += 8
    else:
        values = np.zeros(n, np.int64)
        values[rows] = found = cur.longs(rows)
        if kind == "string":
            start = cur.pos.copy()
            sized = (found >= 0) & (found <= len(cur.data))
            cur.pos[rows[sized]] += found[sized]
            cur.leave(rows[~sized])
            return lambda sound: _texts(cur, start, values, present & sound)
        if kind == "int":
            cur.leave(rows[found != found.astype(np.int32)])
    return lambda sound: None if target is None else pa.array(values, type=target, mask=~(present & sound))


def read(node: dict, target: pa.DataType, payloads: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Decode ``payloads`` (none null) into ``target``; also tell which of them were read.

    The others have null. Positions only grow, so a message that ends where its
    payload does was read within it.
    """
    cur = _Cursor(payloads)
    column = _field(node, target, cur, np.arange(len(payloads)))
    sound = cur.pos == cur.end
    values = column(sound)
    if np.array_equal(sound, cur.pos == cur.end):
        return values, sound
    sound = cur.pos == cur.end  # without the messages whose text is not UTF-8
    return column(sound), sound
