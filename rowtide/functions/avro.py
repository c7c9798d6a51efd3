"""Avro binary encoding, as used by schema-registry framed messages.

Spark's ``from_avro`` and ``to_avro`` need the spark-avro package. When it is
not on the classpath, the decoding and encoding jobs in :mod:`rowtide.functions.serde`
run these helpers inside Arrow-batched UDFs on the executors. Each schema is
compiled once per Python worker into nested closures, so a batch costs one
function call per field and no schema lookups.

The reader follows the Avro specification for the binary encoding: zig-zag
variable-length ints and longs, length-prefixed bytes and strings, unions as
a branch index, blocked arrays and maps, and named types that later parts of
the schema refer to by name. A datum must use up its payload exactly;
trailing bytes are an error, because a payload decoded with the wrong writer
schema often parses without complaint and leaves bytes over.
"""

from __future__ import annotations

import datetime as _dt
import decimal as _decimal
import json
import struct as _struct

from pyspark.sql import types as T

PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")

_INT_MIN, _INT_MAX = -(1 << 31), (1 << 31) - 1
_LONG_MIN, _LONG_MAX = -(1 << 63), (1 << 63) - 1
_EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
_EPOCH_DATE = _dt.date(1970, 1, 1)


class AvroError(ValueError):
    """A payload that does not decode with the given writer schema."""


def parse_schema(schema):
    """Parse schema JSON text (or an already parsed object) and resolve named types.

    Returns a tree in which every reference to a named type is replaced by the
    definition object itself, so readers and writers never look names up.
    """
    if isinstance(schema, str):
        schema = json.loads(schema)
    names: dict[str, object] = {}

    def full_name(node, namespace):
        name = node["name"]
        if "." in name:
            return name, name.rsplit(".", 1)[0]
        ns = node.get("namespace", namespace)
        return (f"{ns}.{name}" if ns else name), ns

    def walk(node, namespace):
        if isinstance(node, str):
            if node in PRIMITIVES:
                return {"type": node}
            key = node if node in names else (f"{namespace}.{node}" if namespace else node)
            if key not in names:
                raise AvroError(f"unknown named type {node!r}")
            return names[key]
        if isinstance(node, list):
            return {"type": "union", "branches": [walk(b, namespace) for b in node]}
        kind = node["type"]
        if isinstance(kind, (dict, list)) or (kind not in PRIMITIVES and kind not in
                                              ("record", "error", "enum", "fixed", "array", "map")):
            inner = walk(kind, namespace)
            return inner
        if kind in ("record", "error"):
            fname, ns = full_name(node, namespace)
            out = {"type": "record", "name": fname, "fields": []}
            names[fname] = out
            for f in node["fields"]:
                out["fields"].append({"name": f["name"], "type": walk(f["type"], ns),
                                      "default": f.get("default")})
            return out
        if kind in ("enum", "fixed"):
            fname, _ = full_name(node, namespace)
            out = dict(node)
            out["name"] = fname
            names[fname] = out
            return out
        if kind == "array":
            return {"type": "array", "items": walk(node["items"], namespace)}
        if kind == "map":
            return {"type": "map", "values": walk(node["values"], namespace)}
        return dict(node)

    return walk(schema, None)


def _read_long(buf, pos):
    b = buf[pos]
    pos += 1
    n = b & 0x7F
    shift = 7
    while b & 0x80:
        if shift > 63:
            raise AvroError("varint longer than 10 bytes")
        b = buf[pos]
        pos += 1
        n |= (b & 0x7F) << shift
        shift += 7
    if n >> 64:
        raise AvroError("long out of range")
    return (n >> 1) ^ -(n & 1), pos


def _read_int(buf, pos):
    v, pos = _read_long(buf, pos)
    if v < _INT_MIN or v > _INT_MAX:
        raise AvroError("int out of range")
    return v, pos


def _read_bytes(buf, pos):
    n, pos = _read_long(buf, pos)
    end = pos + n
    if n < 0 or end > len(buf):
        raise AvroError("bytes length past end of payload")
    return bytes(buf[pos:end]), end


def _read_string(buf, pos):
    n, pos = _read_long(buf, pos)
    end = pos + n
    if n < 0 or end > len(buf):
        raise AvroError("string length past end of payload")
    try:
        return str(buf[pos:end], "utf-8"), end
    except UnicodeDecodeError as exc:
        raise AvroError("string is not UTF-8") from exc


def _read_null(buf, pos):
    return None, pos


def _read_boolean(buf, pos):
    b = buf[pos]
    if b > 1:
        raise AvroError("boolean byte is neither 0 nor 1")
    return b == 1, pos + 1


def _read_float(buf, pos):
    if pos + 4 > len(buf):
        raise AvroError("float past end of payload")
    return _struct.unpack_from("<f", buf, pos)[0], pos + 4


def _read_double(buf, pos):
    if pos + 8 > len(buf):
        raise AvroError("double past end of payload")
    return _struct.unpack_from("<d", buf, pos)[0], pos + 8


_PRIMITIVE_READERS = {
    "null": _read_null, "boolean": _read_boolean, "int": _read_int, "long": _read_long,
    "float": _read_float, "double": _read_double, "bytes": _read_bytes, "string": _read_string,
}


def _logical(node, base):
    """Wrap a reader so that logical types come out as Python values."""
    logical = node.get("logicalType")
    if logical == "date" and node["type"] == "int":
        def read(buf, pos):
            v, pos = base(buf, pos)
            return _EPOCH_DATE + _dt.timedelta(days=v), pos
        return read
    if logical in ("timestamp-millis", "timestamp-micros") and node["type"] == "long":
        unit = 1000 if logical == "timestamp-millis" else 1

        def read(buf, pos):
            v, pos = base(buf, pos)
            return _EPOCH + _dt.timedelta(microseconds=v * unit), pos
        return read
    if logical == "decimal" and node["type"] in ("bytes", "fixed"):
        scale = node.get("scale", 0)

        def read(buf, pos):
            raw, pos = base(buf, pos)
            unscaled = int.from_bytes(raw, "big", signed=True)
            return _decimal.Decimal(unscaled).scaleb(-scale), pos
        return read
    return base


def compile_reader(node):
    """Return ``read(buf, pos) -> (value, pos)`` for a parsed schema node.

    Records come out as dicts, enums as their symbol, maps as dicts, and
    multi-branch unions as ``{"member<i>": value}`` (Spark's shape for them).
    """
    cache: dict[int, object] = {}

    def build(n):
        key = id(n)
        if key in cache:
            return cache[key]
        kind = n["type"]
        if kind in _PRIMITIVE_READERS:
            fn = _logical(n, _PRIMITIVE_READERS[kind])
        elif kind == "record":
            slots = []

            def read_record(buf, pos, slots=slots):
                out = {}
                for name, reader in slots:
                    out[name], pos = reader(buf, pos)
                return out, pos
            cache[key] = read_record
            slots.extend((f["name"], build(f["type"])) for f in n["fields"])
            return read_record
        elif kind == "enum":
            symbols = n["symbols"]

            def fn(buf, pos):
                i, pos = _read_long(buf, pos)
                if i < 0 or i >= len(symbols):
                    raise AvroError("enum index out of range")
                return symbols[i], pos
        elif kind == "fixed":
            size = n["size"]

            def base(buf, pos):
                if pos + size > len(buf):
                    raise AvroError("fixed past end of payload")
                return bytes(buf[pos:pos + size]), pos + size
            fn = _logical(n, base)
        elif kind == "array":
            item = build(n["items"])

            def fn(buf, pos):
                out = []
                while True:
                    count, pos = _read_long(buf, pos)
                    if count == 0:
                        return out, pos
                    if count < 0:
                        count = -count
                        _, pos = _read_long(buf, pos)
                    for _ in range(count):
                        v, pos = item(buf, pos)
                        out.append(v)
        elif kind == "map":
            value = build(n["values"])

            def fn(buf, pos):
                out = {}
                while True:
                    count, pos = _read_long(buf, pos)
                    if count == 0:
                        return out, pos
                    if count < 0:
                        count = -count
                        _, pos = _read_long(buf, pos)
                    for _ in range(count):
                        k, pos = _read_string(buf, pos)
                        out[k], pos = value(buf, pos)
        elif kind == "union":
            branches = [build(b) for b in n["branches"]]
            non_null = [i for i, b in enumerate(n["branches"]) if b["type"] != "null"]
            optional = len(non_null) == 1

            def fn(buf, pos):
                i, pos = _read_long(buf, pos)
                if i < 0 or i >= len(branches):
                    raise AvroError("union branch out of range")
                v, pos = branches[i](buf, pos)
                if optional or v is None:
                    return v, pos
                return {f"member{non_null.index(i)}": v}, pos
        else:
            raise AvroError(f"unsupported type {kind!r}")
        cache[key] = fn
        return fn

    return build(node)


def decode_datum(reader, payload):
    """Decode one whole payload; raise :class:`AvroError` unless every byte is used."""
    try:
        value, pos = reader(payload, 0)
    except (IndexError, _struct.error) as exc:
        raise AvroError("payload ends inside a value") from exc
    if pos != len(payload):
        raise AvroError("bytes left over after the datum")
    return value


def _zigzag(v, out):
    n = (v << 1) ^ (v >> 63)
    while n & ~0x7F:
        out.append((n & 0x7F) | 0x80)
        n >>= 7
    out.append(n)


def _write_bytes(v, out):
    _zigzag(len(v), out)
    out += v


def _write_string(v, out):
    _write_bytes(v.encode("utf-8"), out)


def _matches(node, v):
    kind = node["type"]
    if v is None:
        return kind == "null"
    if kind == "boolean":
        return isinstance(v, bool)
    if kind in ("int", "long"):
        if node.get("logicalType", "").startswith("timestamp"):
            return isinstance(v, (_dt.datetime, int))
        if node.get("logicalType") == "date":
            return isinstance(v, (_dt.date, int))
        return isinstance(v, int) and not isinstance(v, bool)
    if kind in ("float", "double"):
        return isinstance(v, (float, int)) and not isinstance(v, bool)
    if kind == "string" or kind == "enum":
        return isinstance(v, str)
    if kind in ("bytes", "fixed"):
        return isinstance(v, (bytes, bytearray, _decimal.Decimal))
    if kind in ("record", "map"):
        return isinstance(v, dict)
    if kind == "array":
        return isinstance(v, (list, tuple))
    return False


def compile_writer(node):
    """Return ``write(value, out: bytearray)`` for a parsed schema node."""
    cache: dict[int, object] = {}

    def build(n):
        key = id(n)
        if key in cache:
            return cache[key]
        kind = n["type"]
        logical = n.get("logicalType")
        if kind == "null":
            def fn(v, out):
                return None
        elif kind == "boolean":
            def fn(v, out):
                out.append(1 if v else 0)
        elif kind in ("int", "long"):
            lo, hi = (_INT_MIN, _INT_MAX) if kind == "int" else (_LONG_MIN, _LONG_MAX)
            if logical == "date":
                def fn(v, out):
                    _zigzag(v if isinstance(v, int) else (v - _EPOCH_DATE).days, out)
            elif logical in ("timestamp-millis", "timestamp-micros"):
                div = 1000 if logical == "timestamp-millis" else 1

                def fn(v, out):
                    if isinstance(v, _dt.datetime):
                        if v.tzinfo is None:
                            v = v.replace(tzinfo=_dt.timezone.utc)
                        delta = v - _EPOCH
                        v = (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
                        v //= div
                    _zigzag(v, out)
            else:
                def fn(v, out):
                    if v < lo or v > hi:
                        raise AvroError(f"{v} does not fit Avro {kind}")
                    _zigzag(v, out)
        elif kind == "float":
            def fn(v, out):
                out += _struct.pack("<f", v)
        elif kind == "double":
            def fn(v, out):
                out += _struct.pack("<d", v)
        elif kind in ("bytes", "fixed"):
            size = n.get("size")
            scale = n.get("scale", 0)

            def fn(v, out):
                if isinstance(v, _decimal.Decimal):
                    unscaled = int(v.scaleb(scale).to_integral_value())
                    width = size or max(1, (unscaled.bit_length() + 8) // 8)
                    v = unscaled.to_bytes(width, "big", signed=True)
                if size is None:
                    _write_bytes(bytes(v), out)
                else:
                    out += v
        elif kind == "string":
            fn = _write_string
        elif kind == "enum":
            index = {s: i for i, s in enumerate(n["symbols"])}

            def fn(v, out):
                _zigzag(index[v], out)
        elif kind == "record":
            slots = []

            def write_record(v, out, slots=slots):
                for name, default, writer in slots:
                    writer(v.get(name, default), out)
            cache[key] = write_record
            slots.extend((f["name"], f.get("default"), build(f["type"])) for f in n["fields"])
            return write_record
        elif kind == "array":
            item = build(n["items"])

            def fn(v, out):
                if v:
                    _zigzag(len(v), out)
                    for x in v:
                        item(x, out)
                out.append(0)
        elif kind == "map":
            value = build(n["values"])

            def fn(v, out):
                if v:
                    _zigzag(len(v), out)
                    for k, x in v.items():
                        _write_string(k, out)
                        value(x, out)
                out.append(0)
        elif kind == "union":
            nodes = n["branches"]
            writers = [build(b) for b in nodes]

            def fn(v, out):
                for i, b in enumerate(nodes):
                    if _matches(b, v):
                        _zigzag(i, out)
                        writers[i](v, out)
                        return
                raise AvroError(f"no union branch for {type(v).__name__}")
        else:
            raise AvroError(f"unsupported type {kind!r}")
        cache[key] = fn
        return fn

    return build(node)


def encode_datum(writer, value) -> bytes:
    out = bytearray()
    writer(value, out)
    return bytes(out)


def spark_type(node) -> T.DataType:
    """Spark's documented mapping of an Avro schema node to a Spark type."""
    kind = node["type"]
    logical = node.get("logicalType")
    if kind == "record":
        return T.StructType([T.StructField(f["name"], spark_type(f["type"]), True)
                             for f in node["fields"]])
    if kind == "union":
        non_null = [b for b in node["branches"] if b["type"] != "null"]
        if len(non_null) == 1:
            return spark_type(non_null[0])
        return T.StructType([T.StructField(f"member{i}", spark_type(b), True)
                             for i, b in enumerate(non_null)])
    if kind == "array":
        return T.ArrayType(spark_type(node["items"]), True)
    if kind == "map":
        return T.MapType(T.StringType(), spark_type(node["values"]), True)
    if logical == "decimal":
        return T.DecimalType(node.get("precision", 10), node.get("scale", 0))
    if logical == "date":
        return T.DateType()
    if logical in ("timestamp-millis", "timestamp-micros"):
        return T.TimestampType()
    return {
        "null": T.NullType(), "boolean": T.BooleanType(), "int": T.IntegerType(),
        "long": T.LongType(), "float": T.FloatType(), "double": T.DoubleType(),
        "bytes": T.BinaryType(), "fixed": T.BinaryType(), "string": T.StringType(),
        "enum": T.StringType(),
    }[kind]


def project(value, dtype):
    """Read a decoded value into a (possibly wider) Spark type, matching fields by name.

    Fields the writer lacked come out as None; this is Avro schema resolution
    for the added-optional-field case that schema evolution produces.
    """
    if value is None:
        return None
    if isinstance(dtype, T.StructType):
        return {f.name: project(value.get(f.name), f.dataType) for f in dtype.fields}
    if isinstance(dtype, T.ArrayType):
        return [project(v, dtype.elementType) for v in value]
    if isinstance(dtype, T.MapType):
        return {k: project(v, dtype.valueType) for k, v in value.items()}
    return value
