"""Avro datum encoding and decoding: exact round trips and rejected payloads."""

from __future__ import annotations

import json

import pytest

from rowtide.functions import avro

# A made-up change envelope in the shape captured tables use.
ROW = {"type": "record", "name": "Value", "fields": [
    {"name": "id", "type": "int"},
    {"name": "name", "type": "string"},
    {"name": "email", "type": ["null", "string"], "default": None},
    {"name": "score", "type": ["null", "double"], "default": None},
    {"name": "tags", "type": {"type": "array", "items": "string"}},
]}
ENVELOPE = {"type": "record", "name": "Envelope", "namespace": "test", "fields": [
    {"name": "before", "type": ["null", ROW], "default": None},
    {"name": "after", "type": ["null", "Value"], "default": None},
    {"name": "op", "type": "string"},
    {"name": "ts_ms", "type": ["null", "long"], "default": None},
]}

VALUES = [
    {"before": None, "after": {"id": 1, "name": "Ann", "email": None, "score": 1.5, "tags": []},
     "op": "c", "ts_ms": 1772841600000},
    {"before": {"id": -7, "name": "Zoë ✓", "email": "z@example.test", "score": None,
                "tags": ["a", ""]},
     "after": None, "op": "d", "ts_ms": None},
    {"before": {"id": 2**31 - 1, "name": "", "email": "", "score": -0.0, "tags": ["x" * 300]},
     "after": {"id": -2**31, "name": "n", "email": None, "score": 1e300, "tags": ["y"]},
     "op": "u", "ts_ms": -1},
]


@pytest.mark.parametrize("value", VALUES)
def test_round_trip(value):
    node = avro.parse_schema(json.dumps(ENVELOPE))
    payload = avro.encode_datum(avro.compile_writer(node), value)
    assert avro.decode_datum(avro.compile_reader(node), payload) == value


def test_cut_off_and_trailing_bytes_are_errors():
    node = avro.parse_schema(ENVELOPE)
    payload = avro.encode_datum(avro.compile_writer(node), VALUES[0])
    reader = avro.compile_reader(node)
    with pytest.raises(avro.AvroError):
        avro.decode_datum(reader, payload[:-3])
    with pytest.raises(avro.AvroError):
        avro.decode_datum(reader, payload + b"\x00")


@pytest.mark.parametrize("number", [0, -1, 2**62 - 1, 2**62, 2**63 - 1, -2**62 - 1, -2**63])
def test_longs_of_every_length(number):
    node = avro.parse_schema('"long"')
    payload = avro.encode_datum(avro.compile_writer(node), number)
    assert avro.decode_datum(avro.compile_reader(node), payload) == number


@pytest.mark.parametrize("payload", [b"\xff" * 10 + b"\x01", b"\xff" * 9 + b"\x02"])
def test_numbers_beyond_a_long_are_errors(payload):
    with pytest.raises(avro.AvroError):
        avro.decode_datum(avro.compile_reader(avro.parse_schema('"long"')), payload)
