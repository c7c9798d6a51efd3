"""Encoding changes as framed Avro gives them back when decoded; publishing keeps key order."""

from __future__ import annotations

import os
from rowtide.sources.registry import schema_texts


def _plain(v):
    if hasattr(v, "asDict"):
        return {k: _plain(x) for k, x in v.asDict().items()}
    return v


def test_kafka_is_asked_for_the_wanted_offsets_only():
    from rowtide.sources.topics import offset_options

    assert offset_options({"a": 2, "b": 1}, 5, None) == {"startingOffsets": '{"a": {"0": 5, "1": 5}, "b": {"0": 5}}'}
    assert set(offset_options({"a": 1}, 0, 9)) == {"startingOffsets", "endingOffsets"}
