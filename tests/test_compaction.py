"""A compacted change log holds every committed row once, while the stream goes on."""

from __future__ import annotations

from collections import Counter

import pytest

from rowtide.streaming import compaction, sinks


def test_rows_stay_while_files_are_merged(spark, tmp_path, monkeypatch):
    source, log, merged = (str(tmp_path / n) for n in ("in", "log", "merged"))
    shape = "id int, name string"

    def run(rows):
        spark.createDataFrame(rows, shape).repartition(4).write.mode("append").parquet(source)
        stream = spark.readStream.schema(shape).option("maxFilesPerTrigger", 1).parquet(source)
        sinks.drain(sinks.append_parquet(stream, log, str(tmp_path / "checkpoint")))

    def read():
        return Counter(tuple(r) for r in compaction.read_compacted(spark, log, merged).collect())

    first = [(i, "x") for i in range(20)] + [(None, None)] * 3 + [(1, "x")]
    run(first)
    assert read() == Counter(first)
    assert compaction.compact(spark, log, merged) >= 4
    assert read() == Counter(first)
    assert compaction.compact(spark, log, merged) == 0
    assert len(compaction.read_compacted(spark, log, merged).inputFiles()) == 1
    second = [(i, "y") for i in range(30)]
    run(second)
    assert read() == Counter(first + second)

    def fail(*args, **kwargs):
        raise OSError("no room")

    with monkeypatch.context() as broken:  # merged files are there, but the step is not recorded
        broken.setattr(type(spark), "createDataFrame", fail)
        with pytest.raises(OSError, match="no room"):
            compaction.compact(spark, log, merged)
    assert read() == Counter(first + second)
    assert compaction.compact(spark, log, merged) >= 5
    assert read() == Counter(first + second)
    assert len(compaction.read_compacted(spark, log, merged).inputFiles()) == 1
    assert Counter(tuple(r) for r in sinks.read_committed(spark, log).collect()) == Counter(first + second)
