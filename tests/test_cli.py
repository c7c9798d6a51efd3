"""The command-line runner writes a job's result as Parquet."""

from __future__ import annotations

import os

import pytest

from rowtide.__main__ import main


def test_runner_writes_job_output(spark, data_root, tmp_path):
    out = str(tmp_path / "stats")
    main(["topics.topic_stats", os.path.join(data_root, "odd"), out])
    assert spark.read.parquet(out).columns[:2] == ["topic", "partition"]


def test_runner_rejects_unknown_jobs(data_root, tmp_path):
    with pytest.raises(SystemExit):
        main(["topics.no_such_job", os.path.join(data_root, "odd"), str(tmp_path / "x")])
