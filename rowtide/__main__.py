"""Run one job and write its result: ``python -m rowtide MODULE.JOB TABLES OUTPUT``.

``MODULE.JOB`` names a function of ``rowtide.plans`` (for example
``replicas.latest_state_customers``), ``TABLES`` the folder holding its input
tables and ``OUTPUT`` the Parquet folder to write. On a cluster, submit this
file with the package shipped through ``--py-files``; ``spark.checkpoint.dir``
must name a shared folder when the job streams or cuts lineage.
"""

from __future__ import annotations

import argparse
import importlib
import os
import sys

from pyspark.sql import SparkSession


if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rowtide", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="MODULE.JOB, e.g. replicas.latest_state_customers")
    parser.add_argument("tables", help="folder holding the input tables")
    parser.add_argument("output", help="Parquet folder for the result")
    parser.add_argument("--mode", default="errorifexists",
                        choices=["errorifexists", "overwrite", "append"])
    args = parser.parse_args(argv)
    module_name, _, job_name = args.job.rpartition(".")
    if not module_name:
        parser.error("name the job as MODULE.JOB")
    module = importlib.import_module(f"rowtide.plans.{module_name}")
    job = getattr(module, job_name, None)
    if not callable(job):
        parser.error(f"rowtide.plans.{module_name} has no job {job_name!r}")
    spark = SparkSession.builder.appName(f"rowtide {args.job}").getOrCreate()
    job(spark, args.tables).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
