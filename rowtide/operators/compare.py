"""Row-by-row comparison of a table with what it should hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROBLEMS = ("missing", "extra", "repeated", "different")


def differing_rows(expected: DataFrame, found: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key on which the tables disagree: the keys, ``problem`` and ``found_rows``.

    ``problem`` is the first that applies: ``missing`` (no row was found),
    ``extra`` (none was expected), ``repeated`` (several were found) or
    ``different`` (another value in any column of ``expected``; text exact,
    nulls equal). Each key must be expected once at most. Null keys are keys
    like any other. Both tables are grouped in one shuffle after rows of one
    key are combined where they lie.
    """
    columns = [c for c in expected.columns if c not in keys]
    values = F.struct(*columns) if columns else F.struct(F.lit(0))

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, values.alias("row"), F.lit(name == "found").alias("found"))

    rows = side(expected, "expected").unionByName(side(found, "found"))
    one = rows.groupBy(*keys).agg(
        F.count_if("found").alias("found_rows"), F.count_if(~F.col("found")).alias("expected_rows"),
        F.max(F.when(F.col("found"), F.col("row"))).alias("is"),
        F.max(F.when(~F.col("found"), F.col("row"))).alias("should"))
    tests = [F.col("found_rows") == 0, F.col("expected_rows") == 0, F.col("found_rows") > 1,
             ~F.col("is").eqNullSafe(F.col("should"))]
    problem = F.coalesce(*[F.when(test, F.lit(name)) for test, name in zip(tests, PROBLEMS, strict=True)])
    return one.select(*keys, problem.alias("problem"), "found_rows").where("problem is not null")
