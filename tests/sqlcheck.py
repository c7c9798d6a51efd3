"""Compare a Spark result with equivalent SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if v is pd.NaT:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_pandas(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in df.to_dict("records")]
    return sorted(out, key=repr)


def spark_rows(df, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]
    return sorted(out, key=repr)


def duckdb_rows(folder: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    res = [dict(zip(names, r)) for r in cur.fetchall()]
    return sorted((tuple(_norm(r[c]) for c in columns) for r in res), key=repr)


def assert_same(spark_df, folder: str, sql: str) -> None:
    columns = spark_df.columns
    got = spark_rows(spark_df, columns)
    want = duckdb_rows(folder, sql, columns)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
