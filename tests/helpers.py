"""Comparison helpers: Spark results against DuckDB reference SQL or
brute-force Python, as multisets of rows with a float tolerance."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same_rows(got, want, context=""):
    assert len(got) == len(want), f"{context}: {len(got)} rows vs {len(want)} expected"
    for a, b in zip(got, want):
        assert len(a) == len(b), f"{context}: width {a} vs {b}"
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-9), f"{context}: {a} != {b}"
            else:
                assert x == y, f"{context}: {a} != {b}"


def check_against_sql(spark, data_dir, job, sql, context=""):
    df = job(spark, data_dir)
    con = duck(data_dir)
    want_cols = [d[0] for d in con.execute(sql).description]
    assert df.columns == want_cols, f"{context}: columns {df.columns} vs {want_cols}"
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, sql), context)
