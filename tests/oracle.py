"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter
from pathlib import Path

import duckdb


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(Path(source_dir).glob("*.parquet")):
        con.sql(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if v != v:
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return rel.columns, Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def assert_same(df, con, sql: str) -> None:
    names, expected = rows_of_duck(con, sql)
    assert df.columns == names, (df.columns, names)
    got = rows_of_spark(df)
    if got != expected:
        missing = list((expected - got).items())[:5]
        extra = list((got - expected).items())[:5]
        raise AssertionError(f"rows differ: expected but missing {missing}; unexpected {extra}")
