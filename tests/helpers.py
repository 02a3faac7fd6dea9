"""Shared test helpers: table folders, DuckDB runs and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter
from pathlib import Path

import duckdb


def data_root() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1, from ``TEST_DATA_DIR``."""
    return Path(os.environ["TEST_DATA_DIR"])


def tables_dir(name: str = "sf0.01") -> str:
    return str(data_root() / name)


def duckdb_rows(tables: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with one view per Parquet table of ``tables``."""
    con = duckdb.connect()
    for f in sorted(Path(tables).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    try:
        return [tuple(r) for r in con.execute(sql).fetchall()]
    finally:
        con.close()


def norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def norm_row(r) -> tuple:
    return tuple(norm(v) for v in r)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_multiset(a: list[tuple], b: list[tuple]) -> bool:
    return Counter(map(norm_row, a)) == Counter(map(norm_row, b))


def diff(a: list[tuple], b: list[tuple], limit: int = 10) -> str:
    ca, cb = Counter(map(norm_row, a)), Counter(map(norm_row, b))
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"{len(a)} vs {len(b)} rows; only left: {only_a}; only right: {only_b}"


def assert_matches_sql(df, tables: str, sql: str, ordered: bool = False) -> None:
    got = spark_rows(df)
    want = duckdb_rows(tables, sql)
    assert same_multiset(got, want), diff(got, want)
    if ordered:
        assert [norm_row(r) for r in got] == [norm_row(r) for r in want]
