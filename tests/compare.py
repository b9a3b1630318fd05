"""Helpers to compare a Spark result with DuckDB SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

RAW_TABLES = ("crimes_hist", "crimes_recent", "station_sites", "zip_income", "revgeo_points")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{Path(data_dir) / (t + '.parquet')}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, round(v, 6))
    if isinstance(v, (list, tuple)):
        return (2, tuple(_key(x) for x in v))
    if isinstance(v, (dt.date, dt.datetime)):
        return (1, v.isoformat())
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int,)):
        return (1, v)
    return (3, str(v))


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], tol: float = 1e-6, ordered: bool = False) -> None:
    assert len(spark_rows) == len(duck_rows), f"row counts differ: spark {len(spark_rows)} vs duckdb {len(duck_rows)}"
    if not ordered:
        spark_rows = sorted(spark_rows, key=lambda r: tuple(_key(v) for v in r))
        duck_rows = sorted(duck_rows, key=lambda r: tuple(_key(v) for v in r))
    for i, (a, b) in enumerate(zip(spark_rows, duck_rows)):
        assert len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b)), f"row {i}: spark {a} != duckdb {b}"
