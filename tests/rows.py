"""Helpers to compare result rows from Spark and DuckDB as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence

import duckdb

from casetrends.sources import schemas


def norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return ("f", float(f"{v:.10g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if v is None:
        return ("null",)
    return ("s", str(v))


def norm_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(tuple(norm_value(v) for v in r) for r in rows)


def duck(data_dir: str, tables: Iterable[str] = schemas.TABLE_NAMES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def assert_same_rows(spark_rows, duck_rows, label: str = "") -> None:
    a, b = norm_rows(spark_rows), norm_rows(duck_rows)
    if a != b:
        only_a = [r for r in a if r not in b][:5]
        only_b = [r for r in b if r not in a][:5]
        raise AssertionError(f"{label}: {len(a)} spark rows vs {len(b)} sql rows\n"
                             f"only spark: {only_a}\nonly sql: {only_b}")
