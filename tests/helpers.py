"""Shared test helpers: DuckDB reference runs and small hand-built tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime
from decimal import Decimal

import duckdb

from shelfscope.sources.schemas import SCHEMAS

TABLES = tuple(SCHEMAS)


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    return cur.fetchall(), [d[0] for d in cur.description]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def normalise(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_matches_sql(df, folder: str, sql: str):
    """Same columns and the same multiset of rows as the DuckDB query."""
    expected, columns = duck_rows(folder, sql)
    assert df.columns == columns
    assert normalise(df.collect()) == normalise(expected)


def write_tables(spark, folder: str, rows: dict[str, list[tuple]]) -> str:
    """Write small tables with the declared schemas as <folder>/<name>.parquet."""
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def d(text: str) -> date:
    return date.fromisoformat(text)


def money(text: str) -> Decimal:
    return Decimal(text)
