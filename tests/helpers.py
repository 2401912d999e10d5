"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
from datetime import datetime
from decimal import Decimal

import duckdb

from tidemark.sources.schemas import SOURCE_SCHEMAS


def norm(v, places: int = 9):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def rows_of(df, columns=None) -> list[tuple]:
    cols = columns or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    data = sorted((tuple(norm(v) for v in row) for row in rel.fetchall()), key=repr)
    return cols, data


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)
