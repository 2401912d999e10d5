"""Incremental-load building blocks: high-water marks, lookbacks and keyed replacement.

The mark is read once as a scalar before the source is scanned, so the filter
that keeps the increment is a literal comparison Spark pushes into the Parquet
scan (and, on a table partitioned by the compared column, prunes partitions).
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, functions as F


def high_water_mark(target: DataFrame | None, col: str = "process_at"):
    """The target's largest value of ``col``; ``None`` for a missing or empty target."""
    if target is None:
        return None
    return target.agg(F.max(col).alias("m")).first()["m"]


def after_high_water_mark(source: DataFrame, mark, col: str = "process_at") -> DataFrame:
    """Rows strictly later than the mark; every row when there is no mark (a full load)."""
    if mark is None:
        return source
    return source.where(F.col(col) > F.lit(mark))


def lookback_start(latest_day: date | None, days: int = 1) -> date | None:
    """First day a lookback recomputes: the target's latest day minus ``days``."""
    return None if latest_day is None else latest_day - timedelta(days=days)


def within_lookback(rows: DataFrame, day: str, start: date | None) -> DataFrame:
    """Rows dated on or after the lookback start; every row when there is none."""
    if start is None:
        return rows
    return rows.where(F.col(day) >= F.lit(start))


def delete_insert(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key is not in the batch, then the batch (a keyed replace).

    Only the batch's key columns are shuffled against the target, and the key
    set is made distinct first, so the anti-join stays narrow on a wide table.
    """
    return (target.join(batch.select(*keys).distinct(), keys, "left_anti")
            .unionByName(batch.select(*target.columns)))


def append_increment(target: DataFrame, batch: DataFrame) -> DataFrame:
    """The target followed by the batch, with no key check."""
    return target.unionByName(batch.select(*target.columns))
