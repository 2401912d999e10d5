"""Diagnostics for the pipeline's known blind spots.

* candles that arrive after the daily table's one-day lookback has moved on,
* candle keys that would collide if the symbol were left out of the key,
* symbol-days that mix candle lengths, which the daily rollup would add together,
* candles stored more than once, whose first (possibly partial) copy is the one kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

# Candle lengths in increasing duration; anything else sorts after them by text.
INTERVAL_ORDER = ["1m", "3m", "5m", "15m", "1h", "4h", "1d"]


def late_candles_missed(candles: DataFrame, cutoff, lookback_days: int = 1) -> DataFrame:
    """Staged candles loaded after ``cutoff`` for days older than the lookback window.

    M is the latest candle date among rows loaded by ``cutoff``; a later-loaded
    candle dated before M - ``lookback_days`` never reaches the incremental rollup.
    M is read first as one scalar (as the incremental job reads its high-water
    mark) and then used as a literal, so the filter reaches the scan.
    """
    c = candles.where(F.col("symbol").isNotNull() & F.col("open_time").isNotNull()) \
        .withColumn("trade_date", F.to_date("open_time"))
    cut = F.lit(cutoff).cast("timestamp_ntz")
    mark = c.where(F.col("process_at") <= cut).agg(F.max("trade_date")).first()[0]
    late = c.where(F.col("process_at") > cut)
    if mark is None:
        late = late.where(F.lit(False))
    else:
        late = late.where(F.col("trade_date") < F.date_sub(F.lit(mark), lookback_days))
    return late.groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("missed_candles"),
        F.sum("volume").cast("decimal(30,8)").alias("missed_volume"),
        F.max("process_at").alias("latest_process_at"))


def candle_key_collisions(docs: DataFrame) -> DataFrame:
    """(interval, open_time) pairs held by several symbols, and which symbol a key without symbol keeps."""
    first = F.struct("created_at", "_id")
    return (docs.groupBy("interval", "open_time").agg(
        F.count_distinct("symbol").alias("symbols"),
        F.count(F.lit(1)).alias("documents"),
        F.min_by("symbol", first).alias("kept_symbol"))
        .where(F.col("symbols") > 1)
        .select("interval", "open_time", "symbols", "documents", "kept_symbol",
                (F.col("documents") - 1).alias("dropped_documents")))


def _interval_rank(c: Column) -> Column:
    ranks = F.create_map(*[x for i, v in enumerate(INTERVAL_ORDER) for x in (F.lit(v), F.lit(i))])
    return F.coalesce(ranks[c], F.lit(len(INTERVAL_ORDER)))


def mixed_interval_days(candles: DataFrame) -> DataFrame:
    """Symbol-days whose staged candles come in more than one interval."""
    c = candles.where(F.col("symbol").isNotNull() & F.col("interval").isNotNull()
                      & F.col("open_time").isNotNull())
    g = c.groupBy("symbol", F.to_date("open_time").alias("trade_date")).agg(
        F.collect_set(F.struct(_interval_rank(F.col("interval")).alias("r"),
                               F.col("interval").alias("i"))).alias("_iv"),
        F.count(F.lit(1)).alias("candles_count"),
        F.sum("volume").cast("decimal(30,8)").alias("total_volume"),
        F.sum(F.when(F.col("interval") == "1m", F.col("volume"))).cast("decimal(30,8)").alias("volume_1m"))
    return (g.where(F.size("_iv") > 1)
            .select("symbol", "trade_date", F.transform(F.array_sort("_iv"), lambda s: s["i"]).alias("intervals"),
                    "candles_count", "total_volume", "volume_1m"))


def candle_revisions(docs: DataFrame, keys=("symbol", "interval", "open_time")) -> DataFrame:
    """Candles stored more than once under the same key, with the first and last stored values.

    First write wins in the collection, so a candle first stored while still open
    keeps its partial close; the later copies show what it should have been.  One
    aggregation per key (first and last by ``created_at``, then ``_id``), partial on
    the map side; a key's copies are never gathered into a list.
    """
    keys = list(keys)
    order = F.struct("created_at", "_id")
    g = docs.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("documents"),
        F.min("created_at").alias("first_stored_at"),
        F.max("created_at").alias("last_stored_at"),
        F.min_by("close", order).alias("first_close"),
        F.max_by("close", order).alias("last_close"),
        F.min_by("volume", order).alias("first_volume"),
        F.max_by("volume", order).alias("last_volume"),
        F.min_by(F.col("created_at") < F.col("close_time"), order).alias("first_stored_open"))
    return g.where(F.col("documents") > 1).select(
        *keys, "documents", "first_stored_at", "last_stored_at", "first_close", "last_close",
        "first_volume", "last_volume", "first_stored_open",
        (~F.col("first_close").eqNullSafe(F.col("last_close"))).alias("close_changed"))


def storage_lag(docs: DataFrame, lookback_days: int = 1) -> DataFrame:
    """Per symbol and candle day: how long after closing its candles were stored.

    ``stored_while_open`` counts candles stored before their close time (partial
    values); ``stored_after_lookback`` counts those stored once the day had left the
    daily table's lookback (on or after the day's end plus ``lookback_days``), which
    an incremental refresh would not pick up.  One aggregation, partial on the map side.
    """
    lag = F.timestamp_diff("SECOND", F.col("close_time"), F.col("created_at"))
    day = F.to_date("open_time")
    past_lookback = F.col("created_at") >= F.date_add(day, lookback_days + 1).cast("timestamp_ntz")
    return (docs.where(F.col("symbol").isNotNull() & F.col("open_time").isNotNull())
            .groupBy("symbol", day.alias("trade_date")).agg(
                F.count(F.lit(1)).alias("candles"),
                F.avg(lag.cast("double")).alias("avg_lag_seconds"),
                F.max(lag).alias("max_lag_seconds"),
                F.count_if(F.col("created_at") < F.col("close_time")).alias("stored_while_open"),
                F.count_if(past_lookback).alias("stored_after_lookback")))
