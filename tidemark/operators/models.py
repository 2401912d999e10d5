"""The layered models: staging, daily OHLCV, enriched news, overview and impact marts.

Every function maps DataFrames to a DataFrame and writes nothing; the jobs in
``tidemark.plans`` decide what to materialise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.functions.numbers import ratio_half_up, round_half_up
from tidemark.functions.plans import evaluated_once
from tidemark.functions.text import NEGATIVE_WORDS, POSITIVE_WORDS, sentiment
from tidemark.functions.times import day_of_week_sunday_zero
from tidemark.sources.schemas import CANDLE_DOC, NEWS_DOC

STAGED_CANDLE_COLUMNS = [
    "binance_id", "process_at", "symbol", "interval", "open_time", "close_time",
    "open_price", "high_price", "low_price", "close_price", "volume", "quote_asset_volume",
    "number_of_trades", "taker_buy_base_asset_volume", "taker_buy_quote_asset_volume",
    "created_at", "processed_dttm",
]
STAGED_NEWS_COLUMNS = [
    "news_id", "process_at", "guid", "source", "title", "link", "description", "pub_date",
    "categories", "created_at", "processed_dttm",
]
ENRICHED_COLUMNS = STAGED_NEWS_COLUMNS[:-1] + [
    "pub_date_only", "pub_hour", "pub_day_of_week", "title_length", "description_length",
    "categories_count", "sentiment",
]
DAILY_COLUMNS = [
    "symbol", "trade_date", "daily_open", "daily_high", "daily_low", "daily_close",
    "daily_volume", "daily_quote_volume", "daily_trades_count", "candles_count",
    "price_change_pct", "price_change_abs",
]

_RENAMED_PRICES = {"open": "open_price", "high": "high_price", "low": "low_price", "close": "close_price"}


def _json_options(strict: bool) -> dict:
    # FAILFAST: a present value that cannot be converted stops the run instead of
    # silently becoming NULL.  Missing keys and JSON nulls still give NULL.
    return {"mode": "FAILFAST" if strict else "PERMISSIVE"}


def stage_candles(raw: DataFrame, processed_at: Column | None = None, strict: bool = True) -> DataFrame:
    """Typed staged candles: one row per raw envelope row, JSON parsed once.

    Prices and volumes are read straight from the JSON text as decimal(20,8)
    (numbers or numeric strings, rounded half up to 8 places), never via floats.
    """
    doc = F.from_json("data", CANDLE_DOC, _json_options(strict))
    fields = [F.col("d")[f.name].alias(_RENAMED_PRICES.get(f.name, f.name))
              for f in CANDLE_DOC.fields if f.name != "_id"]
    return (raw.select(F.col("id").alias("binance_id"), "process_at", evaluated_once(doc).alias("d"))
            .select("binance_id", "process_at", *fields,
                    (processed_at if processed_at is not None else F.current_timestamp())
                    .alias("processed_dttm"))
            .select(*STAGED_CANDLE_COLUMNS))


def stage_news(raw: DataFrame, processed_at: Column | None = None, strict: bool = True) -> DataFrame:
    """Typed staged articles: one row per raw envelope row, categories kept as an array."""
    doc = F.from_json("data", NEWS_DOC, _json_options(strict))
    fields = [F.col("d")[f.name].alias(f.name) for f in NEWS_DOC.fields if f.name != "_id"]
    return (raw.select(F.col("id").alias("news_id"), "process_at", evaluated_once(doc).alias("d"))
            .select("news_id", "process_at", *fields,
                    (processed_at if processed_at is not None else F.current_timestamp())
                    .alias("processed_dttm"))
            .select(*STAGED_NEWS_COLUMNS))


def daily_ohlcv(candles: DataFrame, interval: str | None = None) -> DataFrame:
    """One bar per (symbol, trade_date) from staged candles.

    A single hash/sort aggregation with map-side partial aggregation: the day's
    open and close come from ``min_by``/``max_by`` over (open_time, close_time,
    binance_id) instead of self-joins, so there is one shuffle keyed by
    (symbol, day) and a hot symbol is spread over its days.  Every staged row
    counts; pass ``interval`` to keep one candle length only.
    """
    c = candles
    if interval is not None:
        c = c.where(F.col("interval") == F.lit(interval))
    first_key = F.struct("open_time", "close_time", "binance_id")
    bars = c.groupBy("symbol", F.to_date("open_time").alias("trade_date")).agg(
        F.min_by("open_price", first_key).alias("daily_open"),
        F.max("high_price").alias("daily_high"),
        F.min("low_price").alias("daily_low"),
        F.max_by("close_price", first_key).alias("daily_close"),
        F.sum("volume").cast("decimal(30,8)").alias("daily_volume"),
        F.sum("quote_asset_volume").cast("decimal(30,8)").alias("daily_quote_volume"),
        F.sum("number_of_trades").cast("bigint").alias("daily_trades_count"),
        F.count(F.lit(1)).alias("candles_count"),
    )
    # Rows without symbol or time are dropped after grouping, when few rows are left.
    bars = bars.where(F.col("symbol").isNotNull() & F.col("trade_date").isNotNull())
    return bars.select(
        *DAILY_COLUMNS[:10],
        ratio_half_up(F.col("daily_close") - F.col("daily_open"), F.col("daily_open"))
        .alias("price_change_pct"),
        (F.col("daily_close") - F.col("daily_open")).cast("decimal(22,8)").alias("price_change_abs"),
    )


def enrich_news(news: DataFrame, positive=POSITIVE_WORDS, negative=NEGATIVE_WORDS) -> DataFrame:
    """Date parts, text lengths (code points), category count and keyword sentiment."""
    cats = F.col("categories")
    return news.select(
        *STAGED_NEWS_COLUMNS[:-1],
        F.to_date("pub_date").alias("pub_date_only"),
        F.hour("pub_date").alias("pub_hour"),
        day_of_week_sunday_zero(F.col("pub_date")).alias("pub_day_of_week"),
        F.length("title").alias("title_length"),
        F.length("description").alias("description_length"),
        F.when(cats.isNotNull(), F.size(cats)).alias("categories_count"),
        sentiment(F.col("title"), positive, negative).alias("sentiment"),
    )


def _trend(price: Column, short: Column, long: Column) -> Column:
    return (F.when((price > short) & (short > long), F.lit("uptrend"))
            .when((price < short) & (short < long), F.lit("downtrend"))
            .otherwise(F.lit("sideways")))


def _with_indicators(daily: DataFrame, short: int, long: int) -> DataFrame:
    w = Window.partitionBy("symbol").orderBy("trade_date")
    ma_s = F.avg("daily_close").over(w.rowsBetween(-(short - 1), 0))
    ma_l = F.avg("daily_close").over(w.rowsBetween(-(long - 1), 0))
    vol = F.stddev_samp("price_change_pct").over(w.rowsBetween(-(short - 1), 0))
    return (daily.withColumn("_ma_s", ma_s).withColumn("_ma_l", ma_l).withColumn("_vol", vol)
            .withColumn("trend_indicator", _trend(F.col("daily_close"), F.col("_ma_s"), F.col("_ma_l")))
            .withColumn("ma_7d", round_half_up(F.col("_ma_s")))
            .withColumn("ma_30d", round_half_up(F.col("_ma_l")))
            .withColumn("volatility_7d", round_half_up(F.col("_vol"))))


def rolling_indicators(daily: DataFrame, short: int = 7, long: int = 30) -> DataFrame:
    """Row-frame moving averages of close, volatility of the change and trend, every day.

    Frames count rows (not calendar days) and may be partial.  The trend compares
    the unrounded averages; the statistics are rounded afterwards.
    """
    return _with_indicators(daily, short, long).select(
        "symbol", "trade_date", "daily_close", "price_change_pct",
        "ma_7d", "ma_30d", "volatility_7d", "trend_indicator")


def market_overview(daily: DataFrame, short: int = 7, long: int = 30) -> DataFrame:
    """Each symbol's latest day with its indicators.

    Only the latest ``long`` rows of a symbol can reach the latest frame, so they
    are kept first with a ranked filter; Spark plans that as a group limit before
    the shuffle, so the window stage moves at most ``long`` rows per symbol.
    """
    latest_first = Window.partitionBy("symbol").orderBy(F.col("trade_date").desc())
    recent = (daily.withColumn("_rn", F.row_number().over(latest_first))
              .where(F.col("_rn") <= long).drop("_rn"))
    ind = _with_indicators(recent, short, long)
    last = ind.withColumn("_rn", F.row_number().over(latest_first)).where(F.col("_rn") == 1)
    return last.select(
        "symbol",
        F.col("trade_date").alias("last_update_date"),
        F.col("daily_close").alias("current_price"),
        F.col("daily_volume").alias("volume_24h"),
        F.col("daily_trades_count").alias("trades_24h"),
        F.col("price_change_pct").alias("daily_change_pct"),
        "ma_7d", "ma_30d", "volatility_7d", "trend_indicator",
    )


def sentiment_by_day_and_class(enriched: DataFrame) -> DataFrame:
    """Articles per (publication day, sentiment) with mean title length and class counts."""
    s = F.col("sentiment")
    return enriched.groupBy("pub_date_only", "sentiment").agg(
        F.count(F.lit(1)).alias("news_count"),
        F.avg("title_length").cast("double").alias("avg_title_length"),
        F.count_if(s == "positive").alias("positive_count"),
        F.count_if(s == "negative").alias("negative_count"),
        F.count_if(s == "neutral").alias("neutral_count"),
    )


def daily_sentiment(enriched: DataFrame) -> DataFrame:
    """One row of sentiment totals per publication day (one aggregation, partial on the map side)."""
    s = F.col("sentiment")
    g = enriched.groupBy(F.col("pub_date_only").alias("news_date")).agg(
        F.count(F.lit(1)).alias("news_count"),
        F.count_if(s == "positive").alias("total_positive"),
        F.count_if(s == "negative").alias("total_negative"),
        F.count_if(s == "neutral").alias("total_neutral"),
    )
    ratio = ratio_half_up(F.col("total_positive"), F.col("news_count"), precision=5, input_scale=0)
    return g.select(
        "news_date", "news_count", "total_positive", "total_negative", "total_neutral",
        (F.col("total_positive") - F.col("total_negative")).alias("sentiment_score"),
        F.coalesce(ratio, F.lit(0).cast("decimal(5,2)")).alias("positive_ratio"),
    )


def agreement_label(score: Column, change: Column) -> Column:
    """Whether the sentiment score and the price change share a non-zero sign."""
    prod = F.signum(score) * F.signum(change)
    return (F.when(prod > 0, F.lit("positive_correlation"))
            .when(prod < 0, F.lit("negative_correlation"))
            .otherwise(F.lit("no_correlation")))


def news_impact(enriched: DataFrame, daily: DataFrame) -> DataFrame:
    """Each day's news totals beside every symbol's same-day price move.

    A full outer join on the date: symbol-days without news get zero counts,
    news days without any bar get one row with a NULL symbol.  The sentiment side
    is one row per calendar day.
    """
    sent = daily_sentiment(enriched).where(F.col("news_date").isNotNull())
    bars = daily.select("symbol", "trade_date", "price_change_pct", "daily_volume")
    j = bars.join(sent, bars["trade_date"] == sent["news_date"], "full_outer")
    zero = F.lit(0).cast("bigint")
    score = F.coalesce(F.col("sentiment_score"), zero)
    out = j.select(
        F.coalesce(F.col("trade_date"), F.col("news_date")).alias("analysis_date"),
        "symbol",
        F.coalesce(F.col("news_count"), zero).alias("news_count"),
        F.coalesce(F.col("total_positive"), zero).alias("positive_news"),
        F.coalesce(F.col("total_negative"), zero).alias("negative_news"),
        score.alias("sentiment_score"),
        F.coalesce(F.col("positive_ratio"), F.lit(0).cast("decimal(5,2)")).alias("positive_ratio"),
        "price_change_pct", "daily_volume",
        agreement_label(score, F.col("price_change_pct")).alias("sentiment_price_correlation"),
    )
    return out.where(F.col("analysis_date").isNotNull())
