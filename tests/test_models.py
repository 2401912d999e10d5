"""Hand-worked cases for staging, daily bars and keyword sentiment."""

import json
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import ts
from tidemark.operators import models as M
from tidemark.sources.schemas import RAW_ENVELOPE


def candle(i, symbol, open_time, o, h, low, c, v, trades=1, interval="1h", close_time=None):
    doc = {"_id": f"c{i}", "symbol": symbol, "interval": interval, "open_time": open_time,
           "close_time": close_time or open_time.replace(":00:00", ":59:59.999000"),
           "open": o, "high": h, "low": low, "close": c, "volume": v,
           "quote_asset_volume": v, "number_of_trades": trades, "created_at": open_time}
    return doc


def raw(spark, docs, process_at="2025-01-02T00:00:00"):
    rows = [(d["_id"], ts(process_at), json.dumps(d)) for d in docs]
    return spark.createDataFrame(rows, RAW_ENVELOPE)


def test_stage_candles_types_and_missing_fields(spark):
    doc = candle(1, "KORAUSDT", "2025-01-01T00:00:00", 1.5, 2, 1, 1.75, 10)
    del doc["quote_asset_volume"]
    staged = M.stage_candles(raw(spark, [doc])).collect()[0]
    assert staged["binance_id"] == "c1"
    assert staged["open_price"] == Decimal("1.50000000")
    assert staged["quote_asset_volume"] is None  # a missing key stays NULL
    assert staged["open_time"] == ts("2025-01-01T00:00:00")


def test_daily_bar_first_open_last_close_and_exact_rounding(spark):
    docs = [
        # Out of order on purpose: the day's open is the earliest candle, the close the latest.
        candle(2, "AAA", "2025-01-01T05:00:00", 201, 205, 199, 202.01, 2, trades=3),
        candle(1, "AAA", "2025-01-01T00:00:00", 200, 203, 198, 201, 1, trades=2),
        # Another day and symbol, with a zero open (no percentage).
        candle(3, "BBB", "2025-01-01T00:00:00", 0, 1, 0, 1, 5),
        # A row without symbol is not a bar.
        {**candle(4, "AAA", "2025-01-01T01:00:00", 1, 1, 1, 1, 1), "symbol": None},
    ]
    bars = {r["symbol"]: r for r in M.daily_ohlcv(M.stage_candles(raw(spark, docs))).collect()}
    assert set(bars) == {"AAA", "BBB"}
    a = bars["AAA"]
    assert a["daily_open"] == Decimal("200") and a["daily_close"] == Decimal("202.01")
    assert a["daily_high"] == Decimal("205") and a["daily_low"] == Decimal("198")
    assert a["daily_volume"] == Decimal("3") and a["daily_trades_count"] == 5
    assert a["candles_count"] == 2
    # 2.01 / 200 = 1.005 % exactly, rounded half away from zero.
    assert a["price_change_pct"] == Decimal("1.01")
    assert a["price_change_abs"] == Decimal("2.01")
    assert bars["BBB"]["price_change_pct"] is None


def test_daily_bar_tie_on_open_time_breaks_by_close_time_then_id(spark):
    docs = [candle(9, "AAA", "2025-01-01T00:00:00", 10, 10, 10, 10, 1, close_time="2025-01-01T00:59:59"),
            candle(8, "AAA", "2025-01-01T00:00:00", 20, 20, 20, 20, 1, close_time="2025-01-01T00:59:59")]
    bar = M.daily_ohlcv(M.stage_candles(raw(spark, docs))).collect()[0]
    assert bar["daily_open"] == Decimal("20")   # id c8 sorts before c9
    assert bar["daily_close"] == Decimal("10")


def test_keyword_sentiment(spark):
    from tidemark.functions.text import sentiment
    titles = [("Bitcoin rally continues",), ("Market crash feared",), ("Support holds",),
              ("Quiet session",), (None,), ("Bears fall but bulls gain",)]
    df = spark.createDataFrame(titles, "title string").select(sentiment(F.col("title")).alias("s"))
    # Made-up headlines; "Support" contains "up", and positive words win over negative ones.
    assert [r["s"] for r in df.collect()] == [
        "positive", "negative", "positive", "neutral", "neutral", "positive"]


def test_market_overview_keeps_latest_day_per_symbol(spark):
    docs = [candle(i, "AAA", f"2025-01-{d:02d}T00:00:00", 10 + d, 12 + d, 9 + d, 11 + d, 1)
            for i, d in enumerate(range(1, 11))]
    overview = M.market_overview(M.daily_ohlcv(M.stage_candles(raw(spark, docs)))).collect()
    assert len(overview) == 1
    row = overview[0]
    assert row["last_update_date"].isoformat() == "2025-01-10"
    assert row["current_price"] == Decimal("21")
    assert row["trend_indicator"] == "uptrend"


def test_candle_revisions_show_the_kept_partial_copy(spark):
    from tidemark.operators.diagnostics import candle_revisions
    from tidemark.sources.schemas import CANDLE_DOC
    t = ts("2025-01-01T00:00:00")
    close_t = ts("2025-01-01T00:00:59")
    # Made-up documents: one candle stored while open and again when complete, one stored once.
    rows = [("a", "AAA", "1m", t, close_t, Decimal(1), Decimal(1), Decimal(1), Decimal("1.5"), Decimal(3),
             None, 1, None, None, ts("2025-01-01T00:00:30")),
            ("b", "AAA", "1m", t, close_t, Decimal(1), Decimal(1), Decimal(1), Decimal("1.7"), Decimal(5),
             None, 2, None, None, ts("2025-01-01T00:01:05")),
            ("c", "BBB", "1m", t, close_t, Decimal(1), Decimal(1), Decimal(1), Decimal(1), Decimal(1),
             None, 1, None, None, ts("2025-01-01T00:01:00"))]
    got = candle_revisions(spark.createDataFrame(rows, CANDLE_DOC)).collect()
    assert len(got) == 1
    r = got[0]
    assert r["symbol"] == "AAA" and r["documents"] == 2
    assert r["first_close"] == Decimal("1.5") and r["last_close"] == Decimal("1.7")
    assert r["first_stored_open"] is True and r["close_changed"] is True
