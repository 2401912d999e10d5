"""Layers rebuilt from passing rows, news reactions and the crossover backtest."""

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from statistics import mean, median

import pytest

from helpers import rows_of
from tidemark.operators import models as M
from tidemark.operators.signals import crossover_backtest, news_price_reaction
from tidemark.plans import rebuild
from tidemark.plans.layers import Layers
from tidemark.plans.warehouse import Warehouse
from tidemark.sources.schemas import RAW_ENVELOPE
from tidemark.sources.tables import read_source

T0 = datetime(2025, 1, 1)
CANDLE = ('{"symbol": "AUSDT", "interval": "1m", "open_time": "2025-01-01T00:00:00", "close_time": "2025-01-01T00:00:59.999", '
          '"open": 1, "high": 2, "low": 1, "close": 2, "volume": 3}')
ARTICLE = '{"guid": "g", "source": "", "title": "", "link": "l", "pub_date": "2025-01-02T00:00:00", "categories": []}'


def raw(spark, *documents):
    return spark.createDataFrame([(f"id{i}", T0, d) for i, d in enumerate(documents)], RAW_ENVELOPE)


def test_failing_rows_are_set_aside_with_all_reasons(spark, scratch):
    wh = Warehouse(spark, scratch)
    candles = raw(spark, CANDLE, CANDLE.replace("1m", "3m").replace('"volume": 3', '"volume": null'), CANDLE.replace('"AUSDT"', '""'), CANDLE.replace("1m", "1M"))
    news = raw(spark, ARTICLE, ARTICLE.replace('"title": "", ', ""))
    layers = rebuild.rebuild(wh, {"raw_klines": candles, "raw_news": news})
    assert {r.id: r.reasons for r in wh.read("quarantine", "stg_candles").collect()} == {
        "id1": ["volume is null", "interval is not accepted"], "id3": ["interval is not accepted"]}
    assert {r.id: r.reasons for r in wh.read("quarantine", "stg_news").collect()} == {"id1": ["title is null"]}
    assert rows_of(layers["stg_candles"], ["binance_id"]) == [("id0",), ("id2",)]
    assert rows_of(layers["news_impact"], ["analysis_date", "symbol", "news_count"]) == [
        (date(2025, 1, 1), "", 0), (date(2025, 1, 1), "AUSDT", 0), (date(2025, 1, 2), None, 1)]


def test_errors_that_remain_stop_the_rebuild(spark, scratch):
    twice = raw(spark, CANDLE).union(raw(spark, CANDLE))
    with pytest.raises(rebuild.ChecksFailed, match="unique of stg_candles.binance_id"):
        rebuild.rebuild(Warehouse(spark, scratch), {"raw_klines": twice, "raw_news": raw(spark, ARTICLE)})
    assert not Warehouse(spark, scratch).exists("ods", "daily_ohlcv")


def test_stored_tables_rebuild_without_the_rows_that_fail(spark, small):
    layers = Layers(spark, small)
    fine = {
        t: layers[t].withColumn("r", rebuild.failure_reasons(t)).where("size(r) = 0").drop("r") for t in ("stg_candles", "stg_news")}
    want = M.news_impact(M.enrich_news(fine["stg_news"]), M.daily_ohlcv(fine["stg_candles"]))
    assert rows_of(rebuild.run_quarantine_rebuild(spark, small)) == rows_of(want)


def test_a_second_whole_run_changes_nothing(spark, small, scratch):
    wh = Warehouse(spark, scratch)
    first = rebuild.collect_to_marts(wh, small)
    impact = rows_of(first["news_impact"])

    def rows_added():
        tables = [("collections", "kline_docs"), ("collections", "news_docs"), ("raw", "raw_klines"), ("raw", "raw_news")]
        return [wh.read(*t).count() if wh.exists(*t) else 0 for t in tables]

    added = rows_added()
    assert added[0] and added[2] and added[3]
    stored = rows_of(rebuild.run_quarantine_rebuild(spark, small))
    assert max(r[0] for r in impact) >= max(r[0] for r in stored) and impact != stored
    assert rows_of(rebuild.collect_to_marts(wh, small)["news_impact"]) == impact
    assert rows_added() == added


def test_reactions_like_plain_python(spark):
    rng = random.Random(2)
    candles, prices = [], {}
    for symbol in ("A", "B"):
        for m in range(0, 4000, 7):
            if rng.random() < 0.3 or 900 < m < 1100:
                continue
            opened = T0 + timedelta(minutes=m)
            closed = opened + timedelta(minutes=rng.choice([1, 5])) - timedelta(milliseconds=rng.choice([0, 1]))
            candles.append((f"id{len(candles):05}", symbol, opened, closed, Decimal(rng.randrange(3))))
    for i, symbol, opened, closed, price in sorted(candles, key=lambda c: (c[3], c[2], c[0])):
        prices[symbol, closed.replace(minute=0, second=0, microsecond=0) + timedelta(hours=1)] = float(price)
    news = [(T0 + timedelta(minutes=rng.choice([60, 7]) * rng.randrange(60)), rng.choice(["positive", "negative"])) for _ in range(90)] + [(None, "positive")]
    found = defaultdict(list)
    for published, tone in news:
        if published:
            hour = T0 + timedelta(hours=math.ceil((published - T0) / timedelta(hours=1)))
            for symbol in ("A", "B"):
                for hours in (1, 4, 24):
                    a, b = prices.get((symbol, hour)), prices.get((symbol, hour + timedelta(hours=hours)))
                    if a and b is not None:
                        found[symbol, tone, hours].append(100 * (b - a) / a)
    want = {k: (len(v), pytest.approx(mean(v)), pytest.approx(median(v)), pytest.approx(sum(x > 0 for x in v) / len(v))) for k, v in found.items()}
    got = news_price_reaction(
        spark.createDataFrame(candles, "binance_id string, symbol string, open_time timestamp_ntz, close_time timestamp_ntz, close_price decimal(20,8)"),
        spark.createDataFrame(news, "pub_date timestamp_ntz, sentiment string")).collect()
    assert {(r.symbol, r.sentiment, r.hours): tuple(r)[3:] for r in got} == want


def test_backtest_like_plain_python(spark):
    rng = random.Random(3)
    closes = {"A": [rng.randrange(50, 99) for _ in range(80)], "B": [5], "C": [3, 0, 4], "D": [7] * 9 + [8, 9]}
    rows = [(s, date(2025, 1, 1) + timedelta(days=2 * i), Decimal(c)) for s, some in closes.items() for i, c in enumerate(some)]
    got = {r.symbol: tuple(r)[1:] for r in crossover_backtest(spark.createDataFrame(rows, "symbol string, trade_date date, daily_close decimal(20,8)")).collect()}
    for symbol, c in closes.items():
        on = [sum(c[max(0, i - 6):i + 1]) * min(i + 1, 30) > sum(c[max(0, i - 29):i + 1]) * min(i + 1, 7) for i in range(len(c))]
        held = [False, *on[:-1]]
        entries = sum(a and not b for a, b in zip(on, held))
        growth = [None, *(b / a if a else None for a, b in zip(c, c[1:]))]
        strategy, hold = (None, None) if 0 in c else (math.prod(g for g, h in zip(growth, held) if h), math.prod(growth[1:]))
        assert got[symbol] == (len(c), sum(held), entries, strategy and pytest.approx(strategy), hold and pytest.approx(hold))


def test_reactions_and_backtest_run_on_stored_tables(spark, small):
    symbols = {r[0] for r in read_source(spark, small, "kline_docs").select("symbol").distinct().collect()}
    assert {r.symbol for r in rebuild.run_crossover_backtest(spark, small).collect()} <= symbols
    assert all(0 <= r.share_up <= 1 and r.articles > 0 for r in rebuild.run_news_price_reaction(spark, small).collect())
