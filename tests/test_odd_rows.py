"""Invariants on the copy of the tables with nulls, repeated rows and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from tidemark.operators import models as M
from tidemark.plans import ingest as P
from tidemark.sources.tables import read_source


@pytest.fixture(scope="module")
def odd(data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows copy of the tables")
    return folder


def test_staging_keeps_one_row_per_raw_row(spark, odd):
    raw = read_source(spark, odd, "raw_klines")
    assert M.stage_candles(raw).count() == raw.count()
    news = read_source(spark, odd, "raw_news")
    assert M.enrich_news(M.stage_news(news)).count() == news.count()


def test_daily_bars_have_one_row_per_symbol_and_day(spark, odd):
    bars = M.daily_ohlcv(M.stage_candles(read_source(spark, odd, "raw_klines")))
    assert bars.count() == bars.select("symbol", "trade_date").distinct().count()
    assert bars.where(F.col("symbol").isNull() | F.col("trade_date").isNull()).count() == 0


def test_collection_adds_each_new_key_once(spark, odd):
    added = P.run_collect_candles(spark, odd)
    keys = ["symbol", "interval", "open_time"]
    assert added.count() == added.select(*keys).distinct().count()
    stored = read_source(spark, odd, "kline_docs").select(*keys)
    assert added.join(stored, keys, "left_semi").count() == 0
