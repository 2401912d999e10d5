"""Two incremental runs against one full build, and replays that change nothing."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from helpers import rows_of
from tidemark.operators import models as M
from tidemark.plans import incremental as P
from tidemark.plans.warehouse import Warehouse
from tidemark.sources.tables import read_source

CUTOFF = datetime(2025, 2, 15)


def _no_clock(df):
    return df.drop("processed_dttm")


def test_staged_candles_equal_full_staging_and_replay_is_a_no_op(spark, small):
    got = P.run_incremental_stage_candles(spark, small, CUTOFF)
    full = M.stage_candles(read_source(spark, small, "raw_klines"))
    assert rows_of(_no_clock(got)) == rows_of(_no_clock(full))
    # A third run finds no rows after the mark and leaves the table as it was.
    wh = Warehouse(spark, got.inputFiles()[0].split("/stg/")[0])
    again = P.update_staged_candles(read_source(spark, small, "raw_klines"), P.staged_candles_table(wh))
    assert rows_of(_no_clock(again)) == rows_of(_no_clock(got))


def test_staged_news_append_equals_full_staging(spark, small):
    got = P.run_incremental_stage_news(spark, small, CUTOFF)
    full = M.stage_news(read_source(spark, small, "raw_news"))
    assert rows_of(_no_clock(got)) == rows_of(_no_clock(full))


def test_enriched_news_equals_full_enrichment(spark, small):
    got = P.run_incremental_enrich_news(spark, small, CUTOFF)
    full = M.enrich_news(M.stage_news(read_source(spark, small, "raw_news")))
    assert rows_of(got) == rows_of(full)


def test_daily_refresh_recomputes_only_the_lookback(spark, small):
    got = P.run_incremental_daily_ohlcv(spark, small, CUTOFF)
    staged = M.stage_candles(read_source(spark, small, "raw_klines"))
    first = M.daily_ohlcv(staged.where(F.col("process_at") <= F.lit(CUTOFF)))
    latest = first.agg(F.max("trade_date")).first()[0]
    start = latest - timedelta(days=1)
    # Brute force: run-1 bars before the lookback, full bars from it on.
    expected = first.where(F.col("trade_date") < F.lit(start)).unionByName(
        M.daily_ohlcv(staged).where(F.col("trade_date") >= F.lit(start)))
    assert rows_of(got) == rows_of(expected)


def test_empty_first_run_means_a_full_load(spark, small):
    got = P.run_incremental_stage_candles(spark, small, datetime(2000, 1, 1))
    full = M.stage_candles(read_source(spark, small, "raw_klines"))
    assert got.count() == full.count()
