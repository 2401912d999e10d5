"""Hand-worked cases of reloads, unreadable tables, constant series, undated values and odd payloads."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tidemark.operators import analysis as A
from tidemark.operators import anomalies as An
from tidemark.operators.quality import source_freshness
from tidemark.plans import incremental as P
from tidemark.plans import jobs
from tidemark.plans.layers import Layers
from tidemark.plans.warehouse import Warehouse
from tidemark.sources import feeds as Fd
from tidemark.sources.tables import read_source


def test_a_reload_of_every_row_keeps_one_row_per_id(spark, small, scratch):
    wh = Warehouse(spark, scratch)
    raw = read_source(spark, small, "raw_klines")
    later = raw.withColumn("process_at", F.lit(datetime(2026, 1, 1)))
    P.update_staged_candles(raw, P.staged_candles_table(wh))
    got = P.update_staged_candles(later, P.staged_candles_table(wh))
    assert got.count() == got.select("binance_id").distinct().count() == raw.select("id").distinct().count()
    news = read_source(spark, small, "raw_news")
    for rows in (news, news.withColumn("process_at", F.lit(datetime(2026, 1, 1)))):
        got = P.update_enriched_news(P.M.stage_news(rows), P.enriched_news_table(wh))
    assert got.count() == got.select("news_id").distinct().count() == news.select("id").distinct().count()


def test_an_unreadable_table_stops_the_run_and_stays(spark, small, scratch):
    wh = Warehouse(spark, scratch)
    path = Path(wh.path("stg", "stg_candles"))
    for folder in ("load_date=2025-01-01", "other=1"):  # partition columns that do not agree
        (path / folder).mkdir(parents=True)
        spark.range(1).coalesce(1).write.mode("overwrite").parquet(str(path / folder))
    before = sorted(map(str, path.rglob("*")))
    with pytest.raises(Exception) as raised:
        P.update_staged_candles(read_source(spark, small, "raw_klines"), P.staged_candles_table(wh))
    assert not isinstance(raised.value, AnalysisException) or raised.value.getCondition() != "UNABLE_TO_INFER_SCHEMA"
    assert sorted(map(str, path.rglob("*"))) == before


def test_daily_bars_have_a_folder_per_day(spark, small):
    layers = Layers.materialized(spark, small)
    days = {r[0] for r in layers["daily_ohlcv"].select("trade_date").distinct().collect()}
    path = Path(layers.warehouse.path("ods", "daily_ohlcv").removeprefix("file:"))
    assert {f.name for f in path.glob("trade_date=*")} == {f"trade_date={d}" for d in days}


def test_constant_fractions_are_no_anomaly_and_undated_values_get_every_day(spark):
    days = [date(2025, 1, 1) + timedelta(days=i) for i in range(20)]
    series = spark.createDataFrame([("a", d, 0.1) for d in days], "k string, bucket date, v double")
    assert {r.is_anomaly for r in An.score(series, ["k"], "v").collect()} == {False}
    rows = spark.createDataFrame([(d, "a") for d in days] + [(None, "b")], "day date, source string")
    got = An.dimension_series(rows, ["source"], F.col("day")).where("dimension_value = 'b'").collect()
    assert [r.row_count for r in got] == [0] * 20


def test_feeds_end_with_their_root_and_dates_may_have_white_space(spark):
    item = "<item><guid>g</guid><pubDate>\n\tMon, 06 Jan 2025 10:00:00 +0200 \n</pubDate></item>"
    feed = f"<rss><channel>{item}</channel></rss>"
    tails = {1: "", 2: "junk", 3: "<b>", 4: " \n<!-- </rss> end --> <?x y?>"}
    rows = [(i, datetime(2025, 2, 1), "s", feed + tail) for i, tail in tails.items()]
    parsed = Fd.parse_feed_payloads(spark.createDataFrame(rows, "payload_id long, fetched_at timestamp_ntz, source string, body string"))
    assert {r.payload_id: r.reason for r in parsed.collect()} == {1: None, 2: "malformed_xml", 3: "malformed_xml", 4: None}
    assert {r.pub_date for r in Fd.normalize_pub_date(Fd.feed_items(parsed)).collect()} == {datetime(2025, 1, 6, 8)}


def test_age_is_rounded_down(spark):
    table = spark.createDataFrame([(datetime(2025, 1, 1, 0, 0, 1, 500_000),)], "process_at timestamp_ntz")
    now = F.lit(datetime(2025, 1, 1)).cast("timestamp_ntz")
    assert source_freshness({"t": table}, now).first().age_seconds == -2


def test_notebook_views_and_categories(spark, small):
    assert jobs.run_notebook_market_view(spark, small).columns == [
        "symbol", "date", "current_price", "ma_7d", "ma_30d", "volatility_7d", "trend_indicator", "total_volume", "trades_24h"]
    assert jobs.run_notebook_daily_view(spark, small).columns == [
        "symbol", "date", "open_price", "close_price", "high_price", "low_price", "total_volume", "price_change_pct"]
    assert jobs.run_analysis_views(spark, small).where("neutral_news <> total_news - positive_news - negative_news").isEmpty()
    day = date(2025, 1, 1)
    news = spark.createDataFrame(
        [(day, "positive", ["Markets", " markets\n", "", None]), (day, "neutral", ["markets", "btc"]), (None, "negative", ["btc"]), (day, "neutral", [])],
        "pub_date_only date, sentiment string, categories array<string>")
    assert {tuple(r) for r in A.category_sentiment(news).collect()} == {
        (day, "markets", 2, 1, 0, 1), (day, "btc", 1, 0, 0, 1), (None, "btc", 1, 0, 1, 0)}


def test_documents_without_a_storage_time_get_one(spark, scratch):
    from tidemark.plans.ingest import DocumentCollection
    from tidemark.sources.schemas import NEWS_DOC
    known = datetime(2025, 1, 2)
    rows = [("a", "g", "s", "t", "l", "d", known, [], None), ("b", "h", "s", "t", "l", "d", known, [], known)]
    collection = DocumentCollection(Warehouse(spark, scratch), "news_docs", NEWS_DOC)
    collection.append(spark.createDataFrame(rows, NEWS_DOC), datetime(2025, 3, 1))
    assert {r._id: r.created_at for r in collection.read().collect()} == {"a": datetime(2025, 3, 1), "b": known}


def test_a_run_checks_the_rows_it_changed(spark, small, scratch):
    table = P.staged_news_table(Warehouse(spark, scratch))
    news = P.M.stage_news(read_source(spark, small, "raw_news"))
    table.create(news)
    assert table.changed().count() == news.count()
    some = news.orderBy("news_id").limit(3)
    table.append(some.union(some.limit(1).withColumn("news_id", F.lit(None).cast("string"))))
    got = [r.news_id for r in table.changed().collect()]
    assert len(got) == 7 and got.count(None) == 1 and len(set(got)) == 4


@pytest.mark.parametrize("job", [jobs.run_rolling_indicators, jobs.run_news_frequency, jobs.run_sentiment_vs_price, jobs.run_mixed_interval_days])
def test_each_scan_parses_its_text_once(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == plan.count("Relation [")
