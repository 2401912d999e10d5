"""Declared checks find planted violations, and errors block the next layer."""

from pyspark.sql import functions as F

from tidemark.operators import quality as Q
from tidemark.plans.layers import Layers
from tidemark.plans.monitoring import quality_results, transform_cycle


def test_planted_violations_are_found(spark, small):
    layers = Layers(spark, small)
    tables = layers.tables(["stg_candles", "daily_ohlcv", "news_enriched"])
    bad_news = tables["news_enriched"].limit(3).withColumn("sentiment", F.lit("angry")).unionByName(
        tables["news_enriched"].limit(1).withColumn("pub_date", F.lit(None)))
    bad_daily = tables["daily_ohlcv"].limit(1).withColumn("symbol", F.lit("NOPEUSDT"))
    checks = {"news_enriched": tables["news_enriched"].unionByName(bad_news),
              "daily_ohlcv": tables["daily_ohlcv"].unionByName(bad_daily),
              "stg_candles": tables["stg_candles"]}
    summary = {(r["check_type"], r["table_name"], r["column_name"]): r
               for r in Q.check_summary(checks, only=["news_enriched", "daily_ohlcv"]).collect()}
    assert summary[("accepted_values", "news_enriched", "sentiment")]["failures"] == 3
    assert summary[("not_null", "news_enriched", "pub_date")]["failures"] == 1
    assert summary[("unique", "news_enriched", "news_id")]["failures"] >= 3
    assert summary[("relationship", "daily_ohlcv", "symbol")]["failures"] == 1
    assert summary[("not_null", "daily_ohlcv", "symbol")]["status"] == "pass"


def test_report_lists_all_57_declared_checks_with_a_gate(spark, small):
    layers = Layers(spark, small)
    names = ["raw_klines", "raw_news", "stg_candles", "stg_news", "daily_ohlcv",
             "news_enriched", "market_overview", "news_impact"]
    report = quality_results(layers.tables(names), names).collect()
    assert len(report) == 57
    assert sum(r["severity"] == "warn" for r in report) == 10
    errored = sum(r["status"] == "error" for r in report)
    assert all(r["errored"] == errored for r in report)
    assert all(r["next_layer_may_run"] == (errored == 0) for r in report)


def test_cycle_stops_after_a_layer_with_errors(spark, small):
    # The stored candles include an interval outside the accepted list, an error.
    out = transform_cycle(Layers.materialized(spark, small)).collect()
    steps = {(r["step"], r["step_status"]) for r in out}
    assert (1, "blocked") in steps and (2, "skipped") in steps and (3, "skipped") in steps
