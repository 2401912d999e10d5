"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

Model jobs write their table to a fresh warehouse run folder, run that table's
declared checks (appending them to the check history) and return the written
table.  Analysis jobs build their inputs as lazy plans and write nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.operators import analysis as A
from tidemark.operators import diagnostics as D
from tidemark.operators import models as M
from tidemark.operators import quality as Q
from tidemark.operators.coverage import sentiment_words
from tidemark.plans.history import RunHistory
from tidemark.plans.layers import Layers
from tidemark.plans.warehouse import Warehouse

# Default clock of the freshness check: the end of the stored market span.
FRESHNESS_NOW = datetime(2025, 4, 1, 0, 0, 0)


def _built(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    layers = Layers.materialized(spark, source_dir)
    df = layers[name]
    layers.run_checks([name])
    return df


# -- models ---------------------------------------------------------------------------
def run_stage_candles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage raw candle envelopes into typed rows; write and check the staged table."""
    return _built(spark, source_dir, "stg_candles")


def run_stage_news(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage raw news envelopes; write and check the staged news table."""
    return _built(spark, source_dir, "stg_news")


def run_daily_ohlcv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily bars per symbol, written partitioned by day, then checked."""
    return _built(spark, source_dir, "daily_ohlcv")


def run_enrich_news(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched news with keyword sentiment; written and checked."""
    return _built(spark, source_dir, "news_enriched")


def run_market_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The market overview mart, rebuilt in full and checked."""
    return _built(spark, source_dir, "market_overview")


def run_news_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The news impact mart, rebuilt in full and checked."""
    return _built(spark, source_dir, "news_impact")


def run_rolling_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Moving averages, volatility and trend for every symbol-day."""
    return M.rolling_indicators(Layers(spark, source_dir)["daily_ohlcv"])


def run_sentiment_by_day_and_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Articles per publication day and sentiment class."""
    return M.sentiment_by_day_and_class(Layers(spark, source_dir)["news_enriched"])


def run_daily_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sentiment totals per publication day."""
    return M.daily_sentiment(Layers(spark, source_dir)["news_enriched"])


# -- analyses -------------------------------------------------------------------------
def _lazy(spark: SparkSession, source_dir: str) -> Layers:
    return Layers(spark, source_dir)


def run_latest_news(spark, source_dir):
    """The 1,000 newest enriched articles, ranked."""
    return A.latest_news(_lazy(spark, source_dir)["news_enriched"])


def run_sentiment_examples(spark, source_dir):
    """Up to three newest titles per class among the latest 20 articles."""
    return A.sentiment_examples(_lazy(spark, source_dir)["news_enriched"])


def _notebook_view(spark, source_dir, name):
    L = _lazy(spark, source_dir)
    return A.analysis_views(L["market_overview"], L["news_impact"], L["daily_ohlcv"])[name]


def run_analysis_views(spark, source_dir):
    """The notebook's news impact view, with neutral news derived."""
    return _notebook_view(spark, source_dir, "news_impact")


def run_notebook_market_view(spark, source_dir):
    """The market overview under the notebook's column names, newest first."""
    return _notebook_view(spark, source_dir, "market_overview")


def run_notebook_daily_view(spark, source_dir):
    """The daily bars under the notebook's column names, newest first."""
    return _notebook_view(spark, source_dir, "daily_agg")


def run_category_sentiment(spark, source_dir):
    """Articles per day and category, split by sentiment class."""
    return A.category_sentiment(_lazy(spark, source_dir)["news_enriched"])


def run_sentiment_words(spark, source_dir):
    """Words that give articles their sentiment, and how many articles hang on each."""
    return sentiment_words(_lazy(spark, source_dir)["news_enriched"])


def run_dataset_coverage(spark, source_dir):
    """Row counts, symbols and date ranges of the analysed tables."""
    L = Layers.materialized(spark, source_dir)
    return A.dataset_coverage({
        "daily_ohlcv": (L["daily_ohlcv"], "trade_date", "symbol"),
        "market_overview": (L["market_overview"], "last_update_date", "symbol"),
        "news_impact": (L["news_impact"], "analysis_date", "symbol"),
        "news_enriched": (L["news_enriched"], "pub_date_only", None),
    })


def run_market_snapshot(spark, source_dir):
    """Each symbol's latest state as shown on the dashboard."""
    return A.market_snapshot(_lazy(spark, source_dir)["market_overview"])


def run_volatility_risk(spark, source_dir):
    """Mean volatility and risk level per symbol."""
    return A.volatility_risk(_lazy(spark, source_dir)["market_overview"])


def run_trend_distribution(spark, source_dir):
    """Symbols per trend class."""
    return A.trend_distribution(_lazy(spark, source_dir)["market_overview"])


def run_sentiment_distribution(spark, source_dir):
    """Articles per sentiment class."""
    return A.sentiment_distribution(_lazy(spark, source_dir)["news_enriched"])


def run_daily_sentiment_pivot(spark, source_dir):
    """Class counts for the last ten days with news."""
    return A.daily_sentiment_pivot(_lazy(spark, source_dir)["news_enriched"])


def run_title_length_stats(spark, source_dir):
    """Box-plot statistics of title length per class."""
    titles = _lazy(spark, source_dir)["news_enriched"].select("sentiment", "title_length")
    # Read three times: for the quartiles, the whiskers and the outliers.
    return A.title_length_stats(Warehouse.for_run(spark).write(titles, "staging", "title_lengths"))


def run_sentiment_vs_price(spark, source_dir):
    """Mean sentiment score and price change per date."""
    return A.sentiment_vs_price(_lazy(spark, source_dir)["news_impact"])


def run_sentiment_price_fit(spark, source_dir):
    """Least-squares fit of price change on sentiment across dates."""
    return A.sentiment_price_fit(A.sentiment_vs_price(_lazy(spark, source_dir)["news_impact"]))


def run_agreement_summary(spark, source_dir):
    """Share of each sentiment-price agreement label."""
    return A.agreement_summary(_lazy(spark, source_dir)["news_impact"])


def run_candle_geometry(spark, source_dir):
    """Daily candlestick shapes for every symbol."""
    return A.candle_geometry(_lazy(spark, source_dir)["daily_ohlcv"])


def run_symbol_period_stats(spark, source_dir):
    """Whole-history statistics per symbol."""
    return A.symbol_period_stats(_lazy(spark, source_dir)["daily_ohlcv"])


def run_volume_stats(spark, source_dir):
    """Mean and peak daily volume per symbol."""
    return A.volume_stats(_lazy(spark, source_dir)["daily_ohlcv"])


def _features(spark, source_dir) -> DataFrame:
    L = Layers.materialized(spark, source_dir)
    return A.symbol_features(L["market_overview"], L["news_impact"])


def run_symbol_features(spark, source_dir):
    """Market and news features per symbol."""
    return _features(spark, source_dir)


def run_correlation_matrix(spark, source_dir):
    """Pearson correlations between the six symbol features."""
    return A.correlation_matrix(_features(spark, source_dir))


def run_notable_correlations(spark, source_dir):
    """Strong and moderate feature correlations."""
    return A.notable_correlations(A.correlation_matrix(_features(spark, source_dir)))


def run_close_price_series(spark, source_dir):
    """Daily close per symbol, all symbols."""
    return A.close_price_series(_lazy(spark, source_dir)["daily_ohlcv"])


def run_news_frequency(spark, source_dir):
    """Articles per publication day."""
    return A.news_frequency(_lazy(spark, source_dir)["news_enriched"])


def run_news_per_day(spark, source_dir):
    """Mean articles per day with news."""
    return A.news_per_day(_lazy(spark, source_dir)["news_enriched"])


def run_dashboard_summary(spark, source_dir):
    """Headline dashboard figures as one long table."""
    L = Layers.materialized(spark, source_dir)
    return A.dashboard_summary(L["market_overview"], L["news_enriched"], L["daily_ohlcv"])


# -- diagnostics ----------------------------------------------------------------------
# Load cut-off used by the diagnostic and incremental jobs: the middle of the span.
DEFAULT_CUTOFF = datetime(2025, 2, 15, 0, 0, 0)


def run_late_candles_missed(spark, source_dir, cutoff: datetime = DEFAULT_CUTOFF):
    """Candles loaded after the cut-off for days the one-day lookback no longer covers."""
    return D.late_candles_missed(Layers.materialized(spark, source_dir)["stg_candles"], cutoff)


def run_candle_key_collisions(spark, source_dir):
    """Candle times shared by several symbols, which a key without symbol would merge."""
    return D.candle_key_collisions(Layers(spark, source_dir)["kline_docs"])


def run_mixed_interval_days(spark, source_dir):
    """Symbol-days whose candles mix intervals."""
    return D.mixed_interval_days(_lazy(spark, source_dir)["stg_candles"])


# -- data quality ---------------------------------------------------------------------
def _record(layers: Layers, name: str, df: DataFrame) -> DataFrame:
    """Add a result table to the lasting check history and return what was written."""
    return RunHistory(layers.spark).record(df, name)


def run_not_null_violations(spark, source_dir):
    """The 36 declared not-null checks over all layers."""
    L = Layers.materialized(spark, source_dir)
    return _record(L, "not_null_history", Q.not_null_results(L.tables()))


def run_unique_violations(spark, source_dir):
    """Values repeated where the six uniqueness checks forbid it."""
    L = Layers.materialized(spark, source_dir)
    return _record(L, "unique_history", Q.unique_results(L.tables()))


def run_accepted_values_violations(spark, source_dir):
    """Values outside the four accepted lists."""
    L = Layers.materialized(spark, source_dir)
    return _record(L, "accepted_values_history", Q.accepted_results(L.tables()))


def run_relationship_violations(spark, source_dir):
    """Daily symbols missing from the staged candles."""
    L = Layers.materialized(spark, source_dir)
    return _record(L, "relationship_history",
                   Q.relationship_results(L.tables(["daily_ohlcv", "stg_candles"])))


def run_source_freshness(spark, source_dir, now: datetime = FRESHNESS_NOW):
    """Age of the newest load of each raw table."""
    L = Layers.materialized(spark, source_dir)
    return _record(L, "freshness_history", Q.source_freshness(
        L.tables(["raw_klines", "raw_news"]), F.lit(now).cast("timestamp_ntz")))


def run_layer_row_counts(spark, source_dir):
    """Rows of every table in every layer."""
    from tidemark.plans.warehouse import LAYERS
    L = Layers.materialized(spark, source_dir)
    frames = [L[n].agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(LAYERS[n]).alias("layer"), F.lit(n).alias("table_name"), "row_count")
              for n in LAYERS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def run_candle_revisions(spark, source_dir):
    """Candles stored more than once, with how their close changed."""
    return D.candle_revisions(Layers(spark, source_dir)["kline_docs"])


def run_storage_lag(spark, source_dir):
    """Per symbol and day, how late candles were stored and how many missed the lookback."""
    return D.storage_lag(Layers(spark, source_dir)["kline_docs"])
