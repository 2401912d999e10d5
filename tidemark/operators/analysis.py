"""Analyses behind the notebook's charts and printouts, as distributed queries.

Each function returns the table a chart or printout is drawn from.  Windows
without a partition key only ever see bounded inputs (top-k rows, one row per
calendar day, per symbol or per class); everything else is grouped by key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.functions.numbers import pearson

SENTIMENT_CLASSES = ["positive", "negative", "neutral"]
AGREEMENT_LABELS = ["positive_correlation", "negative_correlation", "no_correlation"]
# Symbol features used for correlation analysis, in their fixed order.
FEATURES = ["avg_price", "avg_volatility", "avg_volume", "avg_sentiment", "total_news", "avg_price_change"]
# Feature pairs always reported, whatever their strength.
ALWAYS_REPORTED = [("avg_price", "avg_sentiment"), ("avg_sentiment", "avg_price_change")]

__all__ = [
    "latest_news", "sentiment_examples", "analysis_views", "dataset_coverage", "market_snapshot",
    "volatility_risk", "trend_distribution", "sentiment_distribution", "daily_sentiment_pivot",
    "title_length_stats", "sentiment_vs_price", "sentiment_price_fit", "agreement_summary",
    "candle_geometry", "symbol_period_stats", "volume_stats", "symbol_features",
    "correlation_matrix", "notable_correlations", "close_price_series", "news_frequency",
    "news_per_day", "dashboard_summary",
]

def _all() -> Window:
    """One window over every row (used only on small, already aggregated tables)."""
    return Window.partitionBy()


def _newest_first() -> list[Column]:
    return [F.col("pub_date").desc_nulls_first(), F.col("news_id").asc_nulls_last()]


def latest_news(enriched: DataFrame, n: int = 1000) -> DataFrame:
    """The newest ``n`` articles (NULL dates first, ties by news_id), ranked 1..n.

    ``orderBy().limit()`` plans as a per-partition top-k, so only ``n`` rows per
    partition reach the final merge; the rank is numbered over those ``n`` rows.
    """
    top = enriched.select("news_id", "pub_date", "title", "source", "sentiment", "title_length") \
        .orderBy(*_newest_first()).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*_newest_first())).cast("int").alias("rank"),
                      "news_id", "pub_date", "title", "source", "sentiment", "title_length")


def sentiment_examples(enriched: DataFrame, recent: int = 20, k: int = 3, width: int = 80) -> DataFrame:
    """Up to ``k`` newest titles per class among the latest ``recent`` articles, cut to ``width``."""
    w = Window.partitionBy("sentiment").orderBy("rank")
    return (latest_news(enriched, recent).withColumn("class_rank", F.row_number().over(w).cast("int"))
            .where(F.col("class_rank") <= k)
            .select("sentiment", "class_rank", "news_id", "pub_date",
                    F.substring("title", 1, width).alias("title_short")))


def analysis_views(overview: DataFrame, impact: DataFrame, daily: DataFrame) -> dict[str, DataFrame]:
    """The notebook's three renamed, sorted projections of the marts and the daily table."""
    market = overview.select(
        "symbol", F.col("last_update_date").alias("date"), "current_price", "ma_7d", "ma_30d",
        "volatility_7d", "trend_indicator", F.col("volume_24h").alias("total_volume"), "trades_24h",
    ).orderBy(F.col("date").desc(), "symbol")
    news = impact.select(
        F.col("analysis_date").alias("date"), "symbol", F.col("news_count").alias("total_news"),
        "positive_news", "negative_news",
        (F.col("news_count") - F.col("positive_news") - F.col("negative_news")).alias("neutral_news"),
        F.col("sentiment_score").alias("avg_sentiment_score"),
        F.col("price_change_pct").alias("avg_price_change_pct"), "sentiment_price_correlation",
    ).orderBy(F.col("date").desc(), F.col("symbol").asc_nulls_first())
    bars = daily.select(
        "symbol", F.col("trade_date").alias("date"), F.col("daily_open").alias("open_price"),
        F.col("daily_close").alias("close_price"), F.col("daily_high").alias("high_price"),
        F.col("daily_low").alias("low_price"), F.col("daily_volume").alias("total_volume"),
        "price_change_pct",
    ).orderBy(F.col("date").desc(), "symbol")
    return {"market_overview": market, "news_impact": news, "daily_agg": bars}


def category_sentiment(news: DataFrame) -> DataFrame:
    """Articles per publication day and category, in total and by sentiment class.

    Categories are compared in lower case without white space at their ends; empty and NULL
    terms are ignored, and an article counts once in each of its categories.
    """
    named = F.transform("categories", lambda c: F.regexp_replace(F.lower(c), r"^[ \t\r\n]+|[ \t\r\n]+$", ""))
    terms = F.array_distinct(F.filter(named, lambda c: c != ""))
    count = lambda kind: F.count_if(F.col("sentiment") == kind).alias(kind)
    return (news.select("pub_date_only", "sentiment", F.explode(terms).alias("category"))
            .groupBy("pub_date_only", "category")
            .agg(F.count(F.lit(1)).alias("articles"), count("positive"), count("negative"), count("neutral")))


def dataset_coverage(tables: dict[str, tuple[DataFrame, str, str | None]]) -> DataFrame:
    """Row count, distinct symbols and date range per table.

    ``tables`` maps a name to (frame, date column, symbol column or None).
    """
    frames = []
    for name, (df, date_col, sym_col) in tables.items():
        syms = F.count_distinct(sym_col) if sym_col else F.lit(None).cast("bigint")
        frames.append(df.agg(F.count(F.lit(1)).alias("row_count"), syms.alias("distinct_symbols"),
                             F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date"))
                      .select(F.lit(name).alias("table_name"), "row_count", "distinct_symbols",
                              "first_date", "last_date"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def market_snapshot(overview: DataFrame) -> DataFrame:
    """Latest row per symbol with price, averages, volatility and trend."""
    w = Window.partitionBy("symbol").orderBy(F.col("last_update_date").desc())
    return (overview.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select("symbol", "last_update_date", "current_price", "ma_7d", "ma_30d",
                    "volatility_7d", "trend_indicator"))


def volatility_risk(overview: DataFrame, high: float = 0.05, medium: float = 0.03) -> DataFrame:
    """Mean volatility per symbol with a risk level; volatility is in percentage points.

    The default thresholds read like fractions, so nearly every symbol is ``high``;
    they are parameters for that reason.  A missing mean is ``low``.
    """
    g = overview.groupBy("symbol").agg(F.avg(F.col("volatility_7d").cast("double")).alias("avg_volatility"))
    level = (F.when(F.col("avg_volatility") > high, "high")
             .when(F.col("avg_volatility") > medium, "medium").otherwise("low"))
    rank = F.row_number().over(Window.orderBy(F.col("avg_volatility").desc_nulls_last(), "symbol"))
    return g.select(rank.cast("int").alias("rank"), "symbol", "avg_volatility", level.alias("risk_level"))


def _distribution(df: DataFrame, col: str, count_name: str, share_name: str, scale: float) -> DataFrame:
    g = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    share = F.col(count_name) * F.lit(scale) / F.sum(count_name).over(_all())
    return g.select(col, count_name, share.cast("double").alias(share_name))


def trend_distribution(overview: DataFrame) -> DataFrame:
    """Symbols per trend class and their share (fractions adding to 1)."""
    return _distribution(overview, "trend_indicator", "symbols", "share", 1.0)


def sentiment_distribution(enriched: DataFrame) -> DataFrame:
    """Articles per sentiment class and their percentage of all articles."""
    return _distribution(enriched, "sentiment", "articles", "percentage", 100.0)


def daily_sentiment_pivot(enriched: DataFrame, days: int = 10) -> DataFrame:
    """Class counts for the latest ``days`` days that have news, zero-filled."""
    p = (enriched.where(F.col("pub_date_only").isNotNull()).groupBy("pub_date_only")
         .pivot("sentiment", SENTIMENT_CLASSES).count().fillna(0, SENTIMENT_CLASSES))
    return (p.orderBy(F.col("pub_date_only").desc()).limit(days)
            .select("pub_date_only", *[F.col(c).cast("bigint").alias(c) for c in SENTIMENT_CLASSES]))


def title_length_stats(enriched: DataFrame) -> DataFrame:
    """Box-plot statistics of title length per class.

    Works on a (class, length) frequency table: quartiles use the exact,
    linearly interpolated ``percentile`` with frequencies, and whiskers and
    outliers are read from the same small table.  No class is ever gathered row
    by row, however many articles it has.
    """
    freq = (enriched.where(F.col("title_length").isNotNull())
            .groupBy("sentiment", "title_length").agg(F.count(F.lit(1)).alias("freq")))
    q = F.percentile("title_length", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("freq"))
    stats = freq.groupBy("sentiment").agg(F.sum("freq").cast("bigint").alias("n"), q.alias("_q"))
    stats = stats.select("sentiment", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                         F.col("_q")[2].alias("q3"))
    stats = stats.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    # One stats row per class: a join with a frame of at most one row per class value.
    j = freq.join(F.broadcast(stats), "sentiment")
    inside = (F.col("title_length") >= lo) & (F.col("title_length") <= hi)
    w = j.groupBy("sentiment").agg(
        F.min(F.when(F.col("title_length") >= lo, F.col("title_length"))).alias("lower_whisker"),
        F.max(F.when(F.col("title_length") <= hi, F.col("title_length"))).alias("upper_whisker"),
        F.sum(F.when(~inside, F.col("freq")).otherwise(0)).cast("bigint").alias("outliers"))
    return stats.join(w, "sentiment").select(
        "sentiment", "n", "q1", "median", "q3", "iqr",
        F.col("lower_whisker").cast("int"), F.col("upper_whisker").cast("int"), "outliers")


def sentiment_vs_price(impact: DataFrame) -> DataFrame:
    """Per date: rows, mean sentiment score (all rows) and mean non-null price change."""
    return impact.groupBy("analysis_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("sentiment_score").cast("double")).alias("avg_sentiment_score"),
        F.avg(F.col("price_change_pct").cast("double")).alias("avg_price_change_pct"))


def sentiment_price_fit(points: DataFrame) -> DataFrame:
    """Least-squares line of mean price change on mean score over dates with both.

    One point per calendar day, so the unpartitioned window that spreads the fit
    to every point sees a bounded input.  Undefined fits (fewer than two points,
    constant x) give NULL slope, intercept and fitted values, never an error.
    """
    p = points.where(F.col("avg_sentiment_score").isNotNull() & F.col("avg_price_change_pct").isNotNull()) \
        .select("analysis_date", F.col("avg_sentiment_score").alias("x"), F.col("avg_price_change_pct").alias("y"))
    x, y = F.col("x"), F.col("y")
    sums = p.select("analysis_date", "x", "y",
                    F.regr_sxy(y, x).over(_all()).alias("_sxy"), F.regr_sxx(y, x).over(_all()).alias("_sxx"),
                    F.avg(x).over(_all()).alias("_mx"), F.avg(y).over(_all()).alias("_my"),
                    F.count(F.lit(1)).over(_all()).alias("n_points"))
    slope = F.when(F.col("n_points") >= 2, F.try_divide(F.col("_sxy"), F.col("_sxx")))
    out = sums.withColumn("slope", slope).withColumn(
        "intercept", F.col("_my") - F.col("slope") * F.col("_mx"))
    return out.select("analysis_date", "x", "y", (F.col("intercept") + F.col("slope") * x).alias("fitted"),
                      "slope", "intercept", "n_points")


def agreement_summary(impact: DataFrame) -> DataFrame:
    """Rows and share of each agreement label (all three listed) and whether sentiment tracks price."""
    labels = impact.sparkSession.createDataFrame([(x,) for x in AGREEMENT_LABELS],
                                                 "sentiment_price_correlation string")
    counts = impact.groupBy("sentiment_price_correlation").agg(F.count(F.lit(1)).alias("rows"))
    j = labels.join(counts, "sentiment_price_correlation", "left").fillna(0, ["rows"])
    total = F.sum("rows").over(_all())
    share = F.when(total > 0, F.col("rows") / total).otherwise(F.lit(0.0))
    j = j.select("sentiment_price_correlation", F.col("rows").cast("bigint").alias("rows"),
                 share.cast("double").alias("share"))
    pos = F.max(F.when(F.col("sentiment_price_correlation") == "positive_correlation", F.col("share"))).over(_all())
    return j.withColumn("tracks_price", F.coalesce(pos > 0.5, F.lit(False)))


def candle_geometry(daily: DataFrame) -> DataFrame:
    """Daily candlestick shapes for every symbol, numbered by day."""
    o, c = F.col("daily_open"), F.col("daily_close")
    w = Window.partitionBy("symbol").orderBy("trade_date")
    return daily.select(
        "symbol", "trade_date", F.row_number().over(w).cast("int").alias("position"),
        F.when(c >= o, "up").otherwise("down").alias("direction"),
        F.least(o, c).cast("decimal(20,8)").alias("body_base"),
        F.abs(c - o).cast("decimal(20,8)").alias("body_height"),
        F.col("daily_low").alias("wick_low"), F.col("daily_high").alias("wick_high"),
        F.col("daily_volume").alias("volume"))


def symbol_period_stats(daily: DataFrame) -> DataFrame:
    """Whole-history statistics per symbol in one aggregation."""
    pct = F.col("price_change_pct")
    g = daily.groupBy("symbol").agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
        F.count(F.lit(1)).alias("days"), F.min("daily_low").alias("lowest_low"),
        F.max("daily_high").alias("highest_high"),
        F.max_by("daily_close", "trade_date").alias("last_close"),
        F.count_if(F.col("daily_close") >= F.col("daily_open")).alias("up_days"),
        F.max(pct).alias("best_change_pct"), F.min(pct).alias("worst_change_pct"),
        F.avg(F.abs(pct).cast("double")).alias("mean_abs_change_pct"))
    return g.select(
        "symbol", "first_date", "last_date", "days", "lowest_low", "highest_high", "last_close",
        "up_days", (F.col("days") - F.col("up_days")).alias("down_days"),
        (F.col("up_days") / F.col("days")).cast("double").alias("up_share"),
        ((F.col("days") - F.col("up_days")) / F.col("days")).cast("double").alias("down_share"),
        "best_change_pct", "worst_change_pct", "mean_abs_change_pct")


def volume_stats(daily: DataFrame) -> DataFrame:
    """Mean and peak daily volume per symbol, with the earliest date of the peak."""
    v = F.col("daily_volume")
    peak_key = F.when(v.isNotNull(), F.struct((-v).alias("neg_volume"), F.col("trade_date").alias("d")))
    return daily.groupBy("symbol").agg(
        F.avg(v.cast("double")).alias("avg_volume"), F.max(v).alias("max_volume"),
        F.min_by(F.when(v.isNotNull(), F.col("trade_date")), peak_key).alias("max_volume_date"))


def symbol_features(overview: DataFrame, impact: DataFrame) -> DataFrame:
    """Market features per symbol joined with news features per symbol."""
    market = overview.groupBy("symbol").agg(
        F.avg(F.col("current_price").cast("double")).alias("avg_price"),
        F.avg(F.col("volatility_7d").cast("double")).alias("avg_volatility"),
        F.avg(F.col("volume_24h").cast("double")).alias("avg_volume"))
    news = impact.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.avg(F.col("sentiment_score").cast("double")).alias("avg_sentiment"),
        F.sum("news_count").cast("bigint").alias("total_news"),
        F.avg(F.col("price_change_pct").cast("double")).alias("avg_price_change"))
    return market.join(news, "symbol", "inner").select("symbol", *FEATURES)


def correlation_matrix(features: DataFrame, cols: list[str] = FEATURES) -> DataFrame:
    """Pearson r and complete-pair count for every ordered pair of feature columns.

    One aggregation computes each unordered pair once; undefined correlations
    (fewer than two pairs, a constant column) are NULL rather than an error.
    """
    x = {c: F.col(c).cast("double") for c in cols}
    aggs, rows = [], []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            key = f"p{i}_{j}"
            both = x[a].isNotNull() & x[b].isNotNull()
            aggs += [pearson(x[a], x[b]).alias(f"r_{key}"), F.count_if(both).alias(f"n_{key}")]
    wide = features.agg(*aggs)
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            key = f"p{min(i, j)}_{max(i, j)}"
            r = F.col(f"r_{key}")
            if i == j:
                r = F.when(r.isNotNull(), F.lit(1.0))
            rows.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                                 F.col(f"n_{key}").alias("pairs"), r.cast("double").alias("r")))
    return wide.select(F.explode(F.array(*rows)).alias("m")).select("m.*")


def notable_correlations(matrix: DataFrame, cols: list[str] = FEATURES,
                         strong: float = 0.5, moderate: float = 0.3) -> DataFrame:
    """Upper-triangle pairs that are strong or moderate, plus the always-reported pairs."""
    order = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    a_i, b_i = order[F.col("feature_a")], order[F.col("feature_b")]
    ar = F.abs(F.col("r"))
    strength = (F.when(ar > strong, "strong").when(ar > moderate, "moderate").otherwise("weak"))
    always = reduce(lambda p, q: p | q, [(F.col("feature_a") == a) & (F.col("feature_b") == b)
                                         for a, b in ALWAYS_REPORTED])
    return (matrix.where(a_i < b_i).withColumn("strength", strength)
            .where(F.col("strength").isin("strong", "moderate") | always)
            .select("feature_a", "feature_b", "r", "strength"))


def close_price_series(daily: DataFrame, max_symbols: int | None = None) -> DataFrame:
    """Daily close per symbol; with ``max_symbols`` only the first symbols by latest date, then name."""
    series = daily.select("symbol", "trade_date", "daily_close")
    if max_symbols is None:
        return series
    top = (daily.groupBy("symbol").agg(F.max("trade_date").alias("_last"))
           .orderBy(F.col("_last").desc(), "symbol").limit(max_symbols).select("symbol"))
    # ``top`` holds at most ``max_symbols`` rows, so broadcasting it is bounded.
    return series.join(F.broadcast(top), "symbol", "left_semi")


def news_frequency(enriched: DataFrame, last: int | None = None) -> DataFrame:
    """Articles per publication day; optionally only the latest ``last`` days."""
    g = enriched.where(F.col("pub_date_only").isNotNull()).groupBy("pub_date_only") \
        .agg(F.count(F.lit(1)).alias("articles"))
    if last is not None:
        g = g.orderBy(F.col("pub_date_only").desc()).limit(last)
    return g


def news_per_day(enriched: DataFrame) -> DataFrame:
    """Articles divided by the number of days that have news."""
    g = enriched.agg(F.count(F.lit(1)).alias("articles"),
                     F.count_distinct("pub_date_only").alias("days_with_news"))
    return g.select("articles", "days_with_news",
                    F.try_divide(F.col("articles").cast("double"), F.col("days_with_news")).alias("news_per_day"))


def dashboard_summary(overview: DataFrame, enriched: DataFrame, daily: DataFrame) -> DataFrame:
    """Headline figures as one long table of (section, key, metric, value) text rows."""
    def kv(df: DataFrame, section: str, key: Column, metrics: dict[str, Column]) -> DataFrame:
        rows = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), v.cast("string").alias("value"))
                                   for m, v in metrics.items()])).alias("kv")
        return df.select(F.lit(section).alias("section"), key.cast("string").alias("key"), rows) \
            .select("section", "key", "kv.metric", "kv.value")

    cov = daily.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("symbol").alias("symbols"),
                    F.min("trade_date").alias("first"), F.max("trade_date").alias("last"))
    coverage = kv(cov, "trading_data", F.lit("daily_ohlcv"),
                  {"trading_days": F.col("rows"), "symbols": F.col("symbols"),
                   "first_date": F.col("first"), "last_date": F.col("last")})
    snap = market_snapshot(overview)
    market = kv(snap, "market_overview", F.col("symbol"),
                {"current_price": F.col("current_price"), "trend": F.col("trend_indicator"),
                 "volatility_7d": F.col("volatility_7d"), "last_update_date": F.col("last_update_date")})
    dist = sentiment_distribution(enriched)
    sent = kv(dist, "news_sentiment", F.col("sentiment"),
              {"articles": F.col("articles"), "percentage": F.round(F.col("percentage"), 1)})
    return coverage.unionByName(market).unionByName(sent)
