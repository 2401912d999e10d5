"""Declared data-quality checks over the pipeline tables.

Each check returns a DataFrame of violations or scores, never a Python value,
so it runs distributed and can be appended to a history table.  A table's
not-null checks share one aggregation pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

# Candle lengths the exchange accepts.
INTERVALS = ["1m", "5m", "15m", "1h", "4h", "1d"]
SENTIMENTS = ["positive", "negative", "neutral"]
TRENDS = ["uptrend", "downtrend", "sideways"]
AGREEMENT = ["positive_correlation", "negative_correlation", "no_correlation"]

# Declared not-null checks (36 columns over eight tables).
NOT_NULL = {
    "raw_klines": ["id", "process_at", "data"],
    "raw_news": ["id", "process_at", "data"],
    "stg_candles": ["binance_id", "symbol", "interval", "open_time", "close_time", "open_price",
                    "high_price", "low_price", "close_price", "volume", "process_at"],
    "stg_news": ["news_id", "guid", "source", "title", "link", "pub_date", "process_at"],
    "daily_ohlcv": ["symbol", "trade_date", "daily_open", "daily_close", "daily_volume"],
    "news_enriched": ["news_id", "pub_date", "sentiment"],
    "market_overview": ["symbol", "current_price", "trend_indicator"],
    "news_impact": ["analysis_date"],
}
# Declared uniqueness checks.
UNIQUE = [("raw_klines", "id"), ("raw_news", "id"), ("stg_candles", "binance_id"),
          ("stg_news", "news_id"), ("news_enriched", "news_id"), ("market_overview", "symbol")]
# Declared accepted-value checks.
ACCEPTED = [("stg_candles", "interval", INTERVALS), ("news_enriched", "sentiment", SENTIMENTS),
            ("market_overview", "trend_indicator", TRENDS),
            ("news_impact", "sentiment_price_correlation", AGREEMENT)]
# Declared relationship: child table, column, parent table, column.
RELATIONSHIPS = [("daily_ohlcv", "symbol", "stg_candles", "symbol")]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(df: DataFrame, table_name: str, cols: list[str]) -> DataFrame:
    """NULL count per column: one pass over the table, then unpivoted to rows."""
    aggs = [F.count(F.lit(1)).alias("row_count")] + [
        F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
        for i, c in enumerate(cols)])).alias("r")
    return wide.select(F.lit(table_name).alias("table_name"), "row_count", rows).select(
        "table_name", "r.column_name", "row_count", "r.null_count",
        F.when(F.col("r.null_count") == 0, "pass").otherwise("error").alias("status"))


def check_unique(df: DataFrame, table_name: str, col: str) -> DataFrame:
    """Every non-null value that occurs in more than one row (partial counts per key)."""
    return (df.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
            .select(F.lit(table_name).alias("table_name"), F.lit(col).alias("column_name"),
                    "value", "occurrences"))


def check_accepted_values(df: DataFrame, table_name: str, col: str, values: list[str]) -> DataFrame:
    """Rows per non-null value outside the accepted list (exact comparison)."""
    c = F.col(col)
    return (df.where(c.isNotNull() & ~c.isin(values)).groupBy(c.cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table_name).alias("table_name"), F.lit(col).alias("column_name"),
                    "value", "rows"))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-null child keys with no equal parent key, with their row counts."""
    keys = child.where(F.col(col).isNotNull()).groupBy(F.col(col).alias(col)).agg(
        F.count(F.lit(1)).alias("rows"))
    parents = parent.select(F.col(field).alias(col)).where(F.col(col).isNotNull()).distinct()
    return keys.join(parents, col, "left_anti")


def not_null_results(tables: dict[str, DataFrame], only: list[str] | None = None) -> DataFrame:
    names = [t for t in NOT_NULL if only is None or t in only]
    return _union([check_not_null(tables[t], t, NOT_NULL[t]) for t in names])


def unique_results(tables: dict[str, DataFrame], only: list[str] | None = None) -> DataFrame:
    return _union([check_unique(tables[t], t, c) for t, c in UNIQUE if only is None or t in only])


def accepted_results(tables: dict[str, DataFrame], only: list[str] | None = None) -> DataFrame:
    return _union([check_accepted_values(tables[t], t, c, v) for t, c, v in ACCEPTED
                   if only is None or t in only])


def relationship_results(tables: dict[str, DataFrame]) -> DataFrame:
    child, col, parent, field = RELATIONSHIPS[0]
    return check_relationship(tables[child], col, tables[parent], field)


def source_freshness(tables: dict[str, DataFrame], now: Column, column: str = "process_at",
                     warn_hours: int = 12, error_hours: int = 24) -> DataFrame:
    """Age of the newest load per table: pass, warn past 12 h, error past 24 h or when empty."""
    frames = []
    for name, df in tables.items():
        frames.append(df.agg(F.max(column).alias("max_process_at"))
                      .select(F.lit(name).alias("table_name"), "max_process_at"))
    # Whole seconds, rounded down: a load later than the clock has a negative age.
    age = F.floor(F.timestamp_diff("MICROSECOND", F.col("max_process_at"), now) / F.lit(1_000_000).cast("decimal(10,0)")).cast("bigint")
    return _union(frames).select(
        "table_name", "max_process_at", age.alias("age_seconds"),
        F.when(F.col("max_process_at").isNull(), "error")
        .when(age > error_hours * 3600, "error")
        .when(age > warn_hours * 3600, "warn").otherwise("pass").alias("status"))


def single_pass_checks(df: DataFrame, table_name: str, not_null: list[str],
                       accepted: list[tuple[str, list[str]]]) -> DataFrame:
    """Failure counts of a table's not-null and accepted-value checks from one aggregation."""
    specs = [("not_null", c, F.count_if(F.col(c).isNull())) for c in not_null]
    specs += [("accepted_values", c, F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(v)))
              for c, v in accepted]
    wide = df.agg(*[e.cast("bigint").alias(f"f{i}") for i, (_, _, e) in enumerate(specs)])
    cells = F.explode(F.array(*[
        F.struct(F.lit(kind).alias("check_type"), F.lit(c).alias("column_name"),
                 F.col(f"f{i}").alias("failures"))
        for i, (kind, c, _) in enumerate(specs)])).alias("r")
    return wide.select(cells).select(
        "r.check_type", F.lit(table_name).alias("table_name"), "r.column_name", "r.failures")


def check_summary(tables: dict[str, DataFrame], only: list[str] | None = None) -> DataFrame:
    """One row per declared constraint check on the given tables: failures and status.

    ``only`` limits the checks to some tables (the checks of one layer).  The
    relationship check runs when both of its tables are present.
    """
    present = [t for t in NOT_NULL if t in tables and (only is None or t in only)]
    # Not-null and accepted-value checks of a table share one scan.
    parts = [single_pass_checks(tables[t], t, NOT_NULL[t],
                                [(c, v) for tt, c, v in ACCEPTED if tt == t]) for t in present]
    nn = parts[0]
    uq = [(t, c) for t, c in UNIQUE if t in present]
    for t, c in uq:
        parts.append(check_unique(tables[t], t, c).groupBy("table_name", "column_name").agg(
            F.count(F.lit(1)).alias("failures")).select(
            F.lit("unique").alias("check_type"), "table_name", "column_name", "failures"))
    child, col, parent, _ = RELATIONSHIPS[0]
    if child in present and parent in tables:
        parts.append(relationship_results(tables).agg(F.sum("rows").alias("failures")).select(
            F.lit("relationship").alias("check_type"), F.lit(child).alias("table_name"),
            F.lit(col).alias("column_name"), "failures"))
    # Checks that found nothing produce no violation rows; list every declared check.
    declared = [("not_null", t, c) for t in present for c in NOT_NULL[t]]
    declared += [("unique", t, c) for t, c in uq]
    declared += [("accepted_values", t, c) for t, c, _ in ACCEPTED if t in present]
    if child in present and parent in tables:
        declared.append(("relationship", child, col))
    spark = nn.sparkSession
    base = spark.createDataFrame(declared, "check_type string, table_name string, column_name string")
    found = _union(parts).groupBy("check_type", "table_name", "column_name").agg(
        F.sum("failures").cast("bigint").alias("failures"))
    return (base.join(found, ["check_type", "table_name", "column_name"], "left")
            .select("check_type", "table_name", "column_name",
                    F.coalesce("failures", F.lit(0).cast("bigint")).alias("failures"),
                    F.lit("error").alias("severity"))
            .withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("error")))
