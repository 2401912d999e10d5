"""How risky symbols are to hold: falls from their highs, and which of them move together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tidemark.functions.numbers import pearson

# Changes this close to each other count as equal, so their correlation is undefined.
EQUAL_CHANGES = 1e-12


def drawdowns(daily: DataFrame) -> DataFrame:
    """Every fall of a symbol from its highest close so far, until a close makes it good.

    Each close at or above all earlier ones opens a group that holds the lower closes after it;
    groups of one row are no falls.  Days without a close are ignored.
    """
    days = Window.partitionBy("symbol").orderBy("trade_date")
    at_high = F.col("daily_close") >= F.max("daily_close").over(days)
    rows = daily.where("daily_close IS NOT NULL").select("symbol", "trade_date", "daily_close", at_high.cast("int").alias("high"))
    rows = rows.select("*", F.sum("high").over(days).alias("highs"))
    low = F.struct("daily_close", "trade_date")
    falls = rows.groupBy("symbol", "highs").agg(
        F.min("trade_date").alias("peak_date"), F.max("daily_close").alias("peak_close"),
        F.min(F.when(F.col("high") == 0, low)).alias("trough"))
    recovered = F.lead("peak_date").over(Window.partitionBy("symbol").orderBy("highs"))
    peak = F.col("peak_close").cast("double")
    return falls.select("*", recovered.alias("recovered_date")).where("trough IS NOT NULL").select(
        "symbol", "peak_date", "peak_close", F.col("trough.trade_date").alias("trough_date"), F.col("trough.daily_close").alias("trough_close"),
        "recovered_date", F.try_divide(100 * (F.col("peak_close") - F.col("trough.daily_close")).cast("double"), peak).alias("drawdown_pct"))


def daily_changes(daily: DataFrame) -> DataFrame:
    """Each symbol's change since the calendar day before; days after a gap or a close of 0 have none."""
    days = Window.partitionBy("symbol").orderBy("trade_date")
    before = F.when(F.lag("trade_date").over(days) == F.date_sub("trade_date", 1), F.lag("daily_close").over(days))
    change = F.try_divide(F.col("daily_close").cast("double"), before.cast("double")) - 1
    return daily.select("symbol", "trade_date", change.alias("change")).where("change IS NOT NULL")


def symbol_correlation(daily: DataFrame, min_days: int = 2) -> DataFrame:
    """Correlation of two symbols' daily changes, for every pair with enough days in common.

    The result has a row per pair, so symbols meet day by day, and each day's meetings are
    added up before they are sent on.
    """
    changes = daily_changes(daily)
    a = changes.select(F.col("symbol").alias("symbol_a"), "trade_date", F.col("change").alias("x"))
    b = changes.select(F.col("symbol").alias("symbol_b"), "trade_date", F.col("change").alias("y"))
    pairs = a.join(b, "trade_date").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b").agg(
        F.count(F.lit(1)).alias("days"), pearson(F.col("x"), F.col("y")).alias("r"),
        F.least(F.max("x") - F.min("x"), F.max("y") - F.min("y")).alias("spread"))
    within = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("r")))
    return pairs.where(F.col("days") >= min_days).select(
        "symbol_a", "symbol_b", "days", F.when((F.col("spread") > EQUAL_CHANGES) & F.col("r").isNotNull(), within).alias("correlation"))
