"""Whether news leads prices, and whether trend signals pay."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

REACTION_HOURS = (1, 4, 24)


def news_price_reaction(candles: DataFrame, news: DataFrame, hours: tuple[int, ...] = REACTION_HOURS) -> DataFrame:
    """Each symbol's price change in the hours after articles of each sentiment.

    Takes staged candles and enriched news.  Both are reduced to full hours first: one price per
    symbol and hour, one article count per hour and sentiment.  The counts weigh the reactions,
    so articles are never multiplied by symbols.
    """
    of_hour = F.date_trunc("HOUR", "close_time").cast("timestamp_ntz")
    prices = candles.where("symbol IS NOT NULL AND close_time IS NOT NULL").groupBy("symbol", F.timestamp_add("HOUR", F.lit(1), of_hour).alias("hour")).agg(
        F.max_by("close_price", F.struct("close_time", "open_time", "binance_id")).alias("price"))
    after = reduce(DataFrame.unionByName, [
        prices.select("symbol", F.timestamp_add("HOUR", F.lit(-n), F.col("hour")).alias("hour"), F.lit(n).alias("hours"), F.col("price").alias("later")) for n in hours])
    moves = prices.where("price <> 0").join(after, ["symbol", "hour"]).where("later IS NOT NULL").select(
        "symbol", "hour", "hours", (100 * (F.col("later") - F.col("price")).cast("double") / F.col("price").cast("double")).alias("reaction"))
    # The first full hour at or after publication.
    whole = F.date_trunc("HOUR", "pub_date").cast("timestamp_ntz")
    hour = F.when(whole == F.col("pub_date"), whole).otherwise(F.timestamp_add("HOUR", F.lit(1), whole))
    articles = news.where("pub_date IS NOT NULL").groupBy(hour.alias("hour"), "sentiment").agg(F.count(F.lit(1)).alias("articles"))
    n = F.col("articles")
    return moves.join(articles, "hour").groupBy("symbol", "sentiment", "hours").agg(
        F.sum(n).alias("articles"), (F.sum(F.col("reaction") * n) / F.sum(n)).alias("mean_reaction_pct"),
        F.percentile("reaction", F.lit(0.5), n).alias("median_reaction_pct"),
        (F.sum(F.when(F.col("reaction") > 0, n).otherwise(0)) / F.sum(n)).cast("double").alias("share_up"))


def crossover_backtest(daily: DataFrame, short: int = 7, long: int = 30) -> DataFrame:
    """Growth of each symbol held only after days whose short average of closes was above the long one.

    The averages are compared exactly, by their sums.  Each day acts on the signal of the day
    before.  Growth is NULL for a symbol with a close of 0.
    """
    days = Window.partitionBy("symbol").orderBy("trade_date")
    size = F.row_number().over(days)

    def total(n: int):
        return F.sum("daily_close").over(days.rowsBetween(1 - n, 0)).cast("decimal(32,8)")

    above = total(short) * F.least(size, F.lit(long)).cast("decimal(4,0)") > total(long) * F.least(size, F.lit(short)).cast("decimal(4,0)")
    rows = daily.select("symbol", "trade_date", "daily_close", F.coalesce(above, F.lit(False)).alias("on"))
    rows = rows.select("*", F.coalesce(F.lag("on").over(days), F.lit(False)).alias("held"), F.lag("daily_close").over(days).alias("before"))
    growth = F.try_divide(F.col("daily_close").cast("double"), F.col("before").cast("double"))

    def product(factor):
        return F.when(F.count_if(F.col("daily_close") == 0) == 0, F.coalesce(F.product(factor), F.lit(1.0)))

    return rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("days"), F.count_if("held").alias("held_days"), F.count_if(F.col("on") & ~F.col("held")).alias("entries"),
        product(F.when(F.col("held"), growth)).alias("strategy_growth"), product(growth).alias("hold_growth"))
