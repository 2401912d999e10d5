"""One correct candle per series and time, and what can be made of them.

All stored and polled copies of a candle are reduced to the best one.  The repaired candles give
candles of longer intervals, the requests that would fill their gaps, and, from raw envelopes,
documents that the collection has lost.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.operators.models import stage_candles
from tidemark.operators.quality import INTERVALS
from tidemark.sources.schemas import CANDLE_DOC

# Minutes of each candle length, in the order of the accepted intervals.
INTERVAL_MINUTES = dict(zip(INTERVALS, [1, 5, 15, 60, 240, 1440], strict=True))
CANDLE_KEY = ["symbol", "interval", "open_time"]
CANDLE_VALUES = [c for c in CANDLE_DOC.fieldNames() if c != "_id" and c not in CANDLE_KEY]
REQUEST_CANDLES = 1000  # that the exchange returns at most


def _minutes(interval: Column) -> Column:
    """Length of a candle; NULL for intervals outside the accepted list."""
    return F.create_map(*[x for name, n in INTERVAL_MINUTES.items() for x in (F.lit(name), F.lit(n))])[interval]


def _later(time: Column, candles: Column, minutes: Column) -> Column:
    return F.timestamp_add("MINUTE", (candles * minutes).cast("int"), time)


def repair_candles(docs: DataFrame, polled: DataFrame) -> DataFrame:
    """The best copy of every candle: the latest stored after its close, else the latest of all.

    ``docs`` are stored documents, ``polled`` parsed candles.  Ties go to stored copies, then to
    the largest id, or payload and position.  The ranking doesn't depend on the order of
    arrival.  One aggregation, combined before the shuffle; a hot symbol is spread over its times.
    """
    stored = docs.select(*CANDLE_KEY, *CANDLE_VALUES, F.lit(True).alias("stored"), "_id",
                         F.lit(None).cast("long").alias("payload_id"), F.lit(None).cast("int").alias("position"))
    fresh = polled.select(*CANDLE_KEY, *CANDLE_VALUES, F.lit(False).alias("stored"), F.lit(None).cast("string").alias("_id"), "payload_id", "position")
    copies = stored.unionByName(fresh).withColumn("is_closed", F.coalesce(F.col("created_at") > F.col("close_time"), F.lit(False)))
    rank = F.struct("is_closed", "created_at", "stored", "_id", "payload_id", "position")
    best = copies.groupBy(*CANDLE_KEY).agg(
        F.max_by(F.struct(*CANDLE_VALUES, "is_closed"), rank).alias("best"), F.count(F.lit(1)).alias("copies"))
    return best.select(*CANDLE_KEY, "best.*", "copies")


def resample_candles(repaired: DataFrame) -> DataFrame:
    """Candles of 5 minutes to a day, each from the one collected interval that covers it best.

    A bucket's candidates are its candles of every interval up to its own length; the interval
    with the largest number of candles times length wins, the shortest on a tie.
    """
    length = _minutes(F.col("interval"))
    targets = F.array(*[F.struct(F.lit(name).alias("target"), F.lit(n).alias("target_minutes")) for name, n in INTERVAL_MINUTES.items() if n > 1])
    rows = repaired.withColumn("minutes", length).where("minutes IS NOT NULL").select("*", F.explode(targets).alias("t")).where("t.target_minutes >= minutes")
    of_day = F.hour("open_time") * 60 + F.minute("open_time")
    start = F.timestamp_add("MINUTE", of_day - of_day % F.col("t.target_minutes"), F.to_date("open_time").cast("timestamp_ntz"))
    per_source = rows.groupBy("symbol", "t.target", "t.target_minutes", start.alias("start"), "interval", "minutes").agg(
        F.min_by("open", "open_time").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "open_time").alias("close"), F.sum("volume").cast("decimal(30,8)").alias("volume"),
        F.sum("quote_asset_volume").cast("decimal(30,8)").alias("quote_asset_volume"),
        F.sum("number_of_trades").cast("bigint").alias("number_of_trades"), F.count(F.lit(1)).alias("candles"))
    values = ["open", "high", "low", "close", "volume", "quote_asset_volume", "number_of_trades"]
    covered = F.col("candles") * F.col("minutes")
    best = F.max_by(F.struct(*values, F.col("interval").alias("source_interval"), (covered / F.col("target_minutes")).cast("double").alias("coverage")),
                    F.struct(covered, -F.col("minutes")))
    return per_source.groupBy("symbol", "target", "start").agg(best.alias("best")).select(
        "symbol", F.col("target").alias("interval"), F.col("start").alias("open_time"), "best.*")


def backfill_requests(repaired: DataFrame, most: int = REQUEST_CANDLES) -> DataFrame:
    """Requests that fetch each series' missing and unfinished candles, with up to `most` candles each.

    A gap between neighbouring candles is one row with its length, never a row per missing
    candle.  Gaps and unfinished candles that touch form a run, which is cut by arithmetic.  A
    window holds one series, whose length grows with time and not with the number of series.
    """
    series = Window.partitionBy("symbol", "interval").orderBy("open_time")
    minutes = F.col("minutes")
    rows = (repaired.select(*CANDLE_KEY, "is_closed", _minutes(F.col("interval")).alias("minutes")).where("minutes IS NOT NULL")
            .withColumn("next_time", F.lead("open_time").over(series)))
    # Missing times lie strictly before the next candle, whether or not that is on the grid.
    between = F.ceil(F.timestamp_diff("MICROSECOND", F.col("open_time"), F.col("next_time")) / (minutes * F.lit(60_000_000).cast("bigint"))) - 1
    own = F.when(~F.col("is_closed"), F.struct(F.col("open_time").alias("start"), F.lit(1).cast("bigint").alias("candles"), F.lit(1).alias("unfinished")))
    gap = F.when(between > 0, F.struct(_later(F.col("open_time"), F.lit(1), minutes).alias("start"), between.cast("bigint").alias("candles"), F.lit(0).alias("unfinished")))
    pieces = rows.select("symbol", "interval", "minutes", F.explode(F.array_compact(F.array(own, gap))).alias("p")).select("symbol", "interval", "minutes", "p.*")

    ordered = Window.partitionBy("symbol", "interval").orderBy("start")
    end = _later(F.col("start"), F.col("candles"), minutes)
    fresh = F.coalesce(F.lag(end).over(ordered) != F.col("start"), F.lit(True))
    runs = pieces.withColumn("run", F.sum(fresh.cast("int")).over(ordered))
    in_run = Window.partitionBy("symbol", "interval", "run").orderBy("start")
    before = F.coalesce(F.sum("candles").over(in_run.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.withColumn("first", before).withColumn("run_start", F.min("start").over(in_run))
    # A long gap lies in several requests.
    request = F.explode(F.sequence(F.expr(f"first div {most}"), F.expr(f"(first + candles - 1) div {most}"))).alias("request")
    part = F.least(F.col("first") + F.col("candles"), (F.col("request") + 1) * most) - F.greatest(F.col("first"), F.col("request") * most)
    requests = runs.select("*", request).groupBy("symbol", "interval", "minutes", "run_start", "request").agg(
        F.sum(part).cast("bigint").alias("candles"), F.sum("unfinished").cast("bigint").alias("unfinished"))
    start = _later(F.col("run_start"), F.col("request") * most, minutes)
    return requests.select("symbol", "interval", start.alias("start_time"), _later(start, F.col("candles") - 1, minutes).alias("end_time"), "candles", "unfinished")


def lost_candle_docs(raw: DataFrame, docs: DataFrame, restored_at: datetime) -> DataFrame:
    """Documents that the raw table holds and the collection lacks, without repeating a stored candle.

    A missing created_at becomes ``restored_at``.  Of several lost documents of one candle the
    earliest stored returns.  A document without symbol, interval or time equals no other.
    """
    lost = raw.join(docs.select(F.col("_id").alias("id")), "id", "left_anti")
    names = {"open": "open_price", "high": "high_price", "low": "low_price", "close": "close_price", "_id": "binance_id"}
    lost = stage_candles(lost).select(*[F.col(names.get(c, c)).alias(c) for c in CANDLE_DOC.fieldNames()])
    lost = lost.withColumn("created_at", F.coalesce("created_at", F.lit(restored_at).cast("timestamp_ntz")))
    rest = [c for c in CANDLE_DOC.fieldNames() if c not in CANDLE_KEY]
    # Rows with a NULL in their key are groups of their own.
    alone = F.when(F.col("symbol").isNull() | F.col("interval").isNull() | F.col("open_time").isNull(), F.col("_id"))
    first = lost.groupBy(*CANDLE_KEY, alone.alias("alone")).agg(F.min_by(F.struct(*rest), F.struct("created_at", "_id")).alias("first"))
    return first.select(*CANDLE_KEY, "first.*").join(docs.select(*CANDLE_KEY), CANDLE_KEY, "left_anti").select(*CANDLE_DOC.fieldNames())
