"""Keep stored tables in step with what they come from, touching only what changed.

``refresh_marts`` brings every layer up to date after new loads.  ``reconcile_raw`` brings a raw
table back in line with its documents.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.operators import ingest as I
from tidemark.operators import models as M
from tidemark.operators.reconcile import raw_differences
from tidemark.plans import incremental as inc
from tidemark.plans.ingest import DEFAULT_BATCH_TIME, RawTable
from tidemark.plans.layers import Layers
from tidemark.plans.rebuild import check_layer, quarantine_staged
from tidemark.plans.warehouse import Warehouse
from tidemark.sources.schemas import CANDLE_DOC, NEWS_DOC
from tidemark.sources.tables import read_source, table_path

# Load cut-off between the two runs of the refresh job.
DEFAULT_CUTOFF = datetime(2025, 3, 1, 0, 0, 0)

BAR_CHANGES = ("symbol string, trade_date date, previous_close decimal(20,8), daily_close decimal(20,8), previous_volume decimal(30,8), "
               "daily_volume decimal(30,8), previous_candles bigint, candles_count bigint")


def quarantine_table(wh: Warehouse, table: str) -> inc.PartitionedTable:
    """The ids of a staged table's failing rows, with all reasons."""
    return inc.PartitionedTable(wh, "quarantine", table, ["id", "process_at", "reasons"], "load_date", F.to_date("process_at"), ["id"])


def _finished_loads(wh: Warehouse) -> dict[str, datetime]:
    """The latest load of each raw table that a finished refresh has taken in."""
    done = wh.read_or_none("monitoring", "refreshed_loads")
    return {} if done is None else {r.raw_table: r.loaded for r in done.groupBy("raw_table").agg(F.max("process_at").alias("loaded")).collect()}


def touched_bars(new: DataFrame, staged: DataFrame, daily: DataFrame | None) -> DataFrame:
    """The whole bars of all days with new candles, each with the values it had before."""
    keys = new.select("symbol", F.to_date("open_time").alias("trade_date")).distinct()
    first, last = I.time_bounds(new, "open_time")
    if first is not None:  # whole days, as literals that reach the scan
        first, last = datetime.combine(first, datetime.min.time()), datetime.combine(last, datetime.max.time())
    candles = I.prune_to(staged, "open_time", (first, last)).withColumn("trade_date", F.to_date("open_time"))
    bars = M.daily_ohlcv(candles.join(keys, ["symbol", "trade_date"], "left_semi"))
    before = M.daily_ohlcv(new.limit(0)) if daily is None else daily
    return bars.join(before.select(
        "symbol", "trade_date", F.col("daily_close").alias("previous_close"), F.col("daily_volume").alias("previous_volume"),
        F.col("candles_count").alias("previous_candles")), ["symbol", "trade_date"], "left")


def refresh_marts(wh: Warehouse, raw: dict[str, DataFrame]) -> DataFrame:
    """Take the raw rows loaded since the last finished refresh into every layer; return the bars they touched.

    Failing rows go to quarantine, passing ones to the staged tables.  Only bars with new candles
    are computed again, however old; the marts are rebuilt from the daily and enriched tables.
    Each layer is checked before the next is built.  Every step replaces rows by key, so a run
    that stopped can be repeated, and over the same loads it reports the same changes.
    """
    done = _finished_loads(wh)
    fresh = {name: rows.where(F.col("process_at") > F.lit(done[name])) if name in done else rows for name, rows in raw.items()}
    loads = {name: rows.agg(F.max("process_at")).first()[0] for name, rows in fresh.items()}
    if not any(loads.values()):
        return wh.spark.createDataFrame([], BAR_CHANGES)
    run = Warehouse.for_run(wh.spark, wh.root)
    new = quarantine_staged(run, fresh)
    for table in new:
        quarantine_table(wh, table).merge(run.read("quarantine", table, _failed_schema(new[table])))

    candles, news, daily, enriched = inc.staged_candles_table(wh), inc.staged_news_table(wh), inc.daily_table(wh), inc.enriched_news_table(wh)
    candles.merge(new["stg_candles"])
    news.merge(new["stg_news"])
    check_layer(Layers(wh.spark, "", run, given={"stg_candles": candles.changed(), "stg_news": news.changed()}), ["stg_candles", "stg_news"])

    # Named by the loads it covers and written before any bar is replaced, so a repeated run still knows the old values.
    name = "bar_changes/" + "_".join(f"{t:%Y%m%dT%H%M%S%f}" if t else "none" for t in (done.get("raw_klines"), loads["raw_klines"]))
    bars = touched_bars(new["stg_candles"], candles.read(), daily.read())
    if not wh.exists("monitoring", f"{name}/_SUCCESS"):
        wh.write(bars, "monitoring", name)
    bars = wh.read("monitoring", name, bars.schema)
    daily.merge(bars)
    enriched.merge(M.enrich_news(new["stg_news"]))
    check_layer(Layers(wh.spark, "", run, given={
        "stg_candles": new["stg_candles"], "daily_ohlcv": daily.changed(), "news_enriched": enriched.changed()}), ["daily_ohlcv", "news_enriched"])

    marts = Layers(wh.spark, "", wh, given={"daily_ohlcv": daily.read(), "news_enriched": enriched.read()})
    check_layer(marts, ["market_overview", "news_impact"])
    finished = wh.spark.createDataFrame([(t, at) for t, at in loads.items() if at], "raw_table string, process_at timestamp_ntz")
    wh.write(finished, "monitoring", "refreshed_loads", mode="append")
    return bars.select(*[c.split()[0] for c in BAR_CHANGES.split(", ")])


def _failed_schema(staged: DataFrame):
    return staged.select(F.lit("").alias("id"), "process_at", F.array(F.lit("")).alias("reasons")).schema


def reconcile_raw(raw: RawTable, docs: DataFrame, schema, process_at: datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Load missing documents and reload changed ones; return all differences found.

    Raw rows whose document is lost stay.  Nothing is written to the table when no document is
    missing or changed, so a second run finds the lost rows only.
    """
    wh = raw.warehouse
    found = wh.write(raw_differences(docs, raw.read(), schema, raw.name), "monitoring", f"{raw.name}_differences")
    stale = found.where("difference <> 'lost'")
    if not stale.isEmpty():
        raw.upsert(I.to_raw_envelope(docs.join(stale.select(F.col("id").alias("_id")), "_id", "left_semi").select(*docs.columns), process_at))
    return found


# -- jobs of (spark, data folder) ----------------------------------------------------------
def run_refresh_marts(spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Bars touched by the loads after the cut-off, in a warehouse refreshed before and after it."""
    wh = Warehouse.for_run(spark)
    raw = {name: read_source(spark, source_dir, name) for name in ("raw_klines", "raw_news")}
    refresh_marts(wh, {name: rows.where(F.col("process_at") <= F.lit(cutoff)) for name, rows in raw.items()})
    return refresh_marts(wh, raw)


def run_reconcile_raw(spark: SparkSession, source_dir: str, process_at: datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """What differed between the stored documents and both raw tables, which are then back in line."""
    wh = Warehouse.for_run(spark)
    found = [reconcile_raw(RawTable(wh, name, table_path(source_dir, name)), read_source(spark, source_dir, docs), schema, process_at)
             for name, docs, schema in [("raw_klines", "kline_docs", CANDLE_DOC), ("raw_news", "news_docs", NEWS_DOC)]]
    return found[0].unionByName(found[1])
