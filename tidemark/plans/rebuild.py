"""Rebuild every layer from the rows that pass their checks, from raw tables or from stored polls.

Staged rows that fail a declared check are set aside with all reasons, so that one bad row
doesn't keep later layers from being built.  Each layer is checked before the next one is built.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.operators import candles as C
from tidemark.operators import models as M
from tidemark.operators import risk as R
from tidemark.operators import signals as S
from tidemark.operators.quality import INTERVALS, NOT_NULL
from tidemark.plans import ingest
from tidemark.plans.layers import Layers
from tidemark.plans.warehouse import Warehouse
from tidemark.sources.candles import parse_candles
from tidemark.sources.schemas import CANDLE_DOC, NEWS_DOC
from tidemark.sources.tables import read_source, table_path


class ChecksFailed(RuntimeError):
    """A layer still has errors, so the next one is not built."""


def failure_reasons(table: str) -> Column:
    """Why a staged row fails: its NULL columns that must not be, and an interval outside the accepted list."""
    reasons = [F.when(F.col(c).isNull(), F.lit(f"{c} is null")) for c in NOT_NULL[table]]
    if table == "stg_candles":
        reasons.append(F.when(~F.col("interval").isin(INTERVALS), F.lit("interval is not accepted")))
    return F.array_compact(F.array(*reasons))


def check_layer(layers: Layers, names: list[str]) -> None:
    """Build and check some tables; raises ``ChecksFailed`` if any has errors."""
    errors = layers.run_checks(names).where(F.col("status") == "error").collect()  # one row per declared check
    if errors:
        raise ChecksFailed("; ".join(f"{r.check_type} of {r.table_name}.{r.column_name}: {r.failures}" for r in errors))


def quarantine_staged(wh: Warehouse, raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Stage the given raw tables once and part passing from failing rows; return the passing ones.

    Both halves are folders of one written table, so the raw JSON is parsed once.  Failing rows
    are also listed in the quarantine tables, with their id and reasons.
    """
    passing = {}
    for table, source, key, stage in [("stg_candles", "raw_klines", "binance_id", M.stage_candles), ("stg_news", "raw_news", "news_id", M.stage_news)]:
        if source not in raw:
            continue
        rows = stage(raw[source])
        names = rows.columns
        rows = rows.withColumn("reasons", failure_reasons(table)).withColumn("failed", F.size("reasons") > 0)
        written = wh.write(rows, "stg", table, partition_by=["failed"])
        wh.write(written.where("failed").select(F.col(key).alias("id"), "process_at", "reasons"), "quarantine", table)
        passing[table] = written.where("NOT failed").select(*names)
    return passing


def rebuild(wh: Warehouse, raw: dict[str, DataFrame]) -> Layers:
    """Build and check all layers from two raw tables; raises ``ChecksFailed`` at the first layer with errors."""
    layers = Layers(wh.spark, "", wh, given={**raw, **quarantine_staged(wh, raw)})
    for names in (["stg_candles", "stg_news"], ["daily_ohlcv", "news_enriched"], ["market_overview", "news_impact"]):
        check_layer(layers, names)
    return layers


def collect_to_marts(wh: Warehouse, source_dir: str, process_at: datetime = ingest.DEFAULT_BATCH_TIME) -> Layers:
    """Collect new documents from stored polls, load them, and rebuild every layer.

    Repeating it on the same warehouse collects and loads nothing, and builds the same tables.
    """
    spark, raw = wh.spark, {}
    for docs, schema, payloads, collect, name in [
            ("kline_docs", CANDLE_DOC, "kline_payloads", ingest.collect_candles, "raw_klines"),
            ("news_docs", NEWS_DOC, "rss_payloads", ingest.collect_news, "raw_news")]:
        collection = ingest.DocumentCollection(wh, docs, schema, table_path(source_dir, docs))
        collect(read_source(spark, source_dir, payloads), collection)
        raw[name] = ingest.load_raw(ingest.RawTable(wh, name, table_path(source_dir, name)), collection.read(), process_at)
    # Each build has its own folder, beside the lasting collections and raw tables.
    return rebuild(Warehouse.for_run(spark, wh.root), raw)


# -- jobs of (spark, data folder) ----------------------------------------------------------
def _rebuilt(spark: SparkSession, source_dir: str) -> Layers:
    return rebuild(Warehouse.for_run(spark), {name: read_source(spark, source_dir, name) for name in ("raw_klines", "raw_news")})


def run_quarantine_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """News and price moves per day, rebuilt from the stored rows that pass the checks."""
    return _rebuilt(spark, source_dir)["news_impact"]


def run_collect_to_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """News and price moves per day after one whole run from stored polls to marts."""
    return collect_to_marts(Warehouse.for_run(spark), source_dir)["news_impact"]


def _passing_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily bars of the candles that pass their checks."""
    wh = Warehouse.for_run(spark)
    passing = quarantine_staged(wh, {"raw_klines": read_source(spark, source_dir, "raw_klines")})
    return wh.write(M.daily_ohlcv(passing["stg_candles"]), "ods", "daily_ohlcv")


def run_news_price_reaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """How prices moved in the hours after news of each sentiment."""
    layers = _rebuilt(spark, source_dir)
    return S.news_price_reaction(layers["stg_candles"], layers["news_enriched"])


def run_crossover_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each symbol's growth when held by the crossover signal, and throughout."""
    return S.crossover_backtest(_passing_daily(spark, source_dir))


def run_drawdowns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fall of a symbol from its highest close so far."""
    return R.drawdowns(_passing_daily(spark, source_dir))


def run_symbol_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """How closely the daily changes of each two symbols go together."""
    return R.symbol_correlation(_passing_daily(spark, source_dir))


def _repaired(wh: Warehouse, source_dir: str) -> DataFrame:
    polled = wh.write(parse_candles(read_source(wh.spark, source_dir, "kline_payloads")), "staging", "polled_candles")
    return wh.write(C.repair_candles(read_source(wh.spark, source_dir, "kline_docs"), polled), "stg", "repaired_candles")


def run_repair_candles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best copy of every stored or polled candle."""
    return _repaired(Warehouse.for_run(spark), source_dir)


def run_resample_candles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candles of every longer interval."""
    wh = Warehouse.for_run(spark)
    return wh.write(C.resample_candles(_repaired(wh, source_dir)), "ods", "resampled_candles")


def run_backfill_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exchange requests that would complete the candle series."""
    return C.backfill_requests(_repaired(Warehouse.for_run(spark), source_dir))


def run_restore_candle_docs(spark: SparkSession, source_dir: str, restored_at: datetime = ingest.DEFAULT_BATCH_TIME) -> DataFrame:
    """Lost candle documents, added to the collection again."""
    wh = Warehouse.for_run(spark)
    collection = ingest.DocumentCollection(wh, "kline_docs", CANDLE_DOC, table_path(source_dir, "kline_docs"))
    return restore_candle_docs(collection, read_source(spark, source_dir, "raw_klines"), restored_at)


def restore_candle_docs(collection: ingest.DocumentCollection, raw: DataFrame, restored_at: datetime) -> DataFrame:
    """Append the documents that only the raw table still holds; return them.  A second run finds none."""
    lost = collection.warehouse.write(C.lost_candle_docs(raw, collection.read(), restored_at), "staging", "restored_docs")
    if not lost.isEmpty():
        collection.append(lost)
    return lost
