"""Build the pipeline's tables from the two raw tables, once per run.

``Layers`` knows how each table derives from the others.  With a warehouse it
writes every table it builds (partitioned where useful) and hands out the
written files, so a later step re-reads Parquet instead of re-parsing JSON and
the lineage is cut at every layer.  Without one, tables stay lazy plans, which
is cheaper for one-off analyses that read each input once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.operators import models as M
from tidemark.operators.quality import check_summary
from tidemark.plans.history import RunHistory
from tidemark.plans.warehouse import LAYERS, Warehouse
from tidemark.sources.tables import read_source

# How each built table derives from its inputs: (inputs, builder, partition columns).
RECIPES = {
    "stg_candles": (["raw_klines"], lambda t: M.stage_candles(t["raw_klines"]), None),
    "stg_news": (["raw_news"], lambda t: M.stage_news(t["raw_news"]), None),
    "daily_ohlcv": (["stg_candles"], lambda t: M.daily_ohlcv(t["stg_candles"]), ["trade_date"]),
    "news_enriched": (["stg_news"], lambda t: M.enrich_news(t["stg_news"]), None),
    "market_overview": (["daily_ohlcv"], lambda t: M.market_overview(t["daily_ohlcv"]), None),
    "news_impact": (["news_enriched", "daily_ohlcv"],
                    lambda t: M.news_impact(t["news_enriched"], t["daily_ohlcv"]), None),
}


class Layers:
    """The raw tables of one data folder and everything built from them.

    ``loaded_by`` leaves out raw rows of later loads; ``given`` holds tables to
    build on in place of the folder's own.
    """

    def __init__(self, spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                 loaded_by: datetime | None = None, given: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.warehouse = warehouse
        self.loaded_by = loaded_by
        self._tables: dict[str, DataFrame] = dict(given or {})

    @classmethod
    def materialized(cls, spark: SparkSession, source_dir: str) -> "Layers":
        """Layers that write each table to a fresh warehouse run folder."""
        return cls(spark, source_dir, Warehouse.for_run(spark))

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name in self._tables:
            return self._tables[name]
        if name in RECIPES:
            inputs, build, parts = RECIPES[name]
            df = build({i: self.table(i) for i in inputs})
            if self.warehouse is not None:
                df = self.warehouse.write(df, LAYERS[name], name, partition_by=parts)
        else:
            df = read_source(self.spark, self.source_dir, name)
            if self.loaded_by is not None:
                df = df.where(F.col("process_at") <= F.lit(self.loaded_by))
        self._tables[name] = df
        return df

    def tables(self, names=None) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in (names or list(LAYERS))}

    def run_checks(self, names: list[str]) -> DataFrame:
        """Run the declared checks of the given tables and append them to the check history.

        The relationship check also needs its parent table, which is built if missing.
        """
        tables = self.tables(names)
        if "daily_ohlcv" in names:
            tables["stg_candles"] = self.table("stg_candles")
        summary = check_summary(tables, only=names)
        if self.warehouse is None:
            return summary
        return RunHistory(self.spark).record(summary, "check_history")
