"""Incremental maintenance of the staged, daily and enriched tables.

Each table is a partitioned Parquet folder.  A run reads the target's
high-water mark first, scans only the newer source rows, and then rewrites only
the partitions it touches (dynamic partition overwrite): the partitions of the
new rows plus those holding older rows with the same key.  A batch is written
to a staging folder before it is merged, so the merge never reads a lazy plan
over the table it is replacing, and a run stopped before its write can simply
run again: the mark has not moved, so it computes the same batch.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.operators import incremental as inc
from tidemark.operators import models as M
from tidemark.operators.quality import check_summary
from tidemark.plans.history import RunHistory
from tidemark.plans.warehouse import Warehouse
from tidemark.sources.tables import read_source

# Load cut-off of the first run in the two-run jobs: the middle of the stored span.
DEFAULT_CUTOFF = datetime(2025, 2, 15, 0, 0, 0)


class PartitionedTable:
    """A warehouse table partitioned by one derived column, with keyed merges."""

    def __init__(self, wh: Warehouse, layer: str, name: str, columns: list[str],
                 partition_col: str, partition_expr: Column, keys: list[str] | None = None):
        self.wh = wh
        self.layer = layer
        self.name = name
        self.columns = columns
        self.partition_col = partition_col
        self.partition_expr = partition_expr
        self.keys = keys
        self._schema = None
        self._batch: DataFrame | None = None  # of the last merge or append

    def read_all(self) -> DataFrame | None:
        """Every column, the partition column included; ``None`` before the first write."""
        if not self.wh.exists(self.layer, self.name):
            return None
        try:
            return self.wh.spark.read.parquet(self.wh.path(self.layer, self.name))
        except AnalysisException as error:
            # A written but empty table has no data files to take a schema from.
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return None

    def read(self) -> DataFrame | None:
        """The table's columns; empty after a write of no rows, ``None`` if never written."""
        df = self.read_all()
        if df is None:
            if self._schema is None:
                return None
            df = self.wh.spark.createDataFrame([], self._schema)
        return df.select(*self.columns)

    def _partitioned(self, rows: DataFrame) -> DataFrame:
        if self.partition_col in self.columns:
            out = rows.select(*self.columns)
        elif self.partition_col in rows.columns:
            out = rows.select(*self.columns, self.partition_col)
        else:
            out = rows.select(*self.columns, self.partition_expr.alias(self.partition_col))
        self._schema = out.schema
        return out

    def _stage(self, rows: DataFrame) -> DataFrame:
        """Write a batch to the table's staging folder and continue from the files."""
        return self.wh.write(rows, "staging", f"{self.name}_batch")

    def changed(self) -> DataFrame:
        """What checks must look at after a run: the rows that share a key with its batch, or all after a full load."""
        if self._batch is None:
            return self.read()
        batch = self._batch.select(*[F.col(k).alias(f"_{k}") for k in self.keys]).distinct()
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.keys])
        return self.read().join(batch, same, "left_semi")

    def create(self, rows: DataFrame) -> DataFrame:
        """Write the table from scratch (a full load)."""
        self._batch = None
        self.wh.write(self._partitioned(rows), self.layer, self.name,
                      partition_by=[self.partition_col])
        return self.read()

    def append(self, rows: DataFrame) -> DataFrame:
        """Add rows without any key check."""
        if self.read_all() is None:
            return self.create(rows)
        self._batch = self._stage(self._partitioned(rows))
        self.wh.write(self._batch, self.layer, self.name, mode="append", partition_by=[self.partition_col])
        return self.read()

    def merge(self, rows: DataFrame) -> DataFrame:
        """Replace target rows that share a key with the batch, then insert the batch.

        Only partitions that receive batch rows or lose a replaced row are
        rewritten; their untouched rows are carried over into the new files.
        Partitions that lose all their rows are set aside first: if the run stops
        before the write, its source rows are still newer than the table's mark.
        """
        target = self.read_all()
        if target is None:
            return self.create(rows)
        batch = self._batch = self._stage(self._partitioned(rows))
        keys = self.keys
        part = self.partition_col
        affected = (target.join(batch.select(*keys), keys, "left_semi").select(part)
                    .unionByName(batch.select(part)).distinct())
        kept = (target.join(affected, part, "left_semi")
                .join(batch.select(*keys).distinct(), keys, "left_anti"))
        merged = self.wh.write(kept.select(*batch.columns).unionByName(batch),
                               "staging", f"{self.name}_merged")
        emptied = affected.exceptAll(merged.select(part).distinct())
        self.wh.set_aside_partitions(self.layer, self.name, part, [r[0] for r in emptied.collect()])
        self.wh.overwrite_partitions(merged, self.layer, self.name, [part])
        return self.read()


def record_checks(wh: Warehouse, tables: dict[str, DataFrame], names: list[str]) -> DataFrame:
    """Run the declared checks of ``names`` and append the results to the check history."""
    return RunHistory(wh.spark).record(check_summary(tables, only=names), "check_history")


# -- the four incremental models -------------------------------------------------------
def staged_candles_table(wh: Warehouse) -> PartitionedTable:
    return PartitionedTable(wh, "stg", "stg_candles", M.STAGED_CANDLE_COLUMNS, "load_date",
                            F.to_date("process_at"), ["binance_id"])


def staged_news_table(wh: Warehouse) -> PartitionedTable:
    return PartitionedTable(wh, "stg", "stg_news", M.STAGED_NEWS_COLUMNS, "load_date",
                            F.to_date("process_at"), ["news_id"])


def enriched_news_table(wh: Warehouse) -> PartitionedTable:
    return PartitionedTable(wh, "ods", "news_enriched", M.ENRICHED_COLUMNS, "load_date",
                            F.to_date("process_at"), ["news_id"])


def daily_table(wh: Warehouse) -> PartitionedTable:
    # Daily bars are small (symbols x days): month partitions keep files few while a
    # lookback refresh still rewrites only the latest one or two months.
    return PartitionedTable(wh, "ods", "daily_ohlcv", M.DAILY_COLUMNS, "trade_month",
                            F.trunc("trade_date", "month"), ["symbol", "trade_date"])


def update_staged_candles(raw: DataFrame, table: PartitionedTable) -> DataFrame:
    """One run: stage raw candles after the target's mark and replace them by ``binance_id``."""
    mark = inc.high_water_mark(table.read())
    batch = M.stage_candles(inc.after_high_water_mark(raw, mark))
    out = table.merge(batch) if mark is not None else table.create(batch)
    record_checks(table.wh, {"stg_candles": table.changed()}, ["stg_candles"])
    return out


def update_staged_news(raw: DataFrame, table: PartitionedTable) -> DataFrame:
    """One run: stage raw news after the target's mark and append it (no key check)."""
    mark = inc.high_water_mark(table.read())
    batch = M.stage_news(inc.after_high_water_mark(raw, mark))
    out = table.append(batch)
    record_checks(table.wh, {"stg_news": table.changed()}, ["stg_news"])
    return out


def update_enriched_news(staged: DataFrame, table: PartitionedTable) -> DataFrame:
    """One run: enrich staged rows after the target's mark and replace them by ``news_id``."""
    mark = inc.high_water_mark(table.read())
    batch = M.enrich_news(inc.after_high_water_mark(staged, mark))
    out = table.merge(batch) if mark is not None else table.create(batch)
    record_checks(table.wh, {"news_enriched": table.changed()}, ["news_enriched"])
    return out


def update_daily(staged: DataFrame, table: PartitionedTable, lookback_days: int = 1) -> DataFrame:
    """One run: recompute every day from the target's latest day minus the lookback.

    The start day is a literal, so the filter on the candles' open time reaches
    the staged table's scan; older days keep their rows even if late candles
    for them arrived.
    """
    target = table.read()
    start = inc.lookback_start(inc.high_water_mark(target, "trade_date"), lookback_days)
    candles = staged if start is None else staged.where(
        F.col("open_time") >= F.lit(datetime.combine(start, datetime.min.time())))
    batch = M.daily_ohlcv(candles)
    out = table.merge(batch) if target is not None else table.create(batch)
    record_checks(table.wh, {"daily_ohlcv": table.changed(), "stg_candles": candles},
                  ["daily_ohlcv"])
    return out


# -- jobs: two runs around a cut-off ----------------------------------------------------
def _loaded_by(df: DataFrame, cutoff: datetime) -> DataFrame:
    return df.where(F.col("process_at") <= F.lit(cutoff))


def run_incremental_stage_candles(spark: SparkSession, source_dir: str,
                                  cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Stage candles loaded by the cut-off, then the rows after the mark; the table after both."""
    wh = Warehouse.for_run(spark)
    raw = read_source(spark, source_dir, "raw_klines")
    table = staged_candles_table(wh)
    table.create(M.stage_candles(_loaded_by(raw, cutoff)))
    record_checks(wh, {"stg_candles": table.read()}, ["stg_candles"])
    return update_staged_candles(raw, table)


def run_incremental_stage_news(spark: SparkSession, source_dir: str,
                               cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Stage news loaded by the cut-off, then append the rows after the mark."""
    wh = Warehouse.for_run(spark)
    raw = read_source(spark, source_dir, "raw_news")
    table = staged_news_table(wh)
    table.create(M.stage_news(_loaded_by(raw, cutoff)))
    record_checks(wh, {"stg_news": table.read()}, ["stg_news"])
    return update_staged_news(raw, table)


def run_incremental_enrich_news(spark: SparkSession, source_dir: str,
                                cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Enrich news loaded by the cut-off, then enrich and replace the rows after the mark."""
    wh = Warehouse.for_run(spark)
    staged = wh.write(M.stage_news(read_source(spark, source_dir, "raw_news")), "stg", "stg_news")
    table = enriched_news_table(wh)
    table.create(M.enrich_news(_loaded_by(staged, cutoff)))
    record_checks(wh, {"news_enriched": table.read()}, ["news_enriched"])
    return update_enriched_news(staged, table)


def run_incremental_daily_ohlcv(spark: SparkSession, source_dir: str,
                                cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Daily bars of candles loaded by the cut-off, then a one-day-lookback refresh."""
    wh = Warehouse.for_run(spark)
    staged = wh.write(M.stage_candles(read_source(spark, source_dir, "raw_klines")),
                      "stg", "stg_candles")
    table = daily_table(wh)
    table.create(M.daily_ohlcv(_loaded_by(staged, cutoff)))
    record_checks(wh, {"daily_ohlcv": table.read(), "stg_candles": staged}, ["daily_ohlcv"])
    return update_daily(staged, table)
