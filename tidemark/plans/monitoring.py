"""Anomaly monitoring, the per-check quality report and the scheduled transform cycle.

Anomaly jobs write their metric series to the lasting monitoring history first,
score the written series, and add the results too, so the history keeps both
what was measured and what was flagged.

``transform_cycle`` is one scheduled run from the raw tables to the marts:
build a layer, run its checks, and stop before the next layer when any check
of severity ``error`` failed.  Anomaly checks have severity ``warn`` and never
block.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidemark.operators import anomalies as An
from tidemark.operators import quality as Q
from tidemark.operators.quality import check_summary
from tidemark.plans.history import RunHistory
from tidemark.plans.layers import Layers
from tidemark.plans.warehouse import Warehouse
from tidemark.session import new_run_id

# Default times of two check runs: within the stored span, and at its end.
CHECK_TIMES = (datetime(2025, 3, 1), datetime(2025, 4, 1))
# Day bucket of each monitored table.
BUCKETS = {
    "stg_candles": lambda: F.to_date("open_time"),
    "stg_news": lambda: F.to_date("pub_date"),
    "daily_ohlcv": lambda: F.col("trade_date"),
    "news_enriched": lambda: F.col("pub_date_only"),
}
# Declared anomaly checks (ten, severity warn): (table, check, columns or dimensions).
ANOMALY_CHECKS = [
    ("stg_candles", "volume_anomalies", None),
    ("stg_candles", "all_columns_anomalies", None),
    ("stg_candles", "column_anomalies", ["open_price"]),
    ("stg_candles", "column_anomalies", ["volume"]),
    ("stg_news", "volume_anomalies", None),
    ("stg_news", "dimension_anomalies", ["source"]),
    ("daily_ohlcv", "volume_anomalies", None),
    ("daily_ohlcv", "all_columns_anomalies", None),
    ("news_enriched", "volume_anomalies", None),
    ("news_enriched", "dimension_anomalies", ["sentiment", "source"]),
]
# The layers of one transform cycle, in order, and the tables each builds.
CYCLE = [("staging", ["stg_candles", "stg_news"]),
         ("ods", ["daily_ohlcv", "news_enriched"]),
         ("marts", ["market_overview", "news_impact"])]
RAW_TABLES = ["raw_klines", "raw_news"]


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def monitored(history: RunHistory, name: str, series: DataFrame, scorer, run_id: str | None = None) -> DataFrame:
    """Add a metric series and its scored results to the monitoring history."""
    run_id = run_id or new_run_id()
    measured = history.record(series, f"{name}_metrics", run_id)
    return history.record(scorer(measured), f"{name}_results", run_id)


# -- anomaly jobs --------------------------------------------------------------------
def run_volume_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unusual daily row counts of the staged and ODS tables."""
    L = Layers.materialized(spark, source_dir)
    series = An.volume_series_of({t: (L[t], BUCKETS[t]()) for t in BUCKETS})
    return monitored(RunHistory(spark), "volume_anomalies", series, An.score_volume)


def run_column_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unusual daily statistics of the staged candles' open price and volume."""
    L = Layers.materialized(spark, source_dir)
    series = An.column_series_of(
        {"stg_candles": (L["stg_candles"], BUCKETS["stg_candles"](), ["open_price", "volume"])})
    return monitored(RunHistory(spark), "column_anomalies", series, An.score_columns).drop("table_name")


def run_all_columns_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unusual daily statistics of every column of staged candles and daily bars."""
    L = Layers.materialized(spark, source_dir)
    series = An.column_series_of({t: (L[t], BUCKETS[t](), None) for t in ["stg_candles", "daily_ohlcv"]})
    return monitored(RunHistory(spark), "all_columns_anomalies", series, An.score_columns)


def run_dimension_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unusual daily article counts per source, and per sentiment and source."""
    L = Layers.materialized(spark, source_dir)
    series = An.dimension_series_of({
        "stg_news": (L["stg_news"], ["source"], BUCKETS["stg_news"]()),
        "news_enriched": (L["news_enriched"], ["sentiment", "source"], BUCKETS["news_enriched"]())})
    return monitored(RunHistory(spark), "dimension_anomalies", series, An.score_dimensions)


# -- the quality report ----------------------------------------------------------------
def anomaly_summary(tables: dict[str, DataFrame], only: list[str]) -> DataFrame:
    """One row per declared anomaly check on the given tables: anomalous buckets found.

    A table's column and all-column checks share one scored series (the
    column checks are slices of it), so each table's statistics are computed once.
    """
    parts = []
    for table in [t for t in BUCKETS if t in only]:
        checks = [(check, arg) for t, check, arg in ANOMALY_CHECKS if t == table]
        df, bucket = tables[table], BUCKETS[table]()
        column_checks = [(c, a) for c, a in checks if c in ("all_columns_anomalies", "column_anomalies")]
        if column_checks:
            scored = An.all_columns_anomalies({table: (df, bucket)})
            flags = []
            for check, arg in column_checks:
                hit = F.col("is_anomaly")
                if arg:
                    hit = hit & F.col("column_name").isin(arg)
                flags.append((check, ",".join(arg) if arg else None, F.count_if(hit)))
            parts.append(_as_rows(scored, table, flags))
        for check, arg in checks:
            if check == "volume_anomalies":
                found = An.volume_anomalies({table: (df, bucket)})
            elif check == "dimension_anomalies":
                found = An.dimension_anomalies({table: (df, arg, bucket)})
            else:
                continue
            parts.append(_as_rows(found, table, [(check, ",".join(arg) if arg else None,
                                                 F.count_if("is_anomaly"))]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("*", F.lit("warn").alias("severity"),
                      F.when(F.col("failures") == 0, "pass").otherwise("warn").alias("status"))


def _as_rows(found: DataFrame, table: str, flags: list[tuple[str, str | None, Column]]) -> DataFrame:
    """Several failure counts of one result table from one aggregation, as check rows."""
    wide = found.agg(*[e.cast("bigint").alias(f"f{i}") for i, (_, _, e) in enumerate(flags)])
    cells = F.explode(F.array(*[
        F.struct(F.lit(check).alias("check_type"), F.lit(table).alias("table_name"),
                 F.lit(label).cast("string").alias("column_name"), F.col(f"f{i}").alias("failures"))
        for i, (check, label, _) in enumerate(flags)])).alias("r")
    return wide.select(cells).select("r.*")


def quality_results(tables: dict[str, DataFrame], only: list[str]) -> DataFrame:
    """Every declared check on ``only``: status, totals and whether the next layer may run.

    Constraint checks fail with ``error``; anomaly checks with ``warn``.  The
    totals and the gate are window aggregates over the (small) result table.
    """
    constraint = check_summary(tables, only=only).select(
        "check_type", "table_name", "column_name", "failures", "severity", "status")
    monitored_tables = [t for t in only if t in BUCKETS]
    results = constraint
    if monitored_tables:
        results = results.unionByName(anomaly_summary(tables, monitored_tables))
    everything = Window.partitionBy()
    return results.select(
        "*",
        F.count(F.lit(1)).over(everything).alias("total_checks"),
        F.count_if(F.col("status") == "pass").over(everything).alias("passed"),
        F.count_if(F.col("status") == "warn").over(everything).alias("warned"),
        F.count_if(F.col("status") == "error").over(everything).alias("errored"),
        (F.count_if(F.col("status") == "error").over(everything) == 0).alias("next_layer_may_run"))


def run_quality_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 57 declared checks over every layer, appended to the quality history."""
    L = Layers.materialized(spark, source_dir)
    names = RAW_TABLES + [t for _, built in CYCLE for t in built]
    report = quality_results(L.tables(names), names)
    return RunHistory(spark).record(report, "quality_history")


# -- one scheduled cycle ---------------------------------------------------------------
def transform_cycle(layers: Layers) -> DataFrame:
    """Build and test each layer in turn; a layer with failed error checks stops the cycle.

    Returns every check result of the cycle with its step; steps after a
    blocking one are reported as ``skipped`` with no checks.
    """
    wh = layers.warehouse
    spark = layers.spark
    cycle = new_run_id()
    frames = []
    tested: list[str] = list(RAW_TABLES)
    blocked = False
    for step, (stage, built) in enumerate(CYCLE, start=1):
        if blocked:
            frames.append(spark.createDataFrame(
                [(cycle, step, stage, "skipped")],
                "cycle_id string, step int, stage string, step_status string"))
            continue
        for t in built:
            layers.table(t)
        tested += built
        # The staging and ODS steps test their own tables (staging also the raw
        # sources); the last step tests every table.
        names = tested if step == len(CYCLE) else (RAW_TABLES + built if step == 1 else built)
        tables = layers.tables(names)
        if "daily_ohlcv" in names:
            tables["stg_candles"] = layers.table("stg_candles")
        report = wh.write(quality_results(tables, names).select(
            F.lit(cycle).alias("cycle_id"), F.lit(step).alias("step"), F.lit(stage).alias("stage"),
            "*"), "monitoring", f"cycle_{cycle}_step_{step}")
        errors = report.where(F.col("status") == "error").count()
        blocked = errors > 0
        frames.append(report.withColumn("step_status", F.lit("blocked" if blocked else "passed")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return RunHistory(spark).record(out.withColumn("finished_at", F.lit(_now()).cast("timestamp_ntz")), "cycle_history", cycle)


def run_transform_cycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """One scheduled run from the raw tables to the marts, gated by the checks."""
    return transform_cycle(Layers.materialized(spark, source_dir))


# -- results of all declared checks, run after run ----------------------------------------
def declared_results(tables: dict[str, DataFrame], history: RunHistory, run_id: str) -> DataFrame:
    """One row for each of the 57 declared checks: check_name, table_name, column_name, failures, status.

    ``failures`` counts NULLs for not-null checks, else the rows that the check reports.  The
    checks of single columns' statistics are part of the all-column series, scored once.
    """
    def counted(check: str, found: DataFrame, table: Column, column: Column, failures: Column = F.count(F.lit(1))) -> DataFrame:
        return found.groupBy(table.alias("table_name"), column.cast("string").alias("column_name")).agg(
            failures.cast("bigint").alias("failures")).select(F.lit(check).alias("check_name"), "*")

    table, column, none = F.col("table_name"), F.col("column_name"), F.lit("")
    child, key, _, _ = Q.RELATIONSHIPS[0]
    volume = An.volume_series_of({t: (tables[t], BUCKETS[t]()) for t in BUCKETS})
    columns = An.column_series_of({t: (tables[t], BUCKETS[t](), None) for t in ["stg_candles", "daily_ohlcv"]})
    sources = An.dimension_series_of({t: (tables[t], dims, BUCKETS[t]()) for t, check, dims in ANOMALY_CHECKS if check == "dimension_anomalies"})
    unusual = {name: monitored(history, name, series, scorer, run_id).where("is_anomaly") for name, series, scorer in [
        ("volume_anomalies", volume, An.score_volume), ("all_columns_anomalies", columns, An.score_columns),
        ("dimension_anomalies", sources, An.score_dimensions)]}
    single = [c for _, check, cols in ANOMALY_CHECKS if check == "column_anomalies" for c in cols]
    found = [counted("not_null", Q.not_null_results(tables), table, column, F.sum("null_count")),
             counted("unique", Q.unique_results(tables), table, column),
             counted("accepted_values", Q.accepted_results(tables), table, column),
             counted("relationships", Q.relationship_results(tables), F.lit(child), F.lit(key)),
             counted("column_anomalies", unusual["all_columns_anomalies"].where((table == "stg_candles") & column.isin(single)), table, column),
             *(counted(name, rows, table, none) for name, rows in unusual.items())]
    declared = [("not_null", t, c) for t, cols in Q.NOT_NULL.items() for c in cols]
    declared += [("unique", t, c) for t, c in Q.UNIQUE] + [("accepted_values", t, c) for t, c, _ in Q.ACCEPTED]
    declared += [("relationships", child, key)]
    declared += [(check, t, c) for t, check, cols in ANOMALY_CHECKS for c in (cols if check == "column_anomalies" else [""])]
    names = ["check_name", "table_name", "column_name"]
    every = tables[child].sparkSession.createDataFrame(declared, ", ".join(f"{n} string" for n in names))
    failures = F.coalesce("failures", F.lit(0).cast("bigint"))
    failed = F.when(F.col("check_name").endswith("anomalies"), "warn").otherwise("error")
    return every.join(reduce(DataFrame.unionByName, found), names, "left").select(
        *names, failures.alias("failures"), F.when(failures == 0, "pass").otherwise(failed).alias("status"))


def latest_beside_previous(results: DataFrame) -> DataFrame:
    """Each check's result of the latest time beside the one of the time before (NULL if none).

    ``results`` holds rows of ``declared_results`` with detected_at, recorded_at and run_id.  Of
    several runs for the same time the one recorded last counts.
    """
    names = ["check_name", "table_name", "column_name"]
    once = results.groupBy(*names, "detected_at").agg(
        F.max_by(F.struct("failures", "status"), F.struct("recorded_at", "run_id")).alias("r"))
    by_time = Window.partitionBy(*names).orderBy("detected_at")
    rows = once.select(*names, "detected_at", "r.*", F.lag("r").over(by_time).alias("before"),
                       F.lead("detected_at").over(by_time).alias("later"))
    return rows.where("later IS NULL").select(
        *names, "detected_at", "failures", "status",
        F.col("before.failures").alias("previous_failures"), F.col("before.status").alias("previous_status"))


def run_latest_check_results(spark: SparkSession, source_dir: str, times: tuple[datetime, ...] = CHECK_TIMES,
                             history: RunHistory | None = None, run_id: str | None = None) -> DataFrame:
    """Run all declared checks as of each time, and show the latest results beside the ones before.

    A run as of a time sees the raw rows loaded by then.  Results are added to the lasting
    history; give ``run_id`` again to retry a run.
    """
    history, run_id = history or RunHistory(spark), run_id or new_run_id()
    for at in times:
        layers = Layers(spark, source_dir, Warehouse.for_run(spark), loaded_by=at)
        run = f"{run_id}-{at:%Y%m%dT%H%M%S}"
        results = declared_results(layers.tables(), history, run)
        history.record(results.select(F.lit(source_dir).alias("source"), F.lit(at).cast("timestamp_ntz").alias("detected_at"), "*"), "check_results", run)
    return latest_beside_previous(history.read("check_results").where(F.col("source") == source_dir))
