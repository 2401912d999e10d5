"""Anomaly checks: three-sigma control charts over daily metric series.

Every series is a metric per day bucket.  A bucket is compared with the mean
and sample standard deviation of the previous up to 14 values of its series
(itself excluded); it needs at least 7 of them.  ``z = (value - mean) / stddev``
is NULL when the deviation is 0, and the bucket is anomalous when ``|z| > 3`` or,
with zero deviation, when the value differs from the mean.

Metrics are computed in one aggregation per table (partial aggregation on the
map side, a shuffle of one small row per day and task), unpivoted into long
form, and scored with a row-frame window per series.  Day spines are built from
each series' first and last day with ``sequence``; no join multiplies rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql import types as T

WINDOW_BUCKETS = 14
MIN_BUCKETS = 7
Z_LIMIT = 3.0


def score(series: DataFrame, keys: list[str], value: str, bucket: str = "bucket",
          window: int = WINDOW_BUCKETS, min_buckets: int = MIN_BUCKETS,
          z_limit: float = Z_LIMIT) -> DataFrame:
    """Baseline, z-score and anomaly flag for every bucket with enough history.

    ``series`` holds one row per (keys, bucket) with a non-null ``value``.
    """
    w = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(-window, -1)
    v = F.col(value).cast("double")
    scored = series.select(
        "*",
        F.count(v).over(w).alias("_n"),
        F.avg(v).over(w).alias("baseline_mean"),
        # A mean of equal fractions can differ from them by a rounding error; their minimum cannot.
        F.min(v).over(w).alias("_low"),
        F.when(F.min(v).over(w) == F.max(v).over(w), F.when(F.count(v).over(w) > 1, 0.0))
        .otherwise(F.stddev_samp(v).over(w)).alias("baseline_stddev"))
    sd = F.col("baseline_stddev")
    z = F.when(sd != 0, (v - F.col("baseline_mean")) / sd)
    return (scored.where(F.col("_n") >= min_buckets)
            .withColumn("z_score", z)
            .withColumn("is_anomaly", F.when(sd == 0, v != F.col("_low"))
                        .otherwise(F.abs(F.col("z_score")) > z_limit))
            .drop("_n", "_low"))


def day_spine(first: str = "first_day", last: str = "last_day") -> Column:
    """Every day from ``first`` to ``last`` of a row, as one exploded column."""
    return F.explode(F.sequence(F.col(first), F.col(last), F.expr("INTERVAL 1 DAY")))


def _daily_counts(df: DataFrame, bucket: Column) -> DataFrame:
    return df.select(bucket.alias("bucket")).where(F.col("bucket").isNotNull()).groupBy(
        "bucket").agg(F.count(F.lit(1)).alias("row_count"))


def volume_series(df: DataFrame, bucket: Column) -> DataFrame:
    """Rows per day from the first to the last day, empty days counted as 0."""
    counts = _daily_counts(df, bucket)
    spine = counts.agg(F.min("bucket").alias("first_day"), F.max("bucket").alias("last_day")) \
        .select(day_spine().alias("bucket"))
    return (spine.join(counts, "bucket", "left")
            .select("bucket", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))


VOLUME_RESULT = ["table_name", "bucket", "row_count", "baseline_mean", "baseline_stddev",
                 "z_score", "is_anomaly"]


def volume_series_of(tables: dict[str, tuple[DataFrame, Column]]) -> DataFrame:
    """Daily row counts of every (table, day bucket column) given, in one long table."""
    return reduce(DataFrame.unionByName, [
        volume_series(df, bucket).withColumn("table_name", F.lit(name))
        for name, (df, bucket) in tables.items()])


def score_volume(series: DataFrame) -> DataFrame:
    return score(series, ["table_name"], "row_count").select(*VOLUME_RESULT)


def volume_anomalies(tables: dict[str, tuple[DataFrame, Column]]) -> DataFrame:
    """Row-count anomalies of every (table, day bucket column) given."""
    return score_volume(volume_series_of(tables))


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, T.NumericType):
        return "numeric"
    if isinstance(dtype, T.StringType):
        return "string"
    return "other"


def _column_metrics(col: str, kind: str) -> dict[str, Column]:
    c = F.col(col)
    nulls = F.count_if(c.isNull())
    rows = F.count(F.lit(1))
    out = {"null_count": nulls.cast("double"),
           "null_percent": F.when(rows > 0, nulls * 100.0 / rows).otherwise(F.lit(0.0))}
    if kind == "numeric":
        d = c.cast("double")
        out.update({"min": F.min(d), "max": F.max(d), "mean": F.avg(d),
                    "stddev": F.stddev_samp(d), "zero_count": F.count_if(c == 0).cast("double")})
    elif kind == "string":
        n = F.length(c).cast("double")
        out.update({"min_length": F.min(n), "max_length": F.max(n), "mean_length": F.avg(n),
                    "empty_count": F.count_if(c == "").cast("double")})
    return out


# Metrics that are counts: an empty day has the value 0 rather than none.
_ZERO_ON_EMPTY = {"null_count", "null_percent", "zero_count", "empty_count"}


def column_metric_series(df: DataFrame, bucket: Column, columns: list[str] | None = None,
                         exclude: tuple[str, ...] = ()) -> DataFrame:
    """Long table (column_name, metric, bucket, value) of per-day column statistics.

    All metrics of all columns come from one ``groupBy(bucket)`` pass.  Days
    without rows get 0 for count metrics and no value otherwise; undefined
    values (a min of no values, a deviation of one value) are dropped so they
    never enter a baseline.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    names = [c for c in (columns or list(fields)) if c not in exclude]
    specs = [(c, m, expr) for c in names for m, expr in _column_metrics(c, _kind(fields[c])).items()]
    aggs = [expr.alias(f"m{i}") for i, (_, _, expr) in enumerate(specs)]
    per_day = df.withColumn("bucket", bucket).where(F.col("bucket").isNotNull()) \
        .groupBy("bucket").agg(*aggs)
    spine = per_day.agg(F.min("bucket").alias("first_day"), F.max("bucket").alias("last_day")) \
        .select(day_spine().alias("bucket"))
    filled = spine.join(per_day, "bucket", "left")
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(m).alias("metric"),
                 (F.coalesce(F.col(f"m{i}"), F.lit(0.0)) if m in _ZERO_ON_EMPTY else F.col(f"m{i}"))
                 .cast("double").alias("value"))
        for i, (c, m, _) in enumerate(specs)])).alias("cell")
    return (filled.select("bucket", cells)
            .select("cell.column_name", "cell.metric", "bucket", "cell.value")
            .where(F.col("value").isNotNull() & ~F.isnan("value")))


COLUMN_RESULT = ["table_name", "column_name", "metric", "bucket", "value", "baseline_mean",
                 "baseline_stddev", "z_score", "is_anomaly"]


def column_series_of(tables: dict[str, tuple[DataFrame, Column, list[str] | None]],
                     exclude: tuple[str, ...] = ("processed_dttm",)) -> DataFrame:
    """Per-day statistics of the chosen columns (``None``: every column) of each table."""
    return reduce(DataFrame.unionByName, [
        column_metric_series(df, bucket, cols, exclude).withColumn("table_name", F.lit(name))
        for name, (df, bucket, cols) in tables.items()])


def score_columns(series: DataFrame) -> DataFrame:
    return score(series, ["table_name", "column_name", "metric"], "value").select(*COLUMN_RESULT)


def column_anomalies(df: DataFrame, bucket: Column, columns: list[str] | None = None,
                     exclude: tuple[str, ...] = ()) -> DataFrame:
    """Anomalies of per-day column statistics, one row per (column, metric, bucket)."""
    return score_columns(column_series_of({"": (df, bucket, columns)}, exclude)).drop("table_name")


def all_columns_anomalies(tables: dict[str, tuple[DataFrame, Column]],
                          exclude: tuple[str, ...] = ("processed_dttm",)) -> DataFrame:
    """The column rule applied to every column of each table."""
    return score_columns(column_series_of(
        {name: (df, bucket, None) for name, (df, bucket) in tables.items()}, exclude))


def dimension_value(dims: list[str]) -> Column:
    """The label of a dimension combination: the value, or the values joined by '/'.

    In a combination a NULL part is written ``null`` so that different
    combinations never share a label; a single NULL dimension stays NULL.
    """
    if len(dims) == 1:
        return F.col(dims[0]).cast("string")
    return F.concat_ws("/", *[F.coalesce(F.col(d).cast("string"), F.lit("null")) for d in dims])


def dimension_series(df: DataFrame, dims: list[str], bucket: Column) -> DataFrame:
    """Rows per (dimension value, day), every value on every day of the table's span.

    Counts are aggregated first; each distinct value then carries the table's
    first and last day (a window over the small table of values) and explodes
    its own day spine, so the grid is built without a join of two tables.
    """
    # Rows without a date count on no day, but their values still get every day.
    rows = df.select(dimension_value(dims).alias("dimension_value"), bucket.alias("bucket"))
    counts = rows.groupBy("dimension_value", "bucket").agg(F.count(F.lit(1)).alias("row_count"))
    everything = Window.partitionBy()
    values = counts.groupBy("dimension_value").agg(
        F.min("bucket").alias("own_first"), F.max("bucket").alias("own_last")).select(
        "dimension_value",
        F.min("own_first").over(everything).alias("first_day"),
        F.max("own_last").over(everything).alias("last_day"))
    grid = values.select("dimension_value", day_spine().alias("bucket")).alias("g")
    found = counts.alias("c")
    # Null-safe on the value, so the NULL dimension keeps its counts.
    on = (F.col("g.dimension_value").eqNullSafe(F.col("c.dimension_value"))
          & (F.col("g.bucket") == F.col("c.bucket")))
    return (grid.join(found, on, "left")
            .select(F.col("g.dimension_value").alias("dimension_value"), F.col("g.bucket").alias("bucket"),
                    F.coalesce("c.row_count", F.lit(0)).cast("bigint").alias("row_count")))


DIMENSION_RESULT = ["table_name", "dimension_value", "bucket", "row_count", "baseline_mean",
                    "baseline_stddev", "z_score", "is_anomaly"]


def dimension_series_of(tables: dict[str, tuple[DataFrame, list[str], Column]]) -> DataFrame:
    """Daily rows per dimension value of each (table, dimensions, bucket) given."""
    return reduce(DataFrame.unionByName, [
        dimension_series(df, dims, bucket).withColumn("table_name", F.lit(name))
        for name, (df, dims, bucket) in tables.items()])


def score_dimensions(series: DataFrame) -> DataFrame:
    # Window partitions group NULL keys together, so NULL is a series of its own.
    return score(series, ["table_name", "dimension_value"], "row_count").select(*DIMENSION_RESULT)


def dimension_anomalies(tables: dict[str, tuple[DataFrame, list[str], Column]]) -> DataFrame:
    """Per-dimension row-count anomalies for each (table, dimensions, bucket) given."""
    return score_dimensions(dimension_series_of(tables))
