"""The three-sigma rule on planted series, and the day spines behind it."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from tidemark.operators import anomalies as An


def _rows_per_day(spark, counts, start=date(2025, 1, 1)):
    rows = [(start + timedelta(days=i), f"s{j % 2}", float(j)) for i, n in enumerate(counts) for j in range(n)]
    return spark.createDataFrame(rows, "day date, source string, x double")


def test_spike_after_a_steady_fortnight_is_the_only_anomaly(spark):
    df = _rows_per_day(spark, [99, 101] * 7 + [200])
    got = An.volume_anomalies({"t": (df, F.col("day"))}).orderBy("bucket").collect()
    # Buckets 8..15 have at least seven earlier buckets.
    assert len(got) == 8
    assert [r["is_anomaly"] for r in got] == [False] * 7 + [True]
    assert got[-1]["row_count"] == 200


def test_empty_days_count_zero_and_zero_deviation_flags_any_change(spark):
    counts = [5] * 9 + [0] + [5]
    df = _rows_per_day(spark, [c for c in counts])
    # A day with no rows is absent from the data but present in the series.
    df = df.where(F.col("day") != F.lit(date(2025, 1, 10)))
    got = {r["bucket"]: r for r in An.volume_anomalies({"t": (df, F.col("day"))}).collect()}
    gap = got[date(2025, 1, 10)]
    assert gap["row_count"] == 0 and gap["baseline_stddev"] == 0.0
    assert gap["z_score"] is None and gap["is_anomaly"] is True
    assert got[date(2025, 1, 9)]["is_anomaly"] is False


def test_column_metrics_skip_undefined_values(spark):
    df = _rows_per_day(spark, [3] * 10)
    got = An.column_anomalies(df, F.col("day"), ["x", "source"]).collect()
    metrics = {(r["column_name"], r["metric"]) for r in got}
    assert ("x", "mean") in metrics and ("source", "max_length") in metrics
    assert ("x", "min_length") not in metrics
    assert all(not r["is_anomaly"] for r in got)


def test_dimension_grid_fills_every_value_on_every_day(spark):
    rows = [(date(2025, 1, 1) + timedelta(days=i), "a" if i < 9 else None) for i in range(10)]
    rows += [(date(2025, 1, 1), "b")]
    df = spark.createDataFrame(rows, "day date, source string")
    series = An.dimension_series(df, ["source"], F.col("day")).collect()
    assert len(series) == 3 * 10
    nulls = [r for r in series if r["dimension_value"] is None]
    assert sum(r["row_count"] for r in nulls) == 1
    pairs = An.dimension_series(df.withColumn("s2", F.lit("x")), ["source", "s2"], F.col("day"))
    assert {r["dimension_value"] for r in pairs.collect()} == {"a/x", "b/x", "null/x"}
