"""Check results outlive a run, once per run."""

from datetime import datetime

from pyspark.sql import functions as F

from tidemark.operators import quality as Q
from tidemark.plans.history import RunHistory
from tidemark.plans.layers import Layers
from tidemark.plans.monitoring import latest_beside_previous, run_latest_check_results


def test_a_retried_run_adds_nothing_twice(spark, scratch):
    history = RunHistory(spark, scratch)
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "name string, n int")
    assert history.record(rows, "t", "one").count() == 2
    assert history.record(rows, "t", "one").count() == 2
    assert history.record(rows.where("n > 2"), "t", "two").count() == 0
    history.record(rows.where("n = 2"), "t", "three")
    assert sorted((r.run_id, r.name) for r in RunHistory(spark, scratch).read("t").collect()) == [("one", "a"), ("one", "b"), ("three", "b")]


def test_latest_result_beside_the_one_before(spark):
    d = [datetime(2025, 1, n) for n in (1, 2, 3)]
    rows = [("c", "t", "x", 5, "error", d[0], d[0], "r1"), ("c", "t", "x", 0, "pass", d[1], d[1], "r2"), ("c", "t", "x", 2, "error", d[1], d[2], "r3"),
            ("c", "t", "x", 7, "error", d[2], d[2], "r4"), ("c", "u", "", 1, "warn", d[0], d[0], "r1")]
    table = spark.createDataFrame(rows, "check_name string, table_name string, column_name string, failures long, status string, detected_at timestamp_ntz, recorded_at timestamp_ntz, run_id string")
    assert sorted(tuple(r)[1:] for r in latest_beside_previous(table).collect()) == [
        ("t", "x", d[2], 7, "error", 2, "error"), ("u", "", d[0], 1, "warn", None, None)]


def test_two_runs_over_the_stored_tables(spark, small, scratch):
    history = RunHistory(spark, scratch)
    got = {tuple(r)[:3]: r for r in run_latest_check_results(spark, small, history=history, run_id="first").collect()}
    assert len(got) == 57
    tables = Layers(spark, small).tables()
    early = Layers(spark, small, loaded_by=datetime(2025, 3, 1)).tables()
    for r in Q.not_null_results(tables).collect():
        assert got["not_null", r.table_name, r.column_name].failures == r.null_count
    for r in Q.not_null_results(early).collect():
        assert got["not_null", r.table_name, r.column_name].previous_failures == r.null_count
    interval = got["accepted_values", "stg_candles", "interval"]
    assert (interval.failures, interval.status) == (Q.accepted_results(tables).count(), "error")
    assert all(r.detected_at == datetime(2025, 4, 1) and (r.status == "pass") == (r.failures == 0) for r in got.values())
    stored = history.read("check_results").count()
    again = run_latest_check_results(spark, small, history=history, run_id="first")
    assert {tuple(r)[:3]: r for r in again.collect()} == got
    assert history.read("check_results").count() == stored == 2 * 57
    assert history.read("volume_anomalies_metrics").select(F.count_distinct("run_id")).first()[0] == 2
