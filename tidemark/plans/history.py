"""Check and monitoring results of all runs, in tables that outlive each run's own folder."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.plans.warehouse import Warehouse
from tidemark.session import checkpoint_root, new_run_id


class RunHistory:
    """Tables with one partition per run, under ``<shared folder>/tidemark/history`` by default.

    A run's results are written once: repeating a finished run under its id leaves what is
    stored, so a retry adds nothing twice.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.tables = Warehouse(spark, root or f"{checkpoint_root(spark)}/tidemark/history")

    def record(self, results: DataFrame, name: str, run_id: str | None = None) -> DataFrame:
        """Store a run's results and return them as stored, without the time of storing."""
        folder = f"{name}/run_id={run_id or new_run_id()}"
        if not self.tables.exists("monitoring", f"{folder}/_SUCCESS"):
            now = datetime.now(timezone.utc).replace(tzinfo=None)
            stamped = results.withColumn("recorded_at", F.lit(now).cast("timestamp_ntz"))
            self.tables.write(stamped, "monitoring", folder, mode="append")
        return self.tables.read("monitoring", folder, results.schema)

    def read(self, name: str) -> DataFrame:
        """All runs' results with run_id and recorded_at."""
        return self.tables.read("monitoring", name)
