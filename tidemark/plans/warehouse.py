"""Layered Parquet tables under one root folder.

Tables live at ``<root>/<layer>/<name>``.  The root defaults to a fresh run
folder inside ``spark.checkpoint.dir`` (a folder the whole cluster can reach), so
written tables also cut the lineage of long plans.  File-system calls go through
Hadoop's ``FileSystem`` so the same code works on HDFS, object stores and local disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import checkpoint_root, new_run_id

# Layer of every table the pipeline builds.
LAYERS = {
    "raw_klines": "raw", "raw_news": "raw",
    "stg_candles": "stg", "stg_news": "stg",
    "daily_ohlcv": "ods", "news_enriched": "ods",
    "market_overview": "dm", "news_impact": "dm",
}


class Warehouse:
    """Read and write the layered tables of one pipeline root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fresh = False  # whether the root is a new folder of this object alone
        self.made: set[str] = set()

    @classmethod
    def for_run(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """A new, empty warehouse folder for one run under the shared checkpoint folder."""
        base = root or f"{checkpoint_root(spark)}/tidemark"
        tables = cls(spark, f"{base}/runs/{new_run_id()}")
        tables.fresh = True
        return tables

    # -- paths and the file system -------------------------------------------------
    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def exists(self, layer: str, name: str) -> bool:
        fs, p = self._fs_path(self.path(layer, name))
        return bool(fs.exists(p))

    def has_data(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    # -- tables ---------------------------------------------------------------------
    def write(self, df: DataFrame, layer: str, name: str, mode: str = "overwrite",
              partition_by: list[str] | None = None) -> DataFrame:
        """Write a table and return it read back, so later steps start from the files.

        Partitioned writes are rebalanced on the partition columns first: adaptive
        execution then packs small partitions into few files and splits a hot
        partition (one day holding a large share of the rows) over many tasks.
        """
        writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if self.fresh:
            self.made.add(self.path(layer, name))
        writer.parquet(self.path(layer, name))
        return self.read(layer, name, df.schema)

    def discard(self, layer: str, name: str) -> None:
        """Delete a table that this object wrote in its own new run folder; all others are refused."""
        path = self.path(layer, name)
        if path not in self.made:
            raise ValueError(f"{path} was not written by this run")
        fs, p = self._fs_path(path)
        fs.delete(p, True)
        self.made.remove(path)

    def overwrite_partitions(self, df: DataFrame, layer: str, name: str,
                             partition_by: list[str]) -> DataFrame:
        """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
        (df.hint("rebalance", *partition_by).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(self.path(layer, name)))
        return self.read(layer, name, df.schema)

    def set_aside_partitions(self, layer: str, name: str, column: str, values: list) -> None:
        """Take partitions out of a table: their folders are renamed, not deleted, and readers skip them."""
        jvm, base = self.spark.sparkContext._jvm, self.path(layer, name)
        aside = jvm.org.apache.hadoop.fs.Path(f"{base}/_replaced/{new_run_id()}")
        for value in values:
            folder = f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
            fs, old = self._fs_path(f"{base}/{folder}")
            fs.mkdirs(aside)
            if not fs.rename(old, jvm.org.apache.hadoop.fs.Path(aside, folder)):
                raise OSError(f"could not set {old} aside")

    def replace(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Rewrite a table that ``df`` may itself read from.

        The new contents are written beside the table first; only after that
        write succeeds is the old folder renamed aside (kept, never deleted) and
        the new one moved into place, so a failed job leaves the table as it was.
        """
        base = self.path(layer, name)
        tag = new_run_id()
        staged = f"{base}.new-{tag}"
        df.write.mode("errorifexists").parquet(staged)
        fs, old = self._fs_path(base)
        jvm = self.spark.sparkContext._jvm
        if fs.exists(old):
            fs.rename(old, jvm.org.apache.hadoop.fs.Path(f"{base}.old-{tag}"))
        fs.rename(jvm.org.apache.hadoop.fs.Path(staged), old)
        return self.read(layer, name, df.schema)

    def read(self, layer: str, name: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.path(layer, name))
        return df.select(*schema.fieldNames()) if schema is not None else df

    def read_or_none(self, layer: str, name: str, schema=None) -> DataFrame | None:
        return self.read(layer, name, schema) if self.exists(layer, name) else None
