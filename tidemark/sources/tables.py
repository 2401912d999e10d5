"""Reading the stored source tables with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.schemas import SOURCE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Where a source table lives inside a data folder (one Parquet dataset per table)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema (no inference)."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_documents(spark: SparkSession, path: str, schema, where=None) -> DataFrame:
    """Scan a document collection (Parquet or JSON lines) with an optional filter.

    The filter is applied before any other work so Spark pushes it into the scan.
    """
    reader = spark.read.schema(schema)
    df = reader.json(path) if path.endswith((".json", ".jsonl")) else reader.parquet(path)
    return df.where(where) if where is not None else df
