"""Differences between documents and the raw rows that hold them as JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from tidemark.functions.plans import evaluated_once

# Numbers this close, relative to the larger one, count as equal.
TOLERANCE = 1e-12


def _same(a: Column, b: Column, kind: T.DataType) -> Column:
    if not isinstance(kind, T.NumericType):
        return a.eqNullSafe(b)
    x, y = a.cast("double"), b.cast("double")
    close = F.abs(x - y) <= TOLERANCE * F.greatest(F.abs(x), F.abs(y))
    return F.coalesce(close, a.isNull() & b.isNull())


def _read_back(raw: DataFrame, fields: list[T.StructField]) -> DataFrame:
    """Each raw row's id, its values, and for each field whether a value is there that can't be read."""
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in fields])
    # Anything but an object has no keys; from_json would take an array's first object.
    data = F.when(F.col("data").rlike(r"^\s*\{"), F.col("data"))
    both = F.struct(F.from_json(data, T.StructType(fields)).alias("value"), F.from_json(data, text).alias("text"))
    return raw.select("id", evaluated_once(both).alias("r")).select(
        "id", F.col("r.value").alias("value"),
        F.struct(*[(F.col("r.value")[f.name].isNull() & F.col("r.text")[f.name].isNotNull()).alias(f.name) for f in fields]).alias("unreadable"))


def raw_differences(docs: DataFrame, raw: DataFrame, schema: T.StructType, table_name: str) -> DataFrame:
    """One row per id whose document and raw row differ: missing, changed or lost, with the differing columns.

    Documents without an id are ignored.  A key that the JSON lacks equals NULL; a value that
    can't be read as the column's type differs from everything.
    """
    fields = sorted((f for f in schema.fields if f.name != "_id"), key=lambda f: f.name)
    stored = _read_back(raw, fields).withColumn("in_raw", F.lit(True))
    wanted = docs.where("_id <> ''").select(F.col("_id").alias("id"), F.struct(*[f.name for f in fields]).alias("doc"))
    differing = F.array_compact(F.array(*[
        F.when(F.col("unreadable")[f.name] | ~_same(F.col("doc")[f.name], F.col("value")[f.name], f.dataType), F.lit(f.name)) for f in fields]))
    in_both = F.col("doc").isNotNull() & F.col("in_raw").isNotNull()
    rows = wanted.join(stored, "id", "full").select(
        "id", F.when(in_both, differing).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
        F.when(F.col("in_raw").isNull(), "missing").when(F.col("doc").isNull(), "lost").otherwise("changed").alias("difference"))
    return rows.where("difference <> 'changed' OR size(changed_fields) > 0").select(
        F.lit(table_name).alias("table_name"), "id", "difference", "changed_fields")
