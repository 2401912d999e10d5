"""Places of rows in an order, counted without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.plans.warehouse import Warehouse

PART_BITS = 33  # below them, monotonically_increasing_id counts the rows of a partition


def ranked(rows: DataFrame, group: str, order: list[str], tables: Warehouse, name: str) -> DataFrame:
    """Add `place` (from 0, within the group) and `members` (rows of the group).

    Rows are range-partitioned and written in order, so a row's place is its place in its
    partition plus the rows of earlier ones.  Only the counts, one row for each partition that
    holds rows of a group, are summed over a group.  `group` must not be null; nulls in `order` come first.
    """
    placed = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = tables.write(placed.withColumn("_row", F.monotonically_increasing_id()), "ranked", name)
    part = F.shiftright("_row", PART_BITS)
    runs = placed.groupBy(group, part.alias("_part")).agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(group)
    earlier = F.sum("_rows").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(group, "_part", (F.coalesce(earlier, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_rows").over(whole).alias("members"))
    return placed.withColumn("_part", part).join(runs, [group, "_part"]).select(
        *rows.columns, (F.col("_row") + F.col("_shift")).alias("place"), "members")
