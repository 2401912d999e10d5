"""Connected components of a graph whose links stay in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.warehouse import Warehouse


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: takes (a, b), returns (node, root).

    Alternating star contraction: every node points its larger neighbours, then its smaller
    ones, at the smallest node it sees, until only stars are left.  A node with very many
    neighbours is only ever a grouping key with partial sums or a join key that adaptive
    execution splits.  Each round is written out, which cuts lineage.  Links with a null end and
    links of a node to itself add nothing.
    """
    tables = Warehouse.for_run(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = tables.write(edges, "components", "links")
    turn, before = 0, None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("n"), F.least("a", "low").alias("low"))
        # Larger neighbours point at the smallest node in sight.
        larger = both.where("b > a").join(low, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = tables.write(larger.distinct(), "components", f"large{turn}")
        # Smaller neighbours, and the node itself, do the same.
        low = edges.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "n")
        joined = edges.join(low, F.col("a") == F.col("n"))
        smaller = joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = tables.write(smaller.union(low.select("n", "low").toDF("a", "b")).distinct(), "components", f"small{turn}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, turn = state, turn + 1
