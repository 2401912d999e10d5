"""Near-duplicate documents through bottom-k sketches from one hash function.

A document's sketch holds the smallest hashes of its shingle set.  Documents whose sketches share
rare values are candidates.  The smallest hashes of two sketches together are a random sample of
the joint set, so the share of them that both sketches hold estimates the similarity; pairs that
are far from similar are dropped by it, and the rest is verified on full sets.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.rare_keys import similar_groups

RETAINED = 256  # hashes in a sketch; smaller sets are kept whole, and their estimates are exact
NOMINATING = 128  # smallest hashes of a sketch among which rare values are sought
MISS = 1e-12  # chance that a similar pair of larger sets is lost


def least_shared(retained: int, percent: int) -> int:
    """How many of `retained` sampled values a similar pair shares, but for a chance of MISS."""
    p, chance, shared = percent / 100, 0.0, -1
    while chance <= MISS:
        shared += 1
        chance += math.comb(retained, shared) * p ** shared * (1 - p) ** (retained - shared)
    return shared


def group_by_sketches(docs: DataFrame, percent: int = 80, size: int = 5, retained: int = RETAINED) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least `percent` / 100.

    Takes doc_id (integer) and text; other columns are ignored.  A-Z is lower-cased and words
    lie between white space.  Returns one row per input row: doc_id, n_shingles, component_id (the
    smallest doc_id that can be reached over similar pairs) and kept (whether it is the document
    itself).  A text with fewer than `size` words is one shingle.  A text without words, or null,
    is similar to nothing.  A row with a null doc_id joins a group but never names one; it is
    kept if it has no group.
    """
    sure = least_shared(retained, percent)
    # The smallest values of a sketch are a sketch themselves: similar pairs are sure to share many of them too.
    sought = min(retained, NOMINATING)
    common = least_shared(sought, percent)

    def keyed(found: np.ndarray) -> list[tuple[np.ndarray, int]]:
        need = -(-len(found) * percent // 100)  # shared with a subset that is just similar enough
        if len(found) * 100 > sought * percent:
            need = min(need, common)
        return [(found[:sought], min(len(found), sought) - need + 1)]

    def may_link(size_a: Column, place_a: Column, size_b: Column, place_b: Column) -> Column:
        # Values from the first shared one on, against those that a similar pair shares.
        left = F.least(F.least(size_a, F.lit(sought)) - place_a, F.least(size_b, F.lit(sought)) - place_b)
        exact = left * (100 + percent) >= (size_a + size_b) * percent
        enough = F.when(F.greatest(size_a, size_b) <= sought, exact).otherwise(left >= common)
        return enough & (F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * percent)

    def confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
        sketches = sets.select("node", F.slice("shingles", 1, retained).alias("sketch"))
        joint = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, retained)
        near = (pairs.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")
                .select("a", "b", joint.alias("joint"), F.array_intersect("sketch_a", "sketch_b").alias("both"))
                .select("a", "b", F.size("joint").alias("joint"), F.size(F.array_intersect("joint", "both")).alias("both"))
                .where(F.when(F.col("joint") < retained, F.col("both") * 100 >= F.col("joint") * percent).otherwise(F.col("both") >= sure)))
        full = near.join(sets.select("node", "shingles").toDF("a", "held_a"), "a").join(sets.select("node", "shingles").toDF("b", "held_b"), "b")
        overlap = full.select("a", "b", F.size(F.array_intersect("held_a", "held_b")).alias("overlap"), (F.size("held_a") + F.size("held_b")).alias("total"))
        return overlap.where(F.col("overlap") * 100 >= (F.col("total") - F.col("overlap")) * percent).select("a", "b")

    grouped = similar_groups(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), percent, size, keyed, may_link, confirm)
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def run_sketch_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles overlap by at least 85 hundredths."""
    return group_by_sketches(spark.read.parquet(f"{data_dir}/documents.parquet"), 85, 3)
