"""Near-duplicate documents by exact Jaccard similarity of word shingles.

Shingles have one global order (that of their hashes), which is cut into fragments.  Candidates
come from fragments that two sets share whole: sets that are similar enough differ in few
shingles, so many fragments of a fine cut must be equal, one of the rarest among them.  Each
candidate pair is then verified fragment by fragment of a coarser cut: partial overlaps are
counted separately and summed per pair.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.rare_keys import similar_groups
from tidemark.llm.text import mix

FRAGMENTS = 8  # vertical partitions in which overlaps are counted


class FragmentKeys:
    """Keys of a set: the hashes of its fragments, cut so finely that similar sets have many in common.

    Sizes fall into classes so narrow that similar sets lie in the same or in neighbouring
    ones; each set gets the keys of its own class and of the next.  Sets of a class that are
    similar enough differ in at most `d` shingles, so of d + q fragments at least q are equal,
    and one of the d + 1 rarest fragments of each.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.upper = [0]

    def classes(self, n: int) -> tuple[int, int]:
        while len(self.upper) < 2 or self.upper[-2] < n:
            self.upper.append((self.upper[-1] + 1) * 100 // self.percent)
        own = int(np.searchsorted(self.upper, n))
        return own, own + 1

    def __call__(self, found: np.ndarray) -> list[tuple[np.ndarray, int]]:
        made, total = [], np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found))])
        for scheme in self.classes(len(found)):
            d = (100 - self.percent) * 2 * self.upper[scheme] // (100 + self.percent)
            if d == 0:
                continue  # only equal sets are similar enough
            cut = d + d // 2 + 2
            edge = np.searchsorted(found, np.arange(1, cut, dtype=np.uint64) * np.uint64((1 << 64) // cut))
            edge = np.concatenate([[0], edge, [len(found)]])
            number = np.arange(scheme << 32, (scheme << 32) + cut, dtype=np.uint64)
            made.append((mix(mix(total[edge[1:]] - total[edge[:-1]]) + number), d + 1))
        return made


def similar_documents(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least `percent` / 100.

    Takes doc_id (integer) and text; other columns are ignored.  A-Z is lower-cased and words
    lie between white space.  Returns one row per input row: doc_id, n_shingles and component_id,
    the smallest doc_id that can be reached over similar pairs.  A text with fewer than `size`
    words is one shingle.  A text without words, or null, is similar to nothing.
    """

    def may_link(size_a: Column, place_a: Column, size_b: Column, place_b: Column) -> Column:
        # From the first equal fragment on, all others are equal but for those that hold a difference.
        few = F.greatest(place_a, place_b) * (100 + percent) <= (size_a + size_b) * (100 - percent)
        return few & (F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * percent)

    def confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
        a, b = sets.toDF("a", "fragment", "total_a", "held_a"), sets.toDF("b", "fragment", "total_b", "held_b")
        partial = pairs.join(a, "a").join(b, ["b", "fragment"]).select(
            "a", "b", "total_a", "total_b", F.size(F.array_intersect("held_a", "held_b")).alias("overlap"))
        summed = partial.groupBy("a", "b", "total_a", "total_b").agg(F.sum("overlap").alias("overlap"))
        return summed.where(F.col("overlap") * 100 >= (F.col("total_a") + F.col("total_b") - F.col("overlap")) * percent).select("a", "b")

    return similar_groups(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), percent, size, FragmentKeys(percent), may_link, confirm, FRAGMENTS)


def run_ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles overlap by at least nine tenths."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), 90, 3)
