"""A Merkle manifest of a dataset, with an inclusion proof for every document.

Each language has a hash tree over its documents, and the languages' roots have one more.  Only
every few levels of a tree are stored.  A proof needs nodes in between: each aligned subtree
recomputes them from its stored descendants, hands out its leaves' siblings and forgets them.
Subtrees are small, so a tree of any size is built and proven by many independent tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.ranking import ranked
from tidemark.plans.warehouse import Warehouse

LEVELS = 9  # between stored levels; a subtree has up to 2 ** 9 leaves
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
NODES = "tree string, place long, members long, digest string"
PATHS = "tree string, place long, path array<string>, subroot string, root string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(changes: dict[str, Column] | None = None) -> Column:
    """The hash of a document's fields, each with its length in bytes, so that no two rows share an input."""
    parts = []
    for name in FIELDS:
        value = (changes or {}).get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def remaining_levels(members: int, levels: int) -> int:
    """Levels that a subtree of a tree with so many nodes rises: all of them, or to the root."""
    return min(levels, (members - 1).bit_length())


def rise(nodes: list[str], levels: int) -> list[list[str]]:
    """The nodes of a subtree, level by level: every two in a row become their hash, a single one too."""
    grown = [nodes]
    for _ in range(levels):
        below = grown[-1]
        grown.append([digest(*below[i:i + 2]) for i in range(0, len(below), 2)])
    return grown


def siblings(grown: list[list[str]], leaf: int) -> list[str]:
    """What lies left and right of a leaf's ancestors, two entries a level, empty where nothing does."""
    path = []
    for level in grown[:-1]:
        beside = level[leaf ^ 1] if leaf ^ 1 < len(level) else ""
        path += [beside, ""] if leaf & 1 else ["", beside]
        leaf >>= 1
    return path


def fold(leaf: str, path: list[str]) -> str:
    """The root that a leaf and its siblings give."""
    for i in range(0, len(path), 2):
        leaf = digest(path[i], leaf, path[i + 1])
    return leaf


def _stored_levels(leaves: DataFrame, levels: int, tables: Warehouse, name: str) -> list[DataFrame]:
    """Every `levels`-th level of all trees, from the leaves to the roots."""

    def top(subtree: pa.Table) -> pa.Table:
        nodes = subtree.sort_by("place").to_pydict()
        members = nodes["members"][0]
        root = rise(nodes["digest"], remaining_levels(members, levels))[-1][0]
        return pa.table([[nodes["tree"][0]], [nodes["place"][0] >> levels], [-(-members >> levels)], [root]], ["tree", "place", "members", "digest"])

    stored = [leaves.select("tree", "place", "members", "digest")]
    while not stored[-1].where("members > 1").isEmpty():
        above = stored[-1].groupBy("tree", F.shiftright("place", levels)).applyInArrow(top, NODES)
        stored.append(tables.write(above, "manifest", f"{name}{len(stored)}"))
    return stored


def _paths(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """Continue the siblings known of each subtree's root down to its leaves; other columns of `nodes` are kept."""
    kept = [c for c in nodes.columns if c not in ("tree", "place", "members", "path", "subroot", "root")]

    def spread(subtree: pa.Table, root: pa.Table) -> pa.Table:
        subtree = subtree.sort_by("place")
        grown = rise(subtree["digest"].to_pylist(), remaining_levels(subtree["members"][0].as_py(), levels))
        known = root.to_pylist()[0]
        paths = pa.array([siblings(grown, i) + known["path"] for i in range(subtree.num_rows)], pa.list_(pa.string()))
        ends = [pa.array([known[c]] * subtree.num_rows, pa.string()) for c in ("subroot", "root")]
        return pa.table([subtree["tree"], subtree["place"], paths, *ends, *(subtree[c] for c in kept)], ["tree", "place", "path", "subroot", "root", *kept])

    types = ", ".join(f"`{c}` {nodes.schema[c].dataType.simpleString()}" for c in kept)
    return (nodes.groupBy("tree", F.shiftright("place", levels)).cogroup(above.groupBy("tree", "place"))
            .applyInArrow(spread, f"{PATHS}, {types}"))


def prove(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), levels: int = LEVELS) -> DataFrame:
    """One row per document: the kept columns, leaf, subroot (of its language), root and path.

    Takes doc_id, source, lang, n_chars and text.  A null field has a hash input of its own, a
    null language a tree of its own, before all others.  Leaves lie in order of doc_id (null
    first), rows with equal ids in order of their leaves.  `path` holds what lies left and right
    of the leaf and each of its ancestors, from which `fold` computes the root.  No row of an
    empty table, no root.
    """
    tables = Warehouse.for_run(docs.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col("doc_id").alias("_id"), leaf_digest().alias("digest"), *(F.col(c).alias(f"_{i}") for i, c in enumerate(keep)))
    leaves = tables.write(ranked(leaves, "tree", ["_id", "digest"], tables, "leaves").drop("_id"), "manifest", "leaves")
    stored = _stored_levels(leaves, levels, tables, "documents")

    # The languages' roots are the leaves of one more tree.
    subroots = stored[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    subroots = tables.write(ranked(subroots, "tree", ["name"], tables, "subroots"), "manifest", "subroots")
    top = _stored_levels(subroots, levels, tables, "languages")
    above = top[-1].select("tree", "place", F.array().cast("array<string>").alias("path"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed([subroots, *top[1:-1]] if len(top) > 1 else []):
        above = _paths(nodes, above, levels)
    if len(top) == 1:
        above = above.join(subroots.select("tree", "place", "name", "digest"), ["tree", "place"])

    above = above.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("digest").alias("subroot"), "root")
    for nodes in reversed(stored[1:-1]):
        above = _paths(nodes, above, levels)
    proven = _paths(leaves, above, levels)
    return proven.select(*(F.col(f"_{i}").alias(c) for i, c in enumerate(keep)), F.col("digest").alias("leaf"), "subroot", "root", "path")


def run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proof of every document, checked after one character was added to the stated length of every seventh."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    tampered = F.when(changed, leaf_digest({"n_chars": F.col("n_chars") + 1}))
    proven = prove(docs.withColumn("tampered", tampered), ("doc_id", "tampered"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id, leaf, subroot, root, tampered, path = batch.columns
            paths = path.to_pylist()
            folded = pa.array([fold(t or a, p) for t, a, p in zip(tampered.to_pylist(), leaf.to_pylist(), paths, strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays(
                [doc_id, leaf, subroot, root, pa.array([digest(*p) for p in paths], pa.string()), folded, pc.equal(folded, root)],
                ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    return proven.select("doc_id", "leaf", "subroot", "root", "tampered", "path").mapInArrow(
        check, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
