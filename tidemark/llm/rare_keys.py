"""Groups of similar sets, found through the rarest keys that they share.

Each set is described by keys of which similar sets have many in common.  If all sets order their
keys from rare to frequent, two similar sets already share one of their first few, so only those
nominate pairs; passages that very many documents hold come last and nominate none.  Copies are one
node from the start.  Members of a key's list are compared with its most typical member first, and
later only across the groups that are still apart, so a large group is never expanded into all pairs.
Across groups, each set's parity bits (of how many hashes end on each number) bound the difference of
two sets from below, which leaves few pairs to verify and loses none.

How often a key occurs is counted per slice of documents: a key sends one entry for each slice that
holds it, and gets one answer back, however many documents share it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import exchange
from tidemark.llm.components import components
from tidemark.llm.text import mix, set_hash, shingle_sets, slices
from tidemark.plans.warehouse import Warehouse

KEY_BYTES = 6
LOW = np.uint64((1 << 8 * KEY_BYTES) - 1)
SETS = "slice long, nodes binary, sizes binary, counts binary, limits binary, keys binary"
OWN = ["doc_id", "n_shingles", "node", "parity"]
PARITY = 16  # numbers of 64 bits
ID_BITS = 24  # of the hash that tells if an id may be wanted; as many as 2**18 rows of 64 flags are sent to every task

Keyed = Callable[[np.ndarray], list[tuple[np.ndarray, int]]]


def similar_groups(docs: DataFrame, percent: int, size: int, keyed: Keyed, may_link: Callable[[Column, Column, Column, Column], Column],
                   confirm: Callable[[DataFrame, DataFrame], DataFrame], fragments: int = 1) -> DataFrame:
    """One row per row of `docs` (doc_id long, text): doc_id, n_shingles and component_id.

    Sets link when their Jaccard similarity is at least `percent` / 100.  `keyed(set)` gives the keys of a set of shingle hashes with the number of its rarest keys that
    nominate pairs; a set may have several such descriptions.  `may_link(size, place, other size, other place)`
    says if two sets can be similar when their first common key has these places.  `confirm(pairs, sets)`
    returns the pairs (a, b) that are; `sets` holds their shingles by node and fragment.
    """
    tables = Warehouse.for_run(docs.sparkSession)
    measured = tables.write(_measured(docs, size, keyed), "similar", "measured")
    nodes = measured.where("slice is null").select(*OWN)
    lists = tables.write(_lists(measured.where("slice is not null").drop(*OWN)), "similar", "lists")
    first = (nodes.where("node is not null and doc_id is not null").groupBy("node", "doc_id").agg(F.count("*").alias("copies"))
             .groupBy("node").agg(F.min(F.struct("doc_id", "copies")).alias("first")).select("node", F.col("first.doc_id").alias("first_id"), "first.copies"))

    def links(pairs: DataFrame, turn: str) -> DataFrame:
        pairs = tables.write(pairs, "similar", f"pairs_{turn}")
        ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        wanted = tables.write(ends.join(first, "node"), "similar", f"wanted_{turn}")
        sets = _sets(_perhaps(docs, wanted).join(wanted, F.col("doc_id") == F.col("first_id")), size, fragments)
        if not wanted.where("copies > 1").isEmpty():
            sets = sets.dropDuplicates(["node", "fragment"])  # copies of a row under one id repeat its fragments
        sets = tables.write(sets, "similar", f"sets_{turn}")
        return tables.write(confirm(pairs, sets), "similar", f"links_{turn}")

    def apart(a: str, b: str) -> Column:
        return may_link(F.col(f"{a}.size"), F.col(f"{a}.place"), F.col(f"{b}.size"), F.col(f"{b}.place"))

    ends = [F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")]
    # The member whose shared keys come first holds least of its own; most others are close to it.
    typical = lists.groupBy("bucket").agg(F.min(F.struct("place", "node", "size")).alias("y"))
    near = lists.alias("x").join(typical, "bucket").where(F.col("x.node") != F.col("y.node")).where(apart("x", "y"))
    found = links(near.select(*ends).distinct(), "typical")
    roots = components(found)

    rooted = lists.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    main = rooted.groupBy("bucket").agg(F.min(F.struct("place", "node", "root")).alias("main"))
    aside = F.col("root") != F.col("main.root")
    rooted = tables.write(rooted.join(main, "bucket").select(*lists.columns, "root", aside.alias("aside")), "similar", "rooted")
    open_lists = rooted.join(rooted.where("aside").select("bucket").distinct(), "bucket", "left_semi")
    parity = nodes.join(open_lists.select("node").distinct(), "node", "left_semi").select("node", "parity").dropDuplicates(["node"])
    open_lists = tables.write(open_lists.join(parity, "node"), "similar", "open")
    differ = sum((F.bit_count(F.col("x.parity")[i].bitwiseXOR(F.col("y.parity")[i])) for i in range(PARITY)), F.lit(0))
    across = (open_lists.where("aside").alias("x").join(open_lists.alias("y"), F.col("x.bucket") == F.col("y.bucket"))
              .where(F.col("x.root") != F.col("y.root")).where(apart("x", "y"))
              .where(differ * (100 + percent) <= (F.col("x.size") + F.col("y.size")) * (100 - percent)))
    more = links(across.select(*ends).distinct(), "across")
    if not more.isEmpty():
        roots = components(found.union(more))

    linked = nodes.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id")).join(roots, "node", "left")
    linked = linked.withColumn("root", F.coalesce("root", "node"))
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = linked.join(smallest, "root").select("node", "component_id")
    return nodes.join(named, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _perhaps(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of `docs` whose doc_id may be a first_id of `wanted`: all that are, and few others.

    A join with `wanted` then moves only these texts.
    """
    place = lambda c: F.xxhash64(c).bitwiseAND(F.lit((1 << ID_BITS) - 1))
    flag = F.call_function("shiftleft", F.lit(1).cast("long"), place("first_id").bitwiseAND(F.lit(63)).cast("int"))
    flags = wanted.groupBy(F.shiftright(place("first_id"), 6).alias("run")).agg(F.bit_or(flag).alias("flags"))
    held = F.getbit("flags", place("doc_id").bitwiseAND(F.lit(63)).cast("int")) == 1
    return docs.join(F.broadcast(flags), (F.shiftright(place("doc_id"), 6) == F.col("run")) & held, "left_semi")


def _parity(found: np.ndarray) -> np.ndarray:
    odd = np.bincount((found & np.uint64(64 * PARITY - 1)).astype(np.int64), minlength=64 * PARITY) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _measured(docs: DataFrame, size: int, keyed: Keyed) -> DataFrame:
    """Rows of the documents (size and hash of their sets), and for each slice one row with its distinct sets' keys."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch.column(1)):
                sets = shingle_sets(part, size)
                nodes = [set_hash(s) for s in sets]
                entries = [(n, len(s), keys & LOW, limit) for n, s in dict(zip(nodes, sets, strict=True)).items() if n is not None for keys, limit in keyed(s)]
                node, held, keys, limit = zip(*entries, strict=True) if entries else ([],) * 4
                packed = [np.array(node, np.int64), np.array(held, np.int64), np.array([len(k) for k in keys], np.int32), np.array(limit, np.int32)]
                row = [pa.array([number]), *(pa.array([p.tobytes()], pa.binary()) for p in packed),
                       pa.array([exchange.to_bytes(np.concatenate([*keys, np.zeros(0, np.uint64)]), KEY_BYTES)], pa.binary())]
                own = [batch.column(0)[part.rows.start:part.rows.stop], pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes, pa.int64()),
                       pa.array([_parity(s) for s in sets], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([c, pa.nulls(1, c.type)]) for c in own] + [pa.concat_arrays([pa.nulls(len(sets), c.type), c]) for c in row],
                    [*OWN, "slice", "nodes", "sizes", "counts", "limits", "keys"])
                number += 1

    return docs.mapInArrow(measure, f"doc_id long, n_shingles long, node long, parity array<long>, {SETS}")


def _lists(sets: DataFrame) -> DataFrame:
    """For each key that nominates pairs its distinct sets, each with the key's place from rare to frequent."""
    parts = exchange.part_count(sets.sparkSession)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, keys in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                key, holders = np.unique(exchange.from_bytes(keys.as_py(), KEY_BYTES), return_counts=True)
                yield exchange.pack(np.full(len(key), number), key, parts, np.minimum(holders, 255).astype(np.uint64), KEY_BYTES, 1, mix(key))

    def frequency(key: np.ndarray, _: np.ndarray, holders: np.ndarray) -> np.ndarray:
        order = np.argsort(key)
        edge = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]))
        total = np.add.reduceat(holders[order], edge) if len(edge) else holders
        # Quarter steps of the logarithm order keys well enough, and fit one byte.
        rank = np.floor(4 * np.log2(total)).astype(np.uint64)
        told = np.zeros(len(key), np.uint64)
        told[order] = np.repeat(np.where(total > 1, rank << np.uint64(8 * KEY_BYTES), 0), np.diff(edge, append=len(key)))
        return np.where(told > 0, told | key, np.uint64(0))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                nodes, sizes, counts, limits, keys, found = (c[at].as_py() for c in batch.columns)
                told = from_found(found)
                count, key = np.frombuffer(counts, np.int32), exchange.from_bytes(keys, KEY_BYTES)
                known = told & LOW
                match = np.minimum(np.searchsorted(known, key), len(known) - 1)
                shared = np.flatnonzero(known[match] == key)
                owner = np.repeat(np.arange(len(count)), count)[shared]
                order = np.lexsort([key[shared], told[match[shared]] >> np.uint64(8 * KEY_BYTES), owner])
                shared, owner = shared[order], owner[order]
                # Keys that no other set has come first.
                held = np.bincount(owner, minlength=len(count))
                place = np.arange(len(owner)) - (np.cumsum(held) - held)[owner] + (count - held)[owner]
                near = place < np.frombuffer(limits, np.int32)[owner]
                owner = owner[near]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[shared[near]].view(np.int64)), pa.array(np.frombuffer(nodes, np.int64)[owner]),
                     pa.array(np.frombuffer(sizes, np.int64)[owner]), pa.array(place[near])], ["bucket", "node", "size", "place"])

    def from_found(found: bytes) -> np.ndarray:
        told = exchange.from_bytes(found, KEY_BYTES + 1)
        return told[np.argsort(told & LOW)]

    answers = exchange.look_up(sets.select("slice", "keys").mapInArrow(ask, exchange.PACKED), parts, frequency, KEY_BYTES + 1, 1, KEY_BYTES)
    lists = (sets.join(answers, sets.slice == answers.doc_key).select("nodes", "sizes", "counts", "limits", "keys", "found")
             .mapInArrow(pick, "bucket long, node long, size long, place long")
             .groupBy("bucket", "node").agg(F.min("size").alias("size"), F.min("place").alias("place")))
    # Lists of one set alone, held by copies, say nothing.
    several = lists.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    return lists.join(several, "bucket", "left_semi")


def _sets(docs: DataFrame, size: int, fragments: int) -> DataFrame:
    """The shingles of chosen documents (node, text), one row for each node and fragment of the order of hashes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = np.array([(i << 64) // fragments for i in range(1, fragments)], np.uint64)
        for batch in batches:
            nodes = batch.column(0).to_pylist()
            for part in slices(batch.column(1)):
                rows = []
                for row, found in zip(part.rows, shingle_sets(part, size), strict=True):
                    if set_hash(found) == nodes[row]:  # another text may have the same doc_id
                        rows += [(nodes[row], i, len(found), (some >> np.uint64(1)).view(np.int64)) for i, some in enumerate(np.split(found, np.searchsorted(found, bounds)))]
                columns = zip(*rows, strict=True) if rows else ([],) * 4
                types = [pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["node", "fragment", "total", "shingles"])

    return docs.select("node", "text").mapInArrow(cut, "node long, fragment int, total long, shingles array<long>")
