"""Exact lookups between documents by hashed windows, exchanged in packed form.

Comparing every window of every document takes one shuffle of all window hashes.  One row per
window would cost more in row overhead than in data, so each batch of documents packs its
hashes by part (a range of the hash space) and sends one row per part.  Parts hold equal
shares of the hash space, and a text repeated in a third of all documents spreads over as many
parts as it has windows, so no task gathers an unbounded group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import mix

PACKED = "part int, docs binary, counts binary, keys binary, marks binary"
FOUND = "doc_key long, found binary"


def part_count(spark: SparkSession) -> int:
    """One part per shuffle partition; the setting grows with the data."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def low_bytes(key: np.ndarray, width: int) -> np.ndarray:
    """The lowest `width` bytes of each key; the form in which keys of that width compare."""
    return key & np.uint64((1 << 8 * width) - 1)


def to_bytes(key: np.ndarray, width: int) -> bytes:
    return np.ascontiguousarray(key.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def from_bytes(data: bytes, width: int) -> np.ndarray:
    wide = np.zeros((len(data) // width, 8), np.uint8)
    wide[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return wide.view("<u8").reshape(-1)


def pack(doc: np.ndarray, key: np.ndarray, parts: int, mark: np.ndarray | None = None,
         width: int = 8, mark_width: int = 0, home: np.ndarray | None = None) -> pa.RecordBatch:
    """Rows of the packed form: per part the documents, their key counts, keys and marks.

    Entries of one document must lie together.  The upper bits of a hash pick its part, or those
    of `home` if given; the lowest `width` bytes are sent.  Marks travel with the keys: flags, or with `mark_width` the
    lowest bytes of a second hash.
    """
    part = (((key if home is None else home) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(part.astype(np.uint16) if parts < 1 << 16 else part, kind="stable")
    doc, key, part = doc[order], key[order], part[order]
    mark = np.zeros(len(key), np.uint8) if mark is None else mark[order]
    edge = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    rows: list[tuple] = []
    for a, b in zip(edge[:-1], edge[1:], strict=True) if len(key) else ():
        turn = np.flatnonzero(np.diff(doc[a:b], prepend=doc[a] - 1))
        counts = np.diff(turn, append=b - a).astype(np.int32)
        rows.append((int(part[a]), doc[a:b][turn].tobytes(), counts.tobytes(), to_bytes(key[a:b], width),
                     to_bytes(mark[a:b], mark_width) if mark_width else np.packbits(mark[a:b].astype(bool)).tobytes()))
    columns = list(zip(*rows, strict=True)) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.int32() if i == 0 else pa.binary()) for i, c in enumerate(columns)],
        ["part", "docs", "counts", "keys", "marks"])


def gathered(batches: Iterator[pa.RecordBatch], width: int = 8) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All keys and documents of one part, if it has any; marks are left out."""
    for key, doc, _ in gathered_with_marks(batches, width):
        yield key, doc


def gathered_with_marks(batches: Iterator[pa.RecordBatch], width: int = 8, mark_width: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All keys, documents and marks of one part, if it has any."""
    keys, docs, marks = [], [], []
    for batch in batches:
        for d, c, k, m in zip(*(batch.column(i).to_pylist() for i in range(1, 5)), strict=True):
            docs.append(np.repeat(np.frombuffer(d, np.int64), np.frombuffer(c, np.int32)))
            keys.append(from_bytes(k, width))
            marks.append(from_bytes(m, mark_width) if mark_width else np.unpackbits(np.frombuffer(m, np.uint8), count=len(keys[-1])))
    if keys:
        yield np.concatenate(keys), np.concatenate(docs), np.concatenate(marks)


def look_up(packed: DataFrame, parts: int,
            choose: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray], width: int = 8, mark_width: int = 0,
            key_width: int | None = None) -> DataFrame:
    """Bring equal keys together and send each document the keys that `choose` picks.

    `choose(key, doc, mark)` gets all entries of one part and returns a flag for each, or the
    value to send back for each, where 0 sends nothing.  The result has one row per document
    with its distinct picked keys or values, `width` bytes each; others have no row.  Keys
    were packed with `key_width` bytes if that differs.
    """

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, doc, mark in gathered_with_marks(batches, key_width or width, mark_width):
            picked = choose(key, doc, mark)
            if picked.dtype != bool:
                key, picked = picked, picked != 0
            key, doc = key[picked], doc[picked]
            order = np.argsort(doc, kind="stable")
            yield pack(doc[order], key[order], parts, width=width, home=mix(doc[order].view(np.uint64)))

    def deliver(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, doc in gathered(batches, width):
            order = np.argsort(doc, kind="stable")
            key, doc = key[order], doc[order]
            edge = np.append(np.flatnonzero(np.diff(doc, prepend=~doc[:1])), len(doc))
            for at in range(0, len(edge) - 1, 20_000):
                some = edge[at:at + 20_001]
                found = [to_bytes(np.unique(key[a:b]), width) for a, b in zip(some[:-1], some[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(doc[some[:-1]]), pa.array(found, pa.binary())], ["doc_key", "found"])

    # Answers travel packed by document, as the questions did by key.
    answers = packed.repartitionById(parts, F.col("part")).mapInArrow(answer, PACKED)
    return answers.repartitionById(parts, F.col("part")).mapInArrow(deliver, FOUND)


def tagged_keys(found: pa.Array, width: int = 8) -> np.ndarray:
    """The keys sent to the documents of a slice, each tagged with its document, sorted."""
    tagged = []
    for doc, keys in enumerate(found.to_pylist()):
        if keys:
            tagged.append(tag(from_bytes(keys, width), np.uint64(doc)))
    return np.sort(np.concatenate(tagged)) if tagged else np.zeros(0, np.uint64)


def tag(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Tie a key to a document of its slice, so that one lookup serves the whole slice."""
    return key ^ (doc.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)


def member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """True where a value lies in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return ordered[at] == values
