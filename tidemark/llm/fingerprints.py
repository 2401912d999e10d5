"""Locality-sensitive digests of whole texts from quartiles of byte-triplet counts.

Triplets of nearby bytes are hashed into buckets and counted.  The digest keeps, for each
bucket, the quartile that its count falls in, and the text's length on a log scale.  Small
edits move few buckets across a quartile, so similar texts have similar digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 256
TRIPLETS = ((0, 1, 2), (0, 1, 3), (0, 2, 4))  # places of the bytes in a window of five
LENGTH_STEPS = 8  # per doubling of the length


def quartile_codes(texts: list[bytes]) -> np.ndarray:
    """One row per text: the length step, then the quartile 0 to 3 of every bucket's count."""
    counts = np.zeros((len(texts), BUCKETS), np.int64)
    for i, text in enumerate(texts):
        data = np.frombuffer(text, np.uint8).astype(np.uint32)
        for salt, places in enumerate(TRIPLETS):
            n = len(data) - places[-1]
            if n > 0:
                a, b, c = (data[p:p + n] for p in places)
                mixed = (a | b << np.uint32(8) | c << np.uint32(16)) + np.uint32(salt << 24)
                mixed *= np.uint32(0x9E3779B1)
                mixed ^= mixed >> np.uint32(15)
                mixed *= np.uint32(0x85EBCA6B)
                counts[i] += np.bincount(mixed >> np.uint32(24), minlength=BUCKETS)
    quartiles = np.sort(counts, axis=1)[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = (counts[:, :, None] > quartiles[:, None, :]).sum(2)
    length = np.rint(LENGTH_STEPS * np.log2(1 + np.array([len(t) for t in texts], np.float64)))
    return np.concatenate([length[:, None].astype(np.uint8), codes.astype(np.uint8)], axis=1)


def as_text(codes: np.ndarray) -> list[str]:
    """Digests in hexadecimal: the length step, then four buckets to a byte."""
    body = codes[:, 1:].reshape(len(codes), -1, 4) << np.array([6, 4, 2, 0], np.uint8)
    return [row.tobytes().hex() for row in np.concatenate([codes[:, :1], body.sum(2).astype(np.uint8)], axis=1)]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """1 for equal digests, 0 for a difference no smaller than that of unrelated texts.

    The difference is the sum of quartile steps between the buckets, as a share of what two
    digests with these quartile counts differ by when buckets are paired at random, plus a
    small part for the lengths.
    """
    x, y = a[:, 1:].astype(np.int64), b[:, 1:].astype(np.int64)
    share = [np.stack([(z == q).mean(1) for q in range(4)], 1) for z in (x, y)]
    steps = np.abs(np.subtract.outer(np.arange(4), np.arange(4)))
    by_chance = np.einsum("ni,ij,nj->n", share[0], steps, share[1])
    difference = np.abs(x - y).mean(1) / np.maximum(by_chance, 1e-9)
    length = np.abs(a[:, 0].astype(np.float64) - b[:, 0]) / 256
    return np.clip(1 - difference - length, 0, 1)


def fingerprint(docs: DataFrame) -> DataFrame:
    """The digest of each document: takes doc_id and text (null: empty), returns doc_id and fingerprint.

    Every input row gives one row, repeated rows and null ids included; other columns are ignored.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(as_text(quartile_codes(texts)), pa.string())],
                                             ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(digest, f"doc_id {kind}, fingerprint string")


def beside_next(docs: DataFrame) -> DataFrame:
    """Deal documents into parts in descending order of id, each part closed by its successor.

    Parts are bounded by ids that occur, so the document after a part's last one is known: the
    bound itself, or the largest id after the smallest.  That document is added to the part with
    `guest` true.  Only the bounds pass through the driver.
    """
    parts = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 100 * parts).alias("cuts"),
                    F.max("doc_id").alias("top")).first()
    bounds = sorted(set(cuts.cuts or ())) if parts > 1 else []
    below = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<bigint>"), lambda b: b < F.col("doc_id")))
    home = docs.select(below.alias("part"), F.lit(False).alias("guest"), "doc_id", "text")
    visit = (docs.where(F.col("doc_id").isin(bounds + [cuts.top]))
             .select(F.explode(F.array_compact(F.array(
                 F.when(F.col("doc_id").isin(bounds), below + 1), F.when(F.col("doc_id") == cuts.top, 0)))).alias("part"),
                 F.lit(True).alias("guest"), "doc_id", "text"))
    return (home.union(visit).repartitionById(len(bounds) + 1, F.col("part"))
            .sortWithinPartitions("guest", F.desc("doc_id")).select("doc_id", "text", "guest"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Measure the digests: fingerprint each document, an edited copy and the next document.

    The edited copy has its last third replaced by the beginning of the next document in
    descending order of id (after the last: the first).  Takes distinct, non-null doc_id and
    text (null: empty).  Returns doc_id, n_chars, edited_text, both fingerprints and the
    likeness of the document's digest to the edited copy's and to the next document's.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, codes = [], [], np.zeros((0, BUCKETS + 1), np.uint8)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                more = [t or "" for t in rows.column(1).to_pylist()]
                ids, texts = [*ids, *rows.column(0).to_pylist()], [*texts, *more]
                codes = np.concatenate([codes, quartile_codes([t.encode() for t in more])])
                edited = []
                for text, after in zip(texts, texts[1:], strict=False):
                    third = len(text) // 3
                    edited.append(text[:len(text) - third] + after[:third])
                if edited:
                    own, changed = codes[:-1], quartile_codes([t.encode() for t in edited])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[:-1], pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()), pa.array(edited),
                         pa.array(as_text(own)), pa.array(as_text(changed)), pa.array(likeness(own, changed)),
                         pa.array(likeness(own, codes[1:]))],
                        ["doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
                ids, texts, codes = ids[-1:], texts[-1:], codes[-1:]

    return beside_next(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")).select("doc_id", "text").mapInArrow(
        compare, "doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def run_document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document, an edited copy of it and its neighbour, and compare them."""
    compared = compare_with_edits(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return compared.select("doc_id", "n_chars", F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
                           "fingerprint", "edited_fingerprint", "near_edited", "near_next")
