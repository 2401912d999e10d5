"""Removal of long word passages that an earlier document already holds.

Fixed blocks anchor the search.  Every document is cut into non-overlapping reference blocks
of half a window; any repeated window holds one whole block of its other copy.  All rolling
windows of block length probe the blocks, and hits are extended to the repeated windows, whose
union gives the maximal exact repeats.  Copies are never paired with each other: each hashed
window is compared with the smallest document that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import exchange
from tidemark.llm.text import covered, slices, windows, words

ANCHOR_BYTES = 5  # of a hash: anchors only nominate places, whole hashes decide


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Drop each word covered by a `window`-word passage that also starts in a document with a smaller id.

    Takes `doc_id` (integer) and `text`; other columns are ignored.  Returns doc_id, text (the
    kept words joined by one space), n_words and n_removed.  All windows are judged on the
    input.  A null text has no words.  Rows with equal ids count as one document, so they do
    not remove each other's words; rows with a null id are neither compared nor cut.
    """
    spark = docs.sparkSession
    parts = exchange.part_count(spark)
    block = window // 2
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for part in slices(batch.column(1)):
                w = words(part)
                at, key = windows(w, block)
                doc = w.doc()[at]
                yield exchange.pack(ids[part.rows.start + doc], key, parts, (at - w.first[doc]) % block == 0,
                                    ANCHOR_BYTES)

    def repeated_blocks(key: np.ndarray, doc: np.ndarray, reference: np.ndarray) -> np.ndarray:
        blocks = np.unique(key[reference == 1])
        near = np.flatnonzero(exchange.member(key, blocks))
        place = np.searchsorted(blocks, key[near])
        low, high = np.full(len(blocks), np.iinfo(np.int64).max), np.full(len(blocks), np.iinfo(np.int64).min)
        np.minimum.at(low, place, doc[near])
        np.maximum.at(high, place, doc[near])
        picked = np.zeros(len(key), bool)
        picked[near[(low < high)[place]]] = True
        return picked

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for part in slices(batch.column(1)):
                w = words(part)
                at, key = windows(w, block)
                hits = exchange.tagged_keys(batch.column(2)[part.rows.start:part.rows.stop], ANCHOR_BYTES)
                hit = exchange.member(exchange.tag(exchange.low_bytes(key, ANCHOR_BYTES), w.doc()[at]), hits)
                before = np.zeros(len(w.hash) + 2, np.int64)
                before[at[hit] + 1] = 1
                before = np.cumsum(before)
                at, key = windows(w, window)
                near = before[at + window - block + 1] > before[at]
                yield exchange.pack(ids[part.rows.start + w.doc()[at[near]]], key[near], parts)

    def later_copies(key: np.ndarray, doc: np.ndarray, _: np.ndarray) -> np.ndarray:
        order = np.argsort(key)
        edge = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]))
        first = np.minimum.reduceat(doc[order], edge) if len(edge) else doc[:0]
        picked = np.zeros(len(key), bool)
        picked[order] = doc[order] > np.repeat(first, np.diff(edge, append=len(key)))
        return picked

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                w = words(part)
                at, key = windows(w, window)
                repeats = exchange.tagged_keys(batch.column(2)[part.rows.start:part.rows.stop])
                gone = at[exchange.member(exchange.tag(key, w.doc()[at]), repeats)]
                drop = covered(len(w.hash), gone, window)
                total = np.concatenate([[0], np.cumsum(drop)])[w.first]
                raw, kept = part.data.tobytes(), []
                for i in range(len(part.rows)):
                    found = raw[part.start[i]:part.start[i + 1]].split()
                    if total[i + 1] > total[i]:
                        found = compress(found, ~drop[w.first[i]:w.first[i + 1]])
                    kept.append(b" ".join(found))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.rows.start:part.rows.stop], pa.array(kept, pa.binary()).cast(pa.string()),
                     pa.array(np.diff(w.first)), pa.array(np.diff(total))],
                    ["doc_id", "text", "n_words", "n_removed"])

    def with_found(found: DataFrame, text) -> DataFrame:
        return docs.join(found, docs.doc_id == found.doc_key, "left").select("doc_id", text.alias("text"), "found")

    known = docs.where("doc_id is not null")
    hits = exchange.look_up(known.mapInArrow(anchors, exchange.PACKED), parts, repeated_blocks, ANCHOR_BYTES)
    near = with_found(hits, F.when(F.col("found").isNotNull(), F.col("text")))
    near = near.withColumn("doc_id", F.coalesce("doc_id", F.lit(0)))  # a null id has no hits, so no text here
    repeats = exchange.look_up(near.mapInArrow(extended, exchange.PACKED), parts, later_copies)
    return with_found(repeats, F.col("text")).mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")


def run_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, removed words and a digest of the words kept by the 50-word passage dedup."""
    kept = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
