"""Removal of long byte strings that occur more than once, with a run-length index.

Text is first dealt out by content.  Every string of the wanted length holds one anchor, the
64-byte window with the smallest hash, so equal strings have equal anchors at equal places.
An anchor's context is the stretch of all strings that it stands for.  Contexts that occur twice
are repeats as they are.  Where the contexts of an anchor differ, they are indexed together: the
Burrows-Wheeler transform of such a collection has few runs, match lengths are measured at run
ends only, and all others follow while the text is streamed past.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import exchange
from tidemark.llm.suffixes import suffix_array
from tidemark.llm.text import BYTE_VALUES, Slice, covered, rolling_hashes, runs, slices, span_hashes

ANCHOR = 64
KEY_BYTES = 5  # of an anchor's hash within its part
CONTEXT_BYTES = 6  # of a context's hash among the contexts of one anchor
REPEATED, OPEN = np.uint64(1), np.uint64(2)
SEPARATOR = 255  # never a byte of UTF-8
INDEX_BYTES = 1 << 19  # of segments under one index, unless one anchor has more; small enough for a processor's cache
SLICE_BYTES = 1 << 19  # of text whose anchors are found together: each byte takes about a hundred while they are
SEND_BYTES = 1 << 22  # of text whose anchors are sent together
SEGMENT = "part int, anchor long, doc_key long, start long, open boolean, segment binary"


def text_slices(column: pa.Array) -> Iterator[Slice]:
    """Slices small enough to look for anchors in; a longer document is one of its own."""
    return slices(column, SLICE_BYTES)


class Contexts:
    """The anchors of a slice: document, anchor hash, and the context's span and hash."""

    def __init__(self, part: Slice, length: int):
        n, size = len(part.data), length - ANCHOR + 1
        self.doc = self.start = self.end = np.zeros(0, np.int64)
        self.anchor = self.hash = np.zeros(0, np.uint64)
        if n < length:
            return
        values = BYTE_VALUES[part.data]
        hashes = rolling_hashes(values, ANCHOR)
        bits = np.uint64(int(n).bit_length())
        ranked = hashes >> bits << bits
        ranked |= np.arange(len(ranked), dtype=np.uint64)  # equal hashes: the first wins
        place = _sliding_minimum(ranked, size) & ((np.uint64(1) << bits) - np.uint64(1))
        # Strings start where enough of their document is left.
        change = np.zeros(len(place) + 2, np.int8)
        held = np.flatnonzero(np.diff(part.start) >= length)
        if not len(held):
            return
        change[part.start[held] + 1] += 1
        change[part.start[held + 1] - length + 2] -= 1
        inside = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
        # A context ends with its document's strings or where the anchor changes.
        same = np.zeros(len(place) + 1, bool)
        same[1:-1] = (place[1:] == place[:-1]) & inside[1:-1] & inside[2:]
        turn = np.flatnonzero(inside[1:] & ~same[:-1])
        place = place.astype(np.int64)
        self.start = turn
        self.end = np.flatnonzero(inside[1:] & ~same[1:]) + length
        self.anchor = hashes[place[turn]]
        self.hash = span_hashes(values, self.start, self.end) + (place[turn] - self.start).astype(np.uint64)
        self.doc = np.searchsorted(part.start, self.start, "right") - 1

    def replies(self, found: pa.Array) -> np.ndarray:
        """What the exchange said about each context: REPEATED, OPEN, both or 0."""
        known = exchange.tagged_keys(found, CONTEXT_BYTES)
        own = exchange.low_bytes(self.hash, CONTEXT_BYTES) & ~np.uint64(3)
        said = np.zeros(len(own), np.uint64)
        for reply in (REPEATED, OPEN, REPEATED | OPEN):
            said[exchange.member(exchange.tag(own | reply, self.doc), known)] |= reply
        return said


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every `size` consecutive values, from running minima of blocks."""
    padded = np.full(-(-len(values) // size) * size, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, 1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].reshape(-1)
    n = len(values) - size + 1
    return np.minimum(behind[:n], ahead[size - 1:size - 1 + n])


class RunIndex:
    """The runs of a Burrows-Wheeler transform of segments, with a sampled text position at both ends of each.

    `text` holds segments, each closed by SEPARATOR; `family` numbers, for each place, the segments
    that are compared with each other.  Suffixes are sorted by family and as if every separator were a
    symbol of its own, so that suffixes of different segments never tie.  Rows whose preceding bytes are equal
    form a run; the transform and the order of suffixes themselves are not kept.
    """

    def __init__(self, text: np.ndarray, family: np.ndarray):
        self.text = text
        close = text == SEPARATOR
        self.close = np.flatnonzero(close)
        order = suffix_array(np.where(close, SEPARATOR - 1 + np.cumsum(close), text), SEPARATOR + len(self.close), family)
        before = text[order - 1]
        start = np.flatnonzero((np.diff(before, prepend=SEPARATOR) != 0) | (before == SEPARATOR) | (np.diff(family[order], prepend=-1) != 0))
        self.heads, self.lengths = before[start], np.diff(start, append=len(order))
        self.first, self.last = order[start], order[start + self.lengths - 1]
        self.families = family[self.first]

    def left(self, place: np.ndarray) -> np.ndarray:
        """Bytes from each place to the end of its segment."""
        return self.close[np.searchsorted(self.close, place)] - place

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common start of the suffixes at a and b, within their segments; eight bytes at a time."""
        padded = np.concatenate([self.text, np.zeros(8, np.uint8)])
        wide = np.ndarray((len(self.text) + 1,), "<u8", padded.tobytes(), strides=(1,))
        most = np.minimum(self.left(a), self.left(b))
        length, live = np.zeros(len(a), np.int64), np.flatnonzero(most > 0)
        while len(live):
            differ = wide[a[live] + length[live]] ^ wide[b[live] + length[live]]
            length[live] += np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)).astype(np.int64) >> 3
            live = live[(differ == 0) & (length[live] < most[live])]
        return np.minimum(length, most)

    def longest_matches(self) -> np.ndarray:
        """For each place of the text, the longest match of what starts there with another place of its family.

        The best match of a row is a neighbouring row.  Inside a run it is one byte shorter than the
        match that starts one byte earlier, so matches are measured between the samples at run
        ends, and all others follow while the text is streamed past.
        """
        place = np.arange(len(self.text))
        longest = np.zeros(len(self.text), np.int64)
        near = np.flatnonzero(self.families[1:] == self.families[:-1])
        measured = np.zeros(len(self.heads) + 1, np.int64)  # between each run and the one before
        measured[near + 1] = self.common(self.last[near], self.first[near + 1])
        for sampled, match in ((self.first, measured[:-1]), (self.last, measured[1:])):
            end = np.full(len(self.text), -1)
            end[sampled] = sampled + match
            known = np.maximum.accumulate(np.where(end >= 0, place, 0))
            longest = np.maximum(longest, end[known] - place)
        return longest


def repeated_starts(text: np.ndarray, family: np.ndarray, length: int) -> np.ndarray:
    """Flags the places whose next `length` bytes also start elsewhere in the same family."""
    return RunIndex(text, family).longest_matches() >= length


def remove_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Drop every byte covered by a string of `length` bytes that also starts anywhere else.

    Takes doc_id (integer) and text as UTF-8 (null: empty); other columns are ignored.  Strings
    are judged on the input, all their occurrences go, and none crosses documents.  Returns
    doc_id, kept (the remaining bytes), n_bytes, n_removed and n_spans (maximal removed runs).
    doc_id must be distinct for exact results; rows with a null id are neither compared nor cut.
    """
    spark = docs.sparkSession
    parts = exchange.part_count(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            held, size = [], 0
            for part in text_slices(batch.column(1)):
                c = Contexts(part, length)
                held.append((ids[part.rows.start + c.doc], c.anchor, c.hash))
                size += len(part.data)
                if size >= SEND_BYTES or part.rows.stop == batch.num_rows:
                    doc, anchor, context = (np.concatenate(x) for x in zip(*held, strict=True))
                    yield exchange.pack(doc, anchor, parts, context, KEY_BYTES, CONTEXT_BYTES)
                    held, size = [], 0

    def judge(anchor: np.ndarray, _: np.ndarray, context: np.ndarray) -> np.ndarray:
        order = np.lexsort([context, anchor])
        anchor, context = anchor[order], context[order]
        new_anchor = np.diff(anchor, prepend=~anchor[:1]) != 0
        new = new_anchor | (np.diff(context, prepend=~context[:1]) != 0)
        first = np.flatnonzero(new)
        repeated = np.repeat(np.diff(first, append=len(new)) > 1, np.diff(first, append=len(new)))
        family = np.cumsum(new_anchor) - 1
        several = np.bincount(family, new)[family] > 1
        # One copy of each repeated context is indexed too, for others to match.
        said = np.where(repeated, REPEATED, np.uint64(0)) | np.where(several & new, OPEN, np.uint64(0))
        out = np.zeros(len(order), np.uint64)
        out[order] = np.where(said > 0, context & ~np.uint64(3) | said, np.uint64(0))
        return out

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                c = Contexts(part, length)
                said = c.replies(batch.column(2)[part.rows.start:part.rows.stop])
                # A context that a document repeats is indexed once.
                at = np.flatnonzero(said & OPEN)
                at = at[np.unique(exchange.tag(c.hash[at], c.doc[at]), return_index=True)[1]]
                raw = part.data.tobytes()
                home = ((c.anchor[at] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(home), pa.array(c.anchor[at].view(np.int64)), batch.column(0).take(pa.array(part.rows.start + c.doc[at])),
                     pa.array(c.start[at] - part.start[c.doc[at]]), pa.array((said[at] & REPEATED) == 0),
                     pa.array([raw[a:b] for a, b in zip(c.start[at], c.end[at], strict=True)], pa.binary())],
                    ["part", "anchor", "doc_key", "start", "open", "segment"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def index() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks()
            size = np.array([len(x) + 1 for x in rows["segment"].to_pylist()])
            text = np.frombuffer(b"\xff".join([*rows["segment"].to_pylist(), b""]), np.uint8)
            family = np.unique(rows["anchor"].to_numpy(), return_inverse=True)[1]
            found = repeated_starts(text, np.repeat(family, size), length)
            first = np.cumsum(size) - size
            a, b = runs(found)
            row = np.searchsorted(first, a, "right") - 1
            wanted = rows["open"].to_numpy()[row]
            a, b, row = a[wanted], b[wanted], row[wanted]
            start = rows["start"].to_numpy()[row] + a - first[row]
            return pa.RecordBatch.from_arrays([pa.array(rows["doc_key"].to_numpy()[row]), pa.array(start), pa.array(start + b - a - 1 + length)],
                                              ["doc_key", "start", "end"])

        # Rows come sorted by anchor; an index is closed only between anchors.
        pending = 0
        for batch in batches:
            turn = np.flatnonzero(np.diff(batch.column(1).to_numpy(), prepend=held[-1].column(1)[-1].as_py() if held else 0))
            end = np.concatenate([[0], np.cumsum(pc.binary_length(batch.column(5)).to_numpy().astype(np.int64))])
            done = 0
            for at in turn.tolist():
                if pending + end[at] - end[done] >= INDEX_BYTES:
                    held.append(batch.slice(done, at - done))
                    yield index()
                    held.clear()
                    pending, done = 0, at
            if done < batch.num_rows:
                held.append(batch.slice(done))
                pending += end[-1] - end[done]
        if held:
            yield index()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                own = batch.slice(part.rows.start, len(part.rows))
                # Only documents with an answer hold repeats.
                answered, size = pc.is_valid(own.column(2)).to_numpy(zero_copy_only=False), np.diff(part.start)
                near = Slice(part.rows, part.data[np.repeat(answered, size)], np.concatenate([[0], np.cumsum(size * answered)]))
                c = Contexts(near, length)
                whole = (c.replies(own.column(2)) & REPEATED) > 0
                shift = (part.start - near.start)[c.doc[whole]]
                start, end = [c.start[whole] + shift], [c.end[whole] + shift]
                for i, spans in enumerate(own.column(3).to_pylist()):
                    if spans:
                        start.append(part.start[i] + np.array([s["start"] for s in spans]))
                        end.append(part.start[i] + np.array([s["end"] for s in spans]))
                start, end = np.concatenate(start), np.concatenate(end)
                gone = covered(len(part.data), start, end - start)
                kept, removed, spans = [], [], []
                for a, b in zip(part.start[:-1], part.start[1:], strict=True):
                    lost = gone[a:b]
                    removed.append(int(lost.sum()))
                    spans.append(len(runs(lost)[0]) if removed[-1] else 0)
                    kept.append((part.data[a:b][~lost] if removed[-1] else part.data[a:b]).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), pa.array(kept, pa.binary()), pa.array(np.diff(part.start)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                    ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    known = docs.where("doc_id is not null")
    replies = exchange.look_up(known.mapInArrow(anchors, exchange.PACKED), parts, judge, CONTEXT_BYTES, CONTEXT_BYTES, KEY_BYTES)
    joined = docs.join(replies, docs.doc_id == replies.doc_key, "left")
    near = joined.select("doc_id", F.when(F.col("found").isNotNull(), F.col("text")).alias("text"), "found")
    spans = (near.mapInArrow(segments, SEGMENT).repartitionById(parts, F.col("part")).sortWithinPartitions("anchor")
             .mapInArrow(match, "doc_key long, start long, end long")
             .groupBy("doc_key").agg(F.collect_list(F.struct("start", "end")).alias("spans")).withColumnRenamed("doc_key", "span_key"))
    marked = joined.select("doc_id", "text", "found").join(spans, F.col("doc_id") == F.col("span_key"), "left")
    return marked.select("doc_id", "text", "found", "spans").mapInArrow(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def run_suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, removed bytes and runs, and a digest of the bytes kept."""
    kept = remove_repeated_strings(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
