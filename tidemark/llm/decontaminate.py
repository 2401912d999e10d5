"""Find benchmark text inside training documents with one FM-index per shard of text.

Each task indexes the words of its own documents, shard by shard, and searches all test phrases
backwards through the index.  Documents never move.  The test set is the query side: it is sent
to the tasks in blocks of bounded size, however large it is.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.suffixes import FmIndex
from tidemark.llm.text import ALPHANUMERIC, Slice, Words, covered, runs, slices, words

BLOCK_BYTES = 16 << 20  # test text in one broadcast block
SHARD_WORDS = 2_000_000  # words under one index, unless one document holds more


@dataclass
class Phrases:
    """Distinct test phrases as padded rows of vocabulary places, and the items of each one."""

    vocabulary: np.ndarray
    rows: np.ndarray
    length: np.ndarray
    item_start: np.ndarray
    items: np.ndarray
    names: list[str]


def prepare_phrases(table: pa.Table, size: int) -> Phrases:
    """Cut test items into windows of `size` words; shorter items are one window."""
    phrase: dict[tuple[int, ...], set[int]] = {}
    names: dict[str, int] = {}
    ids = table.column(0).combine_chunks().to_pylist()
    for part in slices(table.column(1)):
        w = words(part, ALPHANUMERIC, lower=True)
        for i, row in enumerate(part.rows):
            own = tuple(w.hash[w.first[i]:w.first[i + 1]].tolist())
            name = names.setdefault(ids[row], len(names)) if ids[row] is not None else -1
            for at in range(max(1, len(own) - size + 1)) if own else ():
                phrase.setdefault(own[at:at + size], set()).add(name)
    length = np.array([len(p) for p in phrase], np.int64)
    vocabulary = np.unique(np.array([h for p in phrase for h in p], np.uint64))
    rows = np.zeros((len(phrase), size), np.int64)
    rows[np.arange(size) < length[:, None]] = np.searchsorted(
        vocabulary, np.array([h for p in phrase for h in p], np.uint64)) + 2
    items = [sorted(x for x in s if x >= 0) for s in phrase.values()]
    return Phrases(vocabulary, rows, length, np.cumsum([0, *map(len, items)]),
                   np.array([x for s in items for x in s], np.int64), list(names))


def search_shard(hashes: np.ndarray, first: np.ndarray, p: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and phrase of every occurrence in a shard, as (start, length, phrase).

    Words that no test phrase uses cannot lie in an occurrence; they and document ends become
    separators, and stretches shorter than the shortest phrase are left out of the index.
    """
    none = np.zeros(0, np.int64)
    if not len(p.length) or not len(hashes):
        return none, none, none
    place = np.minimum(np.searchsorted(p.vocabulary, hashes), len(p.vocabulary) - 1)
    known = p.vocabulary[place] == hashes
    separated = np.insert(known, first[1:-1], False)
    start, end = runs(separated)
    shift = np.searchsorted(first[1:-1] + np.arange(len(first) - 2), start, "right")
    start, size = start - shift, end - start
    start, size = start[size >= p.length.min()], size[size >= p.length.min()]
    if not len(start):
        return none, none, none
    begin = np.concatenate([[0], np.cumsum(size + 1)])  # one separator after each stretch
    text = np.ones(begin[-1] + 1, np.int64)
    text[-1] = 0
    origin = np.arange(len(text)) + np.repeat(np.append(start - begin[:-1], 0), np.append(size + 1, 1))
    inside = np.ones(len(text), bool)
    inside[begin[1:] - 1] = inside[-1] = False
    text[inside] = place[origin[inside]] + 2
    index = FmIndex(text, len(p.vocabulary) + 2)
    low, high = index.search(p.rows, p.length)
    many = high - low
    phrase = np.repeat(np.arange(len(many)), many)
    rows = np.arange(len(phrase)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)
    return origin[index.locate(rows)], p.length[phrase], phrase


def _search(docs: DataFrame, benchmark: DataFrame, size: int, answer: Callable, schema: T.StructType) -> DataFrame:
    """Run `answer` on every shard: it gets rows, words, hit flags and the items found per row."""
    benchmark = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null")
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(total / BLOCK_BYTES)
    sent = [docs.sparkSession.sparkContext.broadcast(prepare_phrases(
        benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).toArrow(), size)) for b in range(blocks)]
    at_text = docs.columns.index("text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[pa.RecordBatch, Slice, Words]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            own = np.concatenate([w.hash for _, _, w in held])
            first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(w.first) for _, _, w in held]))])
            hit, items = np.zeros(len(own), bool), [set() for _ in first[1:]]
            for block in sent:
                p = block.value
                at, length, phrase = search_shard(own, first, p)
                hit |= covered(len(own), at, length)
                doc = np.searchsorted(first, at, "right") - 1
                for d, f in np.unique(np.stack([doc, phrase], 1), axis=0).tolist():
                    items[d].update(p.names[x] for x in p.items[p.item_start[f]:p.item_start[f + 1]])
            word = row = 0
            for rows, part, w in held:
                yield answer(rows, part, w, hit[word:word + len(w.hash)], items[row:row + len(part.rows)])
                word, row = word + len(w.hash), row + len(part.rows)
            held.clear()

        for batch in batches:
            for part in slices(batch.column(at_text)):
                held.append((batch.slice(part.rows.start, len(part.rows)), part, words(part, ALPHANUMERIC, lower=True)))
                if sum(len(w.hash) for _, _, w in held) >= SHARD_WORDS:
                    yield from flush()
        if held:
            yield from flush()

    return docs.mapInArrow(scan, schema)


def mark_benchmark_text(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Per document, the words that lie inside any `size`-word window of a benchmark item.

    Takes docs (doc_id, text) and benchmark (item_id, text); other columns are ignored.  Words
    are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.  An item with
    fewer words is one window; one without words matches nothing.  Returns doc_id, n_words,
    n_hit, spans (merged hit spans: first word and the word after the last) and items (ids of
    the items found, as strings; an item without an id marks words but is not listed).  A null
    text has no words; each row of docs gives one row, repeated ids included.
    """
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(
        "n_words long, n_hit long, spans array<struct<start: long, end: long>>, items array<string>").fields])

    def answer(rows: pa.RecordBatch, part: Slice, w: Words, hit: np.ndarray, items: list[set]) -> pa.RecordBatch:
        n_hit = np.diff(np.concatenate([[0], np.cumsum(hit)])[w.first])
        spans = []
        for i, n in enumerate(n_hit.tolist()):
            a, b = runs(hit[w.first[i]:w.first[i + 1]]) if n else ((), ())
            spans.append([{"start": int(x), "end": int(y)} for x, y in zip(a, b, strict=True)])
        return pa.RecordBatch.from_arrays(
            [rows.column(0), pa.array(np.diff(w.first)), pa.array(n_hit),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
             pa.array([sorted(x) for x in items], pa.list_(pa.string()))], schema.names)

    return _search(docs.select("doc_id", "text"), benchmark, size, answer, schema)


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Cut the spans that `mark_benchmark_text` finds out of `text`; all rows and other columns stay as they are.

    A span goes from its first word to its last, with what stands between them.
    """

    def answer(rows: pa.RecordBatch, part: Slice, w: Words, hit: np.ndarray, _: list[set]) -> pa.RecordBatch:
        at = rows.schema.get_field_index("text")
        if not hit.any():
            return rows
        texts, raw = rows.column(at).to_pylist(), part.data.tobytes()
        for i in np.unique(w.doc()[hit]).tolist():
            a, b = runs(hit[w.first[i]:w.first[i + 1]])
            cuts = [part.start[i], *np.stack([w.start[w.first[i] + a], w.end[w.first[i] + b - 1]], 1).ravel().tolist(), part.start[i + 1]]
            texts[i] = b"".join(raw[x:y] for x, y in zip(cuts[::2], cuts[1::2], strict=True)).decode()
        return rows.set_column(at, "text", pa.array(texts, rows.column(at).type))

    return _search(docs, benchmark, size, answer, docs.schema)


def run_benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words shared with the benchmark, and a digest of the items found."""
    found = mark_benchmark_text(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
