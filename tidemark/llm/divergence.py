"""Which sources of a language use other words than their peers, and which words those are.

Documents are reduced to a term-major index: for each term the sources that use it, and how often.
Comparing two sources means summing over all terms, most of which neither uses.  So every source
starts from what it and each peer would score if both used no term, and then scatters its own terms
through the index into one dense row of peers, where each common term replaces that baseline.  No
pair of index entries is ever written out; a task only emits the finished rows of its terms.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import exchange
from tidemark.llm.text import LOWER, byte_class, slices, words
from tidemark.plans.warehouse import Warehouse

LETTERS = byte_class([(0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])
# Terms are joined by line ends, which no term holds; numbers lie in binary columns, 64 bits each.
COUNTED = "part int, lang string, terms string, names array<string>, holders binary, source binary, count binary, docs binary"
INDEX = "lang string, kept long, terms string, names array<string>, totals array<long>, holders binary, source binary, count binary"
ROWS = "lang string, source string, peers array<long>, items array<string>, scores array<long>"


def _numbers(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.int64)


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10 ** 9 * (count + 1) / total), in two steps that stay within 64 bits."""
    whole, rest = np.divmod((count + 1) * 31_250, total)
    return 1 + whole * 32_000 + rest * 32_000 // total


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The squared difference relative to q, rounded down."""
    return (p - q) * (p - q) // q


def _term_counts(docs: DataFrame, parts: int) -> DataFrame:
    """Terms of each slice of documents, dealt out by hash: uses and documents for each language and source."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                lang, source = (c.slice(part.rows.start, len(part.rows)).dictionary_encode() for c in batch.columns[1:])
                w = words(part, LETTERS, lower=True)
                term, first, use = np.unique(w.hash, return_index=True, return_inverse=True)
                size = max(len(term), 1)
                seen, uses = np.unique(w.doc() * size + use, return_counts=True)
                doc, at = seen // size, seen % size
                home = ((term >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                langs, sources = lang.indices.to_numpy()[doc], source.indices.to_numpy()[doc]
                order = np.lexsort([sources, at, langs, home[at]])
                entry = np.stack([home[at], langs, at, sources])[:, order]
                edge = np.flatnonzero((np.diff(entry, prepend=-1) != 0).any(0))
                home_, langs, at, sources = entry[:, edge]
                uses, docs = (np.add.reduceat(uses[order], edge), np.diff(edge, append=len(order))) if len(edge) else (uses, uses)
                raw, names, rows = LOWER[part.data].tobytes(), source.dictionary.to_pylist(), []
                cut = np.flatnonzero((np.diff(np.stack([home_, langs]), prepend=-1) != 0).any(0))
                for a, b in zip(cut, np.append(cut[1:], len(at)), strict=True):
                    new = np.flatnonzero(np.diff(at[a:b], prepend=-1))
                    word = first[at[a:b][new]]
                    text = b"\n".join([raw[x:y] for x, y in zip(w.start[word].tolist(), w.end[word].tolist(), strict=True)])
                    numbers = np.diff(new, append=b - a), sources[a:b], uses[a:b], docs[a:b]
                    rows.append((int(home_[a]), lang.dictionary[int(langs[a])].as_py(), text.decode(), names, *(n.astype(np.int64).tobytes() for n in numbers)))
                yield _batch(rows, COUNTED)

    return docs.mapInArrow(count, COUNTED)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows as an Arrow batch with the columns of a schema text."""
    types = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<string>": pa.list_(pa.string()), "array<long>": pa.list_(pa.int64())}
    names, kinds = zip(*(field.split(" ") for field in schema.split(", ")), strict=True)
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, types[k]) for c, k in zip(columns, kinds, strict=True)], list(names))


def _index(counted: DataFrame, parts: int, least_docs: int) -> DataFrame:
    """The term-major index: terms in enough documents of their language, and who uses them how often."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = defaultdict(list)
        for batch in batches:
            for _, lang, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held[lang].append(row)
        for lang, rows in held.items():
            texts, names, *numbers = zip(*rows, strict=True)
            terms = pa.chunked_array([pa.array(t.split("\n")) for t in texts]).combine_chunks().dictionary_encode()
            known = sorted({n for some in names for n in some})
            place = {n: i for i, n in enumerate(known)}
            holders, source, uses, docs = ([_numbers(d) for d in column] for column in numbers)
            source = np.concatenate([np.array([place[n] for n in some])[s] for some, s in zip(names, source, strict=True)])
            # Terms are numbered in the order of their bytes.
            rank = np.argsort(np.array(pc.sort_indices(terms.dictionary)))
            term = np.repeat(rank[terms.indices.to_numpy()], np.concatenate(holders))
            order = np.lexsort([source, term])
            term, source = term[order], source[order]
            edge = np.flatnonzero((np.diff(term, prepend=-1) != 0) | (np.diff(source, prepend=-1) != 0))
            term, source = term[edge], source[edge]
            uses, docs = (np.add.reduceat(np.concatenate(n)[order], edge) for n in (uses, docs))
            found = np.zeros(len(rank), np.int64)
            np.add.at(found, term, docs)
            kept = found >= least_docs
            inside = kept[term]
            term, source, uses = term[inside], source[inside], uses[inside]
            if not len(term):
                continue
            present, source = np.unique(source, return_inverse=True)
            known = [known[i] for i in present]
            totals = np.zeros(len(known), np.int64)
            np.add.at(totals, source, uses)
            text = terms.dictionary.take(pa.array(np.argsort(rank)[kept])).to_pylist()
            holders = np.bincount(term, minlength=len(rank))[kept]
            yield _batch([(lang, len(text), "\n".join(text), known, totals.tolist(), *(n.astype(np.int64).tobytes() for n in (holders, source, uses)))], INDEX)

    return counted.repartitionById(parts, F.col("part")).mapInArrow(merge, INDEX)


class TermSlice:
    """Some terms of a language's index, with the shares that its sources give them."""

    def __init__(self, holders: np.ndarray, source: np.ndarray, uses: np.ndarray, totals: np.ndarray, terms: int):
        self.holders, self.source, self.size = holders, source, totals + terms
        self.start = np.cumsum(holders) - holders
        self.term = np.repeat(np.arange(len(holders)), holders)
        self.share = share(uses, self.size[source])
        self.none = share(np.zeros(len(totals), np.int64), self.size)  # of a source that doesn't use the term
        self.common = share(np.add.reduceat(uses, self.start), totals.sum() + terms)  # of the language
        # Sources use most terms equally seldom, so equal shares are scored once.
        (self.some_source, self.some_share), self.some_terms = np.unique(np.stack([source, self.share]), axis=1, return_counts=True)

    def against_peers(self, own: int) -> np.ndarray:
        """The gap to every source, summed over the terms: one dense row, filled from the index."""
        zero, none = self.none[own], self.none
        row = len(self.holders) * gap(zero, none)
        # Terms of a peer, then own terms, against a source without them.
        np.add.at(row, self.some_source, self.some_terms * (gap(zero, self.some_share) - gap(zero, none[self.some_source])))
        mine = self.some_source == own
        for p, n in zip(self.some_share[mine].tolist(), self.some_terms[mine].tolist(), strict=True):
            row += n * (gap(p, none) - gap(zero, none))
        # Terms that both use: replace what the two steps before counted for them.
        at = np.flatnonzero(self.source == own)
        many = self.holders[self.term[at]]
        entry = np.repeat(self.start[self.term[at]] - (np.cumsum(many) - many), many) + np.arange(many.sum())
        p, q, peer = np.repeat(self.share[at], many), self.share[entry], self.source[entry]
        np.add.at(row, peer, gap(p, q) - gap(p, none[peer]) - gap(zero, q) + gap(zero, none[peer]))
        return row

    def typical(self, own: int, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Terms that a source uses more than its language does, with the largest gaps, and these gaps."""
        at = np.flatnonzero(self.source == own)
        at = at[self.share[at] > self.common[self.term[at]]]
        score = gap(self.share[at], self.common[self.term[at]])
        best = np.argsort(-score, kind="stable")[:most]
        return self.term[at[best]], score[best]


def _added(some: pa.Table, most: int) -> pa.Table:
    """One row for a source: the sums of its rows over peers, and the best of all terms."""
    rows = some.to_pydict()
    best = sorted((-score, item.encode()) for items, scores in zip(rows["items"], rows["scores"], strict=True) for item, score in zip(items, scores, strict=True))[:most]
    total = np.sum(np.array(rows["peers"], np.int64), axis=0)
    row = rows["lang"][0], rows["source"][0], total.tolist(), [item.decode() for _, item in best], [-score for score, _ in best]
    return pa.Table.from_batches([_batch([row], ROWS)])


def audit_sources(docs: DataFrame, least_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """Rank for each (lang, source) its peers and its typical terms: lang, source, part, item, value, rank.

    Takes text, lang and source; null is read as an empty string.  Terms are runs of letters and
    non-ASCII characters, A-Z lower-cased, in at least `least_docs` documents of the language.  A
    term's share among a group's uses is smoothed by one and counted in billionths.  Part `pair`
    sums the gaps to each other source of the language over all terms; part `term` holds up to
    `most_terms` terms with a larger share than in the language.  Equal values rank by item.  A
    language without terms gives its pairs the value 0.
    """
    spark = docs.sparkSession
    tables, parts = Warehouse.for_run(spark), exchange.part_count(spark)
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    index = tables.write(_index(_term_counts(docs, parts), parts, least_docs), "divergence", "index")

    used = index.select("lang", F.explode(F.arrays_zip("names", "totals")).alias("t")).select("lang", F.col("t.names").alias("source"), F.col("t.totals").alias("n"))
    groups = docs.groupBy("lang", "source").agg(F.lit(0).cast("long").alias("n")).union(used).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    listed = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "n"))).alias("peers"))
    vocabulary = index.groupBy("lang").agg(F.sum("kept").alias("terms_in_all"))
    peers = listed.join(vocabulary, "lang", "left").select("lang", F.col("peers.source").alias("peer_names"), F.col("peers.n").alias("peer_totals"), "terms_in_all")
    peers = tables.write(peers, "divergence", "peers")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text, names, *numbers, peer_names, peer_totals, in_all in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                holders, source, uses = map(_numbers, numbers)
                place = {n: i for i, n in enumerate(peer_names)}
                some = TermSlice(holders, np.array([place[n] for n in names])[source], uses, np.array(peer_totals), in_all)
                terms = text.split("\n")
                for own, name in enumerate(peer_names):
                    best, scores = some.typical(own, most_terms)
                    yield _batch([(lang, name, some.against_peers(own).tolist(), [terms[t] for t in best], scores.tolist())], ROWS)

    rows = index.join(peers, "lang").select("lang", "terms", "names", "holders", "source", "count", "peer_names", "peer_totals", "terms_in_all")
    # Each task's rows of a source are added up whole, before they are laid out by peer.
    nothing = peers.select("lang", F.explode("peer_names").alias("source"), F.transform("peer_names", lambda _: F.lit(0).cast("long")).alias("peers"),
                           F.array().cast("array<string>").alias("items"), F.array().cast("array<long>").alias("scores"))
    rows = rows.mapInArrow(score, ROWS).union(nothing).groupBy("lang", "source").applyInArrow(lambda some: _added(some, most_terms), ROWS)
    rows = tables.write(rows, "divergence", "rows")

    pairs = rows.join(peers, "lang").select("lang", "source", F.explode(F.arrays_zip("peer_names", "peers")).alias("t"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), F.col("t.peer_names").alias("item"), F.col("t.peers").alias("value")).where("item <> source")
    terms = rows.select("lang", "source", F.explode(F.arrays_zip("items", "scores")).alias("t"))
    terms = terms.select("lang", "source", F.lit("term").alias("part"), F.col("t.items").alias("item"), F.col("t.scores").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.union(terms).withColumn("rank", rank)


def run_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peers and typical terms of every source of the documents."""
    return audit_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
