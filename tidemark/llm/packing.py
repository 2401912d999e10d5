"""Best-fit packing of tokenised documents into fixed-length training sequences.

The plan is made over lengths, not documents: a histogram has at most one row per length, so
the best-fit search runs on the driver at any corpus size.  Documents then take the planned
slots by joining on their rank within their length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.text import Slice, byte_class, slices
from tidemark.plans.warehouse import Warehouse

SLICE_BYTES = 8 << 20  # of text whose words are told apart together
KNOWN_CHARS = 6_000_000  # how much text of words already encoded a task remembers
JOINED_WORDS = 500  # that the tokenizer gets as one text, and texts that it gets at once

# Byte-level BPE never merges across the start of white space that follows a visible character, nor from a letter
# into a mark.  The bar is left out: it ends the name inside a special token.
VISIBLE, BLANK = ~byte_class([(0x21, 0x7E)]), ~byte_class([(0x20, 0x20), (0x0A, 0x0A)])
LETTER, MARK = ~byte_class([(0x41, 0x5A), (0x61, 0x7A)]), np.isin(np.arange(256), list(b",.;:!?"))
# First bytes of longer characters, by length, among which there is no white space.
VISIBLE_FIRST = {2: ~byte_class([(0xC3, 0xDF)]), 3: ~byte_class([(0xE0, 0xE0), (0xE4, 0xEF)])}


def word_edges(part: Slice) -> np.ndarray:
    """Where the texts of a slice can be cut without changing their tokens, with all starts and the end."""
    data = part.data
    visible = VISIBLE[data]
    if len(data) and data.max() >= 0x80:
        for size, first in VISIBLE_FIRST.items():
            visible[size - 1:] |= first[data[:len(data) - size + 1]]
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = visible[:-1] & BLANK[data[1:]] | LETTER[data[:-1]] & MARK[data[1:]]
    edge[part.start] = True
    return np.flatnonzero(edge)


class Encoder:
    """Encodes texts with a byte-level vocabulary file of the tokenizers library, each distinct word once."""

    def __init__(self, path: str):
        # Spark gives each task its core; threads of the tokenizer would take those of other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.size = np.zeros(max(vocabulary.values()) + 1, np.int64)  # bytes of each token; the file has a character for each
        self.size[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.known: dict[bytes, bytes] = {}
        self.chars = 0

    def encode(self, text: str) -> bytes:
        """The ids of a text, four bytes each (little-endian), without an end token."""
        return self.encode_slice(next(slices(pa.array([text]))))[0].tobytes()

    def encode_slice(self, part: Slice) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a slice, and where those of each text start; the last is the end."""
        edge = word_edges(part)
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edge) - 1, [None, pa.py_buffer(edge), pa.py_buffer(part.data)]).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if self.chars > KNOWN_CHARS:
            self.forget()
        self._learn([w for w in distinct if w not in self.known])
        found = pa.array([self.known[w] for w in distinct], pa.large_binary()).take(words.indices)
        _, offsets, ids = found.buffers()
        first = np.frombuffer(offsets, np.int64)[np.searchsorted(edge, part.start)] // 4 if len(found) else np.zeros(len(part.start), np.int64)
        return np.frombuffer(ids or b"", "<u4")[:first[-1]], first

    def _learn(self, fresh: list[bytes]) -> None:
        """Encode words.  Those that can follow one another are joined, as each text costs the tokenizer time of its own."""
        joined, single = [], []
        for word in fresh:
            (joined if BLANK[word[0]] and VISIBLE[word[-1]] else single).append(word)
        groups = [joined[i:i + JOINED_WORDS] for i in range(0, len(joined), JOINED_WORDS)] + [[w] for w in single]
        for some in (groups[i:i + JOINED_WORDS] for i in range(0, len(groups), JOINED_WORDS)):
            found = self.tokenizer.encode_batch_fast([b"".join(group).decode() for group in some], add_special_tokens=False)
            ids = np.fromiter(chain.from_iterable(text.ids for text in found), "<u4")
            words = list(chain.from_iterable(some))
            end = 4 * (np.searchsorted(np.cumsum(self.size[ids]), np.cumsum([len(w) for w in words])) + 1)
            data, at = ids.tobytes(), 0
            for word, to in zip(words, end.tolist(), strict=True):
                self.known[word] = data[at:to]
                at = to
        self.chars += sum(map(len, fresh))

    def forget(self) -> None:
        """Drop the words encoded so far."""
        self.known, self.chars = {}, 0


@lru_cache(1)
def load_encoder(path: str) -> Encoder:
    """The encoder of a process; its vocabulary is read once."""
    return Encoder(path)


def token_pieces(docs: DataFrame, vocabulary: str, size: int = 1024, end_id: int = 2, keep_ids: bool = False) -> DataFrame:
    """Tokenise each document, end it with `end_id` and cut what is longer than `size`.

    Takes doc_id and text (null: empty, one piece that holds the end token); other columns are
    ignored.  Returns doc_id, piece (from 0), start (ids of the document before it), length and
    ids_crc32, and with `keep_ids` the ids themselves.  Only the first piece of a cut document
    may be shorter than `size`.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(vocabulary)
        for batch, part in ((batch, part) for batch in batches for part in slices(batch.column(1), SLICE_BYTES)):
            row, piece, start, length, check, kept = [], [], [], [], [], []
            tokens, edge = encoder.encode_slice(part)
            for i, a, b in zip(part.rows, edge[:-1].tolist(), edge[1:].tolist(), strict=True):
                ids = np.append(tokens[a:b], np.uint32(end_id))
                first = (len(ids) - 1) % size + 1
                for k, end in enumerate(range(first, len(ids) + 1, size)):
                    at = 0 if k == 0 else end - size
                    row.append(i), piece.append(k), start.append(at), length.append(end - at)
                    check.append(zlib.crc32(ids[at:end].tobytes()))
                    if keep_ids:
                        kept.append(ids[at:end].astype(np.int32))
            columns = [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                       pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(check, pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                columns, names = [*columns, pa.array(kept, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)
        encoder.forget()  # the process stays for other work, which needs the memory

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids)


def plan_sequences(counts: dict[int, int], size: int) -> pd.DataFrame:
    """Best-fit decreasing over a histogram of lengths.

    Each returned run gives `count` pieces of one length a slot: ranks from `rank` on go to
    sequences from `sequence` on, all at the same offset.  A run fills many equal gaps at once,
    so the work depends on the number of lengths and not on the number of pieces.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    open_gaps, opened, found = 0, 0, []  # bit g of open_gaps: some sequence has a gap of g
    for length in sorted(counts, reverse=True):
        rank = 0
        while rank < counts[length]:
            fitting = open_gaps >> length
            if fitting:
                gap = length + (fitting & -fitting).bit_length() - 1
            else:
                gap, more = size, -((rank - counts[length]) // (size // length))
                gaps.setdefault(size, []).append((opened, more))
                open_gaps |= 1 << size
                opened += more
            first, many = gaps[gap].pop()
            taken = min(many, counts[length] - rank)
            if taken < many:
                gaps[gap].append((first + taken, many - taken))
            elif not gaps[gap]:
                open_gaps ^= 1 << gap
            found.append((length, rank, first, size - gap))
            if gap > length:
                gaps.setdefault(gap - length, []).append((first, taken))
                open_gaps |= 1 << gap - length
            rank += taken
    return pd.DataFrame(found, columns=["length", "rank", "sequence", "offset"], dtype="int64")


def pack_pieces(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """Give every piece a place in as few sequences of `size` tokens as best fit finds.

    Adds sequence_id and offset to pieces of doc_id, piece, length and ids_crc32; sequences are
    filled from 0 without gaps.  `pieces` is read several times, so pass a written table.
    """
    salts = max(1, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    keys = ["length", "salt"]
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    counts = salted.groupBy(*keys).agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    ranked = salted.withColumn("rank", F.row_number().over(
        Window.partitionBy(*keys).orderBy("doc_id", "piece", "ids_crc32")) - 1)
    ranked = ranked.join(counts, keys).withColumn("rank", F.col("rank") + F.col("before"))

    lengths = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = plan_sequences(lengths, size)
    order = plan["length"].to_numpy() << 44 | plan["rank"].to_numpy()
    at = np.argsort(order)
    order, sequence, offset, start = order[at], *(plan[c].to_numpy()[at] for c in ("sequence", "offset", "rank"))

    @F.pandas_udf("sequence_id long, offset long")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(order, length.to_numpy() << 44 | rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": sequence[run] + rank.to_numpy() - start[run], "offset": offset[run]})

    return ranked.withColumn("slot", slot("length", "rank")).select(*pieces.columns, "slot.sequence_id", "slot.offset")


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 1024) -> DataFrame:
    """Tokenise and pack a table of documents; the pieces are written once and read back."""
    tables = Warehouse.for_run(docs.sparkSession)
    return pack_pieces(tables.write(token_pieces(docs, vocabulary, size), "packing", "pieces"), size)


def run_best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document piece in a training sequence of 1,024 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
