"""Whole-batch text helpers: words, rolling hashes and id lookups on Arrow buffers.

Texts arrive as Arrow string columns.  Their UTF-8 bytes lie in one buffer, so words are
found and hashed for all documents of a batch at once with numpy, without a Python loop
over documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that are handled together; longer documents form a slice of their own.
SLICE_BYTES = 4 << 20
PIECE_BYTES = 1 << 19  # whose values of eight bytes each are held at once while words are hashed

_ODD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def byte_class(low_high: list[tuple[int, int]]) -> np.ndarray:
    """A 256-entry table that is True for bytes outside the given inclusive ranges."""
    table = np.ones(256, bool)
    for low, high in low_high:
        table[low:high + 1] = False
    return table


# Words between ASCII white space; words of letters, digits and non-ASCII characters.
SPACED = byte_class([(0x20, 0x20), (0x09, 0x0D)])
ALPHANUMERIC = byte_class([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection), so that any bits of them can pick a part."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least n + 1 of each."""
    found = _powers.get(base)
    if found is None or len(found[0]) <= n:
        size = max(n + 1, 1 << 20)
        tables = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, b, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        found = tuple(tables)
        if size <= 2 * SLICE_BYTES:
            _powers[base] = found
    return found


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int = _ODD) -> np.ndarray:
    """Hashes of values[start:end] for many spans; equal sequences have equal hashes."""
    power, inverse = _power_tables(base, len(values))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def rolling_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """The hashes that `span_hashes` gives to every `size` values in a row."""
    power, inverse = _power_tables(_ODD, len(values))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=total[1:])
    found = total[size:] - total[:-size]
    found *= inverse[:len(found)]
    found += np.uint64(size)
    return mix(found)


@dataclass
class Slice:
    """Some documents of a batch: row numbers, their bytes and where each one starts."""

    rows: range
    data: np.ndarray
    start: np.ndarray  # one more than rows; the last is the end


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column (null: empty) into slices of whole documents, of at most `most` bytes if several."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.zeros(0, np.uint8)
    yield from _cut(data, offsets, most)


def _cut(data: np.ndarray, offsets: np.ndarray, most: int) -> Iterator[Slice]:
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield Slice(range(first, last), data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """The words of a slice: byte spans, hashes, and the first word of each document."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # one more than documents; the last is the number of words

    def doc(self) -> np.ndarray:
        """The document of each word, counted from 0 within the slice."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(part: Slice, kind: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Find and hash the words of a slice, a few documents at a time; words end at document ends."""
    start, end, key = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for some in _cut(part.data, part.start, PIECE_BYTES):
        a, b, found = _hashed_words(some, kind, lower)
        start.append(a + part.start[some.rows.start]), end.append(b + part.start[some.rows.start]), key.append(found)
    begin = np.concatenate(start)
    return Words(begin, np.concatenate(end), np.concatenate(key), np.searchsorted(begin, part.start))


def _hashed_words(part: Slice, kind: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = LOWER[part.data] if lower else part.data
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = kind[data]
    turn = np.diff(inside)
    cuts = part.start[1:-1]
    start, end = np.flatnonzero(turn == 1), np.flatnonzero(turn == -1)
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
    if len(cuts):
        start, end = np.sort(np.concatenate([start, cuts])), np.sort(np.concatenate([end, cuts]))
    return start, end, span_hashes(BYTE_VALUES[data], start, end)


def windows(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of `size` words inside one document."""
    n = len(w.hash)
    if n < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    left = np.repeat(w.first[1:], np.diff(w.first)) - np.arange(n)
    at = np.flatnonzero(left >= size)
    return at, span_hashes(w.hash, at, at + size, 0xD1342543DE82EF95)


def covered(n: int, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """True for each of n places inside any of the spans."""
    change = np.zeros(n + 1, np.int32)
    np.add.at(change, start, 1)
    np.add.at(change, np.minimum(start + length, n), -1)
    return np.cumsum(change[:-1]) > 0


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of True."""
    turn = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(turn == 1), np.flatnonzero(turn == -1)


def shingle_sets(part: Slice, size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of every `size` words in a row, for each document; a shorter text is one shingle."""
    w = words(part, lower=True)
    at, key = windows(w, size)
    edge = np.searchsorted(at, w.first)
    found = [np.unique(key[a:b]) for a, b in zip(edge[:-1], edge[1:], strict=True)]
    count = np.diff(w.first)
    for i in np.flatnonzero((count > 0) & (count < size)):
        found[i] = span_hashes(w.hash, w.first[i:i + 1], w.first[i + 1:i + 2])
    return found


def set_hash(found: np.ndarray) -> int | None:
    """One signed number for a set of hashes; None if it is empty."""
    return int(span_hashes(found, np.array([0]), np.array([len(found)]))[0].view(np.int64)) if len(found) else None
