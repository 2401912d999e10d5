"""Suffix sorting and a word-level FM-index for one shard of text, in numpy."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray, symbols: int, family: np.ndarray | None = None) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling.

    `text` holds numbers below `symbols`; a suffix that is a prefix of another comes first.
    With `family`, a number for each place, suffixes are ordered by it first.  Only groups that are still tied are sorted again, with twice the depth each time.
    """
    n = len(text)
    if n == 0:
        return np.zeros(0, np.int64)
    bits = max(1, int(symbols).bit_length())
    depth = max(1, (63 - (int(family.max()).bit_length() if family is not None else 0)) // bits)
    padded = np.zeros(n + depth, np.uint64)
    padded[:n] = text.astype(np.uint64) + np.uint64(1)
    key = np.zeros(n, np.uint64) if family is None else family.astype(np.uint64)
    for i in range(depth):
        key = key << np.uint64(bits) | padded[i:i + n]
    order = np.argsort(key, kind="stable")
    new = np.ones(n + 1, bool)
    new[1:-1] = np.diff(key[order]) != 0
    rank = np.zeros(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new[:-1], np.arange(n), 0))
    while len(tied := np.flatnonzero(~(new[:-1] & new[1:]))):
        at = order[tied]
        after = at + depth
        second = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        key = rank[at] << 32 | second
        again = np.argsort(key, kind="stable")
        order[tied], key = at[again], key[again]
        new[tied] = np.diff(key, prepend=-1) != 0
        rank[order[tied]] = np.maximum.accumulate(np.where(new[tied], tied, 0))
        depth *= 2
    return order


class WaveletMatrix:
    """Counts of a symbol before a place, through one bit vector per bit of the symbols."""

    def __init__(self, values: np.ndarray, symbols: int):
        self.levels = max(1, int(symbols - 1).bit_length())
        self.bits, self.before, self.zeros = [], [], []
        for level in reversed(range(self.levels)):
            bit = (values >> level & 1).astype(bool)
            words = np.zeros(len(values) // 64 + 1, np.uint64)
            packed = np.packbits(bit, bitorder="little")
            words.view(np.uint8)[:len(packed)] = packed
            self.bits.append(words)
            self.before.append(np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)]))
            self.zeros.append(len(values) - int(bit.sum()))
            values = np.concatenate([values[~bit], values[bit]])

    def _ones(self, level: int, place: np.ndarray) -> np.ndarray:
        word, rest = place >> 6, (place & 63).astype(np.uint64)
        return self.before[level][word] + np.bitwise_count(self.bits[level][word] & ((np.uint64(1) << rest) - np.uint64(1)))

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol before each place."""
        start = np.zeros(len(place), np.int64)
        for level in range(self.levels):
            one = (symbol >> (self.levels - 1 - level) & 1).astype(bool)
            a, b = self._ones(level, start), self._ones(level, place)
            start = np.where(one, self.zeros[level] + a, start - a)
            place = np.where(one, self.zeros[level] + b, place - b)
        return place - start


class FmIndex:
    """Backward search over a text whose last symbol, 0, occurs nowhere else."""

    def __init__(self, text: np.ndarray, symbols: int, sample: int = 8):
        order = suffix_array(text, symbols)
        self.last = text[order - 1]
        self.tree = WaveletMatrix(self.last, symbols)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        self.sampled = order % sample == 0
        self.samples = order[self.sampled]
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.size = len(text)

    def search(self, phrases: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of the suffixes that start with each phrase (rows of a padded matrix)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for step in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((length >= step) & (low < high))
            symbol = phrases[live, length[live] - step]
            low[live] = self.smaller[symbol] + self.tree.rank(symbol, low[live])
            high[live] = self.smaller[symbol] + self.tree.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions of rows: step back to a sampled suffix and add the steps taken."""
        found, steps = np.zeros(len(row), np.int64), np.zeros(len(row), np.int64)
        open_rows, row = np.arange(len(row)), row.copy()
        while len(open_rows):
            known = self.sampled[row]
            done = open_rows[known]
            found[done] = self.samples[self.sample_rank[row[known]]] + steps[done]
            open_rows, row = open_rows[~known], row[~known]
            symbol = self.last[row]
            row = self.smaller[symbol] + self.tree.rank(symbol, row)
            steps[open_rows] += 1
        return found
