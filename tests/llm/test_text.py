"""Words of large slices of made-up text: their memory, and that cutting the slice changes nothing."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tidemark.llm import text
from tidemark.llm.text import slices, words


def test_hashing_words_takes_little_more_memory_than_the_words():
    part = next(slices(pa.array([f"{i:015d} " * 128 for i in range(1900)])))
    words(part)
    tracemalloc.start()
    found = words(part)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found.hash) == 1900 * 128
    assert peak < 8 * len(part.data)


def test_words_do_not_depend_on_how_a_slice_is_cut(monkeypatch):
    part = next(slices(pa.array(["One two", "", None, " three", "four ", "x" * 50, "five\nsix", "", "end"])))
    whole = words(part, lower=True)
    monkeypatch.setattr(text, "PIECE_BYTES", 5)
    cut = words(part, lower=True)
    for name in ("start", "end", "hash", "first"):
        assert np.array_equal(getattr(whole, name), getattr(cut, name))
    assert cut.first.tolist() == [0, 2, 2, 2, 3, 4, 5, 7, 7, 8]
