"""Similar documents against a brute-force version over small made-up texts."""

import numpy as np
import pytest

from near_copies import brute, star, texts
from tidemark.llm.components import components
from tidemark.llm.jaccard_join import FragmentKeys, similar_documents


@pytest.mark.parametrize("percent, size", [(90, 3), (80, 5)])
@pytest.mark.parametrize("made", [texts, lambda seed: star(seed, 150)], ids=["families", "star"])
def test_matches_brute_force(documents, percent, size, made):
    rows = made(percent)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents(rows), percent, size).collect()}
    assert got == brute(rows, percent, size)


@pytest.mark.parametrize("percent", [80, 90])
@pytest.mark.parametrize("size", [6_000, 300_000])
def test_long_sets_have_few_keys_and_share_many(percent, size):
    rng = np.random.default_rng(size)
    keys = FragmentKeys(percent)
    both = rng.integers(0, 1 << 64, size, np.uint64)
    spare = size * (100 - percent) // (100 + percent)  # the most that each may have for itself
    for own, other in ((spare, spare), (size * (100 - percent) // 100, 0)):
        common = both[:size - own]
        a = np.unique(np.concatenate([common, rng.integers(0, 1 << 64, own, np.uint64)]))
        b = np.unique(np.concatenate([common, rng.integers(0, 1 << 64, other, np.uint64)]))
        pairs = [(x, y) for x in keys(a) for y in keys(b) if len(x[0]) == len(y[0])]
        assert pairs
        for (x, limit), (y, _) in pairs:
            assert len(x) < size
            assert len(np.intersect1d(x, y)) > len(x) - limit


def test_repeated_null_and_no_rows(documents):
    text = " ".join(map(str, range(60)))
    got = similar_documents(documents([(7, text), (7, text), (8, text + " end"), (None, text), (None, None)])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 7), (7, 7), (7, 7), (8, 7)]
    assert similar_documents(documents([])).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (5, 5)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(got.get(i, i) == 0 for i in range(41)) and got[101] == got[102] == 100
