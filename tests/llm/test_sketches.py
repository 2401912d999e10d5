"""Groups by bottom-k sketches against a brute-force version over small made-up texts."""

import random

import numpy as np
import pytest

from near_copies import brute, star, texts
from tidemark.llm import sketches
from tidemark.llm.sketches import group_by_sketches, least_shared


@pytest.mark.parametrize("percent, size, retained", [(85, 3, 256), (85, 3, 64), (80, 5, 64)])
@pytest.mark.parametrize("made", [texts, lambda seed: star(seed, 150)], ids=["families", "star"])
def test_matches_brute_force(documents, percent, size, retained, made):
    rows = made(retained)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_by_sketches(documents(rows), percent, size, retained).collect()}
    assert got == brute(rows, percent, size)


def test_a_passage_that_all_share_links_nothing(documents):
    rng = random.Random(4)
    passage = " ".join(f"p{i}" for i in range(40))
    rows = [(i, passage + " " + " ".join(f"w{rng.randrange(10_000)}" for _ in range(30))) for i in range(200)]
    assert all(r.kept for r in group_by_sketches(documents(rows), 85, 3).collect())


def test_similar_pairs_share_enough_values():
    rng = np.random.default_rng(3)
    need = least_shared(256, 85)
    assert 256 * 0.6 < need < 256 * 0.85
    shared = [rng.hypergeometric(8500, 1500, 256) for _ in range(20_000)]
    assert min(shared) >= need


def test_repeated_null_and_no_rows(documents):
    text = " ".join(map(str, range(60)))
    rows = [(7, text), (7, text), (8, text + " end"), (9, "other words"), (None, text), (None, None)]
    got = group_by_sketches(documents(rows)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, True), (0, 7, False), (7, 7, True), (7, 7, True), (8, 7, False), (9, 9, True)]
    assert group_by_sketches(documents([])).count() == 0


def test_a_large_set_sends_few_keys_and_similar_ones_still_meet(documents, monkeypatch):
    taken = []

    def groups(docs, percent, size, keyed, *_):
        taken.append(keyed)
        return docs.withColumn("component_id", docs.doc_id)

    monkeypatch.setattr(sketches, "similar_groups", groups)
    group_by_sketches(documents([]), 85, 3)
    rng = np.random.default_rng(6)
    for _ in range(300):
        joint = np.unique(rng.integers(0, 1 << 63, 2000).astype(np.uint64))
        side = rng.integers(0, 14, len(joint))  # 0 and 1: in one set only
        (a, near_a), = taken[0](joint[side != 0])
        (b, near_b), = taken[0](joint[side != 1])
        assert len(a) == len(b) == 128
        assert len(np.intersect1d(a, b)) > 128 - min(near_a, near_b)
