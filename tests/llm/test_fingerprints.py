"""Digests: equal texts agree, edits stay near, neighbours follow the descending order of ids."""

import random

import numpy as np

from tidemark.llm.fingerprints import compare_with_edits, fingerprint, likeness, quartile_codes


def test_neighbours_and_edits(documents):
    rng = random.Random(4)
    texts = ["".join(rng.choice("abcdeé ") for _ in range(rng.choice([0, 1, 5, 800, 3000]))) for _ in range(70)]
    rows = [(3 * i, t) for i, t in enumerate(texts)] + [(1000, None), (1001, texts[9])]
    got = {r.doc_id: r for r in compare_with_edits(documents(rows)).collect()}
    ordered = sorted(rows, reverse=True)
    for (i, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        text, after = text or "", after or ""
        third = len(text) // 3
        assert got[i].n_chars == len(text)
        assert got[i].edited_text == text[:len(text) - third] + after[:third]
        assert 0 <= got[i].near_next <= 1
        if got[i].edited_text == text:
            assert got[i].near_edited == 1
    assert got[1001].fingerprint == got[27].fingerprint
    assert len(got) == len(rows)


def test_likeness_separates_edits_from_other_texts():
    rng = np.random.default_rng(1)
    words = np.array(["".join(rng.choice(list("abcdefghij"), 5)) for _ in range(400)])
    texts = [" ".join(rng.choice(words, 300)).encode() for _ in range(20)]
    edited = [t[:1500] + b" changed end" for t in texts]
    a, b = quartile_codes(texts), quartile_codes(edited)
    assert likeness(a, a).min() == 1
    assert likeness(a, b).min() > likeness(a, np.roll(a, 1, 0)).max()


def test_odd_rows(documents):
    assert fingerprint(documents([(None, None), (1, ""), (1, "")])).count() == 3
    assert compare_with_edits(documents([])).count() == 0
    one = compare_with_edits(documents([(5, "abcdef")])).collect()
    assert [(r.doc_id, r.edited_text, r.near_next) for r in one] == [(5, "abcdab", 1.0)]
