"""Passage dedup against a brute-force version over small made-up documents."""

import random
import re

from tidemark.llm.block_dedup import remove_repeats


def brute(rows, size):
    words = {i: re.findall("[^\x20\x09-\x0d]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for p in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][p:p + size]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for p in range(len(w) - size + 1):
            if first[tuple(w[p:p + size])] < i:
                gone.update(range(p, p + size))
        out[i] = (len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone))
    return out


def test_matches_brute_force(documents):
    rng = random.Random(5)
    word = lambda: rng.choice(["a", "b", "c", "é", "Ü1", "x,"])
    passage = [" ".join(word() for _ in range(n)) for n in (9, 10, 11, 19, 23, 40)]
    rows = [(i, rng.choice(["\n", " ", "\t\x0b "]).join(rng.choice(passage) if rng.random() < 0.4 else word() for _ in range(rng.randrange(30)))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, " \n"), (103, rows[3][1]), (104, rows[3][1]), (105, "q " * 3000), (106, "q " * 40), (107, "one word")]
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeats(documents(rows), 10).collect()}
    assert got == brute(rows, 10)
    assert got[104][1] > 0


def test_null_ids_and_empty_table(documents):
    text = " ".join(map(str, range(60)))
    got = remove_repeats(documents([(None, text), (1, text), (1, text), (2, text)])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (1, 0), (1, 0), (2, 60)]
    assert remove_repeats(documents([])).count() == 0
