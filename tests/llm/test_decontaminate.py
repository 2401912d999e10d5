"""Benchmark search against a brute-force version over small made-up tables."""

import random
import re

import numpy as np

from tidemark.llm.decontaminate import mark_benchmark_text, remove_benchmark_text
from tidemark.llm.suffixes import suffix_array


def split(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(rows, items, size):
    out = {}
    for i, text in rows:
        w, hit, found = split(text), set(), set()
        for item, t in items:
            own = split(t)
            for k in range(max(1, len(own) - size + 1)) if own else ():
                window = own[k:k + size]
                for p in range(len(w) - len(window) + 1):
                    if w[p:p + len(window)] == window:
                        hit.update(range(p, p + len(window)))
                        found.add(str(item))
        out[i] = (len(w), len(hit), sorted(found))
    return out


def test_matches_brute_force(spark, documents):
    rng = random.Random(3)
    text = lambda n: rng.choice([" ", "-", ". "]).join(rng.choice(["a", "B", "c", "É", "é", "7"]) for _ in range(n))
    items = [(i, text(rng.choice([2, 3, 4, 5, 6, 9]))) for i in range(12)] + [(12, None), (13, ""), (14, "...")]
    items.append((15, items[3][1]))
    rows = [(i, text(rng.randrange(40)) + " x " + (rng.choice(items)[1] or "")) for i in range(60)] + [(90, None), (91, ""), (92, "a " * 5000)]
    bench = spark.createDataFrame([(*x, "extra") for x in items], "item_id long, text string, doc_id string")
    got = mark_benchmark_text(documents(rows), bench, 4).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in got} == brute(rows, items, 4)
    assert all(r.n_hit == sum(s.end - s.start for s in r.spans) for r in got)


def test_removal_cuts_only_the_spans(spark, documents):
    bench = spark.createDataFrame([(1, "one Two three"), (2, "three four five")], "item_id long, text string")
    rows = [(1, "É, one two, three four FIVE. End"), (2, "one two"), (3, None), (4, "one two three"), (4, "x one-two-three!")]
    got = remove_benchmark_text(documents(rows), bench, 3)
    assert sorted((r.doc_id, r.text or "") for r in got.collect()) == [(1, "É, . End"), (2, "one two"), (3, ""), (4, ""), (4, "x !")]
    assert got.columns == documents(rows).columns


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in mark_benchmark_text(documents([(1, "a b"), (1, "a b")]), none).collect()] == [0, 0]
    assert mark_benchmark_text(documents([]), none).count() == 0


def test_suffixes_are_sorted():
    rng = np.random.default_rng(1)
    for text in (rng.integers(0, 3, 200), np.zeros(50, int), np.tile([1, 2], 40), np.array([5])):
        assert suffix_array(text, 6).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
