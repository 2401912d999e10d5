"""Byte-string dedup against a brute-force version over small made-up texts."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm.run_index import Contexts, remove_repeated_strings, repeated_starts, text_slices


def brute(rows, length):
    data = {i: (t or "").encode() for i, t in rows}
    count = Counter(d[p:p + length] for d in data.values() for p in range(len(d) - length + 1))
    out = {}
    for i, d in data.items():
        gone = np.zeros(len(d) + 1, bool)
        for p in range(len(d) - length + 1):
            if count[d[p:p + length]] > 1:
                gone[p:p + length] = True
        spans = int((np.diff(gone[:-1].astype(int), prepend=0) == 1).sum())
        out[i] = (len(d), int(gone.sum()), spans, bytes(b for b, g in zip(d, gone) if not g))
    return out


@pytest.mark.parametrize("length", [80, 200])
def test_matches_brute_force(documents, length):
    rng = random.Random(length)
    text = lambda n: "".join(rng.choice("abcdefgé ") for _ in range(n))
    shared = [text(n) for n in (length // 2, length - 30, length - 8, length, length + 20, 3 * length)]
    rows = [(i, "".join(rng.choice(shared) if rng.random() < 0.5 else text(rng.randrange(60)) for _ in range(rng.randrange(7)))) for i in range(70)]
    base = text(2500)
    for i in range(100, 112):  # near copies
        at = rng.randrange(len(base))
        rows.append((i, base[:at] + text(2) + base[at + 1:]))
    rows += [(200, None), (201, ""), (202, "ab" * 900), (203, "z" * length), (204, "y" * (length + 1)), (205, rows[3][1])]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(documents(rows), length).collect()}
    assert got == brute(rows, length)


@pytest.fixture
def one_partition(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 1)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_copies_behind_megabytes_of_other_text(documents, one_partition):
    rng = random.Random(3)
    text = lambda n: "".join(rng.choices("abcdefghé ", k=n))
    copies = [text(300) for _ in range(20)]
    rows = [(i, text(1_000_000)) for i in range(6)] + [(10 + i, copies[i // 2] if i % 3 else text(250)) for i in range(40)]
    count = Counter(t for _, t in rows)
    got = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in remove_repeated_strings(documents(rows)).collect()}
    assert got == {i: (len(t.encode()), b"") if count[t] > 1 else (0, t.encode()) for i, t in rows}


def test_families_are_kept_apart():
    text = np.frombuffer(b"abcab\xffabcaa\xffxabca\xff", np.uint8)
    found = repeated_starts(text, np.repeat([0, 0, 1], 6), 3)
    assert np.flatnonzero(found).tolist() == [0, 1, 6, 7]


def test_null_ids_and_empty_table(documents):
    assert [r.n_removed for r in remove_repeated_strings(documents([(None, "a" * 500)])).collect()] == [0]
    assert remove_repeated_strings(documents([])).count() == 0


def test_many_segments_in_one_index():
    rng = random.Random(8)
    parts = [bytes(rng.choice(b"ab") for _ in range(30)) for _ in range(12)]
    segments = [b"".join(rng.choice(parts) for _ in range(rng.randrange(1, 5)))[rng.randrange(20):] for _ in range(300)]
    numbers = np.sort(np.array([rng.randrange(9) for _ in segments]))
    text = np.frombuffer(b"\xff".join([*segments, b""]), np.uint8)
    got = repeated_starts(text, np.repeat(numbers, [len(s) + 1 for s in segments]), 25)
    count = Counter((f, s[p:p + 25]) for f, s in zip(numbers, segments) for p in range(len(s) - 24))
    want = [p + 25 <= len(s) and count[f, s[p:p + 25]] > 1 for f, s in zip(numbers, segments) for p in range(len(s) + 1)]
    assert got.tolist() == want


def test_stored_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(docs).collect()}
    assert got == brute(rows, 200)


def test_anchors_of_a_large_batch_take_bounded_memory():
    rng = random.Random(5)
    column = pa.array(["".join(rng.choices("abcdefgh ", k=4000)) for _ in range(1500)])
    list(map(lambda part: Contexts(part, 200), text_slices(column[:1])))  # tables that are made once
    tracemalloc.start()
    found = sum(len(Contexts(part, 200).anchor) for part in text_slices(column))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found > 1500 * 4000 / 200
    assert peak < 100 << 20
