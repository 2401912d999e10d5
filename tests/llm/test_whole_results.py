"""Whole results of the corpus jobs on stored documents, every column against plain Python."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from tidemark.llm import block_dedup, decontaminate, divergence, jaccard_join, run_index, secret_scan, sketches

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def documents(data_root):
    return pq.read_table(f"{data_root}/sf0.001/documents.parquet").to_pylist()


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def covered(starts, length):
    return {i + k for i in starts for k in range(length)}


def runs(places):
    return sum(i - 1 not in places for i in places)


def hexdigest(data):
    return sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_passages_of_earlier_documents(spark, small, documents):
    words = {d["doc_id"]: WORD.findall(d["text"] or "") for d in documents}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k:k + 50]), i)
    want = []
    for i, w in words.items():
        gone = covered([k for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < i], 50)
        want.append((i, len(w), len(gone), hexdigest(" ".join(x for k, x in enumerate(w) if k not in gone))))
    assert sum(r[2] for r in want) > 0
    assert rows(block_dedup.run_substring_dedup(spark, small), "doc_id", "n_words", "n_removed", "kept_sha256") == sorted(want)


def test_repeated_byte_strings(spark, small, documents):
    texts = {d["doc_id"]: (d["text"] or "").encode() for d in documents}
    seen = Counter(hash(t[k:k + 200]) for t in texts.values() for k in range(len(t) - 199))
    want = []
    for i, t in texts.items():
        gone = covered([k for k in range(len(t) - 199) if seen[hash(t[k:k + 200])] > 1], 200)
        want.append((i, len(t), len(gone), runs(gone), hexdigest(bytes(b for k, b in enumerate(t) if k not in gone))))
    assert sum(r[2] for r in want) > 0
    assert rows(run_index.run_suffix_dedup(spark, small), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == sorted(want)


def shingle_groups(documents, percent):
    sets = {}
    for d in documents:
        w = WORD.findall((d["text"] or "").translate(LOWER))
        sets[d["doc_id"]] = {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    group = {i: i for i in sets}
    ids = sorted(i for i in sets if sets[i])
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            shared = len(sets[a] & sets[b])
            if 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert len(set(group.values())) < len(group)
    return sorted((i, len(sets[i]), group[i]) for i in sets)


def test_groups_of_exact_similarity(spark, small, documents):
    assert rows(jaccard_join.run_ngram_jaccard_join(spark, small), "doc_id", "n_shingles", "component_id") == shingle_groups(documents, 90)


def test_groups_found_by_sketches(spark, small, documents):
    want = [(*r, r[0] == r[2]) for r in shingle_groups(documents, 85)]
    assert rows(sketches.run_sketch_dedup(spark, small), "doc_id", "n_shingles", "component_id", "kept") == want


def test_benchmark_passages(spark, small, data_root, documents):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    owners = defaultdict(set)
    for item in pq.read_table(f"{data_root}/sf0.001/benchmark.parquet").to_pylist():
        w = words(item["text"])
        for k in range(max(1, len(w) - 9) if w else 0):
            owners[tuple(w[k:k + 10])].add(str(item["item_id"]))
    lengths = {len(o) for o in owners}
    want = []
    for d in documents:
        w, hit, items = words(d["text"]), set(), set()
        for n in lengths:
            for k in range(len(w) - n + 1):
                found = owners.get(tuple(w[k:k + n]))
                if found:
                    hit |= set(range(k, k + n))
                    items |= found
        want.append((d["doc_id"], len(w), len(hit), len(items), hexdigest(",".join(sorted(items))), bool(hit)))
    assert any(r[5] for r in want)
    got = decontaminate.run_benchmark_decontamination(spark, small)
    assert rows(got, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == sorted(want)


def test_secrets(spark, small, documents):
    kinds = [("assign", r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"""
              r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6), ("access", r"(AKIA[A-Z0-9]+)", 20), ("hex", r"([0-9a-f]+)", 24)]
    want = []
    for d in documents:
        spans = [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, pattern, least) in enumerate(kinds)
                 for m in re.finditer(pattern, d["text"] or "") if len(m[1]) >= least]
        count = Counter(n for _, n, _ in spans)
        want.append((d["doc_id"], count[0], count[1], count[2], hexdigest(",".join(s for *_, s in sorted(spans)))))
    assert rows(secret_scan.run_secret_scan(spark, small), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == sorted(want)


def test_source_audit(spark, small, documents):
    counts, docs_with, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for d in documents:
        lang, source = d["lang"] or "", d["source"] or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (d["text"] or "").translate(LOWER))
        sources[lang].add(source)
        counts[lang, source].update(terms)
        docs_with[lang].update(set(terms))
    want = []
    for lang, names in sources.items():
        kept = [t for t, n in docs_with[lang].items() if n >= 3]

        def shares(counter):
            total = sum(counter[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counter[t] + 1) // total for t in kept}

        p = {s: shares(counts[lang, s]) for s in names}
        q = shares(sum((counts[lang, s] for s in names), Counter()))
        for s in names:
            pairs = [(-sum((p[s][t] - p[o][t])**2 // p[o][t] for t in kept), o.encode(), o) for o in names - {s}]
            terms = [(-((p[s][t] - q[t])**2 // q[t]), t.encode(), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                want += [(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)]
    assert rows(divergence.run_source_divergence(spark, small), "lang", "source", "part", "item", "value", "rank") == sorted(want)
