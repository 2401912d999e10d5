"""The source audit against a plain-Python version that compares all terms of all pairs."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidemark.llm.divergence import audit_sources, share


def brute(rows, least_docs, most_terms):
    docs, used, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        groups[lang].add(source)
        docs[lang].update(set(found))
        used[lang, source].update(found)
    out = set()
    for lang, sources in groups.items():
        terms = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(counts):
            total = sum(counts[t] for t in terms) + len(terms)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in terms}

        p = {s: shares(used[lang, s]) for s in sources}
        q = shares(sum((used[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in terms), o.encode()) for o in sources if o != s]
            own = [(-((p[s][t] - q[t]) ** 2 // q[t]), t.encode()) for t in terms if used[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(own)[:most_terms])):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def table(spark, rows):
    return spark.createDataFrame([(i, *r, "x", 1) for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string, terms string, part int")


@pytest.mark.parametrize("most", [3, 200])
def test_matches_brute_force(spark, most):
    rng = random.Random(most)
    vocabulary = [[f"{a}{b}{c}" for a in "abÉ" for b in "xyzé" for c in "STu漢"][i:i + 30] for i in range(0, 18, 3)]
    rows = []
    for _ in range(400):
        source = rng.randrange(6)
        some = [rng.choice(vocabulary[source]) for _ in range(int(rng.expovariate(0.05)))]
        rows.append((rng.choice([" ", "1", "-", "\n"]).join(some), rng.choice(["en", "en", "en", "de", None, ""]), rng.choice([f"s{source}", f"s{source}", "s0", None])))
    rows += [(None, "en", "silent"), ("", "xx", "a"), ("once 12", "xx", "b"), (None, "yy", "alone")]
    got = [tuple(r) for r in audit_sources(table(spark, rows), 3, most).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute(rows, 3, most)


def test_shares_are_exact_for_large_counts():
    rng = random.Random(1)
    for _ in range(1000):
        total = rng.randrange(1, 10**13)
        count = rng.randrange(total)
        assert share(np.int64(count), np.int64(total)) == 1 + 10**9 * (count + 1) // total


def test_no_rows(spark):
    assert audit_sources(table(spark, [])).count() == 0
