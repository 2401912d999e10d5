"""Secret spans against Python's own matching; every credential here is made up for the test."""

import random
import re

from tidemark.llm.secret_scan import BASE_RULES, PROVIDER_RULES, redact, required_trigrams, scan_secrets

RULES = BASE_RULES + PROVIDER_RULES


def brute(text):
    spans = []
    for place, rule in enumerate(RULES):
        spans += [(m.start(), place, rule.kind, m.end()) for m in re.finditer(rule.pattern, text or "") if len(m[rule.group]) >= rule.least]
    return sorted(spans)


def test_matches_python(documents):
    rng = random.Random(8)
    bits = ["password = 'hunter22'", "Token:abc", "API_KEY=zzzzzz", "apikey: q.w-e+r/t", "AKIA" + "A1" * 8, "AKIA12", "deadbeef" * 3, "deadbeef",
            "é😀", "\n", " plain words ", "ghp_" + "a1" * 18, "-----BEGIN RSA PRIVATE KEY-----", "xoxb-1234567890ab", "token=token: abcdefg",
            "eyJhbGciOiJI.eyJzdWIiOiIx.c2lnbmF0dXJl", "sk_live_" + "x" * 20, "secret"]
    rows = [(i, "".join(rng.choice(bits) for _ in range(rng.randrange(12)))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, "f" * 5000), (None, "token=abcdef"), (5, "token=abcdef"), (203, "password=" + "x" * 9 + " " * 30000)]
    got = scan_secrets(documents(rows)).collect()
    plain = lambda rs: sorted(rs, key=repr)
    assert plain([(r.doc_id, [tuple(s) for s in r.secrets]) for r in got]) == plain([(i, brute(t)) for i, t in rows])
    assert got[0].found == "x"


def test_redaction_removes_only_the_spans(documents):
    rows = [(1, "é password=abcdef12 end"), (2, "clean"), (3, None), (4, "token=" + "ab12" * 8 + " x")]
    got = {r.doc_id: r.text for r in redact(scan_secrets(documents(rows))).collect()}
    assert got == {1: "é [secret] end", 2: "clean", 3: None, 4: "[secret] x"}


def test_trigram_queries():
    assert required_trigrams("[0-9a-f]+") == []
    assert required_trigrams("AKIA[A-Z0-9]+") == [[{"aki", "kia"}]]
    sets = required_trigrams(BASE_RULES[0].pattern)[0]
    assert {"tok", "oke", "ken"} in sets and {"api", "pik", "ike", "key"} in sets


def test_empty_table(documents):
    assert scan_secrets(documents([])).count() == 0
