"""The Merkle manifest against a direct computation of whole trees in plain Python."""

import zlib
from hashlib import sha256

import pytest

from tidemark.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def whole_tree(leaves):
    """The root, and for each leaf its siblings level by level."""
    proofs, place, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for i, at in enumerate(place):
            pair = at // 2 * 2
            proofs[i] += [level[j] for j in range(pair, min(pair + 2, len(level))) if j != at]
            place[i] = at // 2
        level = [digest(*level[j:j + 2]) for j in range(0, len(level), 2)]
    return level[0], proofs


def leaf(row):
    parts = [row[k] for k in ("doc_id", "source", "lang", "n_chars", "text")]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in parts))


def expected(rows):
    trees = {}
    for r in rows:
        trees.setdefault((r["lang"] is not None, (r["lang"] or "").encode()), []).append(r)
    names, subroots, found = sorted(trees), [], {}
    for name in names:
        members = sorted(trees[name], key=lambda r: (r["doc_id"] is not None, r["doc_id"]))
        subroot, proofs = whole_tree([leaf(r) for r in members])
        subroots.append(subroot)
        found |= {r["doc_id"]: (leaf(r), subroot, p) for r, p in zip(members, proofs)}
    root, upper = whole_tree(subroots)
    above = dict(zip(subroots, upper))
    return {i: (a, s, root, digest(*p, *above[s])) for i, (a, s, p) in found.items()}


def table(spark, rows):
    full = [(r["doc_id"], r["text"], r["lang"], r["source"], r["n_chars"], "x", 5) for r in rows]
    return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, tree string, place int")


def made(n):
    langs = ["en", "en", "en", "de", "é", None, "", "EN"]
    return [{"doc_id": i * 37 % 1009, "text": None if i % 11 == 0 else "tëxt " * (i % 5), "lang": langs[i % 8] if i else "alone",
             "source": None if i % 7 == 0 else f"s{i % 3}", "n_chars": None if i % 13 == 0 else i} for i in range(n)]


@pytest.mark.parametrize("levels", [1, 2, 9])
@pytest.mark.parametrize("n", [1, 2, 9, 150])
def test_matches_whole_trees(spark, n, levels):
    rows = made(n)
    got = {r.doc_id: (r.leaf, r.subroot, r.root, digest(*r.path)) for r in manifest.prove(table(spark, rows), levels=levels).collect()}
    assert got == expected(rows)


def test_only_changed_rows_fail(spark, tmp_path):
    rows = made(300)
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in manifest.run_manifest(spark, str(tmp_path)).collect()}
    known = expected(rows)
    assert len(got) == 300
    for r in rows:
        row = got[r["doc_id"]]
        changed = r["n_chars"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 7 == 0
        assert (row.leaf, row.subroot, row.root, row.proof_sha256) == known[r["doc_id"]]
        assert row.verified is not changed
        assert (row.folded_root == row.root) is not changed


def test_repeated_null_and_no_rows(spark):
    row = {"doc_id": None, "text": None, "lang": None, "source": None, "n_chars": None}
    got = manifest.prove(table(spark, [row, row])).collect()
    assert [r.leaf for r in got] == [digest("-----")] * 2
    assert {r.root for r in got} == {digest(digest("-----") * 2)}
    assert manifest.prove(table(spark, [])).count() == 0
