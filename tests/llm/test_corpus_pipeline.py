"""The corpus pipeline on a small table: every stage takes effect and clean documents stay."""

import random
from pathlib import Path

import pytest

import corpus_pipeline
from tidemark.plans.warehouse import Warehouse
from tidemark.session import checkpoint_root


def test_stages(spark, tmp_path):
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("aeioustrnl") for _ in range(rng.randrange(3, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    rows, labels = [], []
    for i in range(300):
        bad = i % 3 == 0
        rows.append((i, text(60) if not bad else text(60).upper().replace(" ", "!! "), "en", "src", 0))
        if i < 200:
            labels.append((i, int(not bad), 0))
    phrase = text(12)
    rows += [(400, rows[1][1] + " end", "en", "src", 0), (401, f"{text(40)} {phrase} {text(9)}", "en", "src", 0),
             (402, text(40) + " password=madeup123", "en", "src", 0)]  # a made-up credential
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, phrase)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.schema == docs.schema
        docs = spark.createDataFrame(after.collect(), docs.schema)
        kept.append({r.doc_id: r.text for r in docs.collect()})
    good = {r[0] for r in rows if r[0] % 3 or r[0] >= 400}
    assert len(good - set(kept[0])) <= 3 and len(set(kept[0]) - good) <= 3
    assert set(kept[0]) - set(kept[1]) == {400}
    assert phrase not in kept[2][401] and kept[2][402] == rows[-1][1]
    assert kept[3][402].endswith(" [secret]") and set(kept[3]) == set(kept[1])
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(kept[3])


def test_no_features_stay_after_documents_are_scored(spark, tmp_path):
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.glob("**/quality/features"))
    rows = [(i, ["plain words here", "LOUD!! WORDS!!"][i % 2], "en", "src", 0) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert {r.doc_id % 2 for r in corpus_pipeline.keep_fit_documents(spark, docs, str(tmp_path)).collect()} == {0}
    assert set(root.glob("**/quality/features")) == before


def test_only_tables_of_the_own_run_can_be_discarded(spark, tmp_path):
    own, given = Warehouse.for_run(spark), Warehouse(spark, str(tmp_path))
    for tables in (own, given):
        tables.write(spark.range(3), "layer", "numbers")
    own.discard("layer", "numbers")
    assert not own.exists("layer", "numbers")
    with pytest.raises(ValueError):
        given.discard("layer", "numbers")
    assert given.read("layer", "numbers").count() == 3
