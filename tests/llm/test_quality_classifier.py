"""Co-trained quality views measured on labels that training has not seen; all texts are made up."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from tidemark.llm.quality import BITS, Features, QualityModel, extract_features, fit_logistic, page_features, score_documents, score_texts, surest, text_features, train
from tidemark.llm.text import slices

DOCS = "doc_id long, text string, lang string, source string, unfit_score string"


def test_held_out_labels_and_odd_rows(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("aeioustrnl") for _ in range(rng.randrange(2, 8)))
    docs, labels = [], []
    for i in range(900):
        words, kind = [word() for _ in range(rng.randrange(20, 90))], rng.choice(["good", "good", "rude", "loud"])
        if kind == "rude":
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["grobble", "snurfel"]))
        text = " ".join(words) if kind != "loud" else "!! ".join(words).upper()
        docs.append((i, text, "en", "spam" if kind != "good" and rng.random() < 0.5 else "news", "x"))
        labels.append((i, int(kind != "loud"), int(kind == "rude")))
    odd = [(2000, None, None, None, None), (2001, "", "en", None, None), (None, "no id", "en", "news", None), (0, "again", "en", "news", None), (2002, "la " * 30000, "", "", "")]
    table = spark.createDataFrame(docs + odd, DOCS)
    known = spark.createDataFrame([x for x in labels if x[0] % 3] + [(5000, 1, None), (None, 0, 0), (5001, None, None)], "doc_id long, quality int, toxic int")
    features = extract_features(table)
    scored = score_documents(features, train(features, known, rounds=2, exchanged=50)).collect()
    assert len(scored) == len(docs + odd) and all(0 <= r.unfit_score <= 1 for r in scored)
    got = {r.doc_id: r.unfit_score >= 0.5 for r in scored if r.text != "again"}
    unseen = [x for x in labels if x[0] % 3 == 0]
    assert sum(got[i] == (q == 0 or t == 1) for i, q, t in unseen) > 0.95 * len(unseen)


def test_names_with_a_common_ending_differ():
    names = ["news.example.com", "spam.example.com", "news.example.com"]
    part = next(iter(slices(pa.array(["text"] * 3))))
    made = page_features(part, ["en"] * 3, names)
    one, two, three = (set(made.places[a:b].tolist()) for a, b in zip(made.first, made.first[1:]))
    assert one == three and len(one - two) == 1


def test_without_labels_everything_is_fit(spark):
    table = extract_features(spark.createDataFrame([(1, "text", "en", "a", "x")], DOCS))
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r.unfit_score for r in score_documents(table, train(table, none)).collect()] == [0.5]
    assert score_documents(table.limit(0), train(table.limit(0), none)).count() == 0


def test_each_view_picks_its_surest_rows_of_either_class(spark):
    rows = [(i, " ".join(["good", "plain", "rude"][i % 3] for _ in range(5)), "en", ["news", "blog"][i % 2], "x") for i in range(60)]
    features = extract_features(spark.createDataFrame(rows, DOCS))
    part = next(iter(slices(pa.array(["good", "rude"]))))
    places = text_features(part)
    only = [set(places.places[a:b].tolist()) for a, b in zip(places.first, places.first[1:])]
    weights = [np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)]
    weights[0][list(only[0] - only[1])], weights[0][list(only[1] - only[0])] = -5, 5
    by_text, by_page = surest(features, weights, 7)
    assert [(r["doc_id"] % 3, r["unfit"]) for r in by_text] == [(0, 0)] * 7 + [(2, 1)] * 7
    assert by_page == []
    assert surest(features.limit(0), weights, 7) == [[], []]


def test_training_takes_little_more_memory_than_its_features():
    rows, each = 4000, 500
    places = np.random.default_rng(1).integers(0, 1 << BITS, rows * each).astype(np.int32)
    target = (np.arange(rows) % 2).astype(float)
    places[::each] = target  # one telling feature a row
    data = Features(places, np.arange(rows + 1) * each)
    tracemalloc.start()
    weights = fit_logistic(data, target, steps=5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert weights[0] < 0 < weights[1]
    assert peak < 8 * places.nbytes


def test_texts_get_the_scores_of_their_features_without_passing_python(spark):
    rows = [(i, f"word{i % 7} la la! " * (i % 5), ["en", None][i % 2], "news", "x") for i in range(50)] + [(None, None, None, None, None), (3, "again", "", "", "")]
    table = spark.createDataFrame(rows, DOCS)
    rng = np.random.default_rng(4)
    model = QualityModel(rng.normal(size=(1 << BITS) + 1), rng.normal(size=(1 << BITS) + 1), np.array([0.4, 0.3, 0.1]))
    key = lambda r: (str(r.doc_id), str(r.text))
    whole, stored = (sorted(found.collect(), key=key) for found in (score_texts(table, model), score_documents(extract_features(table), model)))
    assert [r[:4] for r in whole] == [r[:4] for r in stored]
    assert np.allclose([r[4:] for r in whole], [r[4:] for r in stored])
    assert score_texts(table.limit(0), model).count() == 0
