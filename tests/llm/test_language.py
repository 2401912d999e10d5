"""Language identification measured on texts that the model has not seen."""

import random

from tidemark.llm.language import predict, train

SOUNDS = {"aa": "ka ro mi ta lo ne".split(), "bb": "sch pf ung eit zu ß".split(), "cc": "ção ñe llo ió que los".split()}


def made_up(rng, lang, words):
    return " ".join("".join(rng.choice(SOUNDS[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(words))


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(6)
    rows = [(i, made_up(rng, lang, rng.randrange(4, 60)), lang) for i, lang in enumerate(rng.choices(list(SOUNDS), k=300))]
    odd = [(900, None, "aa"), (901, "", "bb"), (902, "12 !?", "cc"), (903, rows[0][1], None), (904, "x", "aa"), (905, "karo " * 20000, None), (None, "karo", None)]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in predict(table, train(table.where("doc_id % 3 > 0"), 150)).collect()}
    unseen = [r for r in rows if r[0] % 3 == 0]
    assert sum(got[i].lang_pred == lang for i, _, lang in unseen) > 0.97 * len(unseen)
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert got[903].lang_pred == rows[0][2] and got[905].lang_pred == "aa" and len(got) == len(rows + odd)
    assert all(0 <= r.score <= 1 for r in got.values())


def test_nothing_to_learn(spark):
    table = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in predict(table, train(table)).collect()] == ["und"]
    assert predict(table.limit(0), train(table)).count() == 0
