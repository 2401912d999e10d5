"""Which texts are moved to compare candidates; all rows are made up."""

from tidemark.llm.rare_keys import _perhaps


def test_only_texts_of_candidates_are_moved(documents, spark):
    docs = documents([(i - 1000, "text") for i in range(4000)] + [(None, "no id"), (5, "again")])
    wanted = spark.createDataFrame([(i,) for i in range(-1000, 3000, 40)], "first_id long")
    found = [r.doc_id for r in _perhaps(docs, wanted).collect()]
    assert set(range(-1000, 3000, 40)) <= set(found)
    assert len(found) < 110
    assert _perhaps(docs, wanted.limit(0)).count() == 0
