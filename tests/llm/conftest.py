"""Fixtures for the corpus operators: small tables that the tests build."""

import pytest


@pytest.fixture
def documents(spark):
    """Make a documents table from (doc_id, text) rows, with extra columns whose names may clash."""

    def make(rows):
        full = [(i, t, "en", "src", len(t or ""), "x", None) for i, t in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, found string, n_words int")

    return make
