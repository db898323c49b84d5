"""Small document tables that the tests build themselves; all texts are made up."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, rank int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents with two extra columns whose names clash with those of results."""
    def make(texts, langs=None):
        langs = langs or ["en"] * len(texts)
        rows = [(i, t, lang, None if i % 7 == 3 else f"s{i % 3}", None if t is None else len(t), "x", 1)
                for i, (t, lang) in enumerate(zip(texts, langs))]
        return spark.createDataFrame(rows, DOCS)
    return make
