"""Small rows that the operators' tests build, odd ones included."""

from __future__ import annotations

import pytest

WORDS = "the ship left port at dawn with twelve crates of salt and a broken compass bound for an island few had seen".split()


@pytest.fixture(scope="session")
def docs(spark):
    """Return a function that builds a documents table, with further columns whose names clash with results."""

    def build(texts, lang="en"):
        rows = [(i, t, lang, "src", len(t or ""), "extra", -1.0) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, labels string, score double")

    return build
