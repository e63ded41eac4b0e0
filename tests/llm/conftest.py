"""Small helpers for the corpus operators' tests."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds a documents table from texts; ids count from 0."""

    def make(texts, partitions=3):
        rows = [(i, x, "en", "made-up", None if x is None else len(x)) for i, x in enumerate(texts)]
        return spark.createDataFrame(rows, DOCS).repartition(partitions)

    return make
