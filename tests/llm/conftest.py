"""Small documents for the corpus operators. All texts here are made up for the tests."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, hash string, pos int, fp long, row string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from texts, numbered from 0, with extra columns named like those operators use inside."""

    def build(texts, langs=None):
        langs = langs or [None] * len(texts)
        return spark.createDataFrame(
            [(i, t, lang, "h", 1, None, "r") for i, (t, lang) in enumerate(zip(texts, langs, strict=True))], DOCUMENTS
        )

    return build
