"""Small invented documents that every text operator has to cope with."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key long, line string, node long"


@pytest.fixture(scope="session")
def tokenizer() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


@pytest.fixture(scope="session")
def make_documents(spark):
    """Build documents from (doc_id, text); the other columns clash with names used inside."""

    def make(rows):
        return spark.createDataFrame([(i, text, None, "web", 1, 7, "x", 9) for i, text in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, equal, very long and non-English texts, made up for the tests."""
    story = " ".join(f"word{i % 97} and{i % 89}" for i in range(300))
    return [(3, None), (1, ""), (2, " \n\t "), (5, story), (4, story), (9, story + " end"), (6, "Élan vital, l'été : 12 km."), (7, "a" * 5000), (8, "long " * 9000)]
