"""Small document tables with odd rows, for every corpus operator."""

from __future__ import annotations

import pytest

# Texts made up for the tests: null, empty, white space only, other scripts, repeats, one long word.
ODD_TEXTS = [
    None, "", "  \n\t ", "one", "Deux  mots", "tab\tand\nline", "日本語のテキスト 𝕏 é́", "a" * 3000,
    "the cat sat on the mat and the dog lay by the door " * 40, "▁ <s> </s> <|endoftext|> <0x41>",
    "the same text twice", "the same text twice", "0 1 2 3 !!! ???",
]
SCHEMA = "doc_id long, text string, score double, ids string, component_id long"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts beside columns whose names clash with those of results."""
    rows = [(i, text, 0.5, "x", None) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
