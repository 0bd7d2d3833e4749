"""Rows for the text operators: ordinary texts, and odd ones that every operator has to take."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, id string, row string"

# Texts made up for the tests.
PASSAGE = " ".join(f"shared{i} passage{i % 7} word{i}" for i in range(30))
TEXTS = [
    None, "", " \t\n ", "one", "one two", "ONE two", "one\n\none\n", "é è ê 日本語　テキスト", "x y  z", "<|endoftext|> it's don't",
    PASSAGE, PASSAGE, PASSAGE + " end", "start " + PASSAGE + " other words follow here", "a b c d e f g h i " * 9,
    "long " * 20_000, "id1ot you are an idiot", PASSAGE.upper(), "…" * 60, "aaaa" * 40, "\0nul\0 byte",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, a null source, and columns whose names the operators use themselves."""
    rows = [(i, text, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", len(text or ""), "k", "i", "r")
            for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def idless_docs(spark):
    """Rows without an id, and rows that repeat one."""
    return spark.createDataFrame([(None, PASSAGE, "en", "s", 1, "k", "i", "r"), (None, None, None, None, None, None, None, None),
                                  (7, PASSAGE, "en", "s", 1, "k", "i", "r"), (7, PASSAGE, "en", "s", 1, "k", "i", "r")], SCHEMA)
