"""Small corpora built by the tests, with odd rows among the plain ones."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, n_words string, kept string, shard int"

# Made up for the tests; the personal data and credentials are invented.
PLAIN = ("The boats left the harbour before dawn and came back at noon with full nets. "
         "Two of them had to wait outside, because the tide was low and the channel narrow. "
         "On the quay people bought the fish from the crates while gulls cried above them, "
         "and by evening the place was swept and quiet until the next morning came around. ")
ODD_TEXTS = [
    None, "", " \n\t ", "one", "two words", PLAIN, PLAIN, PLAIN + "One more line.", "%%% " * 80,
    "Write to jo.doe@example.org or call +49 (30) 555-0199, host 10.0.0.1.",
    "é" * 40_000, "spam eggs ham " * 3_000,
]


@pytest.fixture(scope="session")
def documents(spark):
    """Null ids and columns, empty, repeated and very long texts, and extra columns with clashing names."""
    rows = [(i if i != 4 else None, text, "en" if i % 3 else None, "web" if i % 2 else None,
             None if text is None else len(text), "clash", "clash", 99) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[5:6], DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


def by_id(frame) -> dict:
    """Rows as dicts by doc_id; repeated ids must have equal rows."""
    found = {}
    for row in frame.collect():
        assert found.setdefault(row["doc_id"], row.asDict()) == row.asDict()
    return found
