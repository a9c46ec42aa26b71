"""Small tables for the text jobs; ``spark`` and the data folders come from the fixtures above."""

from __future__ import annotations

import pytest

# Made up for the tests: rows with nulls, repeated rows, very long and empty texts.
ODD_ROWS = [
    (1, "one two three four five six seven", "en", "a"),
    (1, "one two three four five six seven", "en", "a"),
    (2, "", None, "a"),
    (3, None, "en", None),
    (4, "x" * 50_000, "en", "b"),
    (5, "word " * 20_000, "de", "b"),
    (6, "   \n\t ", "en", "c"),
    (7, "é ü \U0001f600 \0 end", "fr", None),
]
SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    from pyspark.sql import functions as F

    # Extra columns named like those that the jobs work with.
    clashing = ("id", "row", "size", "score", "found", "gram", "target", "copies")
    return spark.createDataFrame(ODD_ROWS, SCHEMA).withColumns({c: F.lit("clash") for c in clashing}).checkpoint()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
