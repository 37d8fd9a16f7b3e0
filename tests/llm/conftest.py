"""Small tables for the corpus operators. All texts here are made up for the tests."""

from __future__ import annotations

import pytest

#: Columns of the same names as those that the operators use inside.
CLASHING = ("id", "t", "fp", "row", "position", "_id", "_hash", "_text", "rank", "found", "spans", "hash", "own_id")


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table (doc_id, text) with extra columns of clashing names."""

    def build(texts, first_id=0):
        rows = [(i + first_id, t) if not isinstance(t, tuple) else t for i, t in enumerate(texts)]
        df = spark.createDataFrame(rows, "doc_id long, text string")
        return df.selectExpr("doc_id", "text", *[f"'x' AS {c}" for c in CLASHING])

    return build
