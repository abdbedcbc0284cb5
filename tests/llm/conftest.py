"""Python workers import the library from the folder that holds it."""

from __future__ import annotations

import os

import pytest

import marketlake


@pytest.fixture(autouse=True)
def workers(spark):
    root = os.path.dirname(os.path.dirname(os.path.abspath(marketlake.__file__)))
    spark.sparkContext.environment.setdefault("PYTHONPATH", root)


@pytest.fixture()
def documents(spark):
    """A function from texts (made up for the test) to a documents table with odd extra columns."""

    def make(texts, sources=None):
        rows = [(i, t, sources[i] if sources else "a", len(t or ""), "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int, size string")

    return make
