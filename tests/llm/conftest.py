"""Small tables that the tests build."""

import pytest


@pytest.fixture
def documents(spark):
    """Makes a documents table of texts, numbered from 0, with columns of clashing names."""
    def make(texts, **columns):
        rows = [(i, t, *(c[i] for c in columns.values()), "x", 1) for i, t in enumerate(texts)]
        schema = "doc_id long, text string" + "".join(f", {c} string" for c in columns)
        return spark.createDataFrame(rows, schema + ", value string, `count` int")

    return make
