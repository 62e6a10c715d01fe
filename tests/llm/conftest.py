from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """Function that builds a documents table from texts; ids count from 0."""
    def build(texts, **columns):
        rows = [(i, text, *(values[i] for values in columns.values()))
                for i, text in enumerate(texts)]
        schema = ", ".join(["doc_id long", "text string", *(f"{name} string" for name in columns)])
        return spark.createDataFrame(rows, schema)

    return build
