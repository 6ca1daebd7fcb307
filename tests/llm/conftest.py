"""Small frames that the tests of corpus operations build for themselves."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """Documents from {doc_id: text} or [(doc_id, text)], with an extra column whose name clashes with results."""

    def build(rows):
        rows = list(rows.items()) if isinstance(rows, dict) else rows
        return spark.createDataFrame([(i, text, "x") for i, text in rows], "doc_id bigint, text string, score string")

    return build
