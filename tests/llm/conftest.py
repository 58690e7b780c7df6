import pytest


@pytest.fixture
def texts(spark):
    """Documents made up for a test: (doc_id, text) rows with two more columns, one named like a result."""

    def make(rows):
        return spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lang string, score int")

    return make
