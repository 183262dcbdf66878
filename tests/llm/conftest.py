import pytest


@pytest.fixture
def table(spark):
    """Documents (doc_id, text) with further columns whose names the jobs use themselves."""
    def make(rows):
        return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], "doc_id long, text string, document string, n_words long, start long")
    return make
