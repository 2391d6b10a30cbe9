import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from (doc_id, text) rows, with columns whose names clash with working ones."""

    def make(rows):
        rows = [(i, text, "src0", "x") for i, text in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, node string")

    return make
