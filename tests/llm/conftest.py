import pytest


@pytest.fixture
def documents(spark):
    """Builds a documents table from ``(doc_id, text)`` pairs or longer rows."""

    def build(rows):
        padded = [(*r, *(None,) * (4 - len(r))) for r in rows]
        return spark.createDataFrame(padded, "doc_id long, text string, lang string, source string")

    return build
