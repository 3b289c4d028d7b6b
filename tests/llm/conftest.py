import pytest
from pyspark.sql import SparkSession

from colophon.llm.plans import read_table
from tests.llm.corpora import Rows


@pytest.fixture(scope="session")
def stored_rows(spark: SparkSession, data_dir: str) -> Rows:
    """Return ``(doc_id, text)`` for each row in the dataset's ``documents`` table."""
    return [
        tuple(row)
        for row in read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ]
