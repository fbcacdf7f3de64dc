"""Fixtures for the training-data operator tests."""

import duckdb
import pyarrow as pa
import pytest

from embedmill.llm.tables import SCHEMAS
from embedmill.sources.tables import table_path


@pytest.fixture
def run_sql(sample_tables):
    """Yield a DuckDB query runner with the sample documents, labels and embeddings as views."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(table_path(sample_tables, table_name)).create_view(
                table_name
            )
        yield lambda query: pa.table(connection.sql(query))
