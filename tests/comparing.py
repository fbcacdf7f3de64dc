"""Helpers for comparing query results against their reference SQL run in DuckDB."""

import sys
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from embedmill.plans import Query
from embedmill.sources.tables import SCHEMAS, table_path


def get_query_sql(query: Query) -> str | None:
    """Return the reference SQL defined in the query's module, or None if there is none."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the tables in `folder` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(path := table_path(folder, name)).exists():
                connection.read_parquet(path).create_view(name)
        return pa.table(connection.sql(statement))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order and comparing floats with a tolerance."""
    assert _describe_schema(actual) == _describe_schema(expected)
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if _is_exact_type(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _assert_same_values(actual: pa.Array, expected: pa.Array, name: str) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), f"nulls of {name}"
    )
    actual = actual.drop_null()
    expected = expected.drop_null()
    if pa.types.is_list(actual.type):
        lengths = map(pc.list_value_length, (actual, expected))
        np.testing.assert_array_equal(*lengths, f"lengths of {name}")
        _assert_same_values(actual.flatten(), expected.flatten(), name)
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual, expected, rtol=1e-11, atol=1e-12, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual, expected.cast(actual.type), name)


def _is_exact_type(data_type: pa.DataType) -> bool:
    return not (pa.types.is_floating(data_type) or pa.types.is_nested(data_type))


def _describe_schema(table: pa.Table) -> list[tuple[str, str]]:
    def describe_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {describe_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, describe_type(field.type)) for field in table.schema]
