"""Predefined queries, each of which runs a job on a directory of tables and returns its output.

A query takes a SparkSession and that directory (see `sources.tables` for the tables). It writes to
a scratch directory under `spark.checkpoint.dir` and uses stubs in place of a paid model. To persist
the output or use a real model, call the underlying job directly.

If a query can be expressed in SQL, a `<QUERY>_SQL` constant next to it holds the DuckDB equivalent.
This is a simple, unoptimized reference implementation that the tests compare the query against.
"""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from embedmill.plans import (
    bundles,
    corpus,
    datasets,
    embedding,
    ledger,
    neighbors,
    shards,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    corpus,
    embedding,
    shards,
    ledger,
    datasets,
    neighbors,
    bundles,
    streams,
)


def get_all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
