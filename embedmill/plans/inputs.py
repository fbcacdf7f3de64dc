"""Loaders for the published dataset and benchmark query vectors used by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from embedmill.operators.vectors import filter_usable_vectors
from embedmill.sources.tables import load

DIM = 128
VARIANT_DIMS = (512, 1024, 1536, 3072)


def load_dataset_vectors(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Return `pos`, `columns` and `embedding` of the dataset rows that have a valid vector."""
    rows = load(spark, folder, "dataset_rows").select("pos", *columns, "embedding")
    return filter_usable_vectors(rows, DIM)


def query_vectors(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Return `query_id`, `columns` and `embedding` of the queries that have a valid vector."""
    rows = load(spark, folder, "query_vectors").select(
        "query_id", *columns, "embedding"
    )
    return filter_usable_vectors(rows, DIM)
