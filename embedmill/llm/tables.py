"""Input table schemas and loaders for the built-in training data queries."""

import os

from pyspark.sql import DataFrame, SparkSession

from embedmill.sizing import repartition_if_small
from embedmill.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<double>, label int",
}


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir` using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs so text processing uses every core."""
    return repartition_if_small(load(spark, data_dir, "documents"), "doc_id")


def get_tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)
