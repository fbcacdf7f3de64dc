"""Read downloaded snapshots, numbering rows in storage order when they have no id column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from embedmill.operators.ordering import add_row_numbers
from embedmill.scratch import stage
from embedmill.sizing import broadcast_if_small
from embedmill.sources.tables import RECORD_SCHEMA, SCHEMAS
from embedmill.sources.versions import read_table


def read_snapshot(
    spark: SparkSession, path: str, file_format: str, split: str
) -> DataFrame:
    """Read a snapshot as `row_no`, `split_name` and the corpus fields.

    A Parquet table that already has `row_no` keeps its numbering. Other Parquet files and JSON
    Lines ("json") files are treated as a single `split` and numbered in storage order.
    """
    if file_format == "parquet" and "row_no" in read_table(spark, path).columns:
        return read_table(spark, path, SCHEMAS["source_entities"]).fillna(
            split, "split_name"
        )
    records_df = (
        spark.read.schema(RECORD_SCHEMA).format(file_format).load(path, mode="FAILFAST")
    )
    return with_row_numbers(records_df, "row_no").withColumn("split_name", F.lit(split))


def read_vectors(
    spark: SparkSession,
    path: str,
    id_column: str = "pos",
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Read the id, `extra_cols` and `embedding`, generating ids in storage order if absent."""
    df = read_table(spark, path)
    value_cols = [*extra_cols, F.col("embedding").cast("array<double>")]
    if id_column in df.columns:
        return df.select(F.col(id_column).cast("bigint"), *value_cols)
    sort_cols = ["file_path", "row_index"]
    indexed_df = df.select(*(f"_metadata.{name}" for name in sort_cols), *value_cols)
    return add_row_numbers(indexed_df, sort_cols, id_column).select(
        id_column, *extra_cols, "embedding"
    )


def with_row_numbers(df: DataFrame, output_col: str) -> DataFrame:
    """Add 0-based row numbers to a plain file scan, ordered by file name and position in the file.

    The rows themselves are not shuffled; only one count per file block is shuffled and summed.
    """
    # Each file block is read sequentially by a single task, so its ids are consecutive.
    # The ids are not stable across query plans, so they are materialized first.
    block_keys = ["file_path", "file_block_start"]
    metadata_cols = [f"_metadata.{field}" for field in block_keys]
    indexed_df = stage(
        df.selectExpr("*", *metadata_cols, "monotonically_increasing_id() AS place")
    )
    blocks_df = indexed_df.groupBy(*block_keys).agg(
        F.max("place").alias("last"), F.count("*").alias("n_rows")
    )
    offset = F.sum("n_rows").over(Window.orderBy(*block_keys)) - 1 - F.col("last")
    joined_df = indexed_df.join(
        broadcast_if_small(blocks_df.select(*block_keys, offset.alias("shift"))),
        block_keys,
    )
    return joined_df.select(F.expr("place + shift").alias(output_col), *df.columns)
