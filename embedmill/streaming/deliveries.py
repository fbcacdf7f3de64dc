"""File-based streaming sources and micro-batch replay of stored tables."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from embedmill.scratch import create_scratch_folder
from embedmill.sources.versions import write_parquet

DEFAULT_REPLAY_BATCHES = 3
FILE_PATH_COLUMN = "_metadata.file_path"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_table_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream rows from the Parquet files in a folder, at most `max_files` files per micro-batch."""
    return _create_stream_reader(spark, schema, max_files).parquet(
        folder, recursiveFileLookup=True
    )


def read_shard_stream(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream the NPY files that arrive in a folder as `file_name`, `modified_at` and `content`."""
    reader = _create_stream_reader(spark, BINARY_FILE_SCHEMA, max_files).format(
        "binaryFile"
    )
    return reader.load(
        folder, pathGlobFilter="*.npy", recursiveFileLookup=True
    ).selectExpr(
        "substring_index(path, '/', -1) AS file_name",
        "modificationTime AS modified_at",
        "content",
    )


def replay_table(df: DataFrame, n_batches: int = DEFAULT_REPLAY_BATCHES) -> DataFrame:
    """Replay an untransformed Parquet table as a stream of roughly `n_batches` micro-batches.

    Rows are assigned round-robin, so adjacent rows arrive in different batches and out of order.
    Use this to test a streaming job on historical data before running it on the live source.
    """
    spark = df.sparkSession
    folder = f"{create_scratch_folder(spark)}/deliveries"
    batched_df = df.withColumn("delivery", assign_batch_number(n_batches))
    n_files = (
        write_parquet(batched_df, folder, ["delivery"])
        .select(FILE_PATH_COLUMN)
        .distinct()
        .count()
    )
    return read_table_stream(
        spark, folder, df.schema, max(1, math.ceil(n_files / n_batches))
    )


def assign_batch_number(n_batches: int = DEFAULT_REPLAY_BATCHES) -> Column:
    """Assign Parquet rows to batches round-robin, by row index within each file."""
    return F.col("_metadata.row_index") % n_batches


def _create_stream_reader(
    spark: SparkSession, schema: StructType | str, max_files: int | None
) -> DataStreamReader:
    # By default, Spark skips files over a week older than the newest, which would drop late copies.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader
