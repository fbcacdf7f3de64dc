"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from embedmill.sources import folders
from embedmill.sources.versions import write_parquet


def create_scratch_folder(spark: SparkSession) -> str:
    """Make a new folder below `spark.checkpoint.dir` that lasts until the application ends."""
    path = f"{_get_checkpoint_dir(spark)}/scratch-{uuid4().hex}"
    folders.ManagedFolder(spark, path).remove_at_exit()
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` and return the checkpointed DataFrame."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint(eager=True)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet, which allows column pruning and has accurate size statistics.

    Use this in loops: a checkpoint inherits its plan's size estimate, which the joins in each
    iteration then multiply.
    """
    return write_parquet(rows, f"{create_scratch_folder(rows.sparkSession)}/rows")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temp directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="embedmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return folders.qualify_path(spark, checkpoint_dir)
