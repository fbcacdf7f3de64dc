"""Size estimates for choosing partition counts and deciding which tables to broadcast."""

import math
import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embedmill.scratch import materialize

MIB = 1 << 20
TASK_BYTES = 64 * MIB
MIN_SPLIT_BYTES = 4 * MIB
# Spark pads part-file numbers to five digits; below that limit, names sort in partition order.
MAX_TASKS = 65_536
BROADCAST_BYTES = 64 * MIB
# Approximate size of one field of a row in a join's hash table.
FIELD_BYTES = 24
MAX_PARALLEL_JOBS = 4
# Unit suffixes for Spark size configs, each 1024 times the previous one.
SIZE_UNITS = ["", "k", "m", "g", "t", "p"]
# Set on the DataFrame itself, because task code is pickled with every module global it references.
BROADCAST_MARKER_ATTR = "_is_measured_small"

T = TypeVar("T")


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of the files and checkpoints that `df` reads, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    total = 0
    for leaf in (leaves.apply(i) for i in range(leaves.size())):
        size = int(str(leaf.stats().sizeInBytes()))
        if leaf.nodeName() == "LogicalRDD":
            # A checkpoint inherits its plan's size estimate, which joins can inflate without bound.
            size = min(size, leaf.rdd().getNumPartitions() * TASK_BYTES)
        total += size
    return total


def is_marked_for_broadcast(df: DataFrame) -> bool:
    """Return whether `broadcast_if_small` marked `df` for broadcast."""
    return BROADCAST_MARKER_ATTR in vars(df)


def will_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is marked for broadcast or within Spark's auto-broadcast threshold."""
    threshold = get_conf_bytes(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
    return is_marked_for_broadcast(df) or estimate_input_bytes(df) <= threshold


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a Spark size config, such as "10MB" or "-1", in bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)(\w??)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** SIZE_UNITS.index(unit)


def task_count(df: DataFrame) -> int:
    """Return a partition count that uses all cores and limits each task's input size."""
    return task_count_for_bytes(df.sparkSession, estimate_input_bytes(df))


def task_count_for_bytes(spark: SparkSession, n_bytes: int) -> int:
    """Like `task_count`, but for a known size; use when rows are replicated or expand on read."""
    cores = spark.sparkContext.defaultParallelism
    return min(MAX_TASKS, max(cores, math.ceil(n_bytes / TASK_BYTES)))


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` only if the input is too small for its scan to use every core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_input_bytes(df) >= cores * MIN_SPLIT_BYTES
        or len(df.inputFiles()) >= cores
    ):
        return df
    return df.repartition(cores, *keys)


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Count `df`, then collect it if it has at most `max_rows` rows; otherwise return None."""
    return df.toArrow() if df.count() <= max_rows else None


def measure_table_bytes(df: DataFrame) -> int:
    """Compute the approximate size of a table of numeric, string, binary and numeric array data."""
    row_bytes = F.lit(FIELD_BYTES * len(df.columns)).cast("bigint")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(df[name]), F.lit(0))
        elif dtype.startswith("array"):
            row_bytes += 8 * F.coalesce(F.array_size(df[name]), F.lit(0))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and mark it for broadcast if its measured size is below `BROADCAST_BYTES`."""
    materialized_df = materialize(df)
    if measure_table_bytes(materialized_df) >= BROADCAST_BYTES:
        return materialized_df
    broadcast_df = F.broadcast(materialized_df)
    setattr(broadcast_df, BROADCAST_MARKER_ATTR, True)
    return broadcast_df


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
