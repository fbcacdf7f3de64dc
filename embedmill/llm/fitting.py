"""Utilities for drawing bounded training samples and broadcasting models to workers."""

import gc
import math
import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embedmill.batches import to_blobs, to_matrix
from embedmill.scratch import materialize
from embedmill.sizing import task_count

T = TypeVar("T")
Batches = Iterator[pa.RecordBatch]


def hash_uniform(key: str, seed: int = 0) -> Column:
    """Return a pseudorandom number in [0, 1) determined only by `key` and `seed`."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / float(1 << 53)


def bounded_sample(
    df: DataFrame, key: str, limit: int, n_rows: int, seed: int = 0
) -> DataFrame:
    """Sample at most `limit` of `n_rows` rows by the hash of `key`, independent of partitioning.

    Rows are pre-filtered to avoid sending `limit` rows from every partition to a single task.
    """
    fraction = (1.1 * limit + 100) / max(1, n_rows)
    return (
        df.filter(hash_uniform(key, seed) < fraction)
        .orderBy(hash_uniform(key, seed), key)
        .limit(limit)
    )


def get_valid_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Materialize one `doc_id` and `label` row for each labeled document in `docs`.

    Labels other than 0 and 1 are ignored, and a document with both is labeled 1.
    """
    label = F.col("label").cast("int")
    valid_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    return materialize(valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"))


def sample_labels(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample at most `limit` rows from the result of `get_valid_labels`."""
    valid_labels = get_valid_labels(docs, labels)
    return materialize(
        bounded_sample(valid_labels, "doc_id", limit, valid_labels.count())
    )


def sum_over_partitions(
    df: DataFrame, count_fn: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Sum the `size` integers that `count_fn` returns per partition, using a two-level reduction."""

    def count_partition(batches: Batches) -> Batches:
        yield pa.record_batch({"counts": to_blobs(count_fn(batches)[None])})

    def merge_counts(batches: Batches) -> Batches:
        total = np.zeros((1, size), np.int64)
        for batch in filter(len, batches):
            total += to_matrix(batch["counts"], np.int64).sum(axis=0)
        yield pa.record_batch({"counts": to_blobs(total)})

    sums = df.mapInArrow(count_partition, "counts binary")
    for n_tasks in (math.isqrt(task_count(df)), 1):
        sums = sums.repartition(n_tasks).mapInArrow(merge_counts, sums.schema)
    totals = (np.frombuffer(row.counts, np.int64) for row in sums.collect())
    return sum(totals, np.zeros(size, np.int64))


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Broadcast `factory` and return a getter that lazily calls it once per Python worker."""
    broadcast_var = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        cache = broadcast_var.value
        if "made" not in cache:
            # Free old models: workers are reused across jobs, and array code rarely triggers GC.
            gc.collect()
            cache["made"] = pickle.loads(cache.pop("recipe"))()
        return cache["made"]

    return get_or_create
