"""Join strategies that pair each query with every row it must be compared with.

A query set whose measured size fits in one pass is broadcast, and the searched table is scanned
once without a shuffle. A set of a few blocks takes several broadcast passes. Anything larger uses
a block nested-loop join. Block size is bounded regardless of skew, so a group that holds a third
of the rows is simply split into more blocks.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from embedmill.batches import to_record_batch, extend_schema
from embedmill.operators.joins import lookup_join
from embedmill.scratch import materialize
from embedmill.search.tasks import (
    ScanFactory,
    make_block_search_task,
    make_broadcast_search_task,
)
from embedmill.sizing import (
    MIB,
    TASK_BYTES,
    broadcast_if_small,
    estimate_input_bytes,
    measure_table_bytes,
    collect_if_small,
    repartition_if_small,
    task_count,
    task_count_for_bytes,
)

# Enough for 10,000 queries of 3072 dimensions; the row limit bounds each task's top-k buffers.
QUERY_BLOCK_BYTES = 256 * MIB
QUERY_BLOCK_ROWS = 32_768
MAX_PASSES = 16
# Maximum broadcast size per pass. Every Python worker holds it, plus up to two working copies.
PASS_BYTES = 64 * MIB
# With at least this many queries, comparing a row costs more than shuffling it to an idle core.
SPREAD_FROM_QUERIES = 1000
LONG_TASK_BYTES = 1024 * MIB
LONG_TASKS_PER_CORE = 4
PUSHED_GROUPS = 4096
MERGE_FAN_IN = 256


def scan_pairs(
    queries: DataFrame,
    rows: DataFrame,
    scan_factory: ScanFactory,
    added_schema: str,
    *,
    dim: int,
    by: str | None = None,
    stored_queries: bool = False,
) -> DataFrame:
    """Run scans that compare each query with each row once, within the same `by` group if given.

    Both sides need a valid `embedding` of at most `dim` elements, and their other columns must
    form a unique key. The result has the queries' other columns, then those in `added_schema`.
    Large query sets are checkpointed first, unless `stored_queries` marks them as cheap to re-read.
    """
    executor = _PairScanExecutor(
        scan_factory,
        extend_schema(queries, added_schema, without=["embedding"]),
        [by] if by else [],
        dim,
        queries_per_block=max(1, min(QUERY_BLOCK_ROWS, QUERY_BLOCK_BYTES // (8 * dim))),
        rows_per_block=max(1, TASK_BYTES // (8 * dim)),
    )
    if by:
        queries = queries.filter(F.isnotnull(by))
        rows = rows.filter(F.isnotnull(by))
    collected_queries = collect_if_small(
        queries, min(executor.queries_per_block, PASS_BYTES // (8 * dim))
    )
    if collected_queries is not None:
        return executor.in_one_pass(collected_queries, rows)

    queries = queries if stored_queries else materialize(queries)
    groups = collect_if_small(executor.query_blocks(queries), MAX_PASSES)
    if groups is not None and sum(groups["_query_blocks"].to_pylist()) <= MAX_PASSES:
        return executor.in_several_passes(queries, rows, groups.to_pylist())
    return executor.block_against_block(queries, rows)


def merge_partial_results(
    partials: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
    searched_df: DataFrame,
) -> DataFrame:
    """Merge per-task results by query; with many tasks, salt and pre-merge to keep groups small."""
    n_tasks = task_count(searched_df)
    if n_tasks > MERGE_FAN_IN:
        salt = F.spark_partition_id() % math.isqrt(n_tasks)
        partials = merge_fn(partials.withColumn("_share", salt), [*keys, "_share"])
    return merge_fn(partials, keys)


def get_label_columns(side: DataFrame, by: str | None = None) -> list[str]:
    """Return the columns that identify a query or a row."""
    return [name for name in side.columns if name not in ("embedding", by)]


@dataclass(frozen=True)
class _PairScanExecutor:
    """Runs a search with one of three join strategies. `by` holds the grouping column, if any."""

    new_scan: ScanFactory
    schema: StructType
    by: list[str]
    dim: int
    queries_per_block: int
    rows_per_block: int

    def query_blocks(self, queries: DataFrame) -> DataFrame:
        """Count the queries and query blocks in each group."""
        n_blocks = F.ceil(F.count("*") / self.queries_per_block)
        counts = F.count("*").alias("_queries"), n_blocks.alias("_query_blocks")
        return queries.groupBy(*self.by).agg(*counts)

    def in_one_pass(self, queries: pa.Table, rows: DataFrame) -> DataFrame:
        """Broadcast one block of queries to the tasks that read the rows."""
        sc, n_groups = rows.sparkSession.sparkContext, 1
        for column in self.by:
            group_keys = queries[column].unique().to_pylist()
            n_groups = max(1, len(group_keys))
            if n_groups <= PUSHED_GROUPS:
                rows = rows.filter(F.col(column).isin(group_keys))
        if len(queries) >= SPREAD_FROM_QUERIES * n_groups:
            rows = repartition_if_small(rows, *get_label_columns(rows))
        # Every task builds a full set of top-k lists and tightens their thresholds from scratch,
        # so coalesce a large table to amortize that cost over many splits.
        n_long_tasks = estimate_input_bytes(rows) // LONG_TASK_BYTES
        if n_long_tasks >= LONG_TASKS_PER_CORE * sc.defaultParallelism:
            rows = rows.coalesce(n_long_tasks)
        task = make_broadcast_search_task(
            self.new_scan, self.by, sc.broadcast(to_record_batch(queries))
        )
        return rows.mapInArrow(task, self.schema)

    def in_several_passes(
        self, queries: DataFrame, rows: DataFrame, groups: list[dict]
    ) -> DataFrame:
        """Broadcast each group in blocks of `PASS_BYTES`; a pass reads only its group's rows."""
        pass_results = []
        for group in groups:
            n_blocks = group["_query_blocks"]
            group_queries = queries
            for column in self.by:
                group_queries = group_queries.filter(F.col(column) == group[column])
            n_bytes = measure_table_bytes(group_queries.select("embedding"))
            n_blocks = max(n_blocks, math.ceil(n_bytes / PASS_BYTES))
            for block_id in range(n_blocks):
                block = group_queries.filter(
                    _hash_block_id(queries, F.lit(n_blocks)) == block_id
                )
                # Materialize eagerly so that each broadcast block can be freed after its pass.
                pass_results.append(
                    materialize(self.in_one_pass(block.toArrow(), rows))
                )
        return reduce(DataFrame.unionByName, pass_results)

    def block_against_block(self, queries: DataFrame, rows: DataFrame) -> DataFrame:
        """Cogroup every query block with every row block of the same group."""
        keys = [*self.by, "_query_block", "_row_block"]
        counts = materialize(self._group_counts(queries, rows))
        n_copies = counts.agg(
            F.expr("sum(_queries * _row_blocks + _rows * _query_blocks)")
        ).first()
        n_shuffle_tasks = task_count_for_bytes(
            rows.sparkSession, (n_copies[0] or 0) * 8 * self.dim
        )
        n_tasks = max(task_count(queries), task_count(rows), n_shuffle_tasks)
        add_block_counts = self._block_counter(counts)

        def replicate_blocks(
            side: DataFrame, block_key: str, other_block_key: str
        ) -> GroupedData:
            # Both sides may derive from the same table. Spark then resolves a shared column to the
            # right side and prunes it from the left, unless an alias gives it a new expression ID.
            replicated = add_block_counts(side).select(
                *(F.col(name).alias(name) for name in side.columns),
                _hash_block_id(side, F.col(f"{block_key}s")).alias(block_key),
                F.expr(
                    f"explode(sequence(0, {other_block_key}s - 1)) AS {other_block_key}"
                ),
            )
            return replicated.repartition(n_tasks, *keys).groupBy(*keys)

        if task_count(queries) < task_count(rows):
            # Queries are replicated for every row block, too much work for their few partitions.
            queries = queries.repartition(n_tasks, *get_label_columns(queries))
        query_blocks = replicate_blocks(queries, "_query_block", "_row_block")
        row_blocks = replicate_blocks(rows, "_row_block", "_query_block")
        task = make_block_search_task(self.new_scan, self.by, keys[-2:])
        return query_blocks.cogroup(row_blocks).applyInArrow(task, self.schema)

    def _group_counts(self, queries: DataFrame, rows: DataFrame) -> DataFrame:
        """Count each group's queries, rows and blocks on both sides, with a minimum of 1."""
        count_columns = ["_queries", "_rows", "_query_blocks", "_row_blocks"]
        n_blocks = F.ceil(F.count("*") / self.rows_per_block).alias("_row_blocks")
        row_counts = rows.groupBy(*self.by).agg(F.count("*").alias("_rows"), n_blocks)
        counts = self.query_blocks(queries).unionByName(
            row_counts, allowMissingColumns=True
        )
        return counts.groupBy(*self.by).agg(
            *(F.expr(f"greatest(max({c}), 1) {c}") for c in count_columns)
        )

    def _block_counter(self, counts: DataFrame) -> Callable[[DataFrame], DataFrame]:
        """Return a function that adds the `_query_blocks` and `_row_blocks` of each row's group."""
        count_columns = ["_query_blocks", "_row_blocks"]
        counts = counts.select(*self.by, *count_columns)
        if not self.by:
            literals = {
                name: F.lit(n).cast("bigint")
                for name, n in zip(count_columns, counts.first())
            }
            return lambda side: side.withColumns(literals)
        large_groups = broadcast_if_small(
            counts.filter("_query_blocks > 1 OR _row_blocks > 1")
        )

        def add_block_counts(side: DataFrame) -> DataFrame:
            joined = lookup_join(
                side, large_groups, self.by, salt_by=get_label_columns(side), how="left"
            )
            return joined.fillna(1, count_columns)

        return add_block_counts


def _hash_block_id(side: DataFrame, n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(*get_label_columns(side)), n_blocks)
