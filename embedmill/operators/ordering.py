"""Consecutive row numbering, over a whole table or within groups of any size.

A window function processes each group, or the whole table, in a single task. This module range
partitions on the sort key instead, so a large group spans many tasks. A first pass over the key
columns computes each range's lower bound and row offset. These few values are embedded in the
plan as literals, so row numbers stay deterministic when lost partitions are recomputed.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from embedmill.functions.literals import LOSSLESS_JSON_OPTIONS, typed_literal
from embedmill.sizing import task_count


class Ranking:
    """A range-partitioned ordering of `rows` by columns that are unique within each group.

    The constructor scans the key columns twice. If they are expensive to compute, build the
    ranking from a checkpointed copy of them and then call `number` on the full rows.
    """

    def __init__(
        self, rows: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = ()
    ):
        self._order_by = list(order_by)
        self._group_by = list(group_by)
        self._keys = rows.select(*group_by, *order_by)
        range_stats = _compute_range_stats(self._keys, self._group_by)
        self.n_rows = sum(stats.n_rows for stats in range_stats)
        self._use_ranges(
            [stats.start for stats in range_stats], _compute_range_offsets(range_stats)
        )

    def number(self, rows: DataFrame, name: str, start: int = 0) -> DataFrame:
        """Add row number column `name` to the ranked rows. Output is sorted across partitions."""
        numbered = self._numbered(rows).withColumn(name, F.col("_number") + start)
        return numbered.drop("_range", "_number")

    def keys_at(self, row_numbers: Sequence[int]) -> list[Row]:
        """Collect the sort keys for a small set of zero-based row numbers, in sorted order."""
        selected = self._numbered(self._keys).filter(
            F.col("_number").isin(list(row_numbers))
        )
        return sorted(selected.select(*self._order_by).collect())

    def chunks(self, rows: DataFrame, size: int) -> DataFrame:
        """Batch ungrouped rows into sorted `rows` arrays of `size`, with `chunk_start`, `n_rows`.

        Range bounds are first aligned to chunk boundaries, so a single shuffle both numbers the
        rows and co-locates each chunk.
        """
        boundaries = (
            self._numbered(self._keys)
            .filter(F.col("_number") % size == 0)
            .groupBy("_range")
        )
        start = F.to_json(
            F.min(F.struct(*self._order_by)), LOSSLESS_JSON_OPTIONS
        ).alias("start")
        range_stats = sorted(
            boundaries.agg(start, F.min("_number").alias("before")).collect()
        )
        self._use_ranges(
            [stats.start for stats in range_stats],
            [stats.before for stats in range_stats],
        )

        chunk_start = (F.col("_number") - F.col("_number") % size).alias("chunk_start")
        sorted_rows = F.sort_array(F.collect_list(F.struct("_number", *rows.columns)))
        chunks = self._numbered(rows).groupBy("_range", chunk_start)
        return chunks.agg(F.count("*").alias("n_rows"), sorted_rows.alias("rows")).drop(
            "_range"
        )

    def _use_ranges(self, lower_bounds: list[str], offsets: list[int]) -> None:
        self._n_ranges = max(1, len(lower_bounds))
        self._starts = typed_literal(
            list(map(json.loads, lower_bounds)), ArrayType(self._keys.schema)
        )
        self._carried = typed_literal(offsets, "array<bigint>")

    def _numbered(self, rows: DataFrame) -> DataFrame:
        """Add each row's `_range` and zero-based `_number`, with one partition per range."""
        with_range = rows.withColumn("_range", self._range_of_row())
        window = Window.partitionBy("_range", *self._group_by).orderBy(*self._order_by)
        is_first_group = F.lit(True)
        for column in self._group_by:
            is_first_group &= F.get(self._starts, "_range")[column].eqNullSafe(
                F.col(column)
            )
        offset = F.when(is_first_group, F.get(self._carried, "_range")).otherwise(0)
        partitioned = with_range.repartitionById(self._n_ranges, "_range")
        return partitioned.withColumn(
            "_number", offset + F.row_number().over(window) - 1
        )

    def _range_of_row(self) -> Column:
        """Binary search for the last range whose lower bound is at or before the row's key."""
        key = F.struct(*self._group_by, *self._order_by)
        steps = [1 << bit for bit in reversed(range((self._n_ranges - 1).bit_length()))]

        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(self._starts, index + step) <= key, index + step
            ).otherwise(index)

        return F.aggregate(typed_literal(steps, "array<int>"), F.lit(0), advance)


def add_row_numbers(
    rows: DataFrame,
    order_by: Sequence[str],
    name: str = "pos",
    *,
    group_by: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Number `rows` in ascending order from `start`, restarting in each group. See `Ranking`."""
    return Ranking(rows, order_by, group_by).number(rows, name, start)


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `version` per key, using map-side partial aggregation."""
    value_columns = [name for name in rows.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*version)).alias("_latest")
    return rows.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def _compute_range_stats(keys: DataFrame, group_by: list[str]) -> list[Row]:
    """Collect one row of statistics per key range, in order; at most `MAX_TASKS` rows."""
    group_key = F.struct(*group_by or [F.lit(0)])
    group_stats = (
        keys.repartitionByRange(task_count(keys), *keys.columns)
        .groupBy(F.spark_partition_id().alias("_range"), *group_by)
        .agg(
            F.min(F.struct(*keys.columns)).alias("_start"),
            F.count("*").alias("_n_rows"),
        )
    )
    range_stats = group_stats.groupBy("_range").agg(
        F.to_json(F.min("_start"), LOSSLESS_JSON_OPTIONS).alias("start"),
        F.sum("_n_rows").alias("n_rows"),
        F.to_json(F.min(group_key), LOSSLESS_JSON_OPTIONS).alias("first_group"),
        F.to_json(F.max(group_key), LOSSLESS_JSON_OPTIONS).alias("last_group"),
        F.max_by("_n_rows", "_start").alias("last_group_rows"),
    )
    return sorted(range_stats.collect())


def _compute_range_offsets(range_stats: list[Row]) -> list[int]:
    """Return each range's offset: the number of rows of its first group in earlier ranges."""
    offsets = []
    current_group = None
    running_count = 0
    for stats in range_stats:
        offsets.append(running_count if stats.first_group == current_group else 0)
        running_count = stats.last_group_rows + (
            running_count if stats.last_group == current_group else 0
        )
        current_group = stats.last_group
    return offsets
