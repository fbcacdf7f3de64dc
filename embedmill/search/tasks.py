"""Search functions that run on the executors.

A task closure is pickled with everything it references. These functions take only plain values,
and this module uses no DataFrames or sessions, so driver state cannot be captured by accident.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast

from embedmill.batches import to_record_batch, split_by_column
from embedmill.search.scans import Scan, MultiMetricScan

Batches = Iterator[pa.RecordBatch]
ScanFactory = Callable[[pa.RecordBatch], Scan | MultiMetricScan]


def make_broadcast_search_task(
    scan_factory: ScanFactory, by: list[str], queries: Broadcast
) -> Callable[[Batches], Batches]:
    """Return a `mapInArrow` function that compares rows with their group's broadcast queries."""

    def search_partition(batches: Batches) -> Batches:
        pending_queries = dict(_groups(queries.value, by))
        scans = {}
        for group_key, group_rows in (
            pair for batch in batches for pair in _groups(batch, by)
        ):
            if group_key in pending_queries:
                scans[group_key] = scan_factory(pending_queries.pop(group_key))
            if group_key in scans:
                yield from scans[group_key].feed(group_rows.drop_columns(by))
        for scan in scans.values():
            yield from scan.finish()

    return search_partition


def make_block_search_task(
    scan_factory: ScanFactory, by: list[str], block_keys: list[str]
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Return an `applyInArrow` function that compares one query block with one row block."""

    def search_block_pair(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
        results = []
        if len(query_block) and len(row_block):
            scan = scan_factory(to_record_batch(query_block.drop_columns(block_keys)))
            results += scan.feed(
                to_record_batch(row_block.drop_columns([*by, *block_keys]))
            )
            results += scan.finish()
        return pa.Table.from_batches(results) if results else pa.table({})

    return search_block_pair


def _groups(
    batch: pa.RecordBatch, by: list[str]
) -> Iterator[tuple[object, pa.RecordBatch]]:
    if len(batch):
        yield from split_by_column(batch, *by) if by else [(None, batch)]
