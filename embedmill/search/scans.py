"""Per-task state for comparing a stream of rows with a block of queries.

A scan reduces each tile of distances as soon as it is computed instead of emitting a row for
every pair. All query columns except `embedding` are passed through to its output.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain

import numpy as np
import pyarrow as pa

from embedmill.batches import build_list_array, slice_batch, to_lists
from embedmill.functions.geometry import deduplicate_rows, tiles
from embedmill.search.metrics import PAIR_COST, Metric

# A tile of distances is 4 MiB, which fits in the CPU cache.
QUERY_TILE_SIZE = 256
ROW_TILE_SIZE = 2048
# Query columns holding the (distance, id) threshold for a hit, mapped to their defaults for nulls.
LIMIT_DEFAULTS = {"_limit": np.inf, "_limit_id": np.iinfo(np.int64).max}


class Scan:
    """Base class for comparing the query `matrix` with incoming rows, tile by tile."""

    def __init__(self, queries: pa.RecordBatch, metric: Metric, matrix: np.ndarray):
        self.labels = queries.drop_columns(["embedding"])
        self.metric = metric
        self.tiles = tiles(matrix, QUERY_TILE_SIZE)

    def feed(self, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Compare a batch of rows with the queries, and yield any results that are already final."""
        for row_tile in slice_batch(rows, ROW_TILE_SIZE):
            yield from self._compare(
                row_tile.drop_columns(["embedding"]), self.metric.rows(row_tile)
            )

    def finish(self) -> Iterable[pa.RecordBatch]:
        """Return the buffered results once all rows have been processed."""
        return ()

    def _compare(
        self, payload: pa.RecordBatch, rows: np.ndarray
    ) -> Iterable[pa.RecordBatch]:
        raise NotImplementedError


class NearestScan(Scan):
    """Emits `hits` (the k nearest rows by distance, then id) and `n_candidates` per query."""

    def __init__(self, queries: pa.RecordBatch, metric: Metric, k: int, id_column: str):
        # Deduplicate the queries, since each duplicate would tie with all its duplicates in the rows.
        unique_queries, self.places = deduplicate_rows(metric.queries(queries))
        super().__init__(queries, metric, unique_queries)
        self.k, self.id_column = k, id_column
        self.shortlists = [_TopKBuffer(len(tile), k) for tile in self.tiles]
        self.payloads: list[pa.RecordBatch] = []
        self.n_rows = 0

    def _compare(self, payload, rows):
        ids = payload[self.id_column].to_numpy()
        # After n rows, a new row enters the top k with a probability of about k / n.
        expect_few_candidates = self.n_rows > 2 * PAIR_COST * self.k
        for queries, top_k in zip(self.tiles, self.shortlists):
            estimates, tolerance = self.metric.estimate(
                queries, rows, roughly=expect_few_candidates
            )
            limits = top_k.limits - self.metric.offset
            if len(rows) > self.k and np.isinf(limits).any():
                limits = (
                    np.partition(estimates, self.k - 1, axis=1)[:, self.k - 1]
                    + tolerance
                )
            pairs = _sparse_flatnonzero(
                estimates <= (limits + tolerance).astype(estimates.dtype)[:, None]
            )
            distances = self.metric.settle(estimates, pairs, queries, rows)
            query_indices, row_indices = np.divmod(pairs, len(rows))
            top_k.offer(
                query_indices, distances, ids[row_indices], self.n_rows + row_indices
            )
        # `take` copies the columns; a slice would keep the batch's vectors in memory as well.
        self.payloads.append(payload.take(np.arange(len(rows))))
        self.n_rows += len(rows)
        return ()

    def finish(self):
        if not self.payloads:
            return
        payload = pa.concat_batches(self.payloads)
        hit_lists = []
        for top_k in self.shortlists:
            lengths, distances, row_indices = top_k.result()
            fields = [pa.array(distances), *payload.take(row_indices).columns]
            hits = pa.StructArray.from_arrays(
                fields, ["distance", *payload.schema.names]
            )
            hit_lists.append(build_list_array(hits, lengths))
        hits = pa.concat_arrays(hit_lists).take(self.places)
        result = _append_columns(
            self.labels, hits=hits, n_candidates=pa.repeat(self.n_rows, len(hits))
        )
        yield from slice_batch(result, ROW_TILE_SIZE)


class BoundedNearestScan(NearestScan):
    """Reads initial thresholds from the `LIMIT_DEFAULTS` columns and drops queries with no hits."""

    def __init__(self, queries: pa.RecordBatch, metric: Metric, k: int, id_column: str):
        super().__init__(queries, metric, k, id_column)
        limit_columns = (
            queries[name].fill_null(default) for name, default in LIMIT_DEFAULTS.items()
        )
        for top_k, *limits in zip(
            self.shortlists, *map(self._loosest_by_tile, limit_columns)
        ):
            top_k.limits, top_k.limit_ids = limits

    def finish(self):
        for batch in super().finish():
            yield batch.filter(batch["hits"].value_lengths().to_numpy() > 0)

    def _loosest_by_tile(self, column: pa.Array) -> list[np.ndarray]:
        """Return the maximum value per unique query, by tile, since duplicates share one list."""
        values = column.to_numpy()
        max_values = np.full(self.places.max() + 1, values.min())
        np.maximum.at(max_values, self.places, values)
        return tiles(max_values, QUERY_TILE_SIZE)


class RadiusScan(Scan):
    """Emits a row with `distance` for each pair that is at most `radius` apart."""

    def __init__(self, queries: pa.RecordBatch, metric: Metric, radius: float):
        super().__init__(queries, metric, metric.queries(queries))
        self.radius = radius

    def _compare(self, payload, rows):
        for labels, queries in zip(
            slice_batch(self.labels, QUERY_TILE_SIZE), self.tiles
        ):
            estimates, tolerance = self.metric.estimate(queries, rows)
            pairs = _sparse_flatnonzero(
                estimates <= self.radius - self.metric.offset + tolerance
            )
            distances = self.metric.settle(estimates, pairs, queries, rows)
            in_radius = distances <= self.radius
            query_indices, row_indices = np.divmod(pairs[in_radius], len(rows))
            row_columns = dict(
                zip(payload.schema.names, payload.take(row_indices).columns)
            )
            yield _append_columns(
                labels.take(query_indices),
                **row_columns,
                distance=pa.array(distances[in_radius]),
            )


class ProfileScan(Scan):
    """Emits per-query distance statistics that can be merged across tasks.

    `smallest` holds the k smallest distances, and `n_tied_out` counts the others equal to the k-th.
    """

    def __init__(self, queries: pa.RecordBatch, metric: Metric, k: int):
        super().__init__(queries, metric, metric.queries(queries))
        self.k, self.n_rows = k, 0
        self.smallest = [np.empty((len(tile), 0)) for tile in self.tiles]
        self.total = np.zeros(len(queries))
        self.n_at_zero = np.zeros(len(queries), np.int64)
        self.n_tied_out = np.zeros(len(queries), np.int64)

    def _compare(self, payload, rows):
        self.n_rows += len(rows)
        for tile_index, queries in enumerate(self.tiles):
            tile_slice = slice(
                tile_index * QUERY_TILE_SIZE, (tile_index + 1) * QUERY_TILE_SIZE
            )
            estimates, _ = self.metric.estimate(queries, rows)
            distances = self.metric.settle(
                estimates, np.arange(estimates.size), queries, rows
            )
            distances = distances.reshape(estimates.shape)
            self.total[tile_slice] += distances.sum(axis=1)
            self.n_at_zero[tile_slice] += (distances == 0).sum(axis=1)

            previous = self.smallest[tile_index]
            n_smallest = min(self.k, self.n_rows)
            merged = np.partition(
                np.hstack([previous, distances]), n_smallest - 1, axis=1
            )
            kth = merged[:, n_smallest - 1]
            self.n_tied_out[tile_slice] *= previous.max(axis=1, initial=-np.inf) == kth
            self.n_tied_out[tile_slice] += (merged[:, n_smallest:] == kth[:, None]).sum(
                axis=1
            )
            self.smallest[tile_index] = merged[:, :n_smallest].copy()
        return ()

    def finish(self):
        if self.n_rows:
            yield _append_columns(
                self.labels,
                smallest=to_lists(np.sort(np.vstack(self.smallest))),
                n_tied_out=pa.array(self.n_tied_out),
                n_at_zero=pa.array(self.n_at_zero),
                total=pa.array(self.total),
                n_candidates=pa.repeat(self.n_rows, len(self.labels)),
            )


class MultiMetricScan:
    """Runs one scan per metric over the same rows, adding a `metric` column to the queries."""

    def __init__(
        self, queries: pa.RecordBatch, new_scans: Mapping[str, Callable[..., Scan]]
    ):
        self.scans = [
            scan_factory(queries.append_column("metric", pa.repeat(name, len(queries))))
            for name, scan_factory in new_scans.items()
        ]

    def feed(self, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Pass a batch of rows to every scan and chain their results."""
        return chain.from_iterable(scan.feed(rows) for scan in self.scans)

    def finish(self) -> Iterator[pa.RecordBatch]:
        """Return the buffered results of every scan."""
        return chain.from_iterable(scan.finish() for scan in self.scans)


class _TopKBuffer:
    """Tracks the top k candidates for each query in a tile.

    Candidates are buffered unsorted and pruned when there are about twice as many as needed. Each
    pruning tightens `limits`, so progressively fewer pairs reach the buffer.
    """

    def __init__(self, n_queries: int, k: int):
        self.k = k
        self.limits = np.full(n_queries, np.inf)
        self.limit_ids = np.full(n_queries, np.iinfo(np.int64).max)
        self.piles: list[tuple[np.ndarray, ...]] = []
        self.n_unpruned = 0

    def offer(self, queries, distances, ids, row_indices) -> None:
        """Buffer the candidates that are within their query's current (distance, id) threshold."""
        limits = self.limits[queries]
        accepted = (distances < limits) | (
            (distances == limits) & (ids <= self.limit_ids[queries])
        )
        self.piles.append(
            tuple(field[accepted] for field in (queries, distances, ids, row_indices))
        )
        self.n_unpruned += np.count_nonzero(accepted)
        if self.n_unpruned >= len(self.limits) * self.k:
            self._prune()

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hit count per query, and the flattened distances and row indices."""
        if self.n_unpruned:
            self._prune()
        queries, distances, _, row_indices = self.piles[0]
        return np.bincount(queries, minlength=len(self.limits)), distances, row_indices

    def _prune(self) -> None:
        fields = queries, distances, ids, _ = [
            np.concatenate(chunks) for chunks in zip(*self.piles)
        ]
        order = _argsort_hits(queries, distances, ids)
        counts = np.bincount(queries)
        ranks = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
        top_k_indices = order[ranks < self.k]
        kth_indices = order[ranks == self.k - 1]
        self.limits[queries[kth_indices]] = distances[kth_indices]
        self.limit_ids[queries[kth_indices]] = ids[kth_indices]
        self.piles, self.n_unpruned = [
            tuple(field[top_k_indices] for field in fields)
        ], 0


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Like `np.flatnonzero`, optimized for sparse masks by checking eight elements at a time."""
    packed = np.packbits(mask)
    byte_indices = np.flatnonzero(packed != 0)
    bit_indices = np.flatnonzero(np.unpackbits(packed[byte_indices]).view(bool))
    return byte_indices[bit_indices >> 3] * 8 + (bit_indices & 7)


def _argsort_hits(
    queries: np.ndarray, distances: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Argsort by query, distance and id, using the slow multi-key sort only for ties."""
    order = np.argsort(distances)
    order = order[np.argsort(queries.astype(np.uint16)[order], kind="stable")]
    queries = queries[order]
    distances = distances[order]
    same_as_prev = np.r_[
        False, (queries[1:] == queries[:-1]) & (distances[1:] == distances[:-1])
    ]
    tied = np.flatnonzero(same_as_prev | np.r_[same_as_prev[1:], False])
    order[tied] = order[tied][
        np.lexsort((ids[order[tied]], np.cumsum(~same_as_prev[tied])))
    ]
    return order


def _append_columns(labels: pa.RecordBatch, /, **columns: pa.Array) -> pa.RecordBatch:
    return pa.record_batch(
        [*labels.columns, *columns.values()], names=[*labels.schema.names, *columns]
    )
