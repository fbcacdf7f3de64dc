"""Distance metrics that compare a query tile with a row tile in one matrix multiplication."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from embedmill.batches import to_matrix
from embedmill.functions.geometry import (
    DISTANCE_DECIMALS,
    DISTANCE_RESOLUTION,
    row_dots,
    clip_and_round_distances,
    normalize_rows,
)

# Computing one pair individually costs about as much as this many pairs in a matrix product.
PAIR_COST = 32
ELEMENTS_PER_STEP = 1 << 15


class Metric:
    """Base class for metrics that estimate all distances in a tile, then refine selected pairs."""

    # Add this to an estimate to get a distance. Estimates omit it to save a pass over the tile.
    offset = 0.0

    def queries(self, batch: pa.RecordBatch) -> np.ndarray:
        """Convert a batch of queries to a matrix."""
        return to_matrix(batch["embedding"]).astype(np.float64, copy=False)

    def rows(self, batch: pa.RecordBatch) -> np.ndarray:
        """Convert a batch of searched rows to a matrix."""
        return self.queries(batch)

    def estimate(
        self, queries: np.ndarray, rows: np.ndarray, roughly: bool = False
    ) -> tuple[np.ndarray, float]:
        """Return distance estimates for all pairs and an upper bound on their error.

        Set `roughly` when few pairs will be refined, to allow trading precision for speed.
        """
        raise NotImplementedError

    def settle(
        self,
        estimates: np.ndarray,
        pairs: np.ndarray,
        queries: np.ndarray,
        rows: np.ndarray,
    ) -> np.ndarray:
        """Return the final distances of `pairs`, which are flat indices into `estimates`."""
        return (
            np.round(estimates.ravel()[pairs].astype(np.float64), DISTANCE_DECIMALS)
            + 0.0
        )


class Cosine(Metric):
    """1 minus cosine similarity, within [0, 2]; a zero vector is at distance 1 from everything.

    With `roughly`, estimates use single precision, which is twice as fast. Their error is bounded
    and the remaining candidates are recomputed in double precision, so the result is the same.
    """

    offset = 1.0

    def queries(self, batch):
        return normalize_rows(super().queries(batch))

    def estimate(self, queries, rows, roughly=False):
        dtype = np.float32 if roughly else np.float64
        products = np.negative(queries, dtype=dtype) @ rows.astype(dtype, copy=False).T
        return products, DISTANCE_RESOLUTION + (rows.shape[1] + 4) * float(
            np.finfo(dtype).eps
        )

    def settle(self, estimates, pairs, queries, rows):
        if estimates.dtype == np.float64:
            similarities = -estimates.ravel()[pairs]
        elif len(pairs) * PAIR_COST < estimates.size:
            similarities = _compute_pair_distances(row_dots, pairs, queries, rows)
        else:
            similarities = (queries @ rows.T).ravel()[pairs]
        return clip_and_round_distances(1.0 - similarities)


class InnerProduct(Metric):
    """The dot product, negated so that smaller means nearer, as with the other metrics."""

    def estimate(self, queries, rows, roughly=False):
        return -queries @ rows.T, DISTANCE_RESOLUTION + _dot_product_error_bound(
            queries, rows
        )


class Euclidean(Metric):
    """Euclidean (L2) distance.

    The matrix product loses half the significant digits of a small distance, so candidate pairs
    are recomputed by direct subtraction. A duplicate of a query then has a distance of exactly 0.
    """

    def estimate(self, queries, rows, roughly=False):
        squared = -2.0 * queries @ rows.T
        squared += row_dots(queries, queries)[:, None]
        squared += row_dots(rows, rows)
        distances = np.sqrt(np.fmax(squared, 0.0, out=squared), out=squared)
        return distances, DISTANCE_RESOLUTION + np.sqrt(
            _dot_product_error_bound(queries, rows)
        )

    def settle(self, estimates, pairs, queries, rows):
        distances = _compute_pair_distances(
            lambda a, b: np.linalg.norm(a - b, axis=1), pairs, queries, rows
        )
        return np.round(distances, DISTANCE_DECIMALS)


class Hamming(Metric):
    """The number of differing bits between bit-packed binary vectors."""

    def queries(self, batch):
        bits = np.unpackbits(to_matrix(batch["embedding"], np.uint8), axis=1)
        return bits.astype(np.float32) * 2 - 1

    def estimate(self, queries, rows, roughly=False):
        return (queries.shape[1] - queries @ rows.T) / 2, 0.0


@dataclass(frozen=True)
class LeadingCosine(Cosine):
    """Cosine distance between the first `width` elements of the vectors."""

    width: int

    def queries(self, batch):
        return normalize_rows(to_matrix(batch["embedding"])[:, : self.width])


@dataclass(frozen=True)
class JitteredCosine(Cosine):
    """Cosine distance after adding small deterministic jitter, derived only from each row's id.

    Intended for assigning rows to buckets without skew: duplicate vectors, which would otherwise
    all land in the same bucket, are spread evenly across equidistant buckets.
    """

    query_id: str
    row_id: str
    size: float = 0.003

    def queries(self, batch):
        return self._nudged(batch, self.query_id)

    def rows(self, batch):
        return self._nudged(batch, self.row_id)

    def _nudged(self, batch: pa.RecordBatch, id_column: str) -> np.ndarray:
        vectors = normalize_rows(to_matrix(batch["embedding"]))
        multipliers = (
            np.random.default_rng(0).integers(1 << 63, size=vectors.shape[1]) | 1
        )
        hashes = batch[id_column].to_numpy()[:, None] * multipliers
        noise = (hashes ^ (hashes >> 32)) * multipliers
        return normalize_rows(vectors + self.size * normalize_rows(noise))


def _compute_pair_distances(
    distance_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    pairs: np.ndarray,
    queries: np.ndarray,
    rows: np.ndarray,
) -> np.ndarray:
    """Apply a row-wise function to the selected pairs, in chunks that fit in the CPU cache."""
    query_indices, row_indices = np.divmod(pairs, len(rows))
    values = np.empty(len(pairs))
    chunk_size = max(1, ELEMENTS_PER_STEP // max(1, rows.shape[1]))
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(pairs), chunk_size)
    ):
        values[chunk] = distance_fn(
            queries[query_indices[chunk]], rows[row_indices[chunk]]
        )
    return values


def _dot_product_error_bound(queries: np.ndarray, rows: np.ndarray) -> float:
    """Bound the floating-point error of the dot products and squared norms in a tile."""
    max_squared_norm_sum = row_dots(queries, queries).max() + row_dots(rows, rows).max()
    return 4 * (rows.shape[1] + 2) * np.finfo(np.float64).eps * max_squared_norm_sum


COSINE = Cosine()
METRICS = {"cosine": COSINE, "euclidean": Euclidean(), "inner_product": InnerProduct()}
