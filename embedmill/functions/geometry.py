"""Row-wise vector arithmetic on NumPy matrices, for use inside tasks."""

import numpy as np

# Distances are compared at this precision, so that summation order cannot affect the ranking.
DISTANCE_DECIMALS = 9
DISTANCE_RESOLUTION = 10.0**-DISTANCE_DECIMALS
# Outside this range, squaring a vector's elements can overflow or underflow.
SAFE_NORM_RANGE = (1e-140, 1e140)
TILE_ROWS = 256


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, guarding against overflow and underflow; zero rows stay zero."""
    matrix = np.asarray(matrix, np.float64)
    norms = np.sqrt(row_dots(matrix, matrix))
    unsafe = (norms < SAFE_NORM_RANGE[0]) | (norms > SAFE_NORM_RANGE[1])
    norms[unsafe] = 1.0
    result = matrix / norms[:, None]
    if unsafe.any():
        max_abs = np.abs(matrix[unsafe]).max(axis=1, keepdims=True, initial=0.0)
        rescaled = matrix[unsafe] / np.where(max_abs == 0, 1.0, max_abs)
        result[unsafe] = rescaled / np.maximum(
            np.linalg.norm(rescaled, axis=1, keepdims=True), 1.0
        )
    return result


def tiles(matrix: np.ndarray, tile_rows: int = TILE_ROWS) -> list[np.ndarray]:
    """Split a matrix into small row tiles, so that intermediate results fit in the CPU cache."""
    return [
        matrix[start : start + tile_rows] for start in range(0, len(matrix), tile_rows)
    ]


def row_dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise dot products of `left` and `right`."""
    return np.einsum("ij,ij->i", left, right)


def deduplicate_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the deduplicated matrix and the inverse indices that map each input row into it."""
    hashes = np.einsum("ij,j->i", matrix, np.sin(np.arange(1, matrix.shape[1] + 1)))
    _, first_indices, groups = np.unique(hashes, return_index=True, return_inverse=True)
    if len(first_indices) == len(matrix):
        return matrix, np.arange(len(matrix))
    matches_first = (matrix == matrix[first_indices[groups]]).all(axis=1)
    canonical_indices = np.where(
        matches_first, first_indices[groups], np.arange(len(matrix))
    )
    unique_indices, inverse = np.unique(canonical_indices, return_inverse=True)
    return matrix[unique_indices], inverse


def clip_and_round_distances(distances: np.ndarray) -> np.ndarray:
    """Clip raw cosine distances to [0, 2] and round to `DISTANCE_DECIMALS` places, in place."""
    return np.round(
        np.clip(distances, 0.0, 2.0, out=distances), DISTANCE_DECIMALS, out=distances
    )


def sum_by_label(matrix: np.ndarray, labels: np.ndarray, n_labels: int) -> np.ndarray:
    """Sum rows grouped by label; row i of the result is the sum for label i."""
    dim = matrix.shape[1]
    flat_indices = labels.astype(np.int64)[:, None] * dim + np.arange(dim)
    return np.bincount(flat_indices.ravel(), matrix.ravel(), n_labels * dim).reshape(
        n_labels, dim
    )
