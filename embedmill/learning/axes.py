"""Principal component analysis (PCA) from second moments aggregated in a single pass."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from embedmill.functions.geometry import normalize_rows
from embedmill.functions.vectors import map_vectors
from embedmill.learning.passes import sum_over_vectors

# Rounding error leaves about this much variance among rescaled copies of the same vector.
ZERO_VARIANCE_THRESHOLD = 1e-28


@dataclass(frozen=True)
class PrincipalAxes:
    """The `mean` of the L2-normalized vectors and their `axes`, by descending `variances`."""

    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def project(self, vectors: DataFrame) -> DataFrame:
        """Replace each usable `embedding` with its mean-centred projection onto the axes."""
        projection = map_vectors(
            lambda matrix: (normalize_rows(matrix) - self.mean) @ self.axes.T
        )
        return vectors.withColumn("embedding", projection)


def compute_mean_and_covariance(
    vectors: DataFrame, dim: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, mean and population covariance of usable vectors after L2 normalization."""
    first_row = vectors.select("embedding").first()
    if first_row is None:
        return 0, np.zeros(dim), np.zeros((dim, dim))
    # Shift by one of the vectors to avoid catastrophic cancellation when all are nearly equal.
    origin = normalize_rows([first_row.embedding])[0]

    def compute_moments(matrix: np.ndarray) -> np.ndarray:
        shifted = normalize_rows(matrix) - origin
        augmented = np.column_stack([shifted, np.ones(len(shifted))])
        return augmented.T @ augmented

    totals = sum_over_vectors(vectors, compute_moments, (dim + 1, dim + 1))
    count = totals[-1, -1]
    offset = totals[-1, :-1] / count
    return (
        int(count),
        origin + offset,
        totals[:-1, :-1] / count - np.outer(offset, offset),
    )


def fit_principal_axes(vectors: DataFrame, dim: int, n_axes: int) -> PrincipalAxes:
    """Fit the top `n_axes` principal components; data with zero variance yields no axes."""
    _, mean, covariance = compute_mean_and_covariance(vectors, dim)
    total_variance = float(np.trace(covariance))
    variances, eigenvectors = np.linalg.eigh(covariance)
    top_indices = np.argsort(-variances)[
        : n_axes if total_variance > ZERO_VARIANCE_THRESHOLD else 0
    ]
    axes = eigenvectors.T[top_indices]
    # Eigenvector signs are arbitrary; fix them so that projections are reproducible.
    signs = np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])
    return PrincipalAxes(
        mean,
        axes * signs[:, None],
        np.maximum(variances[top_indices], 0.0),
        total_variance,
    )
