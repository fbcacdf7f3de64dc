"""Spherical k-means clustering for the cells of a partitioned vector index."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedmill.batches import to_matrix
from embedmill.functions.geometry import (
    DISTANCE_RESOLUTION,
    clip_and_round_distances,
    sum_by_label,
    tiles,
    normalize_rows,
)
from embedmill.learning.passes import cached_unit_vectors, sum_over_vectors
from embedmill.operators.split import DEFAULT_SEED, SeededOrder

MAX_CELLS = 1024
KMEANS_ITERATIONS = 10


def train_centroids(
    vectors: DataFrame,
    dim: int,
    *,
    max_cells: int = MAX_CELLS,
    iterations: int = KMEANS_ITERATIONS,
    seed: int = DEFAULT_SEED,
) -> np.ndarray:
    """Cluster all n usable, non-zero vectors into `min(max_cells, ceil(sqrt(n)))` cells.

    Centroids are initialized from the first vectors in the seeded order. Each iteration is one
    pass in which tasks sum their vectors by cell. An empty cell keeps its previous centroid.
    """
    with cached_unit_vectors(vectors) as unit_vectors:
        order = SeededOrder(unit_vectors, seed=seed)
        n_cells = min(max_cells, math.ceil(math.sqrt(order.n_rows)))
        if n_cells == 0:
            return np.empty((0, dim))
        centres = to_matrix(order.head(unit_vectors, n_cells).toArrow()["embedding"])
        for _ in range(iterations):
            sum_batch = partial(_sum_by_cell, centres=centres)
            totals = sum_over_vectors(unit_vectors, sum_batch, (n_cells, dim + 1))
            sums, counts = totals[:, :-1], totals[:, -1:]
            new_centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
            if np.array_equal(new_centres, centres):
                break
            centres = new_centres
    return centres


def assign_cells(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add each usable vector's nearest `cell` and `distance`, breaking ties by lowest cell ID."""

    @F.arrow_udf("struct<cell: int, distance: double>")
    def nearest_cell_udf(embeddings: pa.Array) -> pa.Array:
        cells, distances = _find_nearest_cells(
            normalize_rows(to_matrix(embeddings)), centres
        )
        return pa.StructArray.from_arrays(
            [cells.astype(np.int32), distances], ["cell", "distance"]
        )

    assigned = vectors.withColumn("_nearest", nearest_cell_udf("embedding"))
    return assigned.select(*vectors.columns, "_nearest.*")


def compute_centroid_distances(
    unit_vectors: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return the cosine distance from each unit vector to each centroid."""
    similarities = unit_vectors @ normalize_rows(centres).T
    return clip_and_round_distances(np.subtract(1.0, similarities, out=similarities))


def _find_nearest_cells(
    unit_vectors: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest cell and rounded distance, breaking ties by lowest cell ID."""
    unit_centres = normalize_rows(centres).T
    cells = []
    distances = []
    for tile in tiles(unit_vectors):
        similarities = tile @ unit_centres
        max_similarity = similarities.max(axis=1)
        distances.append(clip_and_round_distances(1.0 - max_similarity))
        tie_threshold = np.minimum(
            max_similarity, 1.0 - distances[-1] - DISTANCE_RESOLUTION / 2
        )
        cells.append((similarities >= tie_threshold[:, None]).argmax(axis=1))
    return np.concatenate(cells), np.concatenate(distances)


def _sum_by_cell(block: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Sum the block's vectors by nearest cell, with the vector count in the last column."""
    cells, _ = _find_nearest_cells(block, centres)
    counts = np.bincount(cells, minlength=len(centres))
    return np.column_stack([sum_by_label(block, cells, len(centres)), counts])
