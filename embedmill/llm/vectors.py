"""Validation, normalization and sampling of vectors for search and comparison."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embedmill.batches import to_matrix
from embedmill.llm.arrays import normalize_rows
from embedmill.llm.fitting import bounded_sample
from embedmill.sizing import MIB

SAMPLE_BYTES = 32 * MIB


def is_valid_nonzero_vector() -> Column:
    """Match rows with a non-null `vec_id` and a finite, nonzero `embedding` with no null elements."""
    is_finite = F.forall("embedding", lambda element: F.abs(element) < float("inf"))
    is_nonzero = F.exists("embedding", lambda element: element != 0)
    return F.col("vec_id").isNotNull() & is_finite & is_nonzero


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale rows to unit L2 norm, even when squaring their elements would overflow or underflow."""
    return normalize_rows(
        np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    )


def resize_vectors(vectors: DataFrame, dim: int) -> DataFrame:
    """Return the valid nonzero vectors, cast to double and truncated or zero-padded to `dim`."""
    truncated = F.slice(F.col("embedding").cast("array<double>"), 1, dim)
    padded = F.concat(truncated, F.array_repeat(F.lit(0.0), dim - F.size("embedding")))
    valid_vectors = vectors.filter(is_valid_nonzero_vector())
    return valid_vectors.select(
        F.col("vec_id").cast("bigint"), padded.alias("embedding")
    )


def deduplicate_by_vec_id(vectors: DataFrame) -> DataFrame:
    """Keep the lexicographically largest vector for each `vec_id`."""
    return vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


@dataclass(frozen=True)
class VectorSet:
    """Valid nonzero vectors, zero-padded to the maximum dimension, with summary statistics."""

    rows: DataFrame
    n_rows: int
    dim: int
    largest_norm: float

    @classmethod
    def of(cls, vectors: DataFrame) -> "VectorSet":
        """Build a vector set from a DataFrame of `vec_id` and `embedding`."""
        norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
        aggregates = F.count("*"), F.max(F.size("embedding")), F.max(norm)
        n_rows, dim, largest_norm = (
            vectors.filter(is_valid_nonzero_vector()).agg(*aggregates).first()
        )
        return cls(
            resize_vectors(vectors, dim or 1), n_rows, dim or 1, largest_norm or 1.0
        )

    def sample(self, max_bytes: int) -> np.ndarray:
        """Sample vectors by id hash, up to a total size of `max_bytes`."""
        limit = max(1, max_bytes // (8 * self.dim))
        sampled = bounded_sample(self.rows, "vec_id", limit, self.n_rows).toArrow()
        return to_matrix(sampled["embedding"]).reshape(-1, self.dim)
