"""Validation and distance expressions for `array<double>` columns."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from embedmill.batches import to_blobs, to_lists, to_matrix
from embedmill.functions.geometry import (
    SAFE_NORM_RANGE,
    row_dots,
    clip_and_round_distances,
    normalize_rows,
)

INFINITY = float("inf")


def is_finite(vector: str = "embedding") -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite elements."""
    # Unlike `forall`, both functions compile to plain loops. `array_contains` returns null if
    # there is a null element and no match, and Spark orders NaN above infinity.
    no_neg_inf_or_null = F.array_contains(vector, -INFINITY).eqNullSafe(False)
    return no_neg_inf_or_null & F.coalesce(F.array_max(vector) < INFINITY, F.lit(True))


def has_length(dim: int | Column, vector: str = "embedding") -> Column:
    """Check that a vector is non-null and has exactly `dim` elements."""
    # The higher-order function keeps checks that use this out of the scan's whole-stage codegen.
    # Their element loops then run in small methods, which the JIT compiles seconds sooner.
    return F.exists(
        F.array(F.array_size(vector)), lambda length: length.eqNullSafe(dim)
    )


def is_valid_vector(dim: int | Column, vector: str = "embedding") -> Column:
    """Check that a vector has `dim` elements, all finite, so that distances to it are defined."""
    return has_length(dim, vector) & is_finite(vector)


def invalid_reason(dim: int | Column, vector: str = "embedding") -> Column:
    """Return the reason a vector is invalid, or null if it is valid."""
    return (
        F.when(F.isnull(vector), "missing")
        .when(~has_length(dim, vector), "wrong_length")
        .when(~is_finite(vector), "not_finite")
    )


def is_zero(vector: str = "embedding") -> Column:
    """Check whether all elements of a finite vector are 0."""
    return (F.array_max(vector) == 0) & (F.array_min(vector) == 0)


def vector_digest(vector: str = "embedding") -> Column:
    """Return a 128-bit hash of a vector, treating NaN as equal to NaN and -0 as equal to 0."""
    return F.struct(F.xxhash64(vector), F.xxhash64(F.lit("second half"), vector))


def element_sum(vector: str = "embedding") -> Column:
    """Sum the elements of a vector."""
    return F.expr(f"aggregate(`{vector}`, 0D, (total, x) -> total + x)")


def norm(vector: str = "embedding") -> Column:
    """Return the L2 norm, falling back to the slower `hypot` to avoid overflow or underflow."""
    min_norm, max_norm = SAFE_NORM_RANGE
    return F.expr(f"""aggregate(`{vector}`, 0D, (total, x) -> total + x * x, total ->
                IF(sqrt(total) > {min_norm} AND sqrt(total) < {max_norm},
                   sqrt(total),
                   aggregate(`{vector}`, 0D, (length, x) -> hypot(length, x))))""")


def map_vectors(
    transform: Callable[[np.ndarray], np.ndarray],
    return_type: str = "array<double>",
    vector: Column | str = "embedding",
    blob_dtype: type = np.float64,
) -> Column:
    """Apply a matrix-to-matrix function to batches of equal-length, non-null vectors.

    `return_type` is an array type, or "binary" for one blob of raw values per row.
    """
    to_column = to_blobs if return_type == "binary" else to_lists

    @F.arrow_udf(return_type)
    def transform_udf(vectors: pa.Array) -> pa.Array:
        return to_column(transform(to_matrix(vectors, blob_dtype)))

    return transform_udf(vector)


def cosine_distance(left: Column | str, right: Column | str) -> Column:
    """Return 1 minus the cosine similarity of two finite vectors, matching the neighbour search.

    The distance between a zero vector and any vector is 1. The result is null if either vector is
    null or the lengths differ.
    """

    @F.arrow_udf("double")
    def distance(left_col: pa.Array, right_col: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(left_col)
        same_length = pc.equal(lengths, pc.list_value_length(right_col))
        lengths = pc.if_else(same_length, lengths, -1).fill_null(-1).to_numpy()
        similarities = np.zeros(len(lengths))
        for length in np.unique(lengths[lengths >= 0]):
            mask = lengths == length
            a, b = (
                normalize_rows(to_matrix(col.filter(mask)))
                for col in (left_col, right_col)
            )
            similarities[mask] = row_dots(a, b)
        return pa.array(clip_and_round_distances(1.0 - similarities), mask=lengths < 0)

    # Mark as nondeterministic so a filter on the result is not pushed down, running the UDF twice.
    return distance.asNondeterministic()(left, right)
