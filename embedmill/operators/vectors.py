"""Validation, profiling, truncation and quantization of vector tables."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embedmill.batches import add_columns, to_lists, to_matrix
from embedmill.functions.geometry import normalize_rows
from embedmill.functions.text import build_model_input
from embedmill.functions.vectors import (
    cosine_distance,
    invalid_reason,
    is_valid_vector,
    is_zero,
    map_vectors,
    norm,
    vector_digest,
)
from embedmill.operators.chunks import explode_dims
from embedmill.operators.joins import lookup_join
from embedmill.operators.split import DEFAULT_SEED, MAX_DEFAULT_TEST_ROWS, SeededOrder
from embedmill.scratch import materialize

UNIT_TOLERANCE = 0.01
ALIGNMENT_TOLERANCE = 0.01
INT8_RANGE = 255
INT8_MIN = -128


def filter_usable_vectors(df: DataFrame, dim: int | Column) -> DataFrame:
    """Keep the rows whose `embedding` has `dim` finite elements, and cast those to double."""
    double_embedding = F.col("embedding").cast("array<double>")
    return df.filter(is_valid_vector(dim)).withColumn("embedding", double_embedding)


def infer_dimension(df: DataFrame) -> int:
    """Infer a dataset's dimension as its most frequent vector length."""
    length = df.agg(F.mode(F.array_size("embedding"), deterministic=True)).first()[0]
    if not length:
        raise ValueError("the dataset has no vectors")
    return length


def check_vectors(df: DataFrame, dim: int) -> DataFrame:
    """Add `status`, `accepted`, `n_elements` and, for accepted vectors, `norm`.

    Zero vectors and vectors far from unit length are accepted, but flagged in `status`.
    """
    validated = df.withColumn("status", invalid_reason(dim)).withColumns(
        {
            "accepted": F.isnull("status"),
            "n_elements": F.array_size("embedding"),
            "norm": F.when(F.isnull("status"), norm()),
        }
    )
    norm_status = F.when(is_zero(), "zero").when(
        F.abs(F.col("norm") - 1) > UNIT_TOLERANCE, "not_unit"
    )
    return validated.withColumn(
        "status", F.coalesce("status", norm_status.otherwise("ok"))
    )


def summarize_variants(variants: DataFrame) -> DataFrame:
    """Count rows, valid vectors and missing positions per `dim`, with train and test sizes."""
    n_positions = variants.agg(F.count_distinct("pos")).scalar()
    stats = variants.groupBy("dim").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("min(array_size(embedding)) AS min_length"),
        F.expr("max(array_size(embedding)) AS max_length"),
        F.count_if(is_valid_vector(F.col("dim"))).alias("n_usable"),
    )
    test_rows = F.expr(f"least({MAX_DEFAULT_TEST_ROWS}, (n_usable + 9) DIV 10)")
    return stats.withColumns(
        {
            "n_absent": n_positions - F.col("n_rows"),
            "test_rows": test_rows,
            "train_rows": F.col("n_usable") - test_rows,
        }
    )


def compute_element_stats(vectors: DataFrame) -> DataFrame:
    """Compute per-element statistics of valid vectors, with the cumulative share of variance."""
    elements = vectors.selectExpr("posexplode(embedding) AS (element_no, x)").groupBy(
        "element_no"
    )
    stats = elements.agg(
        F.count("*").alias("n_vectors"),
        F.avg("x").alias("mean"),
        F.var_pop("x").alias("variance"),
        F.min("x").alias("minimum"),
        F.max("x").alias("maximum"),
    )
    # Unpartitioned windows are safe here: there is one row per element, whatever the vector count.
    running_window = Window.orderBy("element_no")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.try_divide(
        F.sum("variance").over(running_window), F.sum("variance").over(total_window)
    )
    return stats.withColumn("cumulative_share", share)


def find_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Summarize each valid vector that occurs in multiple rows, keyed by its lowest position.

    Models do not produce identical vectors for different texts, so `n_inputs` above 1 indicates a
    placeholder for failed embeddings or a vector assigned to the wrong rows.
    """
    input_counts = vectors.groupBy(
        vector_digest().alias("digest"), F.sha2(build_model_input(), 256)
    ).agg(
        F.min("pos").alias("pos"),
        F.count("*").alias("n"),
        F.bool_and(is_zero()).alias("is_zero"),
    )
    vector_counts = input_counts.groupBy("digest").agg(
        F.expr("min(pos) AS first_pos"),
        F.expr("sum(n) AS n_rows"),
        F.expr("count(*) AS n_inputs"),
        F.expr("bool_and(is_zero) AS is_zero"),
    )
    return vector_counts.filter("n_rows > 1").drop("digest")


def find_leaked_test_rows(vectors: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Detect data leakage: return test rows whose valid vector also appears in the train set."""
    digests = materialize(vectors.select("pos", vector_digest().alias("digest")))
    is_test = SeededOrder(digests, seed=seed).is_test()
    train_counts = digests.filter(~is_test).groupBy("digest")
    train_counts = train_counts.agg(
        F.expr("count(*) AS n_copies"), F.expr("min(pos) AS first_copy_pos")
    )
    return lookup_join(
        digests.filter(is_test), train_counts, ["digest"], salt_by=["pos"]
    ).drop("digest")


def truncate_vectors(vectors: DataFrame, dims: Sequence[int]) -> DataFrame:
    """Truncate valid vectors to each of `dims` and L2-normalize them. Zero vectors stay zero.

    Adds `dim` and `kept_share`, the fraction of the squared norm retained after truncation.
    """
    truncated = explode_dims(vectors.withColumn("_whole", norm()), dims)
    truncated = truncated.withColumn("embedding", F.expr("slice(embedding, 1, dim)"))
    columns = {
        "embedding": F.expr(
            "IF(_head = 0, embedding, transform(embedding, x -> x / _head))"
        ),
        "kept_share": F.expr("power(try_divide(_head, _whole), 2)"),
    }
    return (
        truncated.withColumn("_head", norm())
        .withColumns(columns)
        .drop("_whole", "_head")
    )


def compute_element_ranges(vectors: DataFrame) -> DataFrame:
    """Return the min (`lo`) and max (`hi`) of each `element_no` over the L2-normalized vectors."""

    def compute_batch_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            normalized = normalize_rows(to_matrix(batch["embedding"]))
            indices = np.arange(normalized.shape[1], dtype=np.int32)
            yield pa.record_batch(
                {
                    "element_no": indices,
                    "lo": normalized.min(0),
                    "hi": normalized.max(0),
                }
            )

    batch_ranges = vectors.select("embedding").mapInArrow(
        compute_batch_ranges, "element_no int, lo double, hi double"
    )
    return batch_ranges.groupBy("element_no").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi")
    )


def quantize_int8(vectors: DataFrame, ranges: DataFrame) -> DataFrame:
    """Replace `embedding` with int8 `codes` scaled to `ranges`, and add their `squared_error`.

    A code c decodes to `lo + (c + 128) * (hi - lo) / 255`.
    """
    bounds = ranges.toArrow().sort_by("element_no")
    low = bounds["lo"].to_numpy()
    span = bounds["hi"].to_numpy() - low

    def quantize(batch: pa.RecordBatch) -> list:
        normalized = normalize_rows(to_matrix(batch["embedding"]))
        levels = np.floor(
            INT8_RANGE * (normalized - low) / np.where(span == 0, np.inf, span) + 0.5
        )
        levels = np.clip(levels, 0, INT8_RANGE)
        errors = np.square(low + levels * span / INT8_RANGE - normalized).sum(axis=1)
        return [to_lists((levels + INT8_MIN).astype(np.int8)), errors]

    added_schema = "codes array<tinyint>, squared_error double"
    return add_columns(vectors, quantize, added_schema, consumes=["embedding"])


def quantize_sign_bits(vectors: DataFrame) -> DataFrame:
    """Binary-quantize each valid `embedding` to packed bits, with a 1 per positive element."""
    bits = map_vectors(lambda matrix: np.packbits(matrix > 0, axis=1), "binary")
    return vectors.withColumn("embedding", bits)


def check_alignment(variants: DataFrame, max_dim: int) -> DataFrame:
    """Compare each lower-dimensional variant with the prefix of its position's `max_dim` vector.

    `verdict` is "misaligned" if the cosine distance exceeds the tolerance, which indicates a vector
    assigned to the wrong row, and "unchecked" if either vector is missing or invalid.
    """
    low_dim = variants.filter(F.col("dim") < max_dim).select(
        "pos",
        "dim",
        F.when(is_valid_vector(F.col("dim")), F.col("embedding")).alias("narrow"),
    )
    full_dim = variants.filter((F.col("dim") == max_dim) & is_valid_vector(max_dim))
    # Force a sort-merge join: Spark underestimates array sizes and would broadcast too much data.
    pairs = low_dim.join(
        full_dim.selectExpr("pos", "embedding AS wide").hint("merge"), "pos", "left"
    )
    distance = cosine_distance("narrow", F.expr("slice(wide, 1, array_size(narrow))"))
    verdict = (
        F.when(F.isnull("distance"), "unchecked")
        .when(F.col("distance") > ALIGNMENT_TOLERANCE, "misaligned")
        .otherwise("aligned")
    )
    return pairs.select("pos", "dim", distance.alias("distance")).withColumn(
        "verdict", verdict
    )
