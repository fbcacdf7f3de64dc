"""Jobs on ground-truth bundles from other tools, which they read and never change.

`vectors` has `bundle_id`, `side` ("train" or "test"), `idx` and `embedding`. `lists` has
`bundle_id`, `test_idx`, and the aligned `neighbors` and `distances`.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedmill.functions.vectors import invalid_reason, is_valid_vector, vector_digest
from embedmill.operators.joins import lookup_join
from embedmill.operators.vectors import filter_usable_vectors
from embedmill.scratch import materialize
from embedmill.search.exact import DEFAULT_K
from embedmill.search.verification import (
    FAILURE_CONDITIONS,
    LIST_KEY,
    VERDICTS,
    validate_neighbor_lists,
)
from embedmill.sizing import run_concurrently
from embedmill.sources.versions import new_version, write_parquet, write_table

TOLERANCE = 0.00001


@dataclass(frozen=True)
class Verification:
    """The `verdicts` for all neighbor lists, plus the three output tables."""

    verdicts: DataFrame
    summary: DataFrame
    faulty_lists: DataFrame
    quarantine: DataFrame


def verify_bundles(
    vectors: DataFrame,
    neighbor_lists: DataFrame,
    output: str,
    dim: int,
    k: int = DEFAULT_K,
    tolerance: float = TOLERANCE,
) -> Verification:
    """Validate each neighbor list against all train vectors in its bundle, using cosine distance.

    Writes a per-bundle `summary`, the `faulty_lists` with their verdicts, and a `quarantine`
    table of invalid vectors, which are excluded from validation.
    """
    if k < 1 or tolerance < 0:
        raise ValueError("k must be positive and the tolerance must not be negative")
    verdicts = materialize(
        validate_neighbor_lists(
            filter_usable_vectors(vectors, dim), neighbor_lists, k, tolerance, dim=dim
        )
    )
    validated = vectors.withColumn("status", invalid_reason(dim))
    vector_kinds = validated.selectExpr(
        "bundle_id", "IF(status IS NULL, side, 'unusable') AS kind"
    )
    by_bundle = vector_kinds.union(verdicts.select("bundle_id", "verdict")).groupBy(
        "bundle_id"
    )
    kinds = ("train", "test", "unusable", *VERDICTS)
    counts = [F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in kinds]
    tables = {
        "summary": by_bundle.agg(
            *counts,
            F.bool_and(~F.col("kind").isin(*FAILURE_CONDITIONS)).alias("all_ok"),
        ),
        "faulty_lists": verdicts.filter("verdict != 'ok'").join(
            neighbor_lists, LIST_KEY, "left"
        ),
        "quarantine": validated.filter("status IS NOT NULL"),
    }
    with new_version(vectors.sparkSession, output) as folder:
        writes = [
            partial(write_parquet, df, f"{folder}/{name}")
            for name, df in tables.items()
        ]
        return Verification(verdicts, *run_concurrently(vectors.sparkSession, writes))


def recover_ids(
    vectors: DataFrame, dataset: DataFrame, output: str, dim: int
) -> DataFrame:
    """Look up each bundle vector in a dataset and write the mapping, partitioned by `bundle_id`.

    Vectors match if they are equal as float32. `status` is "unusable", "unmatched", "unique" or
    "ambiguous". `pos`, `_id` and `title` come from the first of the `n_matches` matches by `pos`.
    Digests are shuffled instead of vectors, and the dataset is deduplicated before the join.
    """

    def with_digest(df: DataFrame) -> DataFrame:
        float32_df = df.withColumn("single", F.col("embedding").cast("array<float>"))
        return float32_df.withColumn(
            "digest", F.when(is_valid_vector(dim), vector_digest("single"))
        )

    by_digest = with_digest(filter_usable_vectors(dataset, dim)).groupBy("digest")
    first_match = F.min_by(F.struct("pos", "_id", "title"), "pos").alias("first")
    entities = by_digest.agg(F.count("*").alias("n_matches"), first_match)
    key_columns = ["bundle_id", "side", "idx"]
    bundle_digests = materialize(with_digest(vectors).select(*key_columns, "digest"))
    mapping = lookup_join(
        bundle_digests, entities, ["digest"], salt_by=key_columns, how="left"
    ).selectExpr(
        *key_columns,
        """CASE WHEN digest IS NULL THEN 'unusable'
                WHEN n_matches IS NULL THEN 'unmatched'
                WHEN n_matches = 1 THEN 'unique'
                ELSE 'ambiguous' END AS status""",
        "coalesce(n_matches, 0) AS n_matches",
        "first.*",
    )
    return write_table(
        mapping.hint("rebalance", "bundle_id"), output, partition_by=["bundle_id"]
    )
