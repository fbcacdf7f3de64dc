"""A linear probe that predicts labels from vectors with closed-form linear discriminant analysis.

The model is a DataFrame with one row per label, so it scales to any number of labels.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedmill.batches import add_columns, to_lists, to_matrix
from embedmill.functions.geometry import row_dots, sum_by_label, normalize_rows
from embedmill.learning.axes import compute_mean_and_covariance
from embedmill.learning.passes import sum_over_batches
from embedmill.scratch import materialize
from embedmill.search.exact import find_nearest_targets
from embedmill.search.metrics import InnerProduct
from embedmill.sizing import run_concurrently

# Shrink the covariance towards an isotropic prior weighted as this many rows per dimension.
PRIOR_ROWS_PER_DIM = 10
MIN_VARIANCE = 1e-9


class _ClassScoreMetric(InnerProduct):
    """Negated class score, where each class's `embedding` is its weights followed by its bias."""

    def queries(self, batch):
        normalized = normalize_rows(to_matrix(batch["embedding"]))
        return np.column_stack([normalized, np.ones(len(normalized))])

    def rows(self, batch):
        return to_matrix(batch["embedding"])


def fit_probe(train: DataFrame, label: str, dim: int) -> DataFrame:
    """Fit on usable, labelled vectors; return `label`, `n_rows`, `weights` and `bias` per class."""
    labelled = train.select(F.col(label).alias("label"), "embedding")
    jobs = [
        lambda: materialize(_compute_class_means(labelled)),
        lambda: compute_mean_and_covariance(train, dim),
    ]
    class_means, (n_rows, mean, covariance) = run_concurrently(train.sparkSession, jobs)

    def compute_between_scatter(batch: pa.RecordBatch) -> np.ndarray:
        offsets = to_matrix(batch["mean"]) - mean
        return (offsets.T * batch["n_rows"].to_numpy()) @ offsets

    within_cov = covariance - sum_over_batches(
        class_means, compute_between_scatter, (dim, dim)
    ) / max(n_rows, 1)
    data_weight = n_rows / (n_rows + PRIOR_ROWS_PER_DIM * dim)
    prior_cov = np.eye(dim) * max(np.trace(within_cov) / dim, MIN_VARIANCE)
    # `np.linalg.inv` deadlocks in OpenBLAS 0.3.30 after a fork, such as the one that starts Spark.
    precision = np.linalg.pinv(
        data_weight * within_cov + (1 - data_weight) * prior_cov, hermitian=True
    )

    def compute_coefficients(batch: pa.RecordBatch) -> list:
        means = to_matrix(batch["mean"])
        log_priors = np.log(batch["n_rows"].to_numpy() / n_rows)
        weights = means @ precision
        return [to_lists(weights), log_priors - row_dots(weights, means) / 2]

    coefficient_schema = "weights array<double>, bias double"
    return add_columns(
        class_means, compute_coefficients, coefficient_schema, consumes=["mean"]
    )


def predict(rows: DataFrame, probe: DataFrame, dim: int) -> DataFrame:
    """Replace each usable `embedding` with `predicted`, the highest-scoring label."""
    classes = probe.selectExpr(
        "xxhash64(label) AS _id",
        "label AS predicted",
        "array_append(weights, bias) AS embedding",
    )
    top_hits = find_nearest_targets(
        rows, classes, 1, dim=dim + 1, id_column="_id", metric=_ClassScoreMetric()
    )
    return top_hits.selectExpr(
        "* EXCEPT (hits, n_candidates)", "hits[0].predicted AS predicted"
    )


def _compute_class_means(labelled: DataFrame) -> DataFrame:
    """Return `n_rows` and the `mean` of the unit vectors per `label`, pre-aggregating by batch."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            labels = batch["label"].dictionary_encode()
            label_ids = labels.indices.to_numpy()
            n_labels = len(labels.dictionary)
            sums = sum_by_label(
                normalize_rows(to_matrix(batch["embedding"])), label_ids, n_labels
            )
            columns = [
                labels.dictionary,
                pa.array(np.bincount(label_ids)),
                to_lists(sums),
            ]
            yield pa.record_batch(columns, names=["label", "n_rows", "sums"])

    schema = (
        f"label {dict(labelled.dtypes)['label']}, n_rows bigint, sums array<double>"
    )
    partial_sums = labelled.mapInArrow(compute_partial_sums, schema)
    partial_sums = partial_sums.selectExpr(
        "label", "n_rows", "posexplode(sums) AS (element_no, total)"
    )
    element_means = partial_sums.groupBy("label", "element_no").agg(
        F.expr("sum(n_rows) AS n_rows"), F.expr("sum(total) / sum(n_rows) AS mean")
    )
    return element_means.groupBy("label", "n_rows").agg(
        F.expr("sort_array(collect_list(struct(element_no, mean))).mean AS mean")
    )
