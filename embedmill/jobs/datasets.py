"""Jobs on a published dataset: validate it, derive smaller variants and train models on it."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embedmill.functions.text import build_model_input
from embedmill.functions.vectors import is_zero
from embedmill.learning.axes import fit_principal_axes
from embedmill.learning.cells import assign_cells, train_centroids
from embedmill.learning.passes import small_table
from embedmill.learning.probe import fit_probe, predict
from embedmill.learning.text_model import (
    MODEL_SCHEMA,
    N_FEATURES,
    TextModel,
    train_text_model,
)
from embedmill.operators.split import DEFAULT_SEED, split_holdout
from embedmill.operators.vectors import (
    check_vectors,
    compute_element_ranges,
    quantize_int8,
    truncate_vectors,
    quantize_sign_bits,
    filter_usable_vectors,
)
from embedmill.sizing import run_concurrently, repartition_if_small, task_count
from embedmill.sources.tables import CORPUS_FIELDS
from embedmill.sources.versions import (
    new_version,
    read_table,
    write_parquet,
    write_table,
)


class RejectedVectors(Exception):
    """Raised when strict validation finds invalid vectors."""


def validate_dataset(
    dataset: DataFrame, output: str, dim: int, *, strict: bool = False
) -> DataFrame:
    """Write the rows with their validation results, quarantining rejects in `accepted=false`.

    If `strict` is set and any vector is rejected, the job fails without committing a new version.
    """
    with new_version(dataset.sparkSession, output) as folder:
        validated = write_parquet(
            check_vectors(repartition_if_small(dataset, "pos"), dim),
            folder,
            ["accepted"],
        )
        if strict and (n_rejected := validated.filter("NOT accepted").count()):
            raise RejectedVectors(
                f"{n_rejected} vectors are unusable; see {folder}/accepted=false"
            )
    return validated


def publish_truncated(
    dataset: DataFrame, output: str, dim: int, dims: Sequence[int]
) -> DataFrame:
    """Truncate the vectors to each of `dims`, and write each variant to the partition `dim=<n>`."""
    if max(dims) > dim:
        raise ValueError(
            f"vectors of {dim} elements cannot be shortened to {max(dims)}"
        )
    vectors = filter_usable_vectors(
        dataset.select("pos", *CORPUS_FIELDS, "embedding"), dim
    )
    return write_table(
        truncate_vectors(repartition_if_small(vectors, "pos"), dims),
        output,
        partition_by=["dim"],
    )


def publish_int8(dataset: DataFrame, output: str, dim: int) -> DataFrame:
    """Quantize all valid vectors to int8; write the `codes` and the `ranges` to dequantize them."""
    vectors = filter_usable_vectors(dataset.select("pos", "embedding"), dim)
    with new_version(dataset.sparkSession, output) as folder:
        ranges = write_parquet(compute_element_ranges(vectors), f"{folder}/ranges")
        return write_parquet(quantize_int8(vectors, ranges), f"{folder}/codes")


def publish_sign_bits(dataset: DataFrame, output: str, dim: int) -> DataFrame:
    """Write the binary-quantized (sign bit) variant of all valid vectors."""
    return write_table(
        quantize_sign_bits(
            filter_usable_vectors(dataset.select("pos", "embedding"), dim)
        ),
        output,
    )


def publish_pca(dataset: DataFrame, output: str, dim: int, n_axes: int) -> DataFrame:
    """Fit PCA; write the `mean`, top principal `axes` and projected `dataset`; return the axes."""
    spark = dataset.sparkSession
    vectors = filter_usable_vectors(
        dataset.select("pos", *CORPUS_FIELDS, "embedding"), dim
    )
    model = fit_principal_axes(vectors, dim, n_axes)
    axes = small_table(
        spark,
        component=np.arange(1, len(model.axes) + 1, dtype=np.int32),
        variance=model.variances,
        variance_share=model.variances / model.total_variance,
        axis=model.axes,
    )
    with new_version(spark, output) as folder:
        writes = [
            lambda: write_parquet(axes, f"{folder}/axes"),
            lambda: write_parquet(
                small_table(spark, mean=model.mean[None]), f"{folder}/mean"
            ),
            lambda: write_parquet(model.project(vectors), f"{folder}/dataset"),
        ]
        return run_concurrently(spark, writes)[0]


def publish_clusters(
    dataset: DataFrame, output: str, dim: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster the valid, non-zero vectors; write `centres`, and `vectors` partitioned by `cell`."""
    vectors = filter_usable_vectors(dataset.select("pos", "embedding"), dim).filter(
        ~is_zero()
    )
    spark = dataset.sparkSession
    centroids = train_centroids(vectors, dim, seed=seed)
    cell_ids = np.arange(len(centroids), dtype=np.int32)
    # Rebalance to write few files per cell while splitting skewed cells across tasks.
    rebalanced = assign_cells(vectors, centroids).hint(
        "rebalance", task_count(vectors), "cell"
    )
    with new_version(spark, output) as folder:
        write_parquet(
            small_table(spark, cell=cell_ids, centre=centroids), f"{folder}/centres"
        )
        return write_parquet(rebalanced, f"{folder}/vectors", ["cell"])


def evaluate_probe(
    dataset: DataFrame, output: str, dim: int, label: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit a linear probe on the train split; write the `model`, test `predictions` and `score`."""
    labelled = filter_usable_vectors(dataset.select("pos", label, "embedding"), dim)
    train, test = split_holdout(labelled.filter(F.isnotnull(label)), seed=seed)
    with new_version(dataset.sparkSession, output) as folder:
        probe = write_parquet(fit_probe(train, label, dim), f"{folder}/model")
        predictions = write_parquet(predict(test, probe, dim), f"{folder}/predictions")
        is_correct = (F.col("predicted") == F.col(label)).cast("int")
        score = predictions.agg(
            F.count("*").alias("n_rows"), F.avg(is_correct).alias("accuracy")
        )
        write_parquet(score, f"{folder}/score")
    return predictions


def publish_text_model(
    corpus: DataFrame,
    output: str,
    dim: int,
    n_features: int = N_FEATURES,
    seed: int = DEFAULT_SEED,
) -> TextModel:
    """Train a text model on the titles and texts of a corpus, and save it."""
    model = train_text_model(
        corpus.select(build_model_input().alias("input")), dim, n_features, seed
    )
    write_table(model.to_table(corpus.sparkSession), output)
    return model


def load_text_model(
    spark: SparkSession, path: str, name: str = TextModel.name
) -> TextModel:
    """Load a saved text model for use with an `Embedder`."""
    return TextModel.from_table(read_table(spark, path, MODEL_SCHEMA), name)
