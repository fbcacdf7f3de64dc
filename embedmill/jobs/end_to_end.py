"""Run all four stages as one job that can be interrupted and resumed at any point."""

from pyspark.sql import DataFrame, SparkSession

from embedmill.jobs.corpus import read_corpus, write_corpus
from embedmill.jobs.ground_truth import build_ground_truth
from embedmill.jobs.publish import build_variants
from embedmill.operators.corpus import DEFAULT_SPLIT
from embedmill.operators.embedding import Embedder
from embedmill.operators.split import DEFAULT_SEED
from embedmill.sources import folders
from embedmill.sources.bundles import Bundle
from embedmill.sources.versions import get_current_version


def run_all_stages(
    snapshot: DataFrame,
    output: str,
    embedder: Embedder,
    dim: int,
    *,
    split: str = DEFAULT_SPLIT,
    limit: int | None = None,
    test_size: int | None = None,
    k: int | None = None,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, Bundle]:
    """Prepare, embed, publish and search a snapshot; return the dataset and its ground truth.

    A restart skips completed stages and, within the embedding stage, chunks already written.
    It fails if a completed stage used different settings, since that output would be stale.
    """
    spark = snapshot.sparkSession
    corpus_path = f"{output}/corpus"
    ground_truth_path = f"{output}/ground_truth"

    if not _is_stage_complete(spark, corpus_path, {"split": split, "limit": limit}):
        write_corpus(snapshot, corpus_path, split, limit)

    dataset = build_variants(
        read_corpus(spark, corpus_path), f"{output}/datasets", embedder, [dim]
    )[dim]

    search_kwargs = {"test_size": test_size, "k": k, "seed": seed}
    settings = {"model": embedder.model.name, "dim": dim, **search_kwargs}
    if not _is_stage_complete(spark, ground_truth_path, settings):
        build_ground_truth(
            dataset, ground_truth_path, dim, settings=settings, **search_kwargs
        )
    return dataset, Bundle.open(spark, ground_truth_path)


def _is_stage_complete(spark: SparkSession, root: str, settings: dict) -> bool:
    """Return whether a stage has committed output; raise if it was built with other settings."""
    if (folder := get_current_version(spark, root)) is not None:
        folders.validate_settings(spark, folder, settings)
    return folder is not None
