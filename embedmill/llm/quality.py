"""Quality scoring by k-nearest-neighbour voting in a latent semantic analysis (LSA) space.

Each text is represented by two families of hashed features: words and word shapes. The shape
features capture all-caps text, symbol noise, lists and repeated words. TF-IDF vectors are projected
onto the top singular vectors of the labelled examples. The example vectors are broadcast and
multiplied with each batch of documents, so the neighbour search is exact and no text is shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedmill.batches import to_blobs, to_matrix
from embedmill.llm.arrays import (
    top_k_columns,
    lengths_to_offsets,
    parent_indices,
    splitmix64,
    normalize_rows,
)
from embedmill.llm.fitting import cache_per_worker, sample_labels
from embedmill.llm.texts import (
    SPACE,
    limit_arrow_batch_size,
    classify_characters,
    hash_runs,
    map_texts,
    find_runs,
    to_space_terminated_bytes,
    split_text_batches,
    sanitized_text,
)

FEATURES_PER_FAMILY = 1024
N_FEATURES = 2 * FEATURES_PER_FAMILY
BLOCK_ROWS = 512
POWER_ITERATIONS = 4
# Floating-point error in matrix products varies with batch shape; round so it cannot break ties.
COSINE_DECIMALS = 9


@dataclass(frozen=True)
class QualityModel:
    """A k-NN quality model: IDF weights, LSA components, and example vectors with their labels."""

    idf: np.ndarray
    axes: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 4096,
        n_axes: int = 64
    ) -> "QualityModel":
        """Fit the model on `labels`, where `label` is 1 for a good `doc_id` and 0 for a bad one.

        Document frequencies are computed over all of `docs`. At most `max_examples` labelled
        documents are sampled by id hash as examples; each takes 8 KiB during fitting and adds
        `n_axes` values to the model. Null labels and labels for unknown documents are ignored.
        """
        idf = _compute_idf(docs)
        sampled_labels = F.broadcast(sample_labels(docs, labels, max_examples))
        featurized = map_texts(
            docs.select("doc_id", "text").join(sampled_labels, "doc_id"),
            lambda texts: [
                to_blobs(_tf_idf(count_hashed_features(texts), idf).astype(np.float32))
            ],
            "features binary",
            keep=["doc_id", "label"],
            n_rows=BLOCK_ROWS,
        )
        deduplicated = featurized.groupBy("doc_id", "label").agg(
            F.max("features").alias("features")
        )
        table = deduplicated.toArrow().sort_by("doc_id")
        features = to_matrix(table["features"], np.float32).reshape(-1, N_FEATURES)
        components = _top_singular_vectors(features, n_axes)
        return cls(
            idf,
            components,
            normalize_rows(features @ components),
            table["label"].to_numpy(),
        )

    def score(self, docs: DataFrame, *, neighbours: int = 15) -> DataFrame:
        """Return `doc_id` and a `score` from 0 (bad) to 1 (good) per row, including duplicates.

        The score is the mean label of the nearest examples, weighted by cosine similarity; ties go
        to the example with the smaller id. Texts are never truncated. Null text or text without
        words scores 0. Text with no similar example scores 0.5, as when the model has no examples.
        """
        get_model = cache_per_worker(docs.sparkSession, lambda: self)
        return map_texts(
            docs,
            lambda texts: [get_model().vote(texts, neighbours)],
            "score double",
            n_rows=BLOCK_ROWS,
        )

    def latent_vectors(self, counts: np.ndarray) -> np.ndarray:
        """Project the output of `count_hashed_features` to unit vectors in the latent space."""
        return normalize_rows(_tf_idf(counts, self.idf) @ self.axes)

    def vote(self, texts: pa.Array, neighbours: int) -> np.ndarray:
        """Score one batch of texts."""
        counts = count_hashed_features(texts)
        similarities = self.latent_vectors(counts) @ self.examples.T
        neighbour_indices = top_k_columns(
            similarities.round(COSINE_DECIMALS, out=similarities), neighbours
        )
        weights = np.take_along_axis(similarities, neighbour_indices, axis=1).clip(
            min=0
        )
        positive_weight = (weights * self.labels[neighbour_indices]).sum(axis=1)
        total_weight = weights.sum(axis=1)
        return np.divide(
            positive_weight,
            total_weight,
            out=0.5 * counts.any(axis=1),
            where=total_weight > 0,
        )


def count_hashed_features(texts: pa.Array) -> np.ndarray:
    """Count the hashed features of each text.

    The first family contains words. The second contains word shapes (such as `Aa,` for "Hello,"),
    each combined with whether the word repeats the previous one, as well as shape bigrams.
    """
    data, offsets = to_space_terminated_bytes(texts)
    char_classes = classify_characters(data)
    word_starts, word_lengths, n_words = find_runs(char_classes != SPACE, offsets)
    lowercased, _ = to_space_terminated_bytes(pc.ascii_lower(texts))
    word_hashes = hash_runs(lowercased, word_starts, word_lengths)

    run_starts = np.flatnonzero(char_classes != np.roll(char_classes, 1))
    run_classes = char_classes[run_starts]
    shape_starts, shape_lengths, _ = find_runs(
        run_classes != SPACE, np.searchsorted(run_starts, offsets)
    )
    shape_hashes = hash_runs(run_classes, shape_starts, shape_lengths)

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[lengths_to_offsets(n_words)[:-1][n_words > 0]] = 0
        return shifted

    shape_unigrams = splitmix64(shape_hashes + (word_hashes == lag(word_hashes)))
    shape_bigrams = splitmix64(shape_hashes + 3 * lag(shape_hashes))
    row_offsets = parent_indices(n_words) * N_FEATURES
    flat_indices = [
        row_offsets
        + family * FEATURES_PER_FAMILY
        + (hashes % FEATURES_PER_FAMILY).view(np.int64)
        for family, hashes in (
            (0, word_hashes),
            (1, shape_unigrams),
            (1, shape_bigrams),
        )
    ]
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) * N_FEATURES
    )
    return counts.reshape(len(texts), N_FEATURES)


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF, normalized per family so neither text length nor one family dominates."""
    families = (np.sqrt(counts) * idf).reshape(len(counts), 2, FEATURES_PER_FAMILY)
    return normalize_rows(families).reshape(counts.shape)


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute smoothed IDF weights; an extra sentinel feature holds the total document count."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_docs = np.zeros(N_FEATURES + 1, np.int64)
        for batch in split_text_batches(batches, n_rows=BLOCK_ROWS):
            n_docs += np.append(
                np.count_nonzero(count_hashed_features(batch["text"]), axis=0),
                len(batch),
            )
        yield pa.record_batch({"feature": np.arange(len(n_docs)), "n_docs": n_docs})

    texts = limit_arrow_batch_size(docs).select(sanitized_text())
    partial_counts = texts.mapInArrow(
        count_doc_frequencies, "feature bigint, n_docs bigint"
    )
    total_counts = (
        partial_counts.groupBy("feature").agg(F.sum("n_docs").alias("n_docs")).toArrow()
    )
    n_docs = np.bincount(
        total_counts["feature"], total_counts["n_docs"], N_FEATURES + 1
    )
    return 1 + np.log((1 + n_docs[-1]) / (1 + n_docs[:-1]))


def _top_singular_vectors(features: np.ndarray, n_axes: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using randomized subspace iteration."""
    if not features.any():
        return np.zeros((N_FEATURES, 1))
    subspace = np.random.default_rng(0).standard_normal(
        (N_FEATURES, n_axes + 8), np.float32
    )
    for _ in range(POWER_ITERATIONS):
        subspace = features.T @ np.linalg.qr(features @ subspace).Q
    components, singular_values, _ = np.linalg.svd(
        subspace.astype(np.float64), full_matrices=False
    )
    return components[:, singular_values > 1e-4 * singular_values[0]][:, :n_axes]
