"""Latent semantic analysis (LSA): an embedding model trained on the corpus itself.

Words are hashed once into a fixed number of features (the hashing trick). Spark then repeatedly
multiplies the weighted feature matrix by a small, randomly initialized basis until it spans the
top singular vectors (randomized subspace iteration). The model stores one vector per observed
feature, so its size is bounded without dropping any words.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embedmill.batches import add_columns, build_list_array, to_blobs, to_matrix
from embedmill.functions.geometry import normalize_rows
from embedmill.learning.passes import small_table
from embedmill.models import Request
from embedmill.operators.split import DEFAULT_SEED
from embedmill.scratch import materialize

WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
N_FEATURES = 65_536
FEATURES_PER_GROUP = 512
N_OVERSAMPLES = 16
POWER_ITERATIONS = 3
MODEL_SCHEMA = "n_features bigint, feature bigint, vector array<double>"


@dataclass(frozen=True)
class TextModel:
    """Embeds a text as the L2-normalized sum of its feature vectors, or zero if none is known."""

    n_features: int
    features: np.ndarray
    vectors: np.ndarray
    name: str = "lsa"

    def embed(self, request: Request) -> np.ndarray:
        """Embed the inputs using the first `request.dim` components, the most informative ones."""
        if len(self.features) == 0:
            return np.zeros((len(request.inputs), request.dim))
        if request.dim > self.vectors.shape[1]:
            raise ValueError(f"the model has only {self.vectors.shape[1]} dimensions")
        text_indices, features = _hash_word_features(
            pa.array(request.inputs, pa.string()), self.n_features
        )
        rows = np.searchsorted(self.features, features)
        is_known = self.features.take(rows, mode="clip") == features
        truncated = self.vectors[:, : request.dim]
        return normalize_rows(
            _scatter_add_rows(
                truncated, rows[is_known], text_indices[is_known], len(request.inputs)
            )
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with `MODEL_SCHEMA` and one row per feature."""
        n_features = np.full(len(self.features), self.n_features)
        return small_table(
            spark, n_features=n_features, feature=self.features, vector=self.vectors
        )

    @classmethod
    def from_table(cls, table: DataFrame, name: str) -> "TextModel":
        """Load a model from a DataFrame produced by `to_table`."""
        arrow_table = table.toArrow().sort_by("feature")
        vectors = np.asfortranarray(to_matrix(arrow_table["vector"]))
        n_features = pc.max(arrow_table["n_features"]).as_py() or N_FEATURES
        return cls(n_features, arrow_table["feature"].to_numpy(), vectors, name)


def train_text_model(
    texts: DataFrame, dim: int, n_features: int = N_FEATURES, seed: int = DEFAULT_SEED
) -> TextModel:
    """Train a `dim`-dimensional model on the `input` column, which must not contain nulls.

    More features mean fewer hash collisions, but training broadcasts `8 * (dim + 16)` bytes each.
    """

    def hash_words(batch: pa.RecordBatch) -> list[pa.Array]:
        text_indices, features = _hash_word_features(batch["input"], n_features)
        return [
            build_list_array(
                pa.array(features), np.bincount(text_indices, minlength=len(batch))
            )
        ]

    with_features = add_columns(
        texts.select("input"), hash_words, "words array<int>", consumes=["input"]
    )
    hashed = materialize(with_features)
    counts = (
        hashed.select(F.explode("words").alias("feature")).groupBy("feature").count()
    )
    features, doc_freqs = (
        np.array(c, np.int64) for c in counts.toArrow().sort_by("feature").columns
    )
    vectors = np.zeros((len(features), dim), order="F")
    if len(features) == 0:
        return TextModel(n_features, features, vectors)
    weights = np.log((hashed.count() + 1) / doc_freqs) ** 2

    shape = (len(features), min(len(features), dim + N_OVERSAMPLES))
    basis = np.random.default_rng(seed).standard_normal(shape)
    for _ in range(POWER_ITERATIONS):
        product = _gram_product(hashed, features, weights, basis)
        basis, singular_values, _ = np.linalg.svd(product, full_matrices=False)
    components = (basis * np.sqrt(singular_values))[:, :dim]
    vectors[:, : components.shape[1]] = components * weights[:, None]
    return TextModel(n_features, features, vectors)


def _gram_product(
    hashed: DataFrame, features: np.ndarray, weights: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Return `A.T @ A @ basis`, where A is the weighted document-term matrix with unit-norm rows.

    Each batch emits partial sums only for the features it contains; Spark sums them by feature.
    """
    weighted_basis = np.asfortranarray(basis * weights[:, None])
    width = basis.shape[1]
    broadcast = hashed.sparkSession.sparkContext.broadcast(
        (features, weights, weighted_basis)
    )

    def multiply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_features, feature_weights, matrix = broadcast.value
        for batch in filter(len, batches):
            text_indices = pc.list_parent_indices(batch["words"]).to_numpy()
            rows = np.searchsorted(known_features, batch["words"].flatten())
            squared_norms = np.bincount(
                text_indices, feature_weights[rows] ** 2, len(batch)
            )
            projections = _scatter_add_rows(matrix, rows, text_indices, len(batch))
            projections /= np.where(squared_norms == 0, 1.0, squared_norms)[:, None]
            unique_rows, inverse = np.unique(rows, return_inverse=True)
            sums = _scatter_add_rows(
                projections, text_indices, inverse, len(unique_rows)
            )
            yield pa.record_batch({"row": unique_rows, "total": to_blobs(sums)})

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((FEATURES_PER_GROUP, width))
        for batch in batches:
            group_ids, offsets = np.divmod(batch["row"], FEATURES_PER_GROUP)
            np.add.at(totals, offsets, to_matrix(batch["total"]))
        rows = group_ids[0] * FEATURES_PER_GROUP + np.arange(FEATURES_PER_GROUP)
        yield pa.record_batch({"row": rows, "total": to_blobs(totals)})

    schema = "row bigint, total binary"
    grouped = hashed.mapInArrow(multiply_batches, schema).groupBy(
        F.expr(f"row DIV {FEATURES_PER_GROUP}")
    )
    totals = (
        grouped.applyInArrow(merge_partial_sums, schema)
        .toArrow()
        .sort_by("row")[: len(features)]
    )
    broadcast.unpersist()
    return to_matrix(totals["total"]) * weights[:, None]


def _hash_word_features(
    texts: pa.Array, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize and hash the texts into distinct (text index, feature) pairs, sorted by text."""
    tokens = pc.split_pattern_regex(pc.utf8_lower(texts), WORD_SEPARATOR_PATTERN)
    words = pc.dictionary_encode(tokens.flatten())
    hashes = [
        zlib.crc32(word) % n_features if word else -1
        for word in _as_bytes(words.dictionary)
    ]
    features = np.array(hashes, np.int64)[words.indices.to_numpy()]
    pairs = np.sort(
        (pc.list_parent_indices(tokens).to_numpy() << 32 | features)[features >= 0]
    )
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _as_bytes(words: pa.Array) -> np.ndarray:
    return words.cast(pa.binary()).to_numpy(zero_copy_only=False)


def _scatter_add_rows(
    matrix: np.ndarray, rows: np.ndarray, targets: np.ndarray, n_targets: int
) -> np.ndarray:
    """Add row `rows[i]` of the matrix to row `targets[i]` of the result, one column at a time."""
    columns = np.asfortranarray(matrix).T
    sums = [np.bincount(targets, column.take(rows), n_targets) for column in columns]
    return np.column_stack(sums).astype(np.float64, copy=False)
