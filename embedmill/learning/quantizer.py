"""Product quantization (PQ), which encodes each block (subvector) of a vector as one byte."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from embedmill.batches import to_matrix
from embedmill.functions.geometry import row_dots, sum_by_label, tiles, normalize_rows
from embedmill.functions.vectors import map_vectors
from embedmill.learning.passes import cached_unit_vectors, small_table, sum_over_vectors
from embedmill.operators.split import DEFAULT_SEED, SeededOrder
from embedmill.search.metrics import Cosine

N_CODEWORDS = 256
N_INIT_CANDIDATES = 8 * N_CODEWORDS
MAX_ITERATIONS = 20
# Training stops early once an iteration reduces the error by less than this fraction.
MIN_IMPROVEMENT = 0.01
# Training rounds values to multiples of 2 ** -16. Their sums and products are exact in float64,
# so the codebooks do not depend on partitioning or on the order in which tasks finish.
FIXED_POINT_SCALE = 2.0**16


@dataclass(frozen=True)
class Codebooks:
    """`codewords[b, c]` is the codeword for code c in block b. Code 0 is always all zeros."""

    codewords: np.ndarray

    @property
    def dim(self) -> int:
        """The dimension of a decoded vector."""
        return self.codewords.shape[0] * self.codewords.shape[2]

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the code of the nearest codeword for each vector and block."""
        codes = []
        for codebook, block in zip(
            self.codewords, np.hsplit(unit_vectors, len(self.codewords))
        ):
            # The nearest codeword c maximizes x.c - c.c / 2; the ones column adds the second term.
            weights = np.vstack([codebook.T, -row_dots(codebook, codebook) / 2])
            augmented = np.column_stack([block, np.ones(len(block))])
            codes.append(
                np.concatenate(
                    [(tile @ weights).argmax(1) for tile in tiles(augmented)]
                )
            )
        return np.column_stack(codes).astype(np.uint8)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Reconstruct a vector from each row of codes by concatenating its codewords."""
        return self.codewords[np.arange(len(self.codewords)), codes].reshape(
            len(codes), -1
        )

    def compress(self, vectors: DataFrame) -> DataFrame:
        """L2-normalize each usable `embedding` and replace it with its binary `codes`."""
        codes = map_vectors(
            lambda matrix: self.encode(normalize_rows(matrix)), "binary"
        )
        return vectors.withColumn("codes", codes).drop("embedding")

    def expand(self, encoded: DataFrame) -> DataFrame:
        """Convert binary `codes` to integer arrays and add the reconstructed vector, `decoded`."""
        int_codes = map_vectors(
            lambda codes: codes.astype(np.int32), "array<int>", "codes", np.uint8
        )
        decoded = map_vectors(self.decode, "array<double>", "codes", np.uint8)
        return encoded.withColumns({"codes": int_codes, "decoded": decoded})

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per `block` and `code`, with its `codeword`."""
        codewords = self.codewords.reshape(-1, self.codewords.shape[2])
        blocks, codes = np.divmod(
            np.arange(len(codewords), dtype=np.int32), N_CODEWORDS
        )
        return small_table(spark, block=blocks, code=codes, codeword=codewords)

    @classmethod
    def from_table(cls, table: DataFrame) -> "Codebooks":
        """Load codebooks from a DataFrame produced by `to_table`."""
        arrow_table = table.toArrow().sort_by(
            [("block", "ascending"), ("code", "ascending")]
        )
        codewords = to_matrix(arrow_table["codeword"])
        return cls(codewords.reshape(-1, N_CODEWORDS, codewords.shape[1]))


@dataclass(frozen=True)
class AsymmetricCosine(Cosine):
    """Cosine distance between an unquantized query and a vector reconstructed from its codes."""

    codebooks: Codebooks

    def rows(self, batch: pa.RecordBatch) -> np.ndarray:
        """Decode and L2-normalize a batch whose `embedding` column holds PQ codes."""
        return normalize_rows(
            self.codebooks.decode(to_matrix(batch["embedding"], np.uint8))
        )


def train_codebooks(
    vectors: DataFrame,
    dim: int,
    n_blocks: int,
    *,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = DEFAULT_SEED,
) -> Codebooks:
    """Run k-means on every block of all usable vectors at once, one pass for each iteration."""
    if n_blocks < 1 or dim % n_blocks:
        raise ValueError(f"{dim} elements cannot be cut into {n_blocks} equal blocks")
    error = np.inf
    stats_shape = (n_blocks, N_CODEWORDS, dim // n_blocks + 2)
    with cached_unit_vectors(vectors) as unit_vectors:
        candidates = (
            SeededOrder(unit_vectors, seed=seed)
            .head(unit_vectors, N_INIT_CANDIDATES)
            .toArrow()
        )
        codewords = _init_codewords(
            to_matrix(candidates["embedding"]).reshape(-1, dim), n_blocks
        )
        for _ in range(max_iterations):
            totals = sum_over_vectors(
                unit_vectors,
                partial(_compute_codeword_stats, codewords=codewords),
                stats_shape,
            )
            sums, counts, sum_squares = np.split(totals, [-2, -1], axis=2)
            means = sums / np.maximum(counts, 1)
            codewords = np.where(counts > 0, _round_to_fixed_point(means), codewords)
            codewords[:, 0] = 0.0
            prev_error, error = error, sum_squares.sum() - np.sum(counts * means**2)
            if error <= 0 or error >= prev_error * (1 - MIN_IMPROVEMENT):
                break
    return Codebooks(codewords)


def _init_codewords(candidates: np.ndarray, n_blocks: int) -> np.ndarray:
    """Initialize each codebook from the first distinct subvectors to avoid duplicate codewords."""
    codewords = np.zeros((n_blocks, N_CODEWORDS, candidates.shape[1] // n_blocks))
    for codebook, block in zip(
        codewords, np.hsplit(_round_to_fixed_point(candidates), n_blocks)
    ):
        distinct = block[np.sort(np.unique(block, axis=0, return_index=True)[1])][
            : N_CODEWORDS - 1
        ]
        codebook[1 : len(distinct) + 1] = distinct
    return codewords


def _compute_codeword_stats(
    unit_vectors: np.ndarray, codewords: np.ndarray
) -> np.ndarray:
    """Return the sum, count and sum of squares of the subvectors assigned to each codeword."""
    n_blocks, n_codes, block_dim = codewords.shape
    rounded = _round_to_fixed_point(unit_vectors)
    labels = (
        Codebooks(codewords).encode(rounded) + np.arange(n_blocks) * n_codes
    ).ravel()
    blocks = rounded.reshape(-1, block_dim)
    stats = np.column_stack(
        [blocks, np.ones(len(blocks)), _round_to_fixed_point(row_dots(blocks, blocks))]
    )
    return sum_by_label(stats, labels, n_blocks * n_codes).reshape(
        n_blocks, n_codes, -1
    )


def _round_to_fixed_point(values: np.ndarray) -> np.ndarray:
    return np.rint(values * FIXED_POINT_SCALE) / FIXED_POINT_SCALE
