"""Product quantization with one byte per subvector and codebooks trained on the full dataset.

Vectors are converted to fixed-point integers and split into equal subvectors (parts). Each subspace
has its own codebook, trained with Lloyd's algorithm. A tree is built once for each block of
subvectors and stored. Each iteration traverses every tree against a tree of the centroids
(`dual_tree`) and shuffles only sums and counts. Only the means are rounded, so the result does not
depend on partitioning.
"""

import hashlib
import math
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embedmill.batches import (
    add_columns,
    build_list_array,
    slice_batch,
    to_blobs,
    to_matrix,
)
from embedmill.functions.vectors import is_finite
from embedmill.llm.dual_tree import BoxTree, CodebookTree
from embedmill.llm.fitting import cache_per_worker
from embedmill.operators.joins import lookup_join
from embedmill.scratch import stage
from embedmill.sizing import MIB, broadcast_if_small, repartition_if_small
from embedmill.sources import folders
from embedmill.sources.versions import require_version, write_table

LEAF_ROWS = 16
BLOCK_BYTES = 4 * MIB
# Arbitrary-precision sums are shuffled as digits of this many bits, so Spark's sum cannot overflow.
DIGIT_BITS = 32


@dataclass(frozen=True)
class FixedPointQuantizer:
    """Converts vectors to `n_parts` subvectors of `width` integers, mapping x to floor(scale * x).

    Shorter vectors are zero-padded. Components may have any finite magnitude.
    """

    scale: int
    n_parts: int
    width: int

    @property
    def block_rows(self) -> int:
        """The maximum number of vectors per tree."""
        return max(1, BLOCK_BYTES // (8 * self.n_parts * self.width))

    def parts(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return the fixed-point subvectors as an array of shape (n_parts, n_vectors, width)."""
        lengths = pc.list_value_length(vectors).to_numpy()
        dim = self.n_parts * self.width
        if np.any(lengths > dim):
            raise ValueError(f"the codebooks were learnt for at most {dim} components")
        matrix = np.zeros((len(vectors), dim))
        matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
        needs_bigint = np.abs(matrix) >= 2**53 / self.scale
        integers = np.floor(np.where(needs_bigint, 0, matrix) * self.scale).astype(
            np.int64
        )
        if needs_bigint.any():
            integers = integers.astype(object)
            integers[needs_bigint] = [
                math.floor(Fraction(x) * self.scale) for x in matrix[needs_bigint]
            ]
        return integers.reshape(len(vectors), self.n_parts, self.width).swapaxes(0, 1)


@dataclass(frozen=True)
class VectorCoder:
    """A product quantizer, made of a fixed-point quantizer (`lattice`) and its `codebooks`.

    `codebooks` is an array of Python integers with shape (n_parts, n_entries, width).
    """

    lattice: FixedPointQuantizer
    codebooks: np.ndarray

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        *,
        n_parts: int = 8,
        n_entries: int = 16,
        iterations: int = 6,
        scale: int = 4096,
    ) -> "VectorCoder":
        """Train codebooks on all rows whose `embedding` is non-null and has only finite components.

        Centroids are initialized from the rows with the smallest ids, with ties broken by vector
        and null ids last. With fewer than `n_entries` rows the codebooks are smaller. Rows are not
        deduplicated. Each iteration moves every centroid to the mean of its assigned subvectors,
        rounded down, and leaves centroids of empty clusters unchanged. Training stops early once
        no centroid moves.
        """
        if not 0 < n_entries <= 256 or n_parts < 1 or scale < 1:
            raise ValueError(
                "a code needs a part, 1 to 256 entries and a positive scale"
            )
        rows = _filter_encodable_vectors(vectors, ["vec_id"])
        max_dim = rows.agg(F.max(F.size("embedding"))).first()[0] or 1
        quantizer = FixedPointQuantizer(scale, n_parts, math.ceil(max_dim / n_parts))
        seed_rows = (
            rows.orderBy(F.asc_nulls_last("vec_id"), "embedding")
            .limit(n_entries)
            .toArrow()
        )
        coder = cls(quantizer, quantizer.parts(seed_rows["embedding"]).astype(object))
        if len(seed_rows) and iterations:
            trees = stage(_build_trees(repartition_if_small(rows, "vec_id"), quantizer))
            for _ in range(iterations):
                previous, coder = coder, coder._improved(trees)
                if np.array_equal(coder.codebooks, previous.codebooks):
                    break
        return coder

    @property
    def digest(self) -> str:
        """The SHA-256 of all codebook values, formatted as comma-separated decimal integers."""
        return hashlib.sha256(
            ",".join(map(str, self.codebooks.ravel())).encode()
        ).hexdigest()

    def encode(
        self, vectors: DataFrame, keep: Sequence[str] = ("vec_id",)
    ) -> DataFrame:
        """Return the `keep` columns, the binary `code` and its squared `error` in fixed-point units.

        Each subvector is assigned to its nearest centroid, with ties broken by the lower index.
        Rows whose vector is null or has a null or non-finite component are dropped; all others are
        encoded, including duplicates. An error that overflows 64 bits is null, but the code is
        still exact. Output columns replace any `keep` columns with the same name.
        """
        passthrough_cols = [
            name for name in keep if name not in ("embedding", "code", "error")
        ]
        quantizer = self.lattice
        codebooks = self.codebooks
        get_codebook_trees = cache_per_worker(
            vectors.sparkSession, lambda: list(map(CodebookTree, codebooks))
        )

        def encode_batch(batch: pa.RecordBatch) -> list:
            pairs = zip(get_codebook_trees(), quantizer.parts(batch["embedding"]))
            codes, errors = zip(
                *(tree.quantize(subvectors, LEAF_ROWS) for tree, subvectors in pairs)
            )
            code = to_blobs(np.column_stack(codes).astype(np.uint8))
            error = sum(errors)
            return [code, np.where(error < 2**63, error, None)]

        return add_columns(
            repartition_if_small(
                _filter_encodable_vectors(vectors, passthrough_cols), *passthrough_cols
            ),
            encode_batch,
            "code binary, error bigint",
            consumes=[] if "embedding" in keep else ["embedding"],
            batch_rows=lambda _: quantizer.block_rows,
        )

    def decode(self, codes: DataFrame) -> DataFrame:
        """Replace each row's `code` with the `embedding` reconstructed from its centroids.

        Each component is decoded to the midpoint of its fixed-point interval. A null code decodes
        to a null vector. A code with the wrong length or an out-of-range index raises an error.
        """
        n_parts, n_entries, width = self.codebooks.shape
        centroids = ((2 * self.codebooks + 1) / (2 * self.lattice.scale)).astype(float)
        get_centroids = cache_per_worker(codes.sparkSession, lambda: centroids)

        def decode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
            non_null_codes = batch["code"].drop_null()
            is_null = batch["code"].is_null()
            if np.any(pc.binary_length(non_null_codes).to_numpy() != n_parts):
                raise ValueError(
                    f"these codebooks decode only codes of {n_parts} bytes"
                )
            centroid_ids = (
                to_matrix(non_null_codes, np.uint8).astype(int).reshape(-1, n_parts)
            )
            if np.any(centroid_ids >= n_entries):
                raise ValueError(
                    f"these codebooks decode only indexes below {n_entries}"
                )
            values = pa.array(get_centroids()[np.arange(n_parts), centroid_ids].ravel())
            return [
                build_list_array(values, np.where(is_null, 0, n_parts * width), is_null)
            ]

        added_schema = "embedding array<double>"
        return add_columns(
            codes, decode_batch, added_schema, consumes=["code", "embedding"]
        )

    def _improved(self, trees: DataFrame) -> "VectorCoder":
        """Run one Lloyd iteration. Each task emits only a codebook-sized partial aggregate."""
        codebooks = self.codebooks
        shape = np.add(self.codebooks.shape, [0, 0, 1])
        get_codebook_trees = cache_per_worker(
            trees.sparkSession, lambda: list(map(CodebookTree, codebooks))
        )

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(shape, object)
            for batch in batches:
                for part, serialized in zip(batch["part"].to_pylist(), batch["tree"]):
                    tree = BoxTree(*pickle.loads(serialized.as_buffer()))
                    totals[part] += (
                        get_codebook_trees()[part].assign(tree).totals(tree, shape[1])
                    )
            yield from _split_into_digits(totals.ravel())

        partial_sums = trees.mapInArrow(
            aggregate_partition, "cell bigint, shift bigint, digit bigint"
        )
        digit_sums = partial_sums.groupBy("cell", "shift").agg(F.sum("digit")).toArrow()
        cells, shifts, digits = (column.to_numpy() for column in digit_sums.columns)
        totals = np.zeros(shape, object)
        np.add.at(totals.ravel(), cells, digits.astype(object) << shifts)
        sums, counts = totals[..., :-1], totals[..., -1:]
        return VectorCoder(
            self.lattice, np.where(counts, sums // np.maximum(counts, 1), codebooks)
        )


def write_codes(codes: DataFrame, coder: VectorCoder, root: str) -> DataFrame:
    """Overwrite the table at `root` with the codes and their codebooks; return the written rows.

    Both are committed atomically, so readers never decode new codes with stale codebooks.
    """
    settings = {
        "lattice": asdict(coder.lattice),
        "codebooks": coder.codebooks.tolist(),
        "sha256": coder.digest,
    }
    return write_table(codes, root, settings=settings)


def read_codes(spark: SparkSession, root: str) -> tuple[DataFrame, VectorCoder]:
    """Load the codes and coder saved by `write_codes`. The coder can also encode new vectors."""
    folder = require_version(spark, root)
    settings = folders.read_settings(spark, folder)
    if "codebooks" not in settings:
        raise ValueError(f"{folder} holds no codebooks")
    quantizer = FixedPointQuantizer(**settings["lattice"])
    codebooks = np.array(settings["codebooks"], object)
    coder = VectorCoder(
        quantizer, codebooks.reshape(quantizer.n_parts, -1, quantizer.width)
    )
    if coder.digest != settings["sha256"]:
        raise ValueError(f"the codebooks in {folder} are damaged")
    return spark.read.parquet(folder), coder


def with_group_errors(codes: DataFrame, group_col: str, output_col: str) -> DataFrame:
    """Add `output_col` with the sum of `error` per `group_col`; null keys form one group.

    The sum is null if it overflows 64 bits or any error is null. `codes` must have a `vec_id`.
    """
    # Wrap the join key in a struct to make the join null-safe.
    keyed = stage(codes).withColumn("_group", F.struct(group_col))
    total = F.sum(F.col("error").cast("decimal(38)")).try_cast("bigint")
    total = F.when(F.every(F.isnotnull("error")), total)
    totals = broadcast_if_small(keyed.groupBy("_group").agg(total.alias(output_col)))
    return lookup_join(keyed, totals, ["_group"], salt_by=["vec_id"]).drop("_group")


def _filter_encodable_vectors(vectors: DataFrame, keep: Sequence[str]) -> DataFrame:
    return vectors.select(*keep, F.col("embedding").cast("array<double>")).filter(
        is_finite()
    )


def _split_into_digits(totals: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Split each Python integer into signed terms `digit << shift`, keyed by its index (`cell`)."""
    for shift in count(0, DIGIT_BITS):
        high_bits = np.abs(totals) >> shift
        if not len(cells := np.flatnonzero(high_bits)):
            return
        digits = (np.sign(totals) * (high_bits % 2**DIGIT_BITS))[cells].astype(np.int64)
        yield pa.record_batch(
            {"cell": cells, "shift": np.full(len(cells), shift), "digit": digits}
        )


def _build_trees(rows: DataFrame, quantizer: FixedPointQuantizer) -> DataFrame:
    """Return a pickled `tree` for each block of vectors and each subspace (`part`)."""

    def build_partition_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            block
            for batch in batches
            for block in slice_batch(batch, quantizer.block_rows)
        ):
            trees = (
                BoxTree.build(subvectors, LEAF_ROWS)
                for subvectors in quantizer.parts(block["embedding"])
            )
            serialized = [pickle.dumps(tuple(tree)) for tree in trees]
            yield pa.record_batch(
                {"part": range(quantizer.n_parts), "tree": serialized}
            )

    return rows.select("embedding").mapInArrow(
        build_partition_trees, "part bigint, tree binary"
    )
