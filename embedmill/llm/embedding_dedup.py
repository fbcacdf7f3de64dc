"""Near-duplicate embedding detection within spherical k-means cells (Abbas et al., 2023).

Exact duplicates are detected by their 128-bit digests alone, and only one copy is compared. Distinct
vectors are stored once, in single precision if that is lossless. Each is assigned to its few nearest
cells, because near-duplicates may fall on opposite sides of a cell boundary; the number of cells is
calibrated on pairs exactly at the threshold. If one sample cannot produce enough cells, each large
cell is split by its own k-means, so cell size stays stable as the data grows. All pairwise cosine
similarities within a cell are computed in blocks. Cells that remain oversized because of a dense
cluster are handled by `tiles`.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedmill.batches import add_columns, build_list_array, to_blobs, to_matrix
from embedmill.functions.vectors import vector_digest
from embedmill.llm.arrays import normalize_rows
from embedmill.llm.fitting import bounded_sample, hash_uniform, cache_per_worker
from embedmill.llm.kmeans_tree import KMeansTree
from embedmill.llm.tiles import link_groups
from embedmill.llm.vectors import (
    SAMPLE_BYTES,
    VectorSet,
    l2_normalize,
    deduplicate_by_vec_id,
)
from embedmill.operators.joins import lookup_join
from embedmill.scratch import stage
from embedmill.sizing import MIB, broadcast_if_small

BRANCHING = 256
BLOCK_ROWS = 4096
BLOCK_BYTES = 32 * MIB
PRODUCT_ROWS = 256
CALIBRATION_PAIRS = 2048
# A cell larger than this multiple of `cell_rows` is split again and its vectors are reassigned.
OVERSIZE = 32


def cluster_duplicate_embeddings(
    vectors: DataFrame,
    *,
    threshold: float = 0.95,
    recall: float = 0.995,
    cell_rows: int = 512,
    sample_bytes: int = SAMPLE_BYTES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row with a non-null id.

    Two vectors are linked if their double-precision cosine similarity is at least `threshold`.
    `component_id` is the smallest id in the connected component, and that row is marked `kept`. A
    pair at the threshold is found with probability `recall`, closer pairs with higher probability,
    and exact duplicates always. Cells of about `cell_rows` rows are fitted on samples of up to about
    `sample_bytes`, and all rows are then assigned to them.

    A vector that is null or zero, or has a null or non-finite element, has no links and is kept.
    Shorter vectors are zero-padded. Rows that share an id are represented by their greatest vector
    and all receive its result. `block_rows` controls task size and does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    valid_vectors = VectorSet.of(vectors)
    rows = _deduplicate_by_id(valid_vectors.rows, vectors).withColumn(
        "digest", vector_digest()
    )
    fits_float32 = F.col("embedding") == F.col("embedding").cast("array<float>").cast(
        "array<double>"
    )
    digests = stage(rows.select("vec_id", "digest", fits_float32.alias("is_single")))
    all_fit_float32 = digests.filter("NOT is_single").isEmpty()
    rule = _CosineRule(threshold, np.float32 if all_fit_float32 else np.float64)
    config = CellConfig(
        threshold, recall, cell_rows, max(1, sample_bytes // (8 * valid_vectors.dim))
    )
    partitioner = config.fit(
        l2_normalize(valid_vectors.sample(sample_bytes)), valid_vectors.n_rows
    )
    get_partitioner = cache_per_worker(vectors.sparkSession, lambda: partitioner)

    def assign_cells(batch: pa.RecordBatch) -> list[pa.Array]:
        payloads = to_blobs(to_matrix(batch["embedding"]).astype(rule.blob_type))
        rows, cell_ids = get_partitioner().deal(rule.units(payloads))
        return [build_list_array(pa.array(cell_ids), np.bincount(rows)), payloads]

    digest_groups = digests.groupBy("digest").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("n")
    )
    exact_duplicates = broadcast_if_small(digest_groups.filter("n > 1"))

    def add_node_id(df: DataFrame) -> DataFrame:
        joined = lookup_join(
            df, exact_duplicates, ["digest"], salt_by=["vec_id"], how="left"
        )
        return joined.withColumn("node", F.coalesce("first", "vec_id"))

    distinct = add_node_id(rows).filter("node = vec_id")
    distinct = distinct.selectExpr(
        "node", "coalesce(n, 1) AS copies", "1 AS weight", "embedding"
    )
    assignment_schema = "groups array<bigint>, payload binary"
    members = stage(
        add_columns(distinct, assign_cells, assignment_schema, consumes=["embedding"])
    )
    while (reassigned := _split_oversized_cells(members, config, rule)) is not None:
        members = reassigned
    block_rows = max(1, min(block_rows, BLOCK_BYTES // (8 * valid_vectors.dim)))
    links = broadcast_if_small(link_groups(members, rule, block_rows, block_rows))
    clustered = lookup_join(
        add_node_id(digests), links, ["node"], salt_by=["vec_id"], how="left"
    )
    all_ids = vectors.select(F.col("vec_id").cast("bigint")).filter(
        "vec_id IS NOT NULL"
    )
    return all_ids.join(clustered, "vec_id", "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) + coalesce(n - 1, 0) AS n_links",
        "coalesce(component, node, vec_id) AS component_id",
        "coalesce(component, node, vec_id) = vec_id AS kept",
    )


def estimate_link_recall(
    vectors: DataFrame,
    clusters: DataFrame,
    *,
    threshold: float = 0.95,
    n_trials: int = 1024,
) -> float:
    """Estimate the link recall of `clusters` against a brute-force search for sampled vectors."""
    valid_vectors = VectorSet.of(vectors)
    rows = deduplicate_by_vec_id(valid_vectors.rows)
    queries = stage(
        bounded_sample(rows, "vec_id", n_trials, valid_vectors.n_rows, seed=1)
    )
    query_vectors = l2_normalize(
        to_matrix(queries.toArrow()["embedding"]).reshape(-1, valid_vectors.dim)
    )
    get_query_vectors = cache_per_worker(vectors.sparkSession, lambda: query_vectors)

    def count_links(batch: pa.RecordBatch) -> list[np.ndarray]:
        cosines = l2_normalize(to_matrix(batch["embedding"])) @ get_query_vectors().T
        return [np.count_nonzero(cosines >= threshold, axis=1)]

    expected = add_columns(
        rows, count_links, "n_links bigint", batch_rows=lambda _: PRODUCT_ROWS
    )
    found = clusters.join(F.broadcast(queries.select("vec_id")), "vec_id").distinct()
    n_expected, n_found = (
        df.agg(F.sum("n_links")).first()[0] or 0 for df in (expected, found)
    )
    return (
        n_found / (n_expected - len(query_vectors))
        if n_expected > len(query_vectors)
        else 1.0
    )


@dataclass(frozen=True)
class CellPartitioner:
    """Assigns each vector to its `per_vector` nearest cells, the leaves of a k-means tree."""

    tree: KMeansTree
    per_vector: int

    def deal(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cell assignments as parallel arrays of row indices and cell ids."""
        return self.tree.nearest_leaves(unit_vectors, self.per_vector)


@dataclass(frozen=True)
class CellConfig:
    """Similarity threshold, target recall, cell size and sample size for fitting cells."""

    threshold: float
    recall: float
    cell_rows: int
    sample_rows: int

    def fit(self, sample: np.ndarray, n_rows: int) -> CellPartitioner:
        """Cluster a sample drawn from `n_rows` rows and calibrate the number of cells per vector.

        That number is increased until a `recall` fraction of random pairs at the threshold share
        a cell.
        """
        # Calibrate on held-out vectors, since training vectors are biased toward their centroids.
        holdout, training = np.split(sample, [min(CALIBRATION_PAIRS, len(sample) // 3)])
        leaf_rows = self.cell_rows * len(training) / max(1, n_rows)
        tree = KMeansTree(training, leaf_rows, BRANCHING, separation=self.threshold**2)
        noise = np.random.default_rng(0).standard_normal(holdout.shape)
        orthogonal = normalize_rows(
            noise - holdout * (noise * holdout).sum(axis=1, keepdims=True)
        )
        neighbors = (
            self.threshold * holdout + math.sqrt(1 - self.threshold**2) * orthogonal
        )
        for partitioner in (
            CellPartitioner(tree, n) for n in range(1, tree.n_leaves + 1)
        ):
            row_cell_keys = (
                rows * tree.n_leaves + cell_ids
                for rows, cell_ids in map(partitioner.deal, (holdout, neighbors))
            )
            if len(
                np.unique(np.intersect1d(*row_cell_keys) // tree.n_leaves)
            ) >= self.recall * len(holdout):
                break
        return partitioner


def _deduplicate_by_id(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Apply `deduplicate_by_vec_id`, shuffling only the vectors whose id is duplicated in `ids`."""
    duplicate_ids = broadcast_if_small(
        ids.groupBy("vec_id").count().filter("count > 1")
    )
    if duplicate_ids.isEmpty():
        return rows
    duplicate_rows, unique_rows = (
        rows.join(duplicate_ids, "vec_id", how) for how in ("left_semi", "left_anti")
    )
    return unique_rows.union(deduplicate_by_vec_id(duplicate_rows))


def _split_oversized_cells(
    members: DataFrame, config: CellConfig, rule: "_CosineRule"
) -> DataFrame | None:
    """Split each oversized cell with its own k-means, or return None if no cell benefits."""
    assignments = members.select("node", "payload", F.explode("groups").alias("cell"))
    cell_sizes = assignments.groupBy("cell").agg(F.count("*").alias("n_rows"))
    oversized_cells = broadcast_if_small(
        cell_sizes.filter(F.col("n_rows") > OVERSIZE * config.cell_rows)
    )
    if oversized_cells.isEmpty():
        return None

    def fit_partitioner(cell_sample: pa.Table) -> pa.Table:
        sample = rule.units(cell_sample.sort_by("ticket")["payload"])
        partitioner = config.fit(sample, cell_sample["n_rows"][0].as_py())
        halves_comparisons = (
            2 * np.sum(np.bincount(partitioner.deal(sample)[1]) ** 2) < len(sample) ** 2
        )
        cell_info = cell_sample.select(["cell", "n_rows"])[:1]
        return cell_info.append_column("cells", [[cloudpickle.dumps(partitioner)]])[
            : int(halves_comparisons)
        ]

    def assign_subcells(chunk: pa.Table, models: pa.Table) -> pa.Table:
        rows, leaves = pickle.loads(models["cells"][0].as_py()).deal(
            rule.units(chunk["payload"])
        )
        return chunk.select(["node", "cell"]).take(rows).append_column("leaf", [leaves])

    oversized_members = lookup_join(
        assignments, oversized_cells, ["cell"], salt_by=["node"]
    )
    hashed = oversized_members.withColumn("ticket", F.xxhash64("node", "cell"))
    samples = hashed.filter(
        hash_uniform("ticket") * F.col("n_rows") < config.sample_rows
    ).groupBy("cell")
    models = stage(
        samples.applyInArrow(
            fit_partitioner, "cell bigint, n_rows bigint, cells binary"
        )
    )
    if models.isEmpty():
        return None

    # Each task receives a bounded chunk of a cell's vectors and a copy of that cell's tree.
    n_chunks = F.ceil(F.col("n_rows") / config.sample_rows)
    split_cells = broadcast_if_small(models.select("cell", "n_rows"))
    joined = lookup_join(
        assignments, split_cells, ["cell"], salt_by=["node"], how="left"
    )
    chunks = joined.filter("n_rows > 0").withColumn(
        "part", F.pmod(F.xxhash64("node"), n_chunks)
    )
    model_replicas = models.withColumn(
        "part", F.explode(F.sequence(F.lit(0), n_chunks - 1))
    )
    cogrouped = chunks.groupBy("cell", "part").cogroup(
        model_replicas.groupBy("cell", "part")
    )
    reassigned = cogrouped.applyInArrow(
        assign_subcells, "node bigint, cell bigint, leaf bigint"
    )
    unchanged = joined.filter("n_rows IS NULL").select("node", "cell")
    by_node = unchanged.union(
        reassigned.select("node", F.xxhash64("cell", "leaf"))
    ).groupBy("node")
    groups = by_node.agg(F.collect_set("cell").alias("groups"))
    return stage(members.drop("groups").join(groups, "node"))


@dataclass(frozen=True)
class _CosineRule:
    """A cosine `tiles.SimilarityRule` for vectors serialized as blobs of `blob_type`."""

    threshold: float
    blob_type: type

    def units(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Decode the blobs into L2-normalized, double-precision vectors."""
        return l2_normalize(to_matrix(vectors, self.blob_type).astype(np.float64))

    def find_links(
        self, vectors: pa.Array, n_first: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row with its matches among the preceding rows of the first block."""
        unit_vectors = self.units(vectors)
        for start in range(
            n_first % len(unit_vectors), len(unit_vectors), PRODUCT_ROWS
        ):
            end = start + PRODUCT_ROWS
            cosines = unit_vectors[start:end] @ unit_vectors[: min(end, n_first)].T
            is_match = np.tril(cosines >= self.threshold, start - 1)
            for row in np.flatnonzero(is_match.any(axis=1)):
                yield start + row, np.flatnonzero(is_match[row])

    def centre(self, vectors: pa.Array) -> bytes:
        """Return the normalized element-wise median, which is robust to outliers in the cell."""
        return normalize_rows(np.median(self.units(vectors), axis=0)).tobytes()

    def are_central(self, vectors: pa.Array, centre: bytes) -> np.ndarray:
        """Flag vectors within half the threshold angle of `centre`, with a margin for rounding."""
        cosines = self.units(vectors) @ np.frombuffer(centre)
        return cosines > math.sqrt((1 + self.threshold) / 2) + 1e-12
