"""Approximate inner-product search in a k-means tree, best bin first (Muja and Lowe, 2014).

The tree is broadcast, and every vector is stored with its leaf id. Consecutive leaves form shards
of bounded size, and an oversized leaf spans several shards. A query traverses the tree with a
priority queue and is routed once to each shard that holds a leaf it probes. The number of probes is
calibrated: a sample of queries is answered by brute force, and the probe count is increased until
recall against that ground truth reaches the target.

Vectors are augmented with one extra dimension that equalizes their norms, which reduces maximum
inner product search (MIPS) to angular search (Bachrach et al., 2014). Scores are computed on the
original vectors.
"""

import math
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from embedmill.batches import (
    add_columns,
    build_list_array,
    slice_batch,
    to_blobs,
    to_matrix,
)
from embedmill.functions.vectors import vector_digest
from embedmill.llm.arrays import (
    top_k_per_group,
    top_k_columns,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from embedmill.llm.fitting import bounded_sample, cache_per_worker
from embedmill.llm.kmeans_tree import KMeansTree
from embedmill.llm.vectors import (
    SAMPLE_BYTES,
    VectorSet,
    l2_normalize,
    deduplicate_by_vec_id,
    resize_vectors,
)
from embedmill.operators.joins import lookup_join
from embedmill.scratch import materialize, stage
from embedmill.sizing import MIB, broadcast_if_small, task_count

SHARD_BYTES = 16 * MIB
# Maximum number of scores or leaf probes that a task holds in memory at once.
BLOCK_CELLS = 1 << 20
HITS_SCHEMA = "query_id bigint, vec_id bigint, leaf int, score double"


class Calibration(NamedTuple):
    """The number of leaves to probe per query, and the resulting recall on the sampled queries."""

    leaf_visits: int
    recall: float


class TreeIndex:
    """An approximate nearest-neighbour index over `vec_id` and `embedding`.

    A row is ignored, both as a candidate and as a query, if its id or vector is null, the vector is
    zero, or an element is null or non-finite. Shorter vectors are zero-padded. Rows are
    deduplicated by id, keeping the lexicographically largest vector.
    """

    def __init__(
        self,
        vectors: DataFrame,
        *,
        leaf_rows: int = 128,
        branching: int = 32,
        sample_bytes: int = SAMPLE_BYTES,
        shard_bytes: int = SHARD_BYTES,
    ):
        """Fit the tree on a sample of at most `sample_bytes`, then index all rows.

        The sample size bounds the tree size. Leaves hold about `leaf_rows` rows or fewer, provided
        the sample is large enough to have one vector per leaf.
        """
        self._spark = spark = vectors.sparkSession
        vector_set = VectorSet.of(vectors)
        self._dim = vector_set.dim
        max_norm = vector_set.largest_norm
        sample = _augment_vectors_for_mips(vector_set.sample(sample_bytes), max_norm)
        self.tree = tree = KMeansTree(
            sample, leaf_rows * len(sample) / max(1, vector_set.n_rows), branching
        )
        self._shared_tree = get_tree = cache_per_worker(spark, lambda: tree)

        def assign_leaves(batch: pa.RecordBatch) -> list:
            matrix = to_matrix(batch["embedding"])
            return [
                get_tree().nearest_leaves(
                    _augment_vectors_for_mips(matrix, max_norm), 1
                )[1],
                to_blobs(matrix),
            ]

        rows = deduplicate_by_vec_id(vector_set.rows)
        added_schema = "leaf int, vector binary"
        self._rows = stage(
            add_columns(rows, assign_leaves, added_schema, consumes=["embedding"])
        )
        self._block_rows = max(1, shard_bytes // (8 * self._dim))
        rows_per_core = math.ceil(
            vector_set.n_rows / spark.sparkContext.defaultParallelism
        )
        self._shard_rows = max(1, min(self._block_rows, rows_per_core))

    def search(self, queries: DataFrame, k: int, *, recall: float = 0.95) -> DataFrame:
        """Return `query_id`, `rank`, `vec_id` and `score` for each query's approximate top `k`.

        Queries have the same columns as the indexed vectors and never match the row with their own
        id. Ties are broken by the smaller id. Each query gets `k` rows, or all candidates if there
        are fewer.
        """
        candidates = self._contenders(k)
        n_probes = self.calibrate(queries, k, recall).leaf_visits
        leaf_counts = candidates.groupBy("leaf").count().toArrow().columns
        leaf_offsets = lengths_to_offsets(
            np.bincount(*leaf_counts, self.tree.n_leaves).astype(np.int64)
        )
        probes = self._route(self._usable(queries), leaf_offsets, n_probes, k)
        # Handle skew by salting a hot shard's queries across tasks and replicating the shard to each.
        n_parts = F.ceil(F.count("*") / self._block_rows).alias("n_parts")
        salt_counts = broadcast_if_small(probes.groupBy("shard").agg(n_parts))
        probes = probes.join(salt_counts, "shard").withColumn(
            "part", F.pmod(F.xxhash64("query_id"), "n_parts")
        )
        all_salts = F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
        shards = self._shards(candidates, leaf_offsets).join(salt_counts, "shard")
        shards = shards.withColumn("part", all_salts)
        left, right = (
            df.drop("n_parts").groupBy("shard", "part") for df in (probes, shards)
        )
        hits = left.cogroup(right).applyInArrow(
            lambda shard_probes, shard: _scan_shard(shard_probes, shard, k), HITS_SCHEMA
        )
        return _select_top_k(hits, k).select("query_id", "rank", "vec_id", "score")

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, n_trials: int = 256
    ) -> Calibration:
        """Find the fewest probes at which sampled queries reach `recall` plus two standard errors."""
        queries = self._usable(queries)
        sample = bounded_sample(
            queries, "vec_id", n_trials, queries.count(), seed=1
        ).toArrow()
        sample = sample.sort_by("vec_id")
        ids = sample["vec_id"].to_numpy()
        matrix = to_matrix(sample["embedding"])
        ground_truth = self._brute_force(ids, matrix, k).toArrow() if len(ids) else []
        if not len(ground_truth):
            return Calibration(1, 1.0)

        # Compute how many probes each sampled query needs to reach each of its true neighbours.
        query_idx = np.searchsorted(ids, ground_truth["query_id"])
        leaves = ground_truth["leaf"].to_numpy()
        probes_needed = np.empty(len(ground_truth), np.int64)
        for i, query in enumerate(_augment_queries_for_mips(matrix)):
            leaf_ranks = 1 + np.argsort(list(self.tree.best_bins(query)))
            probes_needed[query_idx == i] = leaf_ranks[leaves[query_idx == i]]
        _, query_idx, n_neighbours = np.unique(
            query_idx, return_inverse=True, return_counts=True
        )
        for n_probes in np.unique(probes_needed):
            recalls = np.bincount(query_idx, probes_needed <= n_probes) / n_neighbours
            if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= recall:
                break
        return Calibration(int(n_probes), float(recalls.mean()))

    def _usable(self, queries: DataFrame) -> DataFrame:
        return deduplicate_by_vec_id(resize_vectors(queries, self._dim))

    def _brute_force(self, ids: np.ndarray, matrix: np.ndarray, k: int) -> DataFrame:
        get_queries = cache_per_worker(self._spark, lambda: (ids, matrix))

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_k = _TopKAccumulator(*get_queries(), k)
            for batch in filter(len, batches):
                top_k.offer(np.arange(len(top_k.ids)), batch.sort_by("vec_id"))
            yield from top_k.table(*top_k.hits()).to_batches()

        return _select_top_k(self._rows.mapInArrow(scan_partition, HITS_SCHEMA), k)

    def _contenders(self, k: int) -> DataFrame:
        """Return the rows that can appear in a top-k result.

        Duplicate vectors tie on score, so only the k + 1 with the smallest ids are needed.
        """
        keyed = self._rows.withColumn("digest", vector_digest("vector"))
        row_number = F.row_number().over(Window.partitionBy("digest").orderBy("vec_id"))
        # Spark also applies the row-number limit before the shuffle.
        ranked = keyed.select(
            "digest", F.col("vec_id").alias("beaten"), row_number.alias("place")
        )
        cutoffs = broadcast_if_small(ranked.filter(F.col("place") == k + 2))
        joined = lookup_join(keyed, cutoffs, ["digest"], salt_by=["vec_id"], how="left")
        return joined.filter("beaten IS NULL OR vec_id < beaten").select(
            self._rows.columns
        )

    def _shards(self, rows: DataFrame, leaf_offsets: np.ndarray) -> DataFrame:
        """Assign each row a `shard` by hashing its id to a position in its leaf's offset range."""
        shard_rows = self._shard_rows

        def assign_shards(batch: pa.RecordBatch) -> list[np.ndarray]:
            leaves = batch["leaf"].to_numpy()
            positions = (
                leaf_offsets[leaves]
                + batch["draw"].to_numpy() % np.diff(leaf_offsets)[leaves]
            )
            return [positions // shard_rows]

        hashed = rows.withColumn("draw", F.xxhash64("vec_id"))
        return add_columns(hashed, assign_shards, "shard bigint", consumes=["draw"])

    def _route(
        self, queries: DataFrame, leaf_offsets: np.ndarray, n_probes: int, k: int
    ) -> DataFrame:
        """Return one row per query and target shard, with the `leaves` to probe in that shard."""
        get_tree = self._shared_tree
        shard_rows = self._shard_rows
        leaf_sizes = np.diff(leaf_offsets)

        def plan_probes(query: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            bins = get_tree().best_bins(query)
            leaves = list(islice(bins, n_probes))
            while leaf_sizes[leaves].sum() <= k and len(leaves) < len(leaf_sizes):
                leaves.append(next(bins))
            leaves = np.sort(np.compress(leaf_sizes[leaves] > 0, leaves))
            first_shards = leaf_offsets[leaves] // shard_rows
            n_shards = (leaf_offsets[leaves + 1] - 1) // shard_rows - first_shards + 1
            return *np.unique(
                concat_ranges(first_shards, n_shards), return_counts=True
            ), leaves.repeat(n_shards)

        def route_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in (
                chunk for batch in batches for chunk in slice_batch(batch, batch_rows)
            ):
                matrix = to_matrix(batch["embedding"])
                shards, n_leaves, leaves = zip(
                    *map(plan_probes, _augment_queries_for_mips(matrix))
                )
                query_idx = parent_indices(np.array(list(map(len, shards))))
                probed_leaves = pa.array(np.concatenate(leaves), pa.int32())
                columns = {
                    "shard": np.concatenate(shards),
                    "query_id": batch["vec_id"].take(query_idx),
                    "vector": to_blobs(matrix[query_idx]),
                    "leaves": build_list_array(probed_leaves, np.concatenate(n_leaves)),
                }
                yield pa.record_batch(columns)

        batch_rows = max(1, BLOCK_CELLS // (n_probes * self._dim))
        schema = "shard bigint, query_id bigint, vector binary, leaves array<int>"
        # Routing is expensive relative to input size, so stop Spark from coalescing its partitions.
        return materialize(
            queries.repartition(task_count(queries)).mapInArrow(route_partition, schema)
        )


class _TopKAccumulator:
    """The running top-k hits for a set of queries, over all candidate rows seen so far."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, k: int):
        self.ids, self.matrix, self._k = ids, matrix, k
        self._parts = [
            [np.empty(0, dtype) for dtype in (np.int64, np.int64, np.int32, np.float64)]
        ]
        self._n_held = 0
        self._kth_scores = np.full(len(ids), -np.inf)

    def offer(self, query_indices: np.ndarray, rows: pa.Table | pa.RecordBatch) -> None:
        """Score the queries at `query_indices` against `rows`, which must be sorted by id."""
        ids = rows["vec_id"].to_numpy()
        leaves = rows["leaf"].to_numpy()
        # Matrix product rounding varies by column, so deduplicate vectors to make duplicates tie.
        distinct = pc.unique(rows["vector"])
        vectors = to_matrix(distinct)
        inverse = pc.index_in(rows["vector"], distinct).to_numpy()
        for block in np.array_split(
            query_indices, len(query_indices) * len(ids) // BLOCK_CELLS + 1
        ):
            products = self.matrix[block] @ vectors.T
            can_improve = products.max(axis=1) >= self._kth_scores[block]
            block = block[can_improve]
            products = products[can_improve][:, inverse]
            top_idx = top_k_columns(products, self._k + 1)
            scores = np.take_along_axis(products, top_idx, axis=1)
            is_hit = (scores >= self._kth_scores[block, None]) & (
                ids[top_idx] != self.ids[block, None]
            )
            query_idx = block[np.nonzero(is_hit)[0]]
            row_idx = top_idx[is_hit]
            self._parts.append(
                [query_idx, ids[row_idx], leaves[row_idx], scores[is_hit]]
            )
            self._n_held += len(row_idx)
            if self._n_held > 2 * self._k * len(self.ids):
                self.hits()

    def hits(self) -> list[np.ndarray]:
        """Prune to the top k per query and return each hit's query index, id, leaf and score."""
        query_idx, ids, _, scores = columns = list(
            map(np.concatenate, zip(*self._parts))
        )
        top_idx = top_k_per_group(query_idx, scores, ids, self._k)
        kth_idx = top_idx[
            concat_ranges(0, np.bincount(query_idx[top_idx])) == self._k - 1
        ]
        self._kth_scores[query_idx[kth_idx]] = scores[kth_idx]
        self._parts, self._n_held = [[values[top_idx] for values in columns]], len(
            top_idx
        )
        return self._parts[0]

    def table(self, query_idx: np.ndarray, *hit_columns: np.ndarray) -> pa.Table:
        """Convert the output of `hits` to a table matching `HITS_SCHEMA`."""
        return pa.table(
            [self.ids[query_idx], *hit_columns], ["query_id", "vec_id", "leaf", "score"]
        )


def _scan_shard(probes: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Score each leaf in a shard against the queries that probe it; return the top k per query."""
    top_k = _TopKAccumulator(
        probes["query_id"].to_numpy(), to_matrix(probes["vector"]), k
    )
    probe_leaves = pc.list_flatten(probes["leaves"]).to_numpy()
    order = np.argsort(probe_leaves, kind="stable")
    probe_leaves = probe_leaves[order]
    probe_queries = pc.list_parent_indices(probes["leaves"]).to_numpy()[order]
    shard = shard.sort_by([("leaf", "ascending"), ("vec_id", "ascending")])
    for leaf, start, n in zip(
        *np.unique(shard["leaf"], return_index=True, return_counts=True)
    ):
        if len(
            leaf_queries := probe_queries[
                slice(*np.searchsorted(probe_leaves, [leaf, leaf + 1]))
            ]
        ):
            top_k.offer(leaf_queries, shard.slice(start, n))

    # Recompute scores in a fixed summation order so that duplicate vectors tie across shards.
    query_idx, ids, leaves, scores = top_k.hits()
    vectors = to_matrix(shard["vector"])
    row_idx = pc.index_in(ids, shard["vec_id"]).to_numpy()
    for chunk in np.array_split(np.arange(len(ids)), k) if len(ids) else ():
        scores[chunk] = (top_k.matrix[query_idx[chunk]] * vectors[row_idx[chunk]]).sum(
            axis=1
        )
    return top_k.table(query_idx, ids, leaves, scores)


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(by_score)).filter(
        F.col("rank") <= k
    )


def _augment_vectors_for_mips(matrix: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = matrix / max_norm
    return np.column_stack([scaled, np.sqrt((1 - (scaled**2).sum(axis=1)).clip(min=0))])


def _augment_queries_for_mips(queries: np.ndarray) -> np.ndarray:
    return np.column_stack([l2_normalize(queries), np.zeros(len(queries))])
