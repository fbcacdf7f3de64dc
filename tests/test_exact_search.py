"""Tests for exact search: the per-task scan and each distributed execution strategy."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from embedmill.batches import slice_batch, to_blobs, to_lists, to_matrix
from embedmill.functions.geometry import normalize_rows
from embedmill.jobs.ground_truth import build_ground_truth
from embedmill.search import exact, pairing
from embedmill.search.metrics import METRICS, Cosine
from embedmill.search.scans import NearestScan
from embedmill.sizing import broadcast_if_small, is_marked_for_broadcast
from tests import brute_force
from tests.brute_force import make_vector_df
from tests.comparing import assert_same_rows
from tests.doubles import get_executed_plan, collect_tuples

REFERENCE_DISTANCES = {
    "cosine": brute_force.distances,
    "euclidean": lambda a, b: np.round(np.linalg.norm(a[:, None] - b, axis=2), 9),
    "inner_product": lambda a, b: np.round(-a @ b.T, 9),
}


def make_near_duplicate_vectors(seed, n_rows, dim=6):
    """Generate random vectors: about a third duplicates, a third near-duplicates, a few zero."""
    rng = np.random.default_rng(seed)
    matrix = rng.standard_normal((n_rows, dim))
    bucket = rng.integers(30, size=n_rows)
    matrix[bucket < 20] = np.arange(dim) + matrix[bucket < 20] * 1e-3
    matrix[bucket < 10] = np.arange(dim)
    matrix[bucket == 29] = 0.0
    return matrix


def run_knn_scan(queries, rows, ids, metric, k, batch_rows):
    query_batch = pa.record_batch(
        {"query": range(len(queries)), "embedding": to_lists(queries)}
    )
    scan = NearestScan(query_batch, METRICS[metric], k, "pos")
    for batch in slice_batch(
        pa.record_batch({"pos": ids, "embedding": to_blobs(rows)}), batch_rows
    ):
        assert not list(scan.feed(batch))
    hits = pa.concat_batches(list(scan.finish()))["hits"].flatten()
    return [
        hits.field(name).to_numpy().reshape(len(queries), -1)
        for name in ("pos", "distance")
    ]


@given(
    seed=st.integers(0, 999),
    n_rows=st.sampled_from([1, 2, 40, 2500]),
    k=st.sampled_from([1, 3, 50]),
    batch_rows=st.sampled_from([37, 400, 5000]),
    metric=st.sampled_from(sorted(METRICS)),
)
@settings(deadline=None, database=None, derandomize=True, max_examples=60)
def test_knn_scan_matches_brute_force(seed, n_rows, k, batch_rows, metric):
    queries = make_near_duplicate_vectors(seed, 270)
    rows = make_near_duplicate_vectors(seed + 1, n_rows)
    ids = np.random.default_rng(seed).permutation(n_rows) * 2**50 - 2**60
    actual_ids, actual_distances = run_knn_scan(
        queries, rows, ids, metric, k, batch_rows
    )
    distances = REFERENCE_DISTANCES[metric](queries, rows)
    order = np.lexsort((np.broadcast_to(ids, distances.shape), distances))[:, :k]
    np.testing.assert_array_equal(actual_ids, ids[order])
    np.testing.assert_array_equal(
        actual_distances, np.take_along_axis(distances, order, 1)
    )


def test_float32_prefilter_preserves_near_ties():
    rng = np.random.default_rng(0)
    query = rng.standard_normal((1, 256))
    rows = rng.standard_normal((6000, 256))
    rows[::100] = query + 1.0 + rows[::100] * 1e-6
    actual_ids, _ = run_knn_scan(
        query, rows, np.arange(6000), "cosine", 5, batch_rows=500
    )
    expected = np.argsort(brute_force.distances(query, rows), kind="stable")[:, :5]
    np.testing.assert_array_equal(actual_ids, expected)


@pytest.mark.parametrize("scale", [1e-310, 1e-170, 1.0, 1e170, 1e307])
def test_normalize_rows_is_scale_invariant(scale):
    np.testing.assert_allclose(
        normalize_rows(np.array([[3, -4], [0, 0]]) * scale), [[0.6, -0.8], [0, 0]]
    )


@pytest.mark.parametrize("to_column", [to_lists, to_blobs])
def test_to_matrix_handles_sliced_columns(to_column):
    matrix = np.arange(60.0).reshape(20, 3)
    np.testing.assert_array_equal(to_matrix(to_column(matrix)[9:17]), matrix[9:17])


def test_knn_join_handles_scaled_opposite_and_zero_vectors(spark):
    rows = make_vector_df(spark, [[1, 0], [2, 0], [0, 1], [-1, 0], [3, 4], [0, 0]])
    neighbors_df = exact.knn_join(
        make_vector_df(spark, [[1, 0], [0, 2]], "query"), rows, 9, dim=2
    )
    assert [(pos, distance) for *_, pos, distance in collect_tuples(neighbors_df)] == [
        *zip([0, 1, 4, 2, 5, 3], [0, 0, 0.4, 1, 1, 2]),
        *zip([2, 4, 0, 1, 3, 5], [0, 0.2, 1, 1, 1, 1]),
    ]


SEARCHES = {
    "nearest": lambda q, r: exact.knn_join(q.drop("g"), r, 7, dim=6),
    "grouped": lambda q, r: exact.explode_ranked_hits(
        exact.find_nearest_neighbors(q, r, 7, dim=6, by="g")
    ),
    "radius": lambda q, r: exact.radius_join(q.drop("g"), r, 0.3, dim=6),
    "profile": lambda q, r: exact.compute_distance_profiles(q.drop("g"), r, 7, dim=6),
    "targets": lambda q, r: exact.explode_ranked_hits(
        exact.find_nearest_targets(q, r.drop("g"), 7, dim=6, id_column="pos")
    ),
}


@pytest.mark.parametrize("search", SEARCHES.values(), ids=SEARCHES)
@pytest.mark.parametrize("max_passes", [0, 16], ids=["joined", "passes"])
def test_blockwise_search_matches_broadcast_search(
    spark, monkeypatch, search, max_passes
):
    queries = make_vector_df(
        spark,
        make_near_duplicate_vectors(1, 60),
        "query",
        g=["a", "a", "b", "q", None] * 12,
    )
    rows = make_vector_df(
        spark,
        make_near_duplicate_vectors(2, 300),
        g=["a", "a", "a", "b", "r", None] * 50,
    )
    broadcast_result = search(queries, rows).toArrow()

    monkeypatch.setattr(pairing, "QUERY_BLOCK_ROWS", 16)
    monkeypatch.setattr(pairing, "MERGE_FAN_IN", 2)
    monkeypatch.setattr(pairing, "task_count", lambda _: 5)
    monkeypatch.setattr(pairing, "MAX_PASSES", max_passes)
    monkeypatch.delattr(
        pairing._PairScanExecutor,
        "block_against_block" if max_passes else "in_one_pass",
    )
    for module in (pairing, exact):
        monkeypatch.setattr(module, "TASK_BYTES", 64 * 6 * 8)
    assert_same_rows(search(queries, rows).toArrow(), broadcast_result)


@pytest.mark.parametrize("by", [None, "g"])
@pytest.mark.parametrize(
    "block_rows, max_passes",
    [(100, 16), (2, 16), (2, 0)],
    ids=["broadcast", "passes", "joined"],
)
def test_search_runs_while_another_broadcast_table_is_in_use(
    spark, monkeypatch, by, block_rows, max_passes
):
    broadcast_df = broadcast_if_small(spark.range(1))
    monkeypatch.setattr(pairing, "QUERY_BLOCK_ROWS", block_rows)
    monkeypatch.setattr(pairing, "MAX_PASSES", max_passes)
    groups = {by: ["a", "a", "a", "b"]} if by else {}
    queries = make_vector_df(spark, np.eye(4), "query", **groups)
    hits_df = exact.find_nearest_neighbors(
        queries, make_vector_df(spark, np.eye(4), **groups), 1, dim=4, by=by
    )
    assert collect_tuples(exact.explode_ranked_hits(hits_df), "query", "pos") == [
        (n, n) for n in range(4)
    ]
    assert is_marked_for_broadcast(broadcast_df)


def test_broadcast_search_shuffles_only_neighbor_lists(spark):
    queries = make_vector_df(spark, [[1, 0]], "query")
    rows = make_vector_df(spark, [[1, 1]] * 9)
    plan = get_executed_plan(exact.knn_join(queries, rows, 3, dim=2))
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "MapInArrow"
    )


class MemoryLimitedCosine(Cosine):
    """Refuses more than 48 KiB of vectors at once, as a worker that is short of memory would."""

    def queries(self, batch):
        if batch["embedding"].nbytes > 48 << 10:
            raise MemoryError(f"{len(batch)} vectors at once")
        return super().queries(batch)


def test_high_dimensional_variants_are_processed_in_small_batches(
    spark, monkeypatch, output
):
    session = spark.newSession()
    rng = np.random.default_rng(0)
    matrices = {dim: rng.standard_normal((150, dim)) for dim in (8, 512)}
    low_dim_df, high_dim_df = (
        make_vector_df(session, rows, dim=[dim] * 150) for dim, rows in matrices.items()
    )
    monkeypatch.setattr(pairing, "PASS_BYTES", 24 << 10, raising=False)
    monkeypatch.setattr("embedmill.batches.INPUT_BATCH_BYTES", 24 << 10, raising=False)
    options = {"test_size": 15, "k": 5, "metric": MemoryLimitedCosine()}
    bundle = build_ground_truth(low_dim_df.union(high_dim_df), output, None, **options)
    expected = []
    for dim, matrix in matrices.items():
        test, train = np.split(
            matrix[brute_force.get_shuffle_indices(range(150))], [15]
        )
        nearest = np.argsort(brute_force.distances(test, train))[:, :5].tolist()
        expected += [(dim, *entry) for entry in enumerate(nearest)]
    assert collect_tuples(bundle.lists(), "dim", "idx", "neighbors") == expected
    assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
