"""Test tree search and near-duplicate detection against a brute-force NumPy reference."""

import numpy as np
import pytest

from embedmill.batches import to_matrix
from embedmill.llm import embedding_dedup, tiles
from embedmill.llm.embedding_dedup import (
    cluster_duplicate_embeddings,
    estimate_link_recall,
)
from embedmill.llm.kmeans_tree import KMeansTree
from embedmill.llm.queries import nearest_vectors
from embedmill.llm.tree_search import TreeIndex
from tests.brute_force import assert_strictly_ordered, columns_by_rank, l2_normalize
from tests.doubles import get_executed_plan, collect_tuples
from tests.llm.inputs import reference_connected_components, vectors

NAN, INF = float("nan"), float("inf")
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [NAN, 1.0],
    [1.0, INF],
    [-INF, 1.0],
]


def make_clustered_vectors(
    n_rows: int, n_clusters: int, noise: float, dim: int = 16
) -> np.ndarray:
    rng = np.random.default_rng(n_rows)
    centroids = rng.standard_normal((n_clusters, dim))[
        rng.integers(n_clusters, size=n_rows)
    ]
    return centroids + noise * rng.standard_normal((n_rows, dim))


def compute_recall(
    result_df, matrix: np.ndarray, query_ids: np.ndarray, k: int
) -> float:
    """Validate neighbor scores and ordering, and return recall@k against brute-force search."""
    actual = columns_by_rank(result_df.toArrow(), "query_id", k)
    scores = (matrix[query_ids, None] * matrix).sum(axis=2)
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    np.testing.assert_array_equal(actual["query_id"][:, 0], query_ids)
    np.testing.assert_array_equal(
        actual["score"], np.take_along_axis(scores, actual["vec_id"], 1)
    )
    assert_strictly_ordered(-actual["score"], actual["vec_id"])
    exact_ids = np.argsort(-scores, kind="stable")[:, :k]
    return (
        np.mean([len(set(a) & set(b)) for a, b in zip(actual["vec_id"], exact_ids)]) / k
    )


def test_best_bins_visits_each_leaf_once_and_agrees_with_beam_search_on_first_leaf():
    sample = l2_normalize(make_clustered_vectors(2000, 40, 0.2))
    tree = KMeansTree(sample, leaf_rows=40, branching=4)
    orders = [list(tree.best_bins(query)) for query in sample[:100]]
    assert tree.n_leaves >= 50 and all(
        sorted(order) == [*range(tree.n_leaves)] for order in orders
    )
    _, nearest = tree.nearest_leaves(sample[:100], tree.n_leaves)
    assert np.mean(nearest[:: tree.n_leaves] == [order[0] for order in orders]) >= 0.9


def test_leaf_visits_stay_low_on_clustered_vectors_and_grow_with_target_recall(spark):
    matrix = make_clustered_vectors(4000, 50, 0.4)
    df = vectors(spark, matrix)
    index = TreeIndex(df, leaf_rows=50, sample_bytes=200_000)
    queries_df = df.filter("vec_id < 600")
    assert (
        compute_recall(index.search(queries_df, 10), matrix, np.arange(600), 10) >= 0.93
    )
    low, high = (index.calibrate(queries_df, 10, recall) for recall in (0.6, 0.95))
    assert (
        low.leaf_visits < high.leaf_visits < index.tree.n_leaves / 4
        and high.recall >= 0.95
    )


def test_oversized_leaves_span_shards_and_duplicates_break_ties_by_id(spark):
    matrix = make_clustered_vectors(900, 10, 1.0)
    matrix[::3], matrix[1::3] = (
        2 * matrix[0],
        matrix[1] + make_clustered_vectors(300, 300, 1.0) * 1e-7,
    )
    df = vectors(spark, matrix)
    query_ids = np.arange(0, 900, 5)
    index = TreeIndex(df, leaf_rows=30, shard_bytes=64 * 16 * 8)
    result_df = index.search(df.filter("vec_id % 5 = 0"), 7, recall=1)
    assert compute_recall(result_df, matrix, query_ids, 7) == 1
    assert index._contenders(7).count() == 600 + 8


def test_search_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        [1.0, 0.0],
        [2.0],
        [2.0, 0.0],
        [2.0, 0.0],
        [-1.0, 3.0],
        [9.0, 9.0],
        *INVALID_VECTORS,
    ]
    df = vectors(
        spark, rows, [0, 1, 2, 2, 3, None, *range(10, 10 + len(INVALID_VECTORS))]
    )
    result_df = TreeIndex(df, leaf_rows=1).search(
        df.filter("vec_id NOT IN (1, 2, 3)"), 20
    )
    assert collect_tuples(result_df) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], INVALID_VECTORS, [[1.0, 2.0]]])
def test_handles_fewer_than_two_valid_vectors(spark, rows):
    df = vectors(spark, rows)
    assert TreeIndex(df).search(df, 3).isEmpty()
    assert collect_tuples(cluster_duplicate_embeddings(df)) == [
        (n, 0, n, True) for n in range(len(rows))
    ]


def test_nearest_vectors_query_meets_target_recall(spark, sample_tables, run_sql):
    matrix = to_matrix(run_sql("FROM embeddings ORDER BY vec_id")["embedding"]).astype(
        float
    )
    query_ids = np.arange(0, len(matrix), 20)
    assert (
        compute_recall(nearest_vectors(spark, sample_tables), matrix, query_ids, 20)
        >= 0.9
    )


def reference_clusters(matrix: np.ndarray) -> list[tuple]:
    adjacency = l2_normalize(matrix) @ l2_normalize(matrix).T >= 0.95
    roots = reference_connected_components(
        range(len(matrix)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (n, adjacency[n].sum() - 1, roots[n], roots[n] == n) for n in range(len(matrix))
    ]


def test_near_duplicate_clusters_match_brute_force_with_skewed_cell(spark):
    matrix = make_clustered_vectors(1500, 500, 0.03, dim=32)
    matrix[::3] = make_clustered_vectors(500, 1, 0.15, dim=32)
    matrix[1::15] = matrix[1] * np.arange(1, 101)[:, None].clip(max=3)
    clusters_df = cluster_duplicate_embeddings(
        vectors(spark, matrix), cell_rows=40, block_rows=120
    )
    assert collect_tuples(clusters_df) == reference_clusters(matrix)


def test_dense_cluster_is_linked_without_all_pairs_comparison(spark, monkeypatch):
    row_counts, search = [], tiles._search_tiles
    monkeypatch.setattr(
        tiles,
        "_search_tiles",
        lambda *args: row_counts.append(args[0].count()) or search(*args),
    )
    matrix = make_clustered_vectors(1200, 1, 0.03, dim=32)
    matrix[::100] += make_clustered_vectors(12, 12, 1.0, dim=32) / 5
    clusters_df = cluster_duplicate_embeddings(vectors(spark, matrix), block_rows=20)
    assert collect_tuples(clusters_df) == reference_clusters(matrix) and row_counts[
        0
    ] < 5 * len(matrix)


def test_pairs_near_threshold_have_high_recall_and_no_false_positives(spark):
    matrix = make_clustered_vectors(3000, 400, 0.23, dim=32)
    df = vectors(spark, matrix)
    clusters_df = cluster_duplicate_embeddings(df, cell_rows=60, sample_bytes=400_000)
    actual, expected = (
        np.array(rows)[:, 1]
        for rows in (collect_tuples(clusters_df), reference_clusters(matrix))
    )
    assert (actual <= expected).all() and actual.sum() >= 0.98 * expected.sum() > 1000
    assert estimate_link_recall(df, clusters_df, n_trials=3000) == pytest.approx(
        actual.sum() / expected.sum()
    )


def test_oversized_cells_are_split_again_when_sample_is_too_small(spark, monkeypatch):
    input_dfs, link = [], embedding_dedup.link_groups
    monkeypatch.setattr(
        embedding_dedup,
        "link_groups",
        lambda *args: input_dfs.append(args[0]) or link(*args),
    )
    matrix = make_clustered_vectors(6000, 3000, 0.02)
    clusters_df = cluster_duplicate_embeddings(
        vectors(spark, matrix), cell_rows=8, sample_bytes=100 * 16 * 8
    )
    assert collect_tuples(clusters_df) == reference_clusters(matrix)
    assert input_dfs[0].selectExpr("explode(groups)").distinct().count() > 500


@pytest.mark.parametrize("kind, n_bytes", [(np.float32, 4), (np.float64, 8)])
def test_distinct_vectors_are_staged_once_at_original_precision(
    spark, monkeypatch, kind, n_bytes
):
    staged_dfs, stage = [], embedding_dedup.stage
    monkeypatch.setattr(
        embedding_dedup, "stage", lambda df: staged_dfs.append(df) or stage(df)
    )
    matrix = np.tile(
        make_clustered_vectors(100, 50, 0.03).astype(kind).astype(float), (3, 1)
    )
    assert collect_tuples(
        cluster_duplicate_embeddings(vectors(spark, matrix))
    ) == reference_clusters(matrix)
    (payload_df,) = [
        df for df in staged_dfs if {"embedding", "payload"} & set(df.columns)
    ]
    assert (
        payload_df.selectExpr("sum(length(payload))").first()[0] == 100 * 16 * n_bytes
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(payload_df)


def test_dedup_keeps_invalid_vectors_and_treats_duplicate_ids_as_one_vector(spark):
    rows = [
        [1e-200, 0.0],
        [1e200],
        [1.0, 0.1],
        [1.0, 0.1],
        [-1.0, 0.0],
        [1.0, 0.0],
        *INVALID_VECTORS * 2,
    ]
    invalid_ids = range(10, 10 + 2 * len(INVALID_VECTORS))
    linked_rows = [
        (0, 2, 0, True),
        (1, 2, 0, False),
        (2, 2, 0, False),
        (2, 2, 0, False),
    ]
    clusters_df = cluster_duplicate_embeddings(
        vectors(spark, rows, [0, 1, 2, 2, 3, None, *invalid_ids])
    )
    assert collect_tuples(clusters_df) == [
        *linked_rows,
        *((n, 0, n, True) for n in (3, *invalid_ids)),
    ]
