"""Test that approximate search returns exact distances and sufficient recall."""

import numpy as np
import pytest
from embedmill.search.compressed import CodeIndex
from embedmill.search.exact import explode_ranked_hits
from embedmill.sources.versions import write_table
from tests import brute_force
from tests.brute_force import assert_strictly_ordered, columns_by_rank, make_vector_df
from tests.doubles import collect_tuples

TASK_BYTES = 64 << 10


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def widths(spark, monkeypatch):
    """Record the max partition count per shuffle key and payload type, at `TASK_BYTES` per task."""
    max_partitions = {}
    df_class = type(spark.range(0))
    repartition = df_class.repartition

    def repartition_spy(df, n_partitions, *keys):
        shuffle_id = (*keys, "hits" if "hits" in df.columns else "vectors")
        max_partitions[shuffle_id] = max(
            n_partitions, max_partitions.get(shuffle_id, 0)
        )
        return repartition(df, n_partitions, *keys)

    monkeypatch.setattr("embedmill.sizing.TASK_BYTES", TASK_BYTES)
    monkeypatch.setattr(df_class, "repartition", repartition_spy)
    return max_partitions


def make_clustered_vectors(n_rows, seed=0, dim=12):
    centroids = np.random.default_rng(99).standard_normal((60, dim))
    rng = np.random.default_rng(seed)
    return centroids[rng.integers(60, size=n_rows)] + 0.4 * rng.standard_normal(
        (n_rows, dim)
    )


def recall(result_df, key_col, neighbor_col, distances, positions=None):
    """Validate the top-10 lists in `result_df` and return recall@10, counting ties as hits."""
    actual = columns_by_rank(result_df.toArrow(), key_col, 10)
    indices = (
        actual[neighbor_col]
        if positions is None
        else np.searchsorted(positions, actual[neighbor_col])
    )
    assert len(indices) == len(distances)
    np.testing.assert_allclose(
        actual["distance"], np.take_along_axis(distances, indices, 1), atol=2e-9
    )
    assert_strictly_ordered(actual["distance"], actual[neighbor_col])
    return np.mean(actual["distance"] <= np.sort(distances)[:, 9:10])


def compute_graph_recall(result_df, vectors, positions=None):
    distances = brute_force.distances(vectors, vectors)
    np.fill_diagonal(distances, np.inf)
    return recall(result_df, "pos", "neighbor_pos", distances, positions)


def compute_query_distances(tables_dir):
    rows, vectors = brute_force.load_valid_vectors(tables_dir)
    _, queries = brute_force.load_valid_vectors(tables_dir, "query_vectors")
    return brute_force.distances(queries, vectors), [row["pos"] for row in rows]


def test_stored_codes_use_one_byte_per_block(spark, output):
    index = CodeIndex.build(
        make_vector_df(spark, make_clustered_vectors(300)),
        output,
        12,
        4,
        max_iterations=1,
    )
    reloaded = CodeIndex.open(spark, output)
    queries_df = make_vector_df(spark, make_clustered_vectors(3), "query")
    assert {len(row.codes) for row in reloaded.codes.collect()} == {4}
    assert collect_tuples(reloaded.search(queries_df, 5)) == collect_tuples(
        index.search(queries_df, 5)
    )
