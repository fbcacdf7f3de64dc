"""Tests that staged searches match a single-pass search and skip completed work on restart."""

from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pytest

from embedmill.batches import to_lists
from embedmill.jobs.ground_truth import build_ground_truth
from embedmill.jobs.neighbors import find_neighbors
from embedmill.search import exact, pairing, stages
from embedmill.search.metrics import METRICS
from embedmill.search.scans import LIMIT_DEFAULTS, BoundedNearestScan
from embedmill.sources.bundles import PART_SCHEMAS, Bundle
from embedmill.sources.tables import load
from embedmill.sources.versions import get_current_version, list_unused_versions
from tests.brute_force import make_vector_df
from tests.doubles import to_local_path, collect_tuples
from tests.test_exact_search import REFERENCE_DISTANCES, make_near_duplicate_vectors

QUERIES = make_near_duplicate_vectors(1, 40)
ROWS = make_near_duplicate_vectors(2, 600)
K = 5


class SimulatedShutdown(Exception):
    """Raised to simulate the application shutting down mid-run."""


@pytest.fixture
def searched(monkeypatch):
    """Return a list that records the input DataFrame of each search stage as it runs."""

    def spy_extend_lists(lists, queries, rows, *args, **kwargs):
        stage_dfs.append(rows)
        return exact.extend_lists(lists, queries, rows, *args, **kwargs)

    stage_dfs = []
    monkeypatch.setattr(stages, "extend_lists", spy_extend_lists)
    return stage_dfs


@contextmanager
def stopping(owner, name, at_call=1):
    """Simulate a shutdown right after the nth call to a function, before progress is recorded."""

    def wrapper(*args, **kwargs):
        results.append(original(*args, **kwargs))
        if len(results) == at_call:
            raise SimulatedShutdown
        return results[-1]

    original, results = getattr(owner, name), []
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedShutdown):
        patch.setattr(owner, name, wrapper)
        yield


def parquet_round_trip(df, path):
    df.write.parquet(str(path), mode="append")
    return df.sparkSession.read.parquet(str(path))


def reference_nearest_neighbors(queries, vectors, k=K, metric="cosine"):
    distances = REFERENCE_DISTANCES[metric](queries, vectors)
    nearest = np.argsort(distances, kind="stable")[:, :k]
    return [
        (q, rank + 1, pos, distances[q, pos])
        for (q, rank), pos in np.ndenumerate(nearest)
    ]


def content(bundle):
    return [
        collect_tuples(bundle.part(name)) for name in PART_SCHEMAS
    ], bundle.summary()


@pytest.fixture(scope="module")
def queries(spark):
    return make_vector_df(spark, QUERIES, "query_id")


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    """Return a 12-file dataset range-partitioned by position. The space in the path is deliberate."""
    partitioned_df = make_vector_df(spark, ROWS).repartitionByRange(12, "pos")
    return parquet_round_trip(
        partitioned_df, tmp_path_factory.mktemp("ordered") / "data set"
    )


@pytest.fixture(scope="module")
def truth(dataset, tmp_path_factory):
    return content(
        build_ground_truth(dataset, str(tmp_path_factory.mktemp("truth")), 6, k=K)
    )


@pytest.mark.parametrize("metric", sorted(METRICS))
def test_bounded_scan_emits_only_hits_closer_than_previous_kth_neighbor(metric):
    query_vectors = make_near_duplicate_vectors(3, 900)
    n_scanned = 570
    distances = REFERENCE_DISTANCES[metric](query_vectors, ROWS)
    kth_ids = np.argsort(distances[:, :n_scanned], kind="stable")[:, K - 1]
    kth_distances = distances[np.arange(900), kth_ids]
    columns = {
        "query": range(900),
        **dict(zip(LIMIT_DEFAULTS, [kth_distances, kth_ids])),
    }
    batch = pa.record_batch({**columns, "embedding": to_lists(query_vectors)})
    scan = BoundedNearestScan(batch, METRICS[metric], K, "pos")
    remaining_rows = {
        "pos": range(n_scanned, 600),
        "embedding": to_lists(ROWS[n_scanned:]),
    }
    assert not list(scan.feed(pa.record_batch(remaining_rows)))

    emitted = pa.concat_batches(list(scan.finish())).to_pylist()
    n_closer = (
        (distances[:, n_scanned:] < kth_distances[:, None]).sum(axis=1).clip(max=K)
    )
    assert {row["query"]: len(row["hits"]) for row in emitted} == {
        query: n for query, n in enumerate(n_closer) if n
    }
    assert 0 < n_closer.sum() < 0.2 * 900 * K


@pytest.mark.parametrize("max_passes", [0, 16], ids=["joined", "passes"])
def test_extends_neighbor_lists_across_query_blocks(
    monkeypatch, queries, dataset, max_passes
):
    lists_df = exact.extend_lists(None, queries, dataset.filter("pos >= 300"), K, dim=6)
    monkeypatch.setattr(pairing, "QUERY_BLOCK_ROWS", 25)
    monkeypatch.setattr(pairing, "MAX_PASSES", max_passes)
    hits_df = exact.explode_ranked_hits(
        exact.extend_lists(lists_df, queries, dataset.filter("pos < 300"), K, dim=6)
    )
    assert collect_tuples(
        hits_df, "query_id", "rank", "pos", "distance"
    ) == reference_nearest_neighbors(QUERIES, ROWS)


def test_interrupted_search_resumes_with_different_stage_count(
    spark, queries, dataset, output, searched
):
    with stopping(stages, "write_parquet", at_call=3):
        find_neighbors(queries, dataset, output, 6, k=K, n_stages=4)
    assert get_current_version(spark, output) is None
    del searched[2]
    for _ in range(2):
        result = find_neighbors(queries, dataset, output, 6, k=K, n_stages=3)
        assert collect_tuples(result.neighbors) == reference_nearest_neighbors(
            QUERIES, ROWS
        )
    assert [
        pos for stage_df in searched for (pos,) in collect_tuples(stage_df, "pos")
    ] == list(range(600))


def test_each_stage_scans_only_its_own_files(
    monkeypatch, queries, dataset, output, searched
):
    cores = dataset.sparkSession.sparkContext.defaultParallelism
    monkeypatch.setattr(
        stages,
        "STAGE_BYTES_PER_CORE",
        stages.estimate_input_bytes(dataset) * 0.6 / cores,
    )
    find_neighbors(queries, dataset, output, 6, k=K)
    file_counts = []
    for stage_df in searched:
        stage_df.collect()
        scan = stage_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        file_counts.append(scan.metrics().apply("numFiles").value())
    assert (
        len(file_counts) == 3 and file_counts[0] == 1 and 12 <= sum(file_counts) <= 14
    )


def test_search_is_not_resumed_when_inputs_or_settings_change(
    spark, queries, tmp_path, output
):
    def run_search(queries_df, dataset_df, **settings):
        return collect_tuples(
            find_neighbors(
                queries_df, dataset_df, output, 6, **{"k": K, **settings}
            ).neighbors
        )

    vectors_df = make_vector_df(spark, ROWS)
    run_search(
        queries, parquet_round_trip(vectors_df.filter("pos >= 300"), tmp_path / "grows")
    )
    dataset_df = parquet_round_trip(vectors_df.filter("pos < 300"), tmp_path / "grows")
    assert run_search(queries, dataset_df) == reference_nearest_neighbors(QUERIES, ROWS)
    assert run_search(queries, dataset_df, k=7) == reference_nearest_neighbors(
        QUERIES, ROWS, 7
    )
    euclidean_neighbors = run_search(queries, dataset_df, metric=METRICS["euclidean"])
    assert euclidean_neighbors == reference_nearest_neighbors(
        QUERIES, ROWS, metric="euclidean"
    )
    reversed_queries_df = make_vector_df(spark, QUERIES[::-1], "query_id")
    assert run_search(reversed_queries_df, dataset_df) == reference_nearest_neighbors(
        QUERIES[::-1], ROWS
    )


def test_handles_unsorted_files_with_extreme_ids_and_invalid_vectors(
    spark, tmp_path, output
):
    ids = [2**63 - 1, 2**63 - 2, -(2**63), -7, 0, 1, 2]
    vectors = [
        [1.0, 0.0],
        [2.0, 0.0],
        [0.0, 1.0],
        [-1.0, 0.0],
        None,
        [1.0],
        [np.nan, 0.0],
    ]
    vectors_df = spark.createDataFrame(
        zip(ids, vectors), "pos bigint, embedding array<double>"
    )
    queries_df = spark.createDataFrame(
        [(0, [3.0, 0.0]), (1, None)], ["query_id", "embedding"]
    )
    dataset_df = parquet_round_trip(vectors_df.repartition(3), tmp_path / "odd")
    result = find_neighbors(queries_df, dataset_df, output, 2, n_stages=9)
    assert collect_tuples(result.neighbors, "rank", "pos", "distance") == [
        (1, ids[1], 0),
        (2, ids[0], 0),
        (3, ids[2], 1),
        (4, ids[3], 2),
    ]
    assert collect_tuples(result.quarantine) == [(1, "missing")]


def test_rejects_null_and_duplicate_ids(queries, dataset, tmp_path, output):
    with pytest.raises(ValueError, match="query_id of its own"):
        find_neighbors(queries.union(queries), dataset, output, 6)
    null_id_df = parquet_round_trip(
        dataset.selectExpr("nullif(pos, 7) AS pos", "embedding"), tmp_path / "rows"
    )
    with pytest.raises(ValueError, match="no pos"):
        find_neighbors(queries, null_id_df, output, 6)


def test_resumed_ground_truth_reuses_split_and_completed_stages(
    spark, dataset, truth, output, searched
):
    with stopping(stages, "write_parquet", at_call=3):
        build_ground_truth(dataset, output, 6, k=K, n_stages=3)
    [uncommitted_version] = list_unused_versions(spark, output)
    bundle = build_ground_truth(dataset.repartition(5), output, 6, k=K, n_stages=3)
    assert bundle.folder == uncommitted_version == get_current_version(spark, output)
    assert content(bundle) == truth and len(searched) == 4


def test_interruption_during_final_writes_does_not_rerun_search(
    dataset, truth, output, searched
):
    with stopping(Bundle, "add_parts"):
        build_ground_truth(dataset, output, 6, k=K, n_stages=2)
    assert content(build_ground_truth(dataset, output, 6, k=K, n_stages=2)) == truth
    assert len(searched) == 2


@pytest.mark.parametrize("fault", ["other vectors", "lost file"])
def test_stale_or_incomplete_split_is_rebuilt(spark, dataset, truth, output, fault):
    initial_df = (
        make_vector_df(spark, ROWS[::-1]) if fault == "other vectors" else dataset
    )
    with stopping(stages, "write_parquet", at_call=2):
        build_ground_truth(initial_df, output, 6, k=K, n_stages=2)
    if fault == "lost file":
        next(to_local_path(output).glob("*/part=train/*.parquet")).unlink()
    assert content(build_ground_truth(dataset, output, 6, k=K, n_stages=2)) == truth


def test_staged_search_of_all_dimensions_matches_single_pass(
    spark, awkward_tables, output
):
    variants_df = load(spark, awkward_tables, "variant_vectors")
    single_pass, staged = (
        build_ground_truth(variants_df, output, None, n_stages=n) for n in (1, 3)
    )
    assert content(staged) == content(single_pass)
