"""Test the outputs of jobs on a published dataset: bundles, exports, quarantines and variants."""

import hashlib

import numpy as np
import pytest

from embedmill.jobs.datasets import RejectedVectors, publish_int8, validate_dataset
from embedmill.jobs.ground_truth import build_ground_truth, export_npy
from embedmill.jobs.shards import export_shards, rechunk_shards, scan_shards
from embedmill.operators import shards
from embedmill.operators.vectors import (
    check_vectors,
    compute_element_stats,
    truncate_vectors,
)
from embedmill.plans.shards import SHARD_CONFLICTS_SQL
from embedmill.sources.bundles import Bundle
from embedmill.sources.shards import ShardFolder, ShardTable
from embedmill.sources.tables import load
from embedmill.sources.versions import get_current_version, read_table
from tests import brute_force
from tests.brute_force import make_vector_df
from tests.comparing import assert_same_rows, run_sql
from tests.doubles import to_local_path, collect_tuples


@pytest.fixture
def dataset(spark, awkward_tables):
    return load(spark, awkward_tables, "dataset_rows")


@pytest.fixture
def store(spark, awkward_tables):
    return ShardTable(load(spark, awkward_tables, "shard_files"))


def test_exported_ground_truth_matches_brute_force(spark, tmp_path, dataset, output):
    bundle = build_ground_truth(
        dataset, output, 128, max_vectors=300, test_size=40, k=7, seed=1
    )
    assert (
        sum(bundle.part(name).count() for name in ("train", "test", "quarantine"))
        == 300
    )
    n_train = bundle.part("train").count()
    sizes = {"dim": 128, "vectors": n_train + 40, "train": n_train, "test": 40}
    assert bundle.summary() == {"seed": 1, "metric": "Cosine", "splits": [sizes]}
    export_npy(
        Bundle.open(spark, output), str(tmp_path / "npy"), "gt", rows_per_file=16
    )
    export_dir = to_local_path(get_current_version(spark, str(tmp_path / "npy")))
    train, test, neighbors, distances = (
        np.vstack(
            [np.load(path) for path in sorted(export_dir.glob(f"gt_{name}_*.npy"))]
        )
        for name in ("train", "test", "neighbors", "distances")
    )
    assert (neighbors.dtype, distances.dtype, neighbors.shape) == (
        np.int64,
        np.float64,
        (40, 7),
    )
    all_distances = brute_force.distances(test, train)
    np.testing.assert_array_equal(
        distances, np.take_along_axis(all_distances, neighbors, 1)
    )
    np.testing.assert_array_equal(distances, np.sort(all_distances)[:, :7])


def test_ground_truth_is_independent_of_row_order(dataset, output):
    first = build_ground_truth(dataset, output, 128, k=3)
    second = build_ground_truth(dataset.repartition(5), output, 128, k=3)
    assert first != second and collect_tuples(first.lists()) == collect_tuples(
        second.lists()
    )


@pytest.mark.parametrize(
    "settings", [{"test_size": 0}, {"test_size": 6}, {"test_size": 2, "k": 5}, {"k": 0}]
)
def test_invalid_sizes_raise_before_writing_output(spark, output, settings):
    with pytest.raises(ValueError):
        build_ground_truth(make_vector_df(spark, np.eye(6)), output, 6, **settings)
    assert not to_local_path(output).exists()


def test_builds_complete_bundle_per_dimension(spark, awkward_tables, output):
    bundles = build_ground_truth(
        load(spark, awkward_tables, "variant_vectors"), output, None
    )
    bundle = bundles.of_dimension(1024)
    assert {len(row.embedding) for row in bundle.part("train").collect()} == {1024}
    assert bundle.lists().count() == bundle.part("test").count() > 0


def test_failed_strict_validation_keeps_current_version(spark, dataset, output):
    validated_df = validate_dataset(dataset, output, 128)
    lenient_version = get_current_version(spark, output)
    assert to_local_path(f"{lenient_version}/accepted=false").is_dir()
    with pytest.raises(RejectedVectors):
        validate_dataset(dataset, output, 128, strict=True)
    assert get_current_version(spark, output) == lenient_version
    validate_dataset(
        validated_df.filter("accepted").select(dataset.columns),
        output,
        128,
        strict=True,
    )


def test_norms_avoid_overflow_and_underflow(spark):
    vectors_df = make_vector_df(spark, np.outer([1e-200, 1, 1e200], [3, 4, 12]))
    norms = [
        norm for _, norm in collect_tuples(check_vectors(vectors_df, 3), "pos", "norm")
    ]
    np.testing.assert_allclose(norms, [13e-200, 13, 13e200])
    for row in truncate_vectors(vectors_df, [2]).collect():
        np.testing.assert_allclose(
            [*row.embedding, row.kept_share], [0.6, 0.8, 25 / 169]
        )


def test_identical_vectors_have_zero_variance_and_same_int8_codes(spark, output):
    vectors_df = make_vector_df(spark, [[0.1, 0.7]] * 9)
    assert (
        collect_tuples(
            compute_element_stats(vectors_df), "variance", "cumulative_share"
        )
        == [(0.0, None)] * 2
    )
    codes_df = publish_int8(vectors_df, output, 2)
    assert (
        collect_tuples(codes_df, "codes", "squared_error") == [([-128, -128], 0.0)] * 9
    )


def test_shard_export_is_valid_npy_and_deterministic(spark, dataset, output):
    def export_and_checksum():
        manifest_df = export_shards(dataset, output, 128)
        export_dir = to_local_path(get_current_version(spark, output))
        digests = [
            (path.name, hashlib.md5(np.load(path)).hexdigest())
            for path in export_dir.iterdir()
        ]
        assert sorted(digests) == collect_tuples(
            manifest_df, "file_name", "payload_md5"
        )
        return sorted(digests)

    assert export_and_checksum() == export_and_checksum()


def test_rechunking_keeps_latest_vectors_and_removes_overlaps(spark, store, output):
    rechunk_shards(store, output)
    columns = ["dim", "pos", "embedding"]
    rechunked_df = shards.decode_shard_vectors(
        ShardFolder(spark, output).files()
    ).select(columns)
    assert_same_rows(
        rechunked_df.toArrow(),
        shards.get_latest_vectors(store.files()).select(columns).toArrow(),
    )


def test_scan_reports_every_invalid_shard_status(spark, store, output):
    scan_shards(store, output)
    statuses = {row.status for row in read_table(spark, output).collect()}
    assert statuses == {
        "empty",
        "unreadable",
        "truncated",
        "wrong_dimension",
        "wrong_count",
    }


def test_finds_conflicts_when_skewed_position_spans_blocks(
    monkeypatch, awkward_tables, store
):
    monkeypatch.setattr(shards, "SHARDS_PER_BLOCK", 3)
    conflicts = shards.find_shard_conflicts(store.files()).toArrow()
    assert_same_rows(conflicts, run_sql(SHARD_CONFLICTS_SQL, awkward_tables))
