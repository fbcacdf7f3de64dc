"""Tests for repairing a shard folder. All vectors and file corruption are synthetic."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from embedmill.jobs.embed import embed_corpus
from embedmill.jobs.publish import IncompleteDataset
from embedmill.jobs.repair import repair_and_publish
from embedmill.sources.shards import ShardFolder
from embedmill.sources.versions import get_current_version
from tests.doubles import (
    RecordingModel,
    make_corpus,
    collect_tuples,
    get_expected_vector,
)
from tests.test_releases import load_by_name


@pytest.fixture
def model(tmp_path):
    return RecordingModel(tmp_path / "requests")


@pytest.fixture
def damaged(tmp_path):
    """Create two valid shards for positions 0-24 that conflict only at 17, plus unusable files."""
    folder = tmp_path / "shards"
    folder.mkdir()
    first, second = np.ones((20, 2)), np.ones((10, 2))
    first[15:17], second[:3] = [[np.nan, 1], [0.0, 1]], [
        [np.nan, 1],
        [-0.0, 1],
        [1, 1 + 1e-15],
    ]
    np.save(folder / "embedded_dim_2_0_20.npy", first)
    np.save(folder / "embedded_dim_2_15_10.npy", second)
    np.save(folder / "embedded_dim_2_50_50.npy", np.ones((49, 2)))
    np.save(folder / "copy of embedded_dim_2_100_30.npy", np.ones((30, 2)))
    (folder / "embedded_dim_2_100_30.npy").touch()
    return folder


def test_reembeds_only_gaps_and_conflicts_in_full_batches(
    spark, damaged, output, model
):
    files_before = {path: path.read_bytes() for path in damaged.iterdir()}
    job_args = make_corpus(spark), ShardFolder(spark, str(damaged)), output
    result = repair_and_publish(*job_args, model.embedder(), [2])
    reembedded = [17, *range(25, 130)]
    assert sorted(map(len, model.logged("inputs"))) == [6, 50, 50]
    assert {text for batch in model.logged("inputs") for text in batch} == {
        f"title{n} text{n}" for n in reembedded
    }
    assert collect_tuples(result.unsound, "status") == [("empty",), ("wrong_count",)]
    assert files_before == {path: path.read_bytes() for path in damaged.iterdir()}

    rows = load_by_name(Path(output, "corpus-m1-2d"))
    origins = [
        "conflict" if n == 17 else "gap" if n in reembedded else "reused"
        for n in range(130)
    ]
    assert [(row["pos"], row["origin"]) for row in rows] == list(enumerate(origins))
    assert all(
        rows[n]["embedding"] == get_expected_vector(f"title{n} text{n}", 2)
        for n in reembedded
    )
    np.testing.assert_array_equal(
        [rows[n]["embedding"] for n in (15, 24)], [[np.nan, 1], [1, 1]]
    )


def test_incomplete_dataset_is_not_published_and_restart_retries_only_failures(
    spark, tmp_path, damaged, output, model
):
    job_args = make_corpus(spark), ShardFolder(spark, str(damaged)), output
    failing_model = RecordingModel(tmp_path / "outage", failing=(74,), fatal=(124,))
    with pytest.raises(IncompleteDataset, match="made-up outage"):
        repair_and_publish(*job_args, failing_model.embedder(concurrency=1), [2, 4])
    assert [start for start in failing_model.logged("start") if start != 74] == [
        0,
        17,
        50,
        100,
        124,
    ]
    assert get_current_version(spark, f"{output}/corpus-m1-2d") is None
    assert len(load_by_name(Path(output, "corpus-m1-4d"))) == 130

    result = repair_and_publish(*job_args, model.embedder(), [2, 4])
    assert model.logged("start") == [74] and result.datasets[2].count() == 130
    with pytest.raises(ValueError, match="another corpus"):
        repair_and_publish(make_corpus(spark, 9), *job_args[1:], model.embedder(), [8])


def test_shards_are_not_reused_when_text_or_model_changes(
    spark, tmp_path, output, model
):
    initial_embedder = RecordingModel(tmp_path / "first run").embedder()
    shards = embed_corpus(
        make_corpus(spark), f"{tmp_path}/shards", initial_embedder, [2]
    ).shards
    changed_df = make_corpus(spark).replace("text77", "other")
    with pytest.raises(ValueError, match="m2"):
        repair_and_publish(
            changed_df, shards, output, replace(model, name="m2").embedder(), [2]
        )
    dataset_df = repair_and_publish(
        changed_df, shards, output, model.embedder(), [2]
    ).datasets[2]
    assert model.logged("start") == [50]
    assert dataset_df.filter("pos = 77").first().embedding == get_expected_vector(
        "title77 other", 2
    )
