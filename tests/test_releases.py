"""Tests for dataset releases: incremental embedding, reader isolation and version cleanup."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from embedmill.jobs.publish import IncompleteDataset
from embedmill.jobs.releases import Releases, list_releases
from embedmill.sources import versions
from tests.doubles import RecordingModel, make_corpus, get_expected_vector

EDITS_SQL = """
    SELECT *, timestamp_seconds(0) AS edited_at FROM VALUES
        (1L, 'e1', 'title1', 'text1', false), (2L, 'e60', 'new', 'words', false),
        (3L, 'e129', NULL, NULL, true), (4L, 'new', 'new', 'entity', false)
        AS t(edit_id, _id, title, text, deleted)
"""


def load_by_name(dataset_path: Path) -> list[dict]:
    """Read the current release using the documented commit layout, without using embedmill."""
    latest_commit = max(path.name for path in (dataset_path / "_commits").iterdir())
    return pq.read_table(dataset_path / latest_commit.partition("-")[2]).to_pylist()


@pytest.fixture
def model(tmp_path):
    return RecordingModel(tmp_path / "requests")


@pytest.fixture
def releases(spark, tmp_path, output, model):
    """Return a dataset with one published release. `model` records only subsequent requests."""
    releases = Releases(
        spark, output, "words", RecordingModel(tmp_path / "first").embedder(), 4
    )
    releases.publish(make_corpus(spark))
    releases.embedder = model.embedder()
    return releases


def test_apply_edits_embeds_only_changed_rows_and_is_idempotent(spark, releases, model):
    assert releases.apply_edits(spark.sql(EDITS_SQL)) and not releases.apply_edits(
        spark.sql(EDITS_SQL)
    )
    assert model.logged("inputs") == [["new entity"], ["new words"]]
    rows = load_by_name(Path(releases.path))
    assert [row["pos"] for row in rows] == [*range(129), 130]
    assert all(
        row["embedding"] == get_expected_vector(f"{row['title']} {row['text']}", 4)
        for row in rows
    )
    assert len(list(Path(releases.path).glob("version-*"))) == 2


def test_failure_preserves_current_release_and_cleanup_skips_foreign_versions(
    spark, monkeypatch, releases, model
):
    dataset_path = Path(releases.path)
    rows_before = load_by_name(Path(releases.path))
    releases.embedder = replace(model, failing=(100,)).embedder()
    with pytest.raises(IncompleteDataset):
        releases.apply_edits(spark.sql(EDITS_SQL))
    releases.embedder = model.embedder()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("embedmill.jobs.releases.write_dataset", lambda *_: 1 / 0)
        releases.apply_edits(spark.sql(EDITS_SQL))
    assert load_by_name(dataset_path) == rows_before

    releases.apply_edits(spark.sql(EDITS_SQL))
    assert model.logged("inputs").count(["new words"]) == 1
    (dataset_path / "version-of-another-run").mkdir()
    assert len(versions.list_unused_versions(spark, releases.path)) == 3
    sizes = {
        folder.state: folder.n_bytes for folder in list_releases(spark, releases.path)
    }
    assert (
        sizes["aborted"]
        == sizes["foreign"]
        == 0
        < min(sizes["current"], sizes["replaced"])
    )
    assert releases.remove_replaced() == [f"{dataset_path}/version-of-another-run"]
    assert (
        len(list(dataset_path.glob("version-*"))) == 2
        and len(load_by_name(dataset_path)) == 130
    )


def test_apply_edits_rejects_different_model(spark, output, releases, model):
    with pytest.raises(ValueError, match="m2"):
        Releases(
            spark, output, "words", replace(model, name="m2").embedder(), 4
        ).apply_edits(spark.sql(EDITS_SQL))
