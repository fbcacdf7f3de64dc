"""Tests for weekly releases: contents, incremental storage, model requests and reruns."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from embedmill.jobs.history import DatasetHistory
from embedmill.jobs.publish import IncompleteDataset
from tests.doubles import (
    RecordingModel,
    get_executed_plan,
    make_corpus,
    collect_tuples,
    get_expected_vector,
)

# 10 March 2025 is a Monday, and the week starting 24 March has no edits.
EDITS_SQL = """
    SELECT bigint(edit_id), _id, title, title AS text, deleted,
           timestamp('2025-03-' || day || 'Z') AS edited_at
    FROM VALUES
        (9, 'e1', 'one', false, '03 00:00:00'), (8, 'e1', 'lost tie', false, '03 00:00:00'),
        (7, 'e2', NULL, true, '04 00:00:00'), (6, 'late', NULL, true, '05 00:00:00'),
        (5, 'new', NULL, false, '09 23:59:59'), (5, 'new', NULL, false, '09 23:59:59'),
        (4, 'e1', 'one', false, '10 00:00:00'), (3, 'unknown', NULL, true, '11 00:00:00'),
        (2, 'e2', 'back', false, '17 00:00:00'), (1, 'late', 'here', false, '31 00:00:00')
        AS t(edit_id, _id, title, deleted, day)
"""
EXPECTED_SPANS = [
    (0, 0, 4, "title0"),
    (1, 0, 0, "title1"),
    (1, 1, 4, "one"),
    (2, 0, 0, "title2"),
    (2, 3, 4, "back"),
    (3, 4, 4, "here"),
    (4, 1, 4, None),
]


def collect_spans(history: DatasetHistory) -> list[tuple]:
    return collect_tuples(
        history.row_history(), "pos", "first_release", "last_release", "title"
    )


@pytest.fixture
def model(tmp_path):
    return RecordingModel(tmp_path / "requests")


@pytest.fixture
def history(spark, tmp_path, output):
    """A dataset history containing only release 0."""
    history = DatasetHistory(spark, output, "words")
    history.begin(
        make_corpus(spark, 3), RecordingModel(tmp_path / "first").embedder(), 4
    )
    return history


def test_each_release_loads_full_snapshot_and_stores_only_deltas(
    spark, output, history, model
):
    assert history.apply_edits(spark.sql(EDITS_SQL), model.embedder()) == range(1, 5)
    assert collect_spans(history) == EXPECTED_SPANS
    assert model.logged("inputs") == [
        ["back back"],
        ["here here"],
        ["one one", "nan nan"],
    ]
    folders = sorted(Path(history.path).glob("release-*/rows"))
    assert [pq.read_table(folder).num_rows for folder in folders] == [3, 3, 0, 1, 1]

    reader = DatasetHistory(spark, output, "words")
    for release in range(5):
        expected = [
            (pos, title)
            for pos, first, last, title in EXPECTED_SPANS
            if first <= release <= last
        ]
        assert collect_tuples(reader.load(release), "pos", "title") == expected
    assert reader.load().filter("pos = 3").first().embedding == get_expected_vector(
        "here here", 4
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(reader.load())
    with pytest.raises(FileNotFoundError):
        reader.load(5)
    assert (
        not history.apply_edits(spark.sql(EDITS_SQL), model.embedder())
        and reader.newest == 4
    )


def test_failed_run_keeps_completed_releases_and_rerun_resumes(
    spark, tmp_path, history, model
):
    with pytest.raises(IncompleteDataset):
        failing_model = RecordingModel(tmp_path / "outage", failing=(2,))
        history.apply_edits(spark.sql(EDITS_SQL), failing_model.embedder())
    assert history.newest == 2 and collect_tuples(history.load(), "pos") == [
        (0,),
        (1,),
        (4,),
    ]
    files_before = {
        path: path.read_bytes()
        for path in Path(history.path).rglob("*")
        if path.is_file()
    }

    assert history.apply_edits(spark.sql(EDITS_SQL), model.embedder()) == range(3, 5)
    assert collect_spans(history) == EXPECTED_SPANS and model.logged("inputs") == [
        ["back back"],
        ["here here"],
    ]
    assert files_before == {path: path.read_bytes() for path in files_before}


def test_late_arriving_edit_does_not_overwrite_newer_edit(spark, history, model):
    for edit_id in (9, 8):
        history.apply_edits(
            spark.sql(EDITS_SQL).filter(f"edit_id = {edit_id}"), model.embedder()
        )
    assert history.newest == 2 and (1, 1, 2, "one") in collect_spans(history)
    assert model.logged("inputs") == [["one one"]]


def test_rejects_corpus_or_model_mismatch(spark, history, model):
    history.begin(make_corpus(spark, 3), model.embedder(), 4)
    with pytest.raises(ValueError, match="another corpus"):
        history.begin(make_corpus(spark, 4), model.embedder(), 4)
    with pytest.raises(ValueError, match="m2"):
        history.apply_edits(spark.sql(EDITS_SQL), replace(model, name="m2").embedder())
    assert history.newest == 0
