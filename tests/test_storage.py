"""Tests for versioned outputs, incremental tables, scratch space and the NPY codec."""

import io
import pickle

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from embedmill.scratch import materialize, create_scratch_folder
from embedmill.sources import folders, npy
from embedmill.sources.files import Files, list_files
from embedmill.sources.incremental import AppendTable, KeyedTable
from embedmill.sources.versions import (
    list_committed_versions,
    label_of,
    new_version,
    read_table,
    write_table,
)
from tests.doubles import collect_tuples

MATRIX_STRATEGY = arrays(np.float64, array_shapes(min_dims=2, max_dims=2))


def test_overwrite_replaces_table_without_affecting_existing_readers(spark, output):
    original_df = write_table(spark.range(3), output)
    write_table(spark.range(5, 7), output)
    assert collect_tuples(read_table(spark, output)) == [(5,), (6,)]
    assert original_df.count() == 3


def test_interrupted_write_is_not_visible_to_readers(spark, output):
    write_table(spark.range(3), output)
    with pytest.raises(KeyboardInterrupt), new_version(spark, output) as folder:
        spark.range(9).write.parquet(folder)
        raise KeyboardInterrupt
    assert read_table(spark, output).count() == 3


def test_folder_rejects_conflicting_settings(spark, output):
    folders.register_settings(spark, output, {"model": "é"})
    folders.register_settings(spark, output, {"model": "é"})
    with pytest.raises(ValueError, match="was begun with"):
        folders.register_settings(spark, output, {"model": "other"})


def test_scratch_folder_is_under_checkpoint_dir(spark):
    materialize(spark.range(1))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert create_scratch_folder(spark).startswith(
        folders.qualify_path(spark, checkpoint_dir)
    )


def test_upsert_keeps_highest_version_before_and_after_compaction(spark, output):
    schema = "key int, version int, value string"
    table = KeyedTable(spark, output, schema, ["key"], ["version"], compact_after=2)
    assert table.read().isEmpty()
    for batch in [
        [(1, 5, "a"), (2, 1, "b")],
        [(1, 4, "late")],
        [(2, 2, None)],
        [(2, 1, "late")],
    ]:
        table.upsert(spark.createDataFrame(batch, schema))
    assert "snapshot" in map(label_of, list_committed_versions(spark, output))
    assert collect_tuples(table.read()) == [(1, 5, "a"), (2, 2, None)]
    incoming_df = spark.createDataFrame(
        [(1, 5, "same"), (2, 3, "newer"), (3, 0, "new")], schema
    )
    assert collect_tuples(table.newer_than_stored(incoming_df), "value") == [
        ("new",),
        ("newer",),
    ]


def test_small_upserts_do_not_rewrite_large_table(spark, output):
    table = KeyedTable(
        spark, output, "id bigint, value bigint", ["id"], compact_after=2
    )
    table.upsert(spark.range(20_000).selectExpr("id", "id AS value"))
    for step in range(1, 7):
        table.upsert(spark.sql(f"SELECT {step % 4} AS id, {-step} AS value"))
    labels = [label_of(name) for name in list_committed_versions(spark, output)]
    assert labels.count("snapshot") == 1 and labels.count("merged") > 1
    assert collect_tuples(table.read().filter("id < 5")) == [
        (0, -4),
        (1, -5),
        (2, -6),
        (3, -3),
        (4, 4),
    ]


def test_append_is_idempotent_per_label(spark, output):
    table = AppendTable(spark, output, "id bigint")
    for label in ["first", "second", "first"]:
        table.append(spark.range(2), label)
    assert table.read().count() == 4


def test_failed_write_leaves_no_partial_file(tmp_path):
    with pytest.raises(TypeError):
        Files().write(f"file:{tmp_path}/a.npy", object())
    assert list(tmp_path.iterdir()) == []


def test_list_files_includes_empty_files(spark, tmp_path):
    Files().write(f"file:{tmp_path}/100% empty", b"")
    files_df = list_files(spark, str(tmp_path), str(tmp_path / "absent"))
    assert collect_tuples(files_df, "file_name", "n_bytes") == [("100% empty", 0)]


@given(
    MATRIX_STRATEGY,
    st.sampled_from(["<f8", ">f8"]),
    st.sampled_from("CF"),
    st.integers(1, 3),
)
@settings(deadline=None, database=None)
def test_decodes_every_numpy_layout_bit_for_bit(matrix, dtype, order, version):
    buffer = io.BytesIO()
    np.lib.format.write_array(buffer, matrix.astype(dtype, order), (version, 0))
    assert npy.decode(buffer.getvalue(), *matrix.shape).tobytes() == matrix.tobytes()


@given(MATRIX_STRATEGY, st.data())
@settings(deadline=None, database=None)
def test_file_truncated_at_any_offset_decodes_to_none(matrix, data):
    content = npy.encode(matrix)
    truncated = content[: data.draw(st.integers(0, len(content) - 1))]
    assert npy.decode(truncated, *matrix.shape) is None
    assert npy.examine(truncated, len(truncated), *matrix.shape).status in (
        "empty",
        "unreadable",
        "truncated",
    )


def test_pickles_are_never_loaded():
    buffer = io.BytesIO()
    np.save(buffer, np.array([[object()]]), allow_pickle=True)
    for content in (buffer.getvalue(), pickle.dumps(np.ones((1, 1)))):
        assert npy.examine(content, len(content), 1, 1).status == "unreadable"


@pytest.mark.parametrize(
    "value, kind",
    [(0.5, "<f4"), (-0.0, "<f4"), (0.1, "<f8"), (1e300, "<f8"), (1e-300, "<f8")],
)
def test_compact_encoding_downcasts_only_when_lossless(value, kind):
    matrix = np.array([[1.0, value, 3.0]])
    metadata = {"attempts": 2}
    content = npy.encode(matrix, metadata, compact=True)
    loaded = np.load(io.BytesIO(content))
    assert loaded.dtype == kind and loaded.tolist() == matrix.tolist()
    assert npy.decode(content, 1, 3).tobytes() == matrix.tobytes()
    assert npy.read_metadata(content) == metadata


def test_float32_file_is_valid_only_if_marked_compact_and_complete():
    compact_content = npy.encode(np.ones((2, 3)), compact=True)
    files = [
        compact_content,
        compact_content[:-1],
        npy.encode(np.ones((2, 3), np.float32)),
    ]
    statuses = [npy.examine(content, len(content), 2, 3).status for content in files]
    assert statuses == ["sound", "truncated", "unreadable"]
