"""Tests for product quantization against a brute-force implementation of Lloyd's algorithm."""

import hashlib
import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from embedmill.llm.dual_tree import BoxTree, CodebookTree
from embedmill.llm.queries import compressed_vectors
from embedmill.llm.vector_codes import (
    VectorCoder,
    read_codes,
    with_group_errors,
    write_codes,
)
from tests.doubles import to_local_path, collect_tuples
from tests.llm.inputs import vectors


def pairwise_squared_distances(points, codebook):
    return ((points[:, None].astype(object) - codebook) ** 2).sum(axis=2)


def reference_lloyd(rows, n_subvectors, n_entries=16, iterations=6):
    """Return codebooks, codes and quantization errors. The vectors must be sorted by ID."""
    fixed_point = np.array(
        [[math.floor(4096 * Fraction(x)) for x in row] for row in rows], object
    )
    codebooks, codes, errors = [], [], 0
    for subvectors in np.split(fixed_point, n_subvectors, axis=1):
        codebook = subvectors[:n_entries].copy()
        for _ in range(iterations):
            nearest = pairwise_squared_distances(subvectors, codebook).argmin(axis=1)
            for cluster in set(nearest):
                codebook[cluster] = subvectors[nearest == cluster].sum(axis=0) // int(
                    sum(nearest == cluster)
                )
        codebooks.append(codebook)
        codes.append(pairwise_squared_distances(subvectors, codebook).argmin(axis=1))
        errors += pairwise_squared_distances(subvectors, codebook).min(axis=1)
    return np.array(codebooks), [bytes(code) for code in zip(*codes)], errors.tolist()


@given(
    seed=st.integers(0, 999),
    n_points=st.sampled_from([1, 2, 17, 700]),
    n_entries=st.sampled_from([1, 3, 16, 40]),
    width=st.sampled_from([1, 2, 8]),
    extent=st.sampled_from([1, 3, 2**26, 2**29, 2**30, 2**62]),
    leaf_rows=st.sampled_from([1, 16]),
)
@settings(deadline=None, database=None, derandomize=True, max_examples=200)
def test_dual_tree_assignment_matches_brute_force(
    seed, n_points, n_entries, width, extent, leaf_rows
):
    samples = np.random.default_rng(seed).integers(
        -extent, extent, (n_points + n_entries, width)
    )
    points = samples[:n_points].astype(object)
    codebook = samples[n_points:]
    tree = BoxTree.build(points, leaf_rows)
    nearest = pairwise_squared_distances(points, codebook).argmin(axis=1)
    assignment = CodebookTree(codebook).assign(tree)
    np.testing.assert_array_equal(assignment.entries(tree), nearest)
    clusters = [points[nearest == entry] for entry in range(n_entries)]
    totals = [[*cluster.sum(axis=0), len(cluster)] for cluster in clusters]
    np.testing.assert_array_equal(
        assignment.totals(tree, n_entries), np.array(totals, object)
    )


def test_clustered_points_are_assigned_at_node_level():
    rng = np.random.default_rng(0)
    codebook = rng.integers(-4000, 4000, (16, 8))
    points = (
        codebook[rng.integers(16, size=8000)] + rng.integers(-9, 9, (8000, 8))
    ).astype("i4")
    assert len(
        CodebookTree(codebook).assign(BoxTree.build(points, 16)).rows
    ) < 0.15 * len(points)


@pytest.mark.parametrize("n_rows", [5, 300])
def test_codes_match_reference_lloyd_with_edge_case_rows(spark, n_rows):
    rng = np.random.default_rng(n_rows)
    rows = rng.integers(-3, 3, (n_rows, 6)) / rng.choice([4096, 7], (n_rows, 1))
    rows[::3], rows[4] = rows[0], 0
    invalid_rows = [None, [1.0, None] * 3, [math.nan] * 6, [0, 0, 0, 0, 0, -math.inf]]
    input_rows = [*invalid_rows, *rows.tolist(), rows[-1].tolist(), [0.5], []]
    ids = [-4, -3, -2, -1, *range(n_rows), n_rows - 1, n_rows, None]
    df = vectors(spark, input_rows[::-1], ids[::-1]).repartition(3)

    coder = VectorCoder.fit(df, n_parts=3)
    codebooks, codes, errors = reference_lloyd(
        [*rows, rows[-1], [0.5] + [0] * 5, [0] * 6], 3
    )
    np.testing.assert_array_equal(coder.codebooks, codebooks)
    assert Counter(collect_tuples(coder.encode(df))) == Counter(
        zip(ids[4:], codes, errors)
    )


def test_decoded_vectors_are_within_quantization_error(spark):
    rows = np.random.default_rng(1).standard_normal((200, 7))
    df = vectors(spark, rows.tolist())
    coder = VectorCoder.fit(df, n_parts=4, n_entries=256, iterations=1)
    for vec_id, error, embedding in coder.decode(coder.encode(df)).collect():
        assert error == 0
        np.testing.assert_allclose(embedding, [*rows[vec_id], 0], atol=1 / 8192)


@pytest.mark.parametrize("size", [4e5, 3e15, 1e308])
def test_large_components_are_encoded_without_overflow(spark, size):
    rng = np.random.default_rng(2)
    rows = rng.uniform(-1, 1, (90, 6))
    rows[[1, 40, 41, 42, 89], :3] *= size
    df = vectors(spark, rows.tolist()).repartition(3)
    coder = VectorCoder.fit(df, n_parts=3, n_entries=3, iterations=3)
    codebooks, codes, errors = reference_lloyd(rows, 3, n_entries=3, iterations=3)
    assert coder.codebooks.tolist() == codebooks.tolist()
    errors = [error if error < 2**63 else None for error in errors]
    assert collect_tuples(coder.encode(df)) == list(zip(range(90), codes, errors))


@pytest.mark.parametrize("size", [1, 1e300])
def test_stored_codes_and_codebooks_round_trip_and_corruption_is_detected(
    spark, output, size
):
    rows = np.random.default_rng(3).uniform(-1, 1, (30, 4)) * size
    for df in (vectors(spark, []), vectors(spark, rows.tolist())):
        coder = VectorCoder.fit(df, n_parts=2, n_entries=4, iterations=1)
        write_codes(coder.encode(df), coder, output)
        codes_df, loaded_coder = read_codes(spark, output)
        assert collect_tuples(codes_df) == collect_tuples(loaded_coder.encode(df))
        assert collect_tuples(loaded_coder.decode(codes_df)) == collect_tuples(
            coder.decode(coder.encode(df))
        )
    assert loaded_coder.codebooks.tolist() == reference_lloyd(rows, 2, 4, 1)[0].tolist()

    # Simulate a corrupted codebook.
    for path in to_local_path(output).glob("*/_settings.json"):
        path.write_text(
            path.read_text().replace(f"[[[{coder.codebooks[0, 0, 0]},", "[[[0,")
        )
        path.with_name(f".{path.name}.crc").unlink()
    with pytest.raises(ValueError, match="damaged"):
        read_codes(spark, output)


def test_decode_preserves_nulls_and_rejects_incompatible_codes(spark):
    def decode_codes(*codes):
        df = spark.createDataFrame(
            enumerate(codes), "vec_id bigint, code binary"
        ).coalesce(1)
        return [embedding for _, embedding in collect_tuples(coder.decode(df))]

    coder = VectorCoder.fit(
        vectors(spark, [[0, 2], [4, 6]]), n_parts=2, iterations=0, scale=1
    )
    assert decode_codes(None, b"\0\1", None, b"\1\0") == [
        None,
        [0.5, 6.5],
        None,
        [4.5, 2.5],
    ]
    assert decode_codes(None) == [None]
    for invalid_codes in ([b"\0", b"\0\0\0"], [b"\0\2"]):
        with pytest.raises(PythonException, match="these codebooks decode only"):
            decode_codes(*invalid_codes)


def test_encode_accepts_any_passthrough_columns(spark):
    df = vectors(spark, [[0, 2]]).selectExpr(
        "vec_id", "embedding", "'x' code", "'y' error"
    )
    codes_df = VectorCoder.fit(df, n_parts=2, iterations=0).encode(df, df.columns)
    assert codes_df.columns == df.columns and collect_tuples(codes_df) == [
        (0, [0, 2], b"\0\0", 0)
    ]


def test_fit_stops_early_when_codebooks_converge(spark, monkeypatch):
    calls = []
    original_improved = VectorCoder._improved
    monkeypatch.setattr(
        VectorCoder,
        "_improved",
        lambda *args: calls.append(1) or original_improved(*args),
    )
    rows = [[0.0], [9.0], [1.0], [8.0]]
    coder = VectorCoder.fit(vectors(spark, rows), n_parts=1, n_entries=2, iterations=50)
    assert (
        coder.codebooks.tolist() == reference_lloyd(rows, 1, 2, 50)[0].tolist()
        and len(calls) == 2
    )


def test_group_error_is_null_on_int64_overflow(spark):
    rows = [(0, 0, 2**62), (1, 0, 2**62), (2, 1, None), (3, 1, 5), (4, 2, 2**63 - 1)]
    codes_df = spark.createDataFrame(rows, "vec_id bigint, label int, error bigint")
    totals = collect_tuples(
        with_group_errors(codes_df, "label", "total"), "vec_id", "total"
    )
    assert totals == list(enumerate([None, None, None, None, 2**63 - 1]))


def test_null_labels_are_grouped_together(spark):
    rows = [(0, None, 1), (1, None, 2), (2, 0, 4), (3, 7, 8), (4, 7, 16)]
    codes_df = spark.createDataFrame(rows, "vec_id bigint, label int, error bigint")
    totals = collect_tuples(
        with_group_errors(codes_df, "label", "total"), "vec_id", "total"
    )
    assert totals == list(enumerate([3, 3, 4, 24, 24]))


@pytest.mark.parametrize("rows", [[], [None]])
def test_encode_returns_no_rows_without_valid_vectors(spark, rows):
    df = vectors(spark, rows)
    assert VectorCoder.fit(df).encode(df).isEmpty()


def test_compressed_vectors_matches_reference_lloyd(spark, sample_tables, run_sql):
    ids, rows, labels = run_sql("FROM embeddings ORDER BY vec_id").to_pydict().values()
    codebooks, codes, errors = reference_lloyd(rows, 8)
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.ravel().tolist())).encode()
    ).hexdigest()
    totals = Counter()
    for label, error in zip(labels, errors):
        totals[label] += error
    expected = zip(
        ids, map(bytes.hex, codes), errors, map(totals.get, labels), [digest] * len(ids)
    )
    assert collect_tuples(compressed_vectors(spark, sample_tables)) == list(expected)
