"""Test third-party bundles against hand-computed cases. The invalid neighbor lists are synthetic."""

from pathlib import Path

from embedmill.jobs.bundles import recover_ids, verify_bundles
from embedmill.search.pairing import MAX_PASSES
from embedmill.sources.tables import SCHEMAS
from tests.doubles import collect_tuples

# Distances from the test vector (1, 0) are 0, 0.4, 0.4, 1 and 2; the last vector is invalid.
TRAIN_VECTORS = [[2.0, 0.0], [3.0, 4.0], [3.0, -4.0], [0.0, 0.0], [-1.0, 0.0], [1.0]]
NEIGHBOR_LIST_CASES = [
    ([0, 1], [0.0, 0.4], 2, "ok"),
    ([0, 2], [0.000009, 0.399991], 2, "ok"),
    (None, [0.0, 0.4], 0, "no_list"),
    ([0, 1], None, 2, "no_list"),
    ([0, 1, 2], [0.0, 0.4, 0.4], 3, "wrong_length"),
    ([0, 0], [0.0, 0.0], 1, "bad_index"),
    ([0, 5], [0.0, 0.0], 1, "bad_index"),
    ([0, 1], [0.0, 0.400011], 2, "wrong_distance"),
    ([0, 1], [float("nan"), 0.4], 2, "wrong_distance"),
    ([1, 0], [0.4, 0.0], 2, "unordered"),
    ([0, 3], [0.0, 1.0], 1, "not_nearest"),
    ([0, 1], [0.0, 0.4], None, "no_vector"),
]


def test_verify_classifies_each_error_without_affecting_valid_bundle(spark, output):
    vector_rows = [
        (1, "train", idx, vector) for idx, vector in enumerate(TRAIN_VECTORS)
    ]
    vector_rows += [
        (1, "test", idx, [1.0, 0.0]) for idx in range(len(NEIGHBOR_LIST_CASES) - 1)
    ]
    vector_rows += [(2, "train", 0, [0.0, 1.0]), (2, "test", 0, [1.0, 0.0])]
    list_rows = [
        (1, idx, *case[:2]) for idx, case in enumerate(NEIGHBOR_LIST_CASES)
    ] + [(2, 0, [0], [1.0])]
    result = verify_bundles(
        spark.createDataFrame(vector_rows, SCHEMAS["bundle_vectors"]),
        spark.createDataFrame(list_rows, SCHEMAS["bundle_lists"]),
        output,
        dim=2,
        k=2,
    )
    expected = [
        (1, idx, 2, *case[2:]) for idx, case in enumerate(NEIGHBOR_LIST_CASES)
    ] + [(2, 0, 1, 1, "ok")]
    assert collect_tuples(result.verdicts) == expected
    summary_cols = "bundle_id", "n_train", "n_test", "n_bad_index", "n_ok", "all_ok"
    assert collect_tuples(result.summary, *summary_cols) == [
        (1, 5, 11, 2, 2, False),
        (2, 1, 1, 0, 1, True),
    ]
    assert collect_tuples(result.faulty_lists, "test_idx", "neighbors") == [
        row[1:3] for row in list_rows[2:-1]
    ]
    assert collect_tuples(result.quarantine, "idx", "status") == [(5, "wrong_length")]


def test_verdicts_are_unchanged_when_bundles_exceed_broadcast_limit(
    spark, monkeypatch, output
):
    monkeypatch.setattr("embedmill.search.pairing.QUERY_BLOCK_ROWS", 4)
    monkeypatch.setattr("embedmill.search.pairing.TASK_BYTES", 2 * 2 * 8)
    bundle_ids = range(MAX_PASSES + 1)
    splits = {"train": TRAIN_VECTORS, "test": [[1.0, 0.0]] * 11}
    vector_rows = [
        (b, split, *row)
        for b in bundle_ids
        for split in splits
        for row in enumerate(splits[split])
    ]
    list_rows = [
        (b, idx, *case[:2])
        for b in bundle_ids
        for idx, case in enumerate(NEIGHBOR_LIST_CASES)
    ]
    result = verify_bundles(
        spark.createDataFrame(vector_rows, SCHEMAS["bundle_vectors"]),
        spark.createDataFrame(list_rows, SCHEMAS["bundle_lists"]),
        output,
        dim=2,
        k=2,
    )
    expected = [
        (b, idx, 2, *case[2:])
        for b in bundle_ids
        for idx, case in enumerate(NEIGHBOR_LIST_CASES)
    ]
    assert collect_tuples(result.verdicts) == expected


def test_recover_ids_matches_vectors_on_float32_equality(spark, output):
    rows = [(7, "b", None, [0.1, 0.0]), (3, None, "t", [0.1 + 1e-12, 0.0])]
    schema = "pos bigint, _id string, title string, embedding array<double>"
    dataset_df = spark.createDataFrame([*rows, (9, "c", "u", [1.0, 2.0])], schema)
    lookup_vectors = [
        [0.1, -0.0],
        [1.0, 2.0],
        [2.0, 4.0],
        [0.1000001, 0.0],
        [1.0, None],
    ]
    rows = [
        (idx % 2, "train", idx, vector) for idx, vector in enumerate(lookup_vectors)
    ]
    vectors_df = spark.createDataFrame(rows, SCHEMAS["bundle_vectors"])
    mapping_df = recover_ids(vectors_df, dataset_df, output, 2)
    assert collect_tuples(mapping_df.drop("bundle_id", "side")) == [
        (0, "ambiguous", 2, 3, None, "t"),
        (1, "unique", 1, 9, "c", "u"),
        (2, "unmatched", 0, None, None, None),
        (3, "unmatched", 0, None, None, None),
        (4, "unusable", 0, None, None, None),
    ]
    assert len(list(Path(output).glob("*/bundle_id=*"))) == 2
