"""Tests that incrementally updated neighbor lists match a full search of each dataset version."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from embedmill.jobs.ground_truth import build_ground_truth
from embedmill.jobs.history import DatasetHistory
from embedmill.jobs.release_truth import ReleaseGroundTruth
from embedmill.models import DigestModel
from embedmill.operators.embedding import Embedder
from embedmill.scratch import stage
from embedmill.search.upkeep import NeighborListMaintainer
from embedmill.sources import versions
from tests.brute_force import distances
from tests.doubles import make_corpus, collect_tuples

EMBEDDER = Embedder(DigestModel())
QUERIES = dict(enumerate([[1, 0, 0], [1, 0, 0], [0, 0, 0], [-1, 2, 1], [2, 2, -1]]))


def table(spark, vectors: dict, id_column: str = "pos"):
    rows = [(int(key), [float(x) for x in vector]) for key, vector in vectors.items()]
    return spark.createDataFrame(rows, f"{id_column} bigint, embedding array<double>")


def reference_nearest_neighbors(queries: dict, vectors: dict, k: int) -> list[tuple]:
    """Return (query ID, rank, position) for each query's k nearest neighbors by brute force."""
    if not vectors:
        return []
    distance_matrix = distances(
        *(np.array(list(by_id.values()), float) for by_id in (queries, vectors))
    )
    return sorted(
        (query_id, rank, pos)
        for query_id, query_distances in zip(queries, distance_matrix)
        for rank, (_, pos) in enumerate(sorted(zip(query_distances, vectors))[:k], 1)
    )


@pytest.mark.parametrize("reserve", [0, 3])
def test_incremental_update_matches_full_search(spark, reserve):
    rng = np.random.default_rng(reserve)
    maintainer = NeighborListMaintainer(3, k=4, reserve=reserve)
    queries_df, vectors = table(spark, QUERIES, "query_id"), {}
    lists_df = maintainer.search(queries_df, table(spark, vectors))
    n_full_searches = 0
    # Small integers produce many ties. The table starts empty, drops below k rows and ends empty.
    for n_removed, n_added in [(0, 60), (25, 3), (20, 30), (46, 0), (2, 0)]:
        removed = {
            pos: vectors.pop(pos) for pos in rng.permutation(list(vectors))[:n_removed]
        }
        new_positions = rng.permutation(
            [pos for pos in range(70) if pos not in vectors]
        )[:n_added]
        added = dict(zip(new_positions, rng.integers(-2, 3, (n_added, 3))))
        vectors |= added
        inputs = {"removed": removed, "added": added, "rows": vectors}
        lists_df = stage(
            maintainer.revise(
                lists_df, queries_df, **{n: table(spark, inputs[n]) for n in inputs}
            )
        )
        actual = collect_tuples(maintainer.nearest(lists_df), "query_id", "rank", "pos")
        assert actual == reference_nearest_neighbors(QUERIES, vectors, 4)
        n_full_searches += lists_df.filter("searched_all").count()
    assert n_full_searches > 0 and not vectors


def test_unchanged_rows_are_not_scanned_until_reserve_is_exhausted(spark):
    maintainer = NeighborListMaintainer(2, k=2, reserve=2)
    vectors = {n: [9, n] for n in range(9)}
    queries_df = table(spark, {0: [1, 0]}, "query_id")
    fail_on_read_df = table(spark, vectors).filter(F.raise_error("read again").isNull())
    updated_df = maintainer.revise(
        maintainer.search(queries_df, table(spark, vectors)),
        queries_df,
        removed=table(spark, vectors).filter("pos < 3"),
        added=table(spark, {20: [9, 2], 21: [0, 1]}),
        rows=fail_on_read_df,
    )
    assert collect_tuples(maintainer.nearest(updated_df), "rank", "pos") == [
        (1, 20),
        (2, 3),
    ]


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Return the history of a 60-row dataset with two weeks of updates, deletes and inserts."""
    history = DatasetHistory(spark, str(tmp_path_factory.mktemp("history")), "words")
    history.begin(make_corpus(spark, 60), EMBEDDER, 4)
    edits_df = spark.range(60).selectExpr(
        *(
            "id AS edit_id",
            "'e' || id * 7 % 80 AS _id",
            "'new' AS title",
            "string(id) AS text",
        ),
        *(
            "id % 3 = 0 AS deleted",
            "timestamp_seconds(id % 2 * 7 * 86400) AS edited_at",
        ),
    )
    history.apply_edits(edits_df, EMBEDDER)
    return history


def test_each_release_gets_exact_bundle_after_interrupted_run(
    monkeypatch, tmp_path, history
):
    def make_job(reserve):
        return ReleaseGroundTruth(
            history, f"{tmp_path}/lists", test_size=8, k=5, reserve=reserve
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        commit = versions.commit
        patch.setattr(
            versions,
            "commit",
            lambda *args: 1 / 0 if "-2-" in args[2] else commit(*args),
        )
        make_job(1).catch_up()
    files_before = {
        path: path.read_bytes() for path in Path(tmp_path).rglob("*") if path.is_file()
    }
    with pytest.raises(FileNotFoundError):
        make_job(1).neighbors(2)
    assert make_job(9).catch_up() == range(2, 3) and not make_job(9).catch_up()
    assert files_before == {path: path.read_bytes() for path in files_before}

    baseline = build_ground_truth(
        history.load(0), f"{tmp_path}/searched", 4, test_size=8, k=5
    )
    first, last = (
        make_job(9).export(release, f"{tmp_path}/bundle") for release in (0, 2)
    )
    assert collect_tuples(first.ranked_neighbors()) == collect_tuples(
        baseline.ranked_neighbors()
    )
    assert collect_tuples(last.part("test")) == collect_tuples(baseline.part("test"))

    test, train = (
        dict(collect_tuples(last.part(split), "idx", "embedding"))
        for split in ("test", "train")
    )
    actual = collect_tuples(last.ranked_neighbors(), "test_idx", "rank", "neighbor_idx")
    assert actual == reference_nearest_neighbors(test, train, 5) and list(
        train
    ) == list(range(len(train)))
    non_test_df = history.load(2).join(
        last.part("test").selectExpr("id AS pos"), "pos", "left_anti"
    )
    assert collect_tuples(last.part("train"), "id", "embedding") == collect_tuples(
        non_test_df, "pos", "embedding"
    )
    with pytest.raises(ValueError, match="was begun with"):
        ReleaseGroundTruth(history, f"{tmp_path}/lists", test_size=8, k=6)
