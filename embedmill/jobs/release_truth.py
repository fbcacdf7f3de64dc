"""Exact ground truth for every release of a history, from one full search plus incremental updates.

Test rows are held out from release 0. They keep their release 0 vectors and are excluded from the
candidates of every release, so an engine's recall is comparable across releases.
`<output>/_commits` lists one folder per release, in order, containing its neighbour `lists`. The
first folder also contains the `test` rows.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedmill.jobs.history import DatasetHistory
from embedmill.operators.joins import lookup_join
from embedmill.operators.split import DEFAULT_SEED, split_holdout, train_test_split
from embedmill.scratch import stage
from embedmill.search.exact import DEFAULT_K
from embedmill.search.metrics import COSINE, Metric
from embedmill.search.upkeep import (
    DEFAULT_RESERVE,
    NEIGHBOR_LISTS_SCHEMA,
    NeighborListMaintainer,
)
from embedmill.sizing import broadcast_if_small
from embedmill.sources import folders
from embedmill.sources.bundles import Bundle
from embedmill.sources.versions import (
    list_committed_versions,
    new_version,
    read_versions,
    write_parquet,
)

SCHEMAS = {
    "test": "query_id bigint, embedding array<double>",
    "lists": NEIGHBOR_LISTS_SCHEMA,
}


class ReleaseGroundTruth:
    """The k nearest neighbours of each test row in each release of `history`, stored at `output`.

    `test_size` and `seed` split release 0 as in `build_ground_truth`. A folder initialized with a
    different history, split, k or metric is rejected; `reserve` may change between runs.
    """

    def __init__(
        self,
        history: DatasetHistory,
        output: str,
        *,
        test_size: int | None = None,
        k: int | None = None,
        seed: int = DEFAULT_SEED,
        metric: Metric = COSINE,
        reserve: int = DEFAULT_RESERVE,
    ):
        self.spark = history.spark
        self.history = history
        self.path = output
        self._keeper = NeighborListMaintainer(
            history.dim, DEFAULT_K if k is None else k, reserve, metric
        )
        self._split = {"test_size": test_size, "seed": seed}
        search_settings = {"k": self._keeper.k, "metric": type(metric).__name__}
        self._settings = {"history": history.origin, **self._split, **search_settings}
        folders.validate_settings(self.spark, output, self._settings)

    def catch_up(self) -> range:
        """Compute neighbour lists for all unprocessed releases, and return their release numbers.

        Each release is committed separately, so an interrupted run resumes after the last commit.
        """
        pending_releases = range(
            len(list_committed_versions(self.spark, self.path)), self.history.newest + 1
        )
        for release in pending_releases:
            with new_version(self.spark, self.path, f"release-{release}") as folder:
                neighbor_lists = (
                    self._revised_lists(release)
                    if release
                    else self._first_lists(folder)
                )
                write_parquet(neighbor_lists, f"{folder}/lists")
        return pending_releases

    def neighbors(self, release: int) -> DataFrame:
        """Read `test_pos`, `rank`, `pos` and `distance` for one release."""
        nearest = self._keeper.nearest(self._read(release, "lists"))
        return nearest.withColumnRenamed("query_id", "test_pos")

    def n_full_searches(self, release: int) -> int:
        """Count the test rows that required a full search of a release."""
        return self._read(release, "lists").filter("searched_all").count()

    def export(self, release: int, output: str) -> Bundle:
        """Overwrite the bundle at `output` with that of one release, without running a search."""
        neighbors = self.neighbors(release)
        seed = self._split["seed"]
        splits = {
            "train": self._candidates(self.history.load(release)).select(
                "pos", "embedding"
            ),
            "test": self._read(0, "test").toDF("pos", "embedding"),
        }
        with new_version(self.spark, output) as folder:
            bundle = Bundle(self.spark, folder)
            bundle.add_parts(
                **{part: _numbered(rows, seed) for part, rows in splits.items()}
            )
            neighbor_lists = stage(_to_neighbor_index_lists(neighbors, bundle))
            bundle.add_parts(
                neighbors=neighbor_lists.drop("distances"),
                distances=neighbor_lists.select("idx", "distances"),
            )
            row_counts = {part: bundle.part(part).count() for part in splits}
            split_summary = {
                "dim": self._keeper.dim,
                "vectors": sum(row_counts.values()),
                **row_counts,
            }
            bundle.add_summary(
                {**self._settings, "release": release, "splits": [split_summary]}
            )
        return bundle

    def _first_lists(self, folder: str) -> DataFrame:
        train, test = split_holdout(
            self.history.load(0).select("pos", "embedding"), **self._split
        )
        folders.register_settings(self.spark, self.path, self._settings)
        queries = write_parquet(
            test.withColumnRenamed("pos", "query_id"), f"{folder}/test"
        )
        return self._keeper.search(queries, train)

    def _revised_lists(self, release: int) -> DataFrame:
        changes = self.history.changes(release)
        return self._keeper.revise(
            self._read(release - 1, "lists"),
            self._read(0, "test"),
            removed=changes,
            added=self._candidates(changes.filter("NOT deleted")),
            rows=self._candidates(self.history.load(release)),
        )

    def _candidates(self, rows: DataFrame) -> DataFrame:
        return rows.join(self._held_out, "pos", "left_anti")

    @cached_property
    def _held_out(self) -> DataFrame:
        return broadcast_if_small(self._read(0, "test").selectExpr("query_id AS pos"))

    def _read(self, release: int, table: str) -> DataFrame:
        versions = list_committed_versions(self.spark, self.path)
        if not 0 <= release < len(versions):
            raise FileNotFoundError(
                f"{self.path} holds no ground truth of release {release}"
            )
        return read_versions(
            self.spark, self.path, [f"{versions[release]}/{table}"], SCHEMAS[table]
        )


def _numbered(rows: DataFrame, seed: int) -> DataFrame:
    """Return rows as a bundle's train or test split, numbered by `idx` in the seeded order."""
    indexed = train_test_split(rows, test_size=lambda _: 0, seed=seed)
    return indexed.selectExpr("idx", "pos AS id", "embedding")


def _to_neighbor_index_lists(neighbors: DataFrame, bundle: Bundle) -> DataFrame:
    """Collect each test row's neighbours into arrays, mapping positions to the bundle's `idx`."""
    train_indices = bundle.part("train").selectExpr("id AS pos", "idx AS train_idx")
    hits = lookup_join(neighbors, train_indices, ["pos"], salt_by=["test_pos"])
    sorted_hits = F.expr(
        "sort_array(collect_list(struct(rank, train_idx, pos, distance))) AS hits"
    )
    neighbor_lists = hits.groupBy(F.col("test_pos").alias("id")).agg(sorted_hits)
    columns = (
        "hits.train_idx AS neighbors",
        "hits.pos AS neighbor_ids",
        "hits.distance distances",
    )
    return neighbor_lists.join(bundle.part("test").drop("embedding"), "id").selectExpr(
        "idx", "id", *columns
    )
