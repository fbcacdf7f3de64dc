"""Full-snapshot releases of a dataset: merge edits into a new release and remove old ones.

Any tool can resolve the current release from the dataset's folder alone: list `_commits`, take the
greatest name, and strip its leading digits and dash. The result is the name of the release folder,
a sibling of `_commits`, whose Parquet files are in position order when sorted by name.

Each release is a full copy. Its name is recorded in `_begun` before it is written, so
`list_releases` can identify it even after a killed run. To store only changes, see `history`.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from embedmill.jobs.corpus import NEXT_POSITION_FILE, get_next_position
from embedmill.jobs.embed import embed_corpus
from embedmill.jobs.publish import (
    DATASET_SCHEMA,
    IncompleteDataset,
    attach_vectors,
    sort_by_position,
    write_dataset,
)
from embedmill.operators.corpus import compute_corpus_fingerprint
from embedmill.operators.edits import apply_edits_with_flags
from embedmill.operators.embedding import Embedder
from embedmill.scratch import stage
from embedmill.sizing import broadcast_if_small
from embedmill.sources import folders
from embedmill.sources.versions import (
    COMMITS,
    list_committed_versions,
    new_version,
    read_table,
    require_version,
    list_unused_versions,
)

STARTED_MARKER = "_begun"


class ReleaseFolder(NamedTuple):
    """A folder of a dataset; its `state` is "current", "replaced", "aborted" or "foreign"."""

    path: str
    state: str
    n_bytes: int


def list_releases(spark: SparkSession, dataset_path: str) -> list[ReleaseFolder]:
    """Return the state and size of each folder of a dataset, regardless of which run wrote it.

    Replaced releases can be expired once their readers finish, and aborted ones if no run is writing.
    """
    committed = list_committed_versions(spark, dataset_path)
    started = folders.list_child_names(spark, f"{dataset_path}/{STARTED_MARKER}")
    states = dict.fromkeys(started, "aborted") | dict.fromkeys(committed, "replaced")
    states |= dict.fromkeys(committed[-1:], "current")
    names = [
        name
        for name in folders.list_child_names(spark, dataset_path)
        if name not in (COMMITS, STARTED_MARKER)
    ]
    state_by_path = {
        f"{dataset_path}/{name}": states.get(name, "foreign") for name in names
    }
    return [
        ReleaseFolder(path, state, folders.size(spark, path))
        for path, state in state_by_path.items()
    ]


class Releases:
    """The releases of the dataset `name` under `root`, for one model and embedding dimension.

    A release becomes current only once complete, so an interrupted run leaves the previous one in
    place. Model responses are stored as shards in `<root>/shards` and reused on a rerun.
    """

    def __init__(
        self, spark: SparkSession, root: str, name: str, embedder: Embedder, dim: int
    ):
        self.spark = spark
        self.embedder = embedder
        self.dim = dim
        self.path = f"{root}/{name}"
        self._shards = f"{root}/shards/{name}"
        self._settings = {"model": embedder.model.name, "dim": dim}
        self._written: list[folders.ManagedFolder] = []

    def current(self) -> DataFrame:
        """Read the current release."""
        return read_table(
            self.spark, require_version(self.spark, self.path), DATASET_SCHEMA
        )

    def publish(self, corpus: DataFrame) -> None:
        """Embed a full corpus and publish it as the current release."""
        self._release(self._embedded(corpus), first_free=0)

    def apply_edits(self, edits: DataFrame) -> bool:
        """Merge edits into the current release and publish the result; return whether it changed.

        Only rows with a new or changed model input are embedded. All others keep their vectors.
        """
        folders.validate_settings(
            self.spark, require_version(self.spark, self.path), self._settings
        )
        current = self.current()
        first_free = get_next_position(current, self.path)
        edited = apply_edits_with_flags(current.drop("embedding"), edits, first_free)
        changes = stage(edited.filter("deleted OR differs").sortWithinPartitions("pos"))
        if changes.isEmpty():
            return False

        changed_positions = broadcast_if_small(changes.select("pos"))
        rows = current.join(changed_positions, "pos", "left_anti")
        # A field can change without changing the model input, e.g. when a line feed becomes a space.
        existing_vectors = current.join(changed_positions, "pos", "left_semi").select(
            "pos", "embedding"
        )
        same_input_rows = changes.filter("NOT deleted AND NOT changed").join(
            existing_vectors, "pos"
        )
        for upserts in (
            same_input_rows,
            self._embedded(changes.filter("NOT deleted AND changed")),
        ):
            rows = rows.union(upserts.select(current.columns))
        self._release(sort_by_position(rows), first_free)
        return True

    def remove_replaced(self) -> list[str]:
        """Remove the replaced and aborted releases written by this instance, never the current one.

        Returns the unused folders that it did not write, which are left for their owner to clean up.
        """
        unused_paths = list_unused_versions(self.spark, self.path)
        for release in self._written:
            if release.path in unused_paths:
                release.remove()
                unused_paths.remove(release.path)
        return unused_paths

    def _embedded(self, rows: DataFrame) -> DataFrame:
        shards_path = f"{self._shards}/{compute_corpus_fingerprint(rows)}"
        run = embed_corpus(rows, shards_path, self.embedder, [self.dim])
        if not run.summaries.filter("failed_chunks > 0").isEmpty():
            raise IncompleteDataset(
                f"some chunks failed and nothing was published; see {shards_path}"
            )
        return attach_vectors(rows, run.shards, self.dim, self.embedder.chunk_size)

    def _release(self, sorted_rows: DataFrame, first_free: int) -> None:
        with new_version(self.spark, self.path, settings=self._settings) as folder:
            folders.create_file(
                self.spark, f"{self.path}/{STARTED_MARKER}/{folder.rpartition('/')[2]}"
            )
            self._written.append(folders.ManagedFolder(self.spark, folder))
            write_dataset(sorted_rows, folder, self.dim)
            folders.create_file(
                self.spark, f"{folder}/{NEXT_POSITION_FILE}", str(first_free)
            )
