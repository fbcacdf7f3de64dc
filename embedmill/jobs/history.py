"""Weekly incremental releases of a dataset, where each release stores only its changes.

`<root>/<name>/_commits` lists the release folders in order, from release 0. Each folder contains:

    rows   the rows that the release inserts or updates, and a `deleted` tombstone for each delete
    edits  each edit's id, entity and timestamp, and the position assigned to a new entity's first edit

Release n consists of the latest row for each position in releases 0 to n, excluding tombstones.
Files are never modified or removed, so a benchmark can always load the release that it was run on.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embedmill.functions.clock import utc_epoch_week
from embedmill.functions.literals import typed_literal
from embedmill.jobs.publish import (
    CORPUS_FINGERPRINT_FILE,
    DATASET_SCHEMA,
    get_writer_options,
)
from embedmill.jobs.selection import embed_selection
from embedmill.operators.corpus import compute_corpus_fingerprint
from embedmill.operators.edits import EDIT_ORDER, next_position
from embedmill.operators.embedding import Embedder
from embedmill.operators.joins import lookup_join
from embedmill.operators.ordering import get_latest_per_key, add_row_numbers
from embedmill.scratch import stage
from embedmill.sizing import broadcast_if_small, run_concurrently
from embedmill.sources import folders
from embedmill.sources.tables import CORPUS_FIELDS
from embedmill.sources.versions import (
    list_committed_versions,
    new_version,
    read_versions,
    write_parquet,
)

SCHEMAS = {
    "rows": f"{DATASET_SCHEMA}, release int, deleted boolean",
    "edits": "edit_id bigint, _id string, edited_at timestamp, pos bigint",
}


class DatasetHistory:
    """The release history of the dataset `name` under `root`. Assumes a single writer.

    A release is committed only once all its rows have vectors, so an interrupted run leaves the
    previous release as the latest. Model responses are cached in `replies` and reused on a rerun.
    """

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark, self.path = spark, f"{root}/{name}"

    @property
    def newest(self) -> int:
        """The latest release number."""
        return len(self._releases()) - 1

    @property
    def origin(self) -> str:
        """The folder name of release 0, which uniquely identifies this history."""
        return self._releases()[0]

    @property
    def dim(self) -> int:
        """The embedding dimension."""
        return folders.read_settings(self.spark, f"{self.path}/{self.origin}")["dim"]

    def load(self, release: int | None = None) -> DataFrame:
        """Read the full snapshot of a release, by default the latest."""
        release = self.newest if release is None else release
        snapshot = self._spans(self._up_to(release)).filter(
            F.col("last_release") == release
        )
        return snapshot.drop("first_release", "last_release")

    def changes(self, release: int) -> DataFrame:
        """Read only the rows that a release inserts, updates or marks as `deleted`."""
        return self._read(self._up_to(release)[-1:], "rows")

    def row_history(self) -> DataFrame:
        """Return every version of every row, with its `first_release` and `last_release`."""
        return self._spans(self._releases())

    def begin(self, corpus: DataFrame, embedder: Embedder, dim: int) -> None:
        """Publish a corpus as release 0 if there is none; raise if release 0 has a different corpus."""
        settings = {"model": embedder.model.name, "dim": dim}
        fingerprint = compute_corpus_fingerprint(corpus)
        if versions := list_committed_versions(self.spark, self.path):
            base_path = f"{self.path}/{versions[0]}"
            folders.validate_settings(self.spark, base_path, settings)
            if (
                folders.read_text(self.spark, f"{base_path}/{CORPUS_FINGERPRINT_FILE}")
                != fingerprint
            ):
                raise ValueError(
                    f"{self.path} began with another corpus; send changes as edits"
                )
            return
        rows = corpus.selectExpr(
            "pos", *CORPUS_FIELDS, "0 AS release", "false AS deleted"
        )
        embedded = embed_selection(rows, f"{self.path}/replies", embedder, dim)
        with new_version(self.spark, self.path, "release-0", settings) as folder:
            write_parquet(embedded, f"{folder}/rows", options=get_writer_options(dim))
            folders.create_file(
                self.spark, f"{folder}/{CORPUS_FINGERPRINT_FILE}", fingerprint
            )

    def apply_edits(self, edits: DataFrame, embedder: Embedder) -> range:
        """Add a release per UTC week (starting Monday) with new edits; return the release numbers.

        Edits are deduplicated by id, within and across runs. In each release, an entity's latest
        edit so far (by timestamp, then id) applies to all its positions, even after a delete. A
        late-arriving edit therefore still creates a release, but cannot overwrite a newer edit. New
        entities are assigned the next positions in the order of their first edits, deletes included.
        """
        versions = self._releases()
        base_path = f"{self.path}/{versions[0]}"
        settings = {
            **folders.read_settings(self.spark, base_path),
            "model": embedder.model.name,
        }
        folders.validate_settings(self.spark, base_path, settings)

        applied = self._read(versions[1:], "edits")
        pending = stage(
            edits.dropDuplicates(["edit_id"]).join(applied, "edit_id", "left_anti")
        )
        weeks = sorted(
            row[0]
            for row in pending.select(utc_epoch_week("edited_at")).distinct().collect()
        )
        new_releases = range(len(versions), len(versions) + len(weeks))
        if not weeks:
            return new_releases
        week_rank = F.array_position(
            typed_literal(weeks, "array<bigint>"), utc_epoch_week("edited_at")
        )
        pending = pending.withColumn(
            "release", (week_rank + len(versions) - 1).cast("int")
        )

        assigned_positions = applied.filter("pos IS NOT NULL").select("pos", "_id")
        positions = (
            self._read(versions[:1], "rows")
            .select(assigned_positions.columns)
            .union(assigned_positions)
        )
        new_entities = _assign_new_positions(pending, positions)
        positions = positions.union(new_entities.select(positions.columns))
        changes = _compute_changed_rows(
            _select_effective_edits(pending, applied), positions, self.load()
        )
        changes = stage(changes.sortWithinPartitions("release", "pos"))
        edit_log = pending.join(new_entities.drop("_id"), "edit_id", "left")
        for release in new_releases:
            in_release = F.col("release") == release
            self._add(
                release,
                changes.filter(in_release),
                edit_log.filter(in_release),
                embedder,
                settings,
            )
        return new_releases

    def _add(
        self,
        release: int,
        changes: DataFrame,
        edits: DataFrame,
        embedder: Embedder,
        settings: dict,
    ) -> None:
        dim, edits = settings["dim"], edits.select("edit_id", "_id", "edited_at", "pos")
        rows = embed_selection(
            changes.filter("NOT deleted"), f"{self.path}/replies", embedder, dim
        )
        rows = rows.unionByName(changes.filter("deleted"), allowMissingColumns=True)
        with new_version(
            self.spark, self.path, f"release-{release}", settings
        ) as folder:
            writes = [
                lambda: write_parquet(
                    rows, f"{folder}/rows", options=get_writer_options(dim)
                ),
                lambda: write_parquet(edits, f"{folder}/edits"),
            ]
            run_concurrently(self.spark, writes)

    def _spans(self, versions: Sequence[str]) -> DataFrame:
        """Read row versions with their release ranges; aggregates only changed positions, not vectors."""
        changes_by_pos = self._read(versions[1:], "rows").groupBy("pos")
        changed_positions = broadcast_if_small(
            changes_by_pos.agg(F.collect_list("release").alias("changed_in"))
        )
        rows = (
            self._read(versions, "rows")
            .filter("NOT deleted")
            .join(changed_positions, "pos", "left")
        )
        next_change_expr = "array_min(filter(changed_in, number -> number > release))"
        last_release_expr = (
            f"coalesce({next_change_expr}, {len(versions)}) - 1 AS last_release"
        )
        return rows.selectExpr(
            "pos",
            "release AS first_release",
            last_release_expr,
            *CORPUS_FIELDS,
            "embedding",
        )

    def _releases(self) -> list[str]:
        if not (versions := list_committed_versions(self.spark, self.path)):
            raise FileNotFoundError(f"{self.path} holds no release")
        return versions

    def _up_to(self, release: int) -> list[str]:
        versions = self._releases()
        if not 0 <= release < len(versions):
            raise FileNotFoundError(
                f"{self.path} has the releases 0 to {len(versions) - 1} only"
            )
        return versions[: release + 1]

    def _read(self, versions: Sequence[str], table: str) -> DataFrame:
        return read_versions(
            self.spark, self.path, [f"{v}/{table}" for v in versions], SCHEMAS[table]
        )


def _assign_new_positions(pending: DataFrame, positions: DataFrame) -> DataFrame:
    """Assign the next available `pos` to the first edit of each entity that has no position yet."""
    first_edits = pending.groupBy("_id").agg(
        F.min(F.struct(*EDIT_ORDER)).alias("first")
    )
    first_edits = broadcast_if_small(first_edits.select("_id", "first.*"))
    existing_ids = (
        lookup_join(positions, first_edits, ["_id"], salt_by=["pos"])
        .select("_id")
        .distinct()
    )
    new_entities = stage(first_edits.join(existing_ids, "_id", "left_anti"))
    return stage(
        add_row_numbers(new_entities, EDIT_ORDER, start=next_position(positions)).drop(
            "edited_at"
        )
    )


def _select_effective_edits(pending: DataFrame, applied: DataFrame) -> DataFrame:
    """Collect each entity's effective edits into `edits`: at most one per new release, in order."""
    sort_key = F.struct(*EDIT_ORDER)
    latest_applied = applied.groupBy("_id").agg(F.max(sort_key).alias("settled"))
    weekly_edits = get_latest_per_key(pending, ["_id", "release"], EDIT_ORDER).join(
        latest_applied, "_id", "left"
    )
    edit_struct = F.expr(
        "struct(release, IF(deleted, NULL, struct(title, text)) AS values)"
    )
    edits_by_id = weekly_edits.filter(
        F.isnull("settled") | (sort_key > F.col("settled"))
    ).groupBy("_id")
    return stage(
        edits_by_id.agg(F.sort_array(F.collect_list(edit_struct)).alias("edits"))
    )


def _compute_changed_rows(
    effective_edits: DataFrame, positions: DataFrame, current: DataFrame
) -> DataFrame:
    """Return the `rows` of the new releases, without vectors, skipping no-op edits."""
    edited_ids = broadcast_if_small(effective_edits.select("_id"))
    positions, current = (
        lookup_join(df, edited_ids, ["_id"], salt_by=["pos"])
        for df in (positions, current)
    )
    current_values = positions.join(
        current.selectExpr("pos", "struct(title, text) AS held"), "pos", "left"
    )
    is_changed = "NOT edit.values <=> IF(i = 0, held, edits[i - 1].values)"
    changes = lookup_join(
        current_values, effective_edits, ["_id"], salt_by=["pos"]
    ).selectExpr("pos", "_id", f"inline(filter(edits, (edit, i) -> {is_changed}))")
    return changes.selectExpr(
        "pos", "_id", "values.*", "release", "values IS NULL AS deleted"
    )
