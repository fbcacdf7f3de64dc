"""Versioned outputs with atomic commits.

Each write goes to a new folder under the output root and is committed by creating an empty,
numbered marker file in `_commits`. Readers resolve the latest marker, so they never see a partial
write, even on object stores. Assumes a single writer per root.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from embedmill.sources import folders

COMMITS = "_commits"


def list_committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Return the names of the committed version folders under `root`, oldest first."""
    return [
        marker.partition("-")[2]
        for marker in folders.list_child_names(spark, f"{root}/{COMMITS}")
    ]


def commit(spark: SparkSession, root: str, name: str) -> None:
    """Commit the fully written folder `name` as the latest version of `root`."""
    folders.create_file(
        spark,
        f"{root}/{COMMITS}/{len(list_committed_versions(spark, root)):010d}-{name}",
    )


def label_of(name: str) -> str:
    """Extract the label passed to `new_version` from a version folder name."""
    return name.rpartition("-")[0]


def has_version(spark: SparkSession, root: str, label: str) -> bool:
    """Return whether a version with this label has been committed."""
    return label in map(label_of, list_committed_versions(spark, root))


def get_current_version(spark: SparkSession, root: str) -> str | None:
    """Return the path of the latest committed version, or None if there is none."""
    names = list_committed_versions(spark, root)
    return f"{root}/{names[-1]}" if names else None


def require_version(spark: SparkSession, root: str) -> str:
    """Return the path of the current version, or raise FileNotFoundError if there is none."""
    folder = get_current_version(spark, root)
    if folder is None:
        raise FileNotFoundError(f"{root} holds no finished output")
    return folder


@contextmanager
def new_version(
    spark: SparkSession,
    root: str,
    label: str = "version",
    settings: dict | None = None,
    resume: str | None = None,
) -> Iterator[str]:
    """Yield the path of a new version folder and commit it only if the block succeeds.

    `settings` are saved in the folder before the commit, for `folders.validate_settings` to check.
    `resume` names an uncommitted folder from an interrupted run to reuse instead of a new one.
    """
    name = resume or f"{label}-{uuid4().hex[:12]}"
    yield f"{root}/{name}"
    if settings is not None:
        folders.register_settings(spark, f"{root}/{name}", settings)
    commit(spark, root, name)


def list_unused_versions(spark: SparkSession, root: str) -> list[str]:
    """Return the paths of a table's superseded or uncommitted versions."""
    current = list_committed_versions(spark, root)[-1:]
    names = folders.list_child_names(spark, root)
    return [
        f"{root}/{name}"
        for name in names
        if name not in current and not name.startswith("_")
    ]


def write_parquet(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Write `rows` to a new or empty folder and return a DataFrame backed by the written files."""
    if folders.list_child_names(rows.sparkSession, folder):
        raise FileExistsError(folder)
    rows.write.options(**options or {}).parquet(folder, "append", list(partition_by))
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    return stored_df.select(rows.columns) if partition_by else stored_df


def write_table(
    rows: DataFrame,
    root: str,
    partition_by: Sequence[str] = (),
    settings: dict | None = None,
) -> DataFrame:
    """Atomically overwrite the table at `root` with `rows` and return the stored rows."""
    with new_version(rows.sparkSession, root, settings=settings) as folder:
        return write_parquet(rows, folder, partition_by)


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the current version of a table, or plain Parquet if `path` has no versions."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(get_current_version(spark, path) or path)


def read_versions(
    spark: SparkSession, root: str, names: Sequence[str], schema: str
) -> DataFrame:
    """Read the given versions under `root` as one DataFrame, which is empty if `names` is empty."""
    if not names:
        return spark.sql(
            f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0"
        )
    return spark.read.schema(schema).parquet(*(f"{root}/{name}" for name in names))
