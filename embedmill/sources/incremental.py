"""Incremental tables that support appends and upserts without a full rewrite for each batch."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from embedmill.sizing import broadcast_if_small, estimate_input_bytes
from embedmill.sources.skipping import keyed_options, skip_to_keys
from embedmill.sources.versions import (
    list_committed_versions,
    has_version,
    label_of,
    new_version,
    read_versions,
)

SNAPSHOT = "snapshot"
CHANGES = "changes"
MERGED_CHANGES = "merged"
LOOKUP_HASH = "_lookup_hash"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table that stores each labeled batch exactly once."""

    spark: SparkSession
    root: str
    schema: str

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append `df`, unless `label` is given and a batch with that label is already stored."""
        if label is None or not has_version(self.spark, self.root, label):
            with new_version(self.spark, self.root, label or CHANGES) as folder:
                df.to(StructType.fromDDL(self.schema)).write.parquet(folder)

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return read_versions(
            self.spark,
            self.root,
            list_committed_versions(self.spark, self.root),
            self.schema,
        )

    def last(self) -> DataFrame:
        """Return the rows of the latest committed batch."""
        versions = list_committed_versions(self.spark, self.root)
        return read_versions(self.spark, self.root, versions[-1:], self.schema)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the row with the highest `version` for each key.

    An upsert writes only its own rows. Reads deduplicate by key, breaking ties in favor of the
    latest upsert. After `compact_after` upserts, their folders are compacted into one. The table is
    fully rewritten only when the changes have grown as large as its latest snapshot.

    Rows are looked up by `lookup_by`, which defaults to the key and must never change for a given
    key. Its hash has Bloom filters, so a small lookup reads only the row groups it needs.
    """

    spark: SparkSession
    root: str
    schema: str
    keys: Sequence[str]
    version: Sequence[str] = ()
    compact_after: int = 32
    lookup_by: Sequence[str] = ()

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace the rows of `df`, which must not contain duplicate keys."""
        self._write(df, CHANGES)
        versions = _select_active_versions(
            list_committed_versions(self.spark, self.root)
        )
        if len(versions) > self.compact_after:
            base_df = self._merged(versions[:1])
            changes_df = self._merged(versions[1:])
            if label_of(versions[0]) == SNAPSHOT and estimate_input_bytes(
                changes_df
            ) < estimate_input_bytes(base_df):
                self._write(changes_df, MERGED_CHANGES)
            else:
                self._write(self._merged(versions), SNAPSHOT)

    def read(self, lookup_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, or only those whose `lookup_by` appears in `lookup_df`."""
        return self._merged(
            _select_active_versions(list_committed_versions(self.spark, self.root)),
            lookup_df,
        )

    def newer_than_stored(self, df: DataFrame) -> DataFrame:
        """Keep the rows whose key is new or whose `version` exceeds the stored one."""
        version = F.struct(*self.version)
        stored_df = self.read(df.select(*self.keys)).select(
            *self.keys, version.alias("_stored")
        )
        is_newer = F.coalesce(version > F.col("_stored"), F.lit(True))
        return (
            df.join(stored_df, list(self.keys), "left").filter(is_newer).drop("_stored")
        )

    def _merged(
        self, versions: list[str], lookup_df: DataFrame | None = None
    ) -> DataFrame:
        schema = f"{self.schema}, _upsert_no bigint, {LOOKUP_HASH} bigint"
        df = read_versions(self.spark, self.root, versions, schema)
        columns = df.columns[:-2]
        if lookup_df is not None and versions:
            keys_df = broadcast_if_small(lookup_df)
            df = skip_to_keys(df, keys_df.select(self._lookup_hash()))
            df = df.join(keys_df, lookup_df.columns, "left_semi")
        if len(versions) > 1:
            recency = F.struct(*self.version, "_upsert_no")
            value_cols = [name for name in columns if name not in self.keys]
            df = df.groupBy(*self.keys).agg(
                *(F.max_by(c, recency).alias(c) for c in value_cols)
            )
        return df.select(columns)

    def _write(self, df: DataFrame, label: str) -> None:
        upsert_no = F.lit(len(list_committed_versions(self.spark, self.root))).cast(
            "bigint"
        )
        numbered_df = df.to(StructType.fromDDL(self.schema)).withColumn(
            "_upsert_no", upsert_no
        )
        with new_version(self.spark, self.root, label) as folder:
            hashed_df = numbered_df.select("*", self._lookup_hash())
            hashed_df.write.options(**keyed_options(LOOKUP_HASH)).parquet(folder)

    def _lookup_hash(self) -> Column:
        return F.xxhash64(*self.lookup_by or self.keys).alias(LOOKUP_HASH)


def _select_active_versions(versions: list[str]) -> list[str]:
    """Return the latest snapshot, the latest compaction after it, and any later changes."""
    active: list[str] = []
    for version in versions:
        n_retained = {SNAPSHOT: 0, MERGED_CHANGES: 1, CHANGES: len(active)}[
            label_of(version)
        ]
        active = [*active[:n_retained], version]
    return active
