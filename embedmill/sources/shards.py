"""Read and write NPY shards, stored as files in a folder or as rows in a table.

A *located* shard is a row with `dim` and `n_rows`, plus either its `content` and `n_bytes` or its
candidate file `paths`. `inspect_shards` and `load_shards` accept both forms.

Row i of a shard maps to position `chunk_start + i`, unless the file's metadata lists `positions`.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from embedmill.batches import add_columns, chunks_per_batch, to_matrix, to_nested_lists
from embedmill.functions.literals import typed_literal
from embedmill.functions.names import (
    SHARD_PREFIX,
    matches_dimensions,
    format_shard_name,
    parse_shard_name,
    replace_prefix,
)
from embedmill.operators.chunks import chunk_start
from embedmill.scratch import materialize
from embedmill.sizing import task_count
from embedmill.sources import folders, npy
from embedmill.sources.files import Files, list_files, list_files_by_name
from embedmill.sources.tables import SCHEMAS
from embedmill.sources.versions import (
    list_committed_versions,
    get_current_version,
    label_of,
    new_version,
    read_versions,
    write_parquet,
)

REVISIONS_DIR = "revisions"
LEDGER_DIR = "ledger"
MANIFEST_DIR = "manifest"
# Label of a manifest version that is a full snapshot of the folder's files.
FULL_REVISION = "whole"
# Subfolder of a manifest version. Holds seals: folder mtimes at which it was known to be current.
SEALS_DIR = "_seals"
LEDGER_SCHEMA = SCHEMAS["chunk_outcomes"] + ", input_hash string"
LOCATION_COLUMNS = ("content", "paths", "n_bytes")


class ShardStore(Protocol):
    """Interface for shard storage backends."""

    def files(self) -> DataFrame:
        """Return every file's `file_name`, `modified_at`, `n_bytes` and location."""

    def headers(
        self, shards_df: DataFrame, dims: Sequence[int] | None = None
    ) -> DataFrame:
        """Locate each row's `file_name` for `inspect_shards`; its dimension must be in `dims`."""

    def ordered_chunks(
        self, corpus_df: DataFrame, dim: int, chunk_size: int
    ) -> DataFrame:
        """Group the corpus into chunks of `rows`, sorted by position, and locate their shards."""

    def check_model(self, model_name: str) -> None:
        """Raise an error if the shards are known to come from a different model."""

    def ledger(self) -> DataFrame | None:
        """Return the outcomes of the runs that wrote the shards, if the store has any."""


@dataclass(frozen=True)
class ShardTable:
    """A shard store backed by a table of `file_name`, `modified_at` and `content`."""

    rows: DataFrame

    def files(self) -> DataFrame:
        """Return the table's rows with their content size in `n_bytes`."""
        return self.rows.withColumn("n_bytes", F.octet_length("content").cast("bigint"))

    def headers(
        self, shards_df: DataFrame, dims: Sequence[int] | None = None
    ) -> DataFrame:
        """Join each `file_name` to its size and header bytes.

        Uses a sort-merge join, because compressed sizes are not a safe basis for a broadcast.
        """
        files_df = (
            self.files()
            if dims is None
            else self.files().filter(matches_dimensions(dims))
        )
        headers_df = _truncate_to_header(files_df.drop("modified_at")).hint("merge")
        return shards_df.join(headers_df, "file_name", "left")

    def ordered_chunks(
        self, corpus_df: DataFrame, dim: int, chunk_size: int
    ) -> DataFrame:
        """Group rows and files in one shuffle, first dropping other dimensions and chunk grids."""
        files_df = self.rows.filter(matches_dimensions([dim])).withColumns(
            parse_shard_name()
        )
        is_aligned = (F.col("chunk_start") % chunk_size == 0) & (
            F.col("n_rows") <= chunk_size
        )
        candidates_df = files_df.filter(
            is_aligned & (F.col("file_name") == format_shard_name())
        )
        candidates_df = candidates_df.select(
            "chunk_start", F.struct("n_rows", "content").alias("offer")
        )
        combined_df = _key_by_chunk(corpus_df, chunk_size).unionByName(
            candidates_df, allowMissingColumns=True
        )
        chunks_df = _range_partition_by_chunk(
            combined_df, dim, F.collect_list("offer").alias("offers")
        )
        content = F.expr(
            "get(filter(offers, offer -> offer.n_rows = n_rows), 0).content"
        )
        return ShardTable(
            chunks_df.withColumn("content", content).drop("offers")
        ).files()

    def check_model(self, model_name: str) -> None:
        """Accept any model, since a shard table does not record one."""

    def ledger(self) -> None:
        """Return None, since a shard table has no ledger."""


class ShardFolder:
    """A file-backed shard store. Shards in a committed revision supersede older ones per chunk.

    `prefix` is the file name prefix and defaults to the one the folder was initialized with.
    DataFrames always expose file names with the standard `SHARD_PREFIX` instead.
    """

    def __init__(self, spark: SparkSession, path: str, prefix: str | None = None):
        self.spark = spark
        self.path = folders.qualify_path(
            spark, get_current_version(spark, path) or path
        )
        self.prefix = prefix or folders.read_settings(spark, self.path).get(
            "prefix", SHARD_PREFIX
        )

    @property
    def newest_layer(self) -> str:
        """The output folder for new shards: the latest committed revision, or the base folder."""
        return self._layers()[0]

    def stored_name(self) -> Column:
        """Return `file_name` with this folder's prefix in place of the standard one."""
        return replace_prefix(SHARD_PREFIX, self.prefix)

    def files(self) -> DataFrame:
        """Return the folder's current files, looking up the manifest entries in parallel.

        Falls back to a single-task listing only if the folder has no full manifest (for example,
        because another tool wrote it) or was modified externally since it was sealed.
        """
        layers = self._layers()
        listing_df = reduce(DataFrame.union, map(self._listing, layers))
        if self.prefix != SHARD_PREFIX:
            listing_df = listing_df.filter(F.col("file_name").startswith(self.prefix))
            listing_df = listing_df.withColumn(
                "file_name", replace_prefix(self.prefix, SHARD_PREFIX)
            )
        if len(layers) > 1:
            folder = F.regexp_replace("file_path", r"/[^/]*\z", "")
            layer_rank = F.array_position(
                typed_literal(layers, "array<string>"), folder
            )
            chunk_window = Window.partitionBy(
                F.regexp_replace("file_name", r"_[0-9]+\.npy\z", "")
            )
            listing_df = listing_df.withColumn(
                "in_use", layer_rank == F.min(layer_rank).over(chunk_window)
            ).filter("in_use")
        return listing_df.selectExpr(
            "file_name", "modified_at", "n_bytes", "array(file_path) AS paths"
        )

    def announce(self, shards_df: DataFrame, *, is_all: bool) -> DataFrame:
        """Add each `file_name` to the manifest before the file is written; return the stored rows.

        `is_all` declares that the folder has no other shards, so it never needs to be listed.
        """
        self.notice_changes()
        label = FULL_REVISION if is_all else "more"
        with new_version(
            self.spark, f"{self.newest_layer}/{MANIFEST_DIR}", label
        ) as folder:
            return write_parquet(
                shards_df.withColumn("stored_name", self.stored_name()), folder
            )

    def take_inventory(self) -> None:
        """Rebuild the manifest from a folder listing, e.g. after another tool added files."""
        for layer in self._layers():
            self._take_inventory(layer)

    def seal(self) -> None:
        """Record the folder's mtime after a run, so that external changes can be detected later.

        Object stores have no folder mtime, and an interrupted run writes no seal. In both cases
        the manifest is trusted as is.
        """
        for layer in self._layers():
            self._seal(layer)

    def notice_changes(self) -> None:
        """Add changes made since the last seal to the manifest, before a new run masks them."""
        for layer in filter(self._is_seal_broken, self._layers()):
            self._take_inventory(layer)

    def locate(self, shards_df: DataFrame) -> DataFrame:
        """Add the candidate `paths` for each `file_name`, newest first."""
        paths = [
            F.concat(F.lit(f"{layer}/"), self.stored_name()) for layer in self._layers()
        ]
        return shards_df.withColumn("paths", F.array(*paths))

    def headers(
        self, shards_df: DataFrame, dims: Sequence[int] | None = None
    ) -> DataFrame:
        """Add `paths` and repartition across all cores, since each file costs a storage request."""
        return self.locate(shards_df.repartition(task_count(shards_df), "file_name"))

    def ordered_chunks(
        self, corpus_df: DataFrame, dim: int, chunk_size: int
    ) -> DataFrame:
        """Group rows into chunks in one shuffle; vectors are only read after the shuffle."""
        chunks_df = _range_partition_by_chunk(_key_by_chunk(corpus_df, chunk_size), dim)
        return self.locate(chunks_df.withColumn("file_name", format_shard_name()))

    def check_model(self, model_name: str) -> None:
        """Refuse a folder that was begun with another model or prefix."""
        folders.validate_settings(self.spark, self.path, self._settings(model_name))

    def claim_for(self, model_name: str) -> None:
        """Reserve the folder for a model, since shard names alone do not identify the model."""
        folders.register_settings(self.spark, self.path, self._settings(model_name))

    def ledger(self) -> DataFrame | None:
        """Return all completed runs as `LEDGER_SCHEMA`, with the `revision_no` they wrote to."""
        ledger_dfs = []
        for revision_no, layer in enumerate(reversed(self._layers())):
            if runs := list_committed_versions(self.spark, f"{layer}/{LEDGER_DIR}"):
                outcomes_df = read_versions(
                    self.spark, f"{layer}/{LEDGER_DIR}", runs, LEDGER_SCHEMA
                )
                ledger_dfs.append(
                    outcomes_df.withColumn("revision_no", F.lit(revision_no))
                )
        return reduce(DataFrame.unionByName, ledger_dfs) if ledger_dfs else None

    def existing(self, shards_df: DataFrame) -> DataFrame:
        """Keep the rows whose `file_name` exists, without validating the file's content."""

        def check_exists(batch: pa.RecordBatch) -> list[list[bool]]:
            fs = Files()
            return [
                [any(map(fs.exists, paths)) for paths in batch["paths"].to_pylist()]
            ]

        checked_df = add_columns(
            self.headers(shards_df), check_exists, "found boolean", consumes=["paths"]
        )
        return checked_df.filter("found").drop("found")

    def _listing(self, layer: str) -> DataFrame:
        versions = list_committed_versions(self.spark, f"{layer}/{MANIFEST_DIR}")
        snapshot_indices = [
            i for i, name in enumerate(versions) if label_of(name) == FULL_REVISION
        ]
        if not snapshot_indices or self._is_seal_broken(layer):
            return list_files(self.spark, layer)
        active_versions = versions[snapshot_indices[-1] :]
        names_df = read_versions(
            self.spark, f"{layer}/{MANIFEST_DIR}", active_versions, "stored_name string"
        )
        return list_files_by_name(names_df.toDF("file_name"), layer)

    def _take_inventory(self, layer: str) -> None:
        names_df = list_files(self.spark, layer).selectExpr("file_name AS stored_name")
        with new_version(
            self.spark, f"{layer}/{MANIFEST_DIR}", FULL_REVISION
        ) as folder:
            write_parquet(names_df, folder)
        self._seal(layer)

    def _seal(self, layer: str) -> None:
        if manifest_path := get_current_version(self.spark, f"{layer}/{MANIFEST_DIR}"):
            marker = f"{manifest_path}/{SEALS_DIR}/{_get_modification_time(layer)}"
            if not folders.exists(self.spark, marker):
                folders.create_file(self.spark, marker)

    def _is_seal_broken(self, layer: str) -> bool:
        manifest_path = get_current_version(self.spark, f"{layer}/{MANIFEST_DIR}")
        mtimes = (
            folders.list_child_names(self.spark, f"{manifest_path}/{SEALS_DIR}")
            if manifest_path
            else []
        )
        return bool(mtimes) and _get_modification_time(layer) not in mtimes

    def _settings(self, model_name: str) -> dict[str, str]:
        overrides = {} if self.prefix == SHARD_PREFIX else {"prefix": self.prefix}
        return {"model": model_name, **overrides}

    def _layers(self) -> list[str]:
        root = f"{self.path}/{REVISIONS_DIR}"
        return [
            *(
                f"{root}/{name}"
                for name in reversed(list_committed_versions(self.spark, root))
            ),
            self.path,
        ]


def inspect_shards(located_df: DataFrame) -> DataFrame:
    """Replace each shard's location columns with `status`, `found_rows` and `found_dim`.

    The status is the first match among "missing", "empty", "unreadable", "truncated",
    "wrong_dimension", "wrong_count" and "sound" (valid). Only headers are inspected.
    """
    if "content" in located_df.columns:
        located_df = _truncate_to_header(located_df)

    def inspect_batch(batch: pa.RecordBatch) -> list:
        shards = zip(_iter_contents(batch, npy.HEADER_BYTES), _iter_shapes(batch))
        return list(zip(*(npy.examine(*file, *shape) for file, shape in shards)))

    added_schema = "status string, found_rows bigint, found_dim bigint"
    return add_columns(
        located_df, inspect_batch, added_schema, consumes=LOCATION_COLUMNS
    )


def load_shards(located_df: DataFrame) -> DataFrame:
    """Replace each shard's location columns with `vectors`, null if it is missing or invalid.

    Also adds `positions`, which is null unless the shard has gaps.
    """

    def load_batch(batch: pa.RecordBatch) -> list:
        contents = [content for content, _ in _iter_contents(batch)]
        matrices = [
            npy.decode(content, *shape)
            for content, shape in zip(contents, _iter_shapes(batch))
        ]
        return [
            to_nested_lists(matrices),
            [npy.read_metadata(c).get("positions") for c in contents],
        ]

    added_schema = "vectors array<array<double>>, positions array<bigint>"
    return add_columns(
        located_df,
        load_batch,
        added_schema,
        consumes=LOCATION_COLUMNS,
        batch_rows=chunks_per_batch,
    )


def write_matrices(matrices: DataFrame, folder: str) -> DataFrame:
    """Eagerly write each row's `vectors` to the NPY file `file_name` and return the manifest.

    Doubles are stored as float64 and longs as int64. The manifest has the remaining columns, plus
    `n_cols`, `payload_md5` (of the data, excluding the header) and `checksum`. The checksum is the
    sum of `abs(value) * row * column` with 1-based indices, which other tools can reproduce within
    a tolerance.
    """
    folder = folders.qualify_path(matrices.sparkSession, folder)

    def write_batch(batch: pa.RecordBatch) -> list:
        fs, manifest = Files(), []
        for name, vectors in zip(batch["file_name"].to_pylist(), batch["vectors"]):
            matrix = to_matrix(vectors.values)
            fs.write(f"{folder}/{name}", npy.encode(matrix))
            row_weights, col_weights = (
                np.arange(1.0, length + 1) for length in matrix.shape
            )
            checksum = row_weights @ np.abs(matrix) @ col_weights
            manifest.append(
                (len(col_weights), hashlib.md5(matrix).hexdigest(), checksum)
            )
        return list(zip(*manifest))

    added_schema = "n_cols int, payload_md5 string, checksum double"
    return materialize(
        add_columns(matrices, write_batch, added_schema, consumes=["vectors"])
    )


def _get_modification_time(folder: str) -> str:
    """Return the folder's mtime (when a file was last added or removed), or "0" if unknown."""
    return str(Files().describe(folder).mtime_ns or 0)


def _key_by_chunk(corpus_df: DataFrame, chunk_size: int) -> DataFrame:
    row = F.struct("pos", *(name for name in corpus_df.columns if name != "pos"))
    return corpus_df.select(
        chunk_start(chunk_size).alias("chunk_start"), row.alias("row")
    )


def _range_partition_by_chunk(
    df: DataFrame, dim: int, *extra_aggs: Column
) -> DataFrame:
    """Aggregate rows by chunk; range partitioning both orders chunks and co-locates their rows."""
    grouped = df.repartitionByRange(task_count(df), "chunk_start").groupBy(
        "chunk_start"
    )
    aggs = F.count("row").alias("n_rows"), F.sort_array(F.collect_list("row")).alias(
        "rows"
    )
    chunks_df = grouped.agg(*aggs, *extra_aggs).filter("n_rows > 0")
    return chunks_df.sortWithinPartitions("chunk_start").withColumn("dim", F.lit(dim))


def _truncate_to_header(files_df: DataFrame) -> DataFrame:
    return files_df.withColumn("content", F.substring("content", 1, npy.HEADER_BYTES))


def _iter_shapes(batch: pa.RecordBatch) -> Iterator[tuple[int, int]]:
    return zip(batch["n_rows"].to_pylist(), batch["dim"].to_pylist())


def _iter_contents(
    batch: pa.RecordBatch, max_bytes: int | None = None
) -> Iterator[tuple[bytes | None, int | None]]:
    """Yield the content and total size of each located shard, or (None, None) if it is missing."""
    if "content" in batch.schema.names:
        yield from zip(
            (value.as_py() for value in batch["content"]), batch["n_bytes"].to_pylist()
        )
        return
    fs = Files()
    for paths in batch["paths"].to_pylist():
        path = next(filter(fs.exists, paths), None)
        yield fs.read(path, max_bytes) if path else (None, None)
