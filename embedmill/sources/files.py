"""Read and write explicitly named files directly from Spark tasks.

Spark's writers generate their own file names and its readers skip empty files, so shards and
reports use Arrow filesystems instead. Paths must be fully qualified (see `folders.qualify_path`).
"""

import os
import re
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import islice
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embedmill.batches import add_columns
from embedmill.scratch import materialize
from embedmill.sizing import MAX_TASKS
from embedmill.sources import folders

LISTING_SCHEMA = (
    "file_path string, file_name string, modified_at timestamp, n_bytes bigint"
)
LISTING_BATCH_ROWS = 10_000
FILES_PER_BATCH = 16
STREAM_BYTES = 1 << 20
# Maps Hadoop URI schemes to their Arrow equivalents where the names differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Files:
    """Per-task file access that caches one connection per filesystem."""

    def __init__(self) -> None:
        self._stores: dict[str, tuple[fs.FileSystem, str]] = {}

    def exists(self, uri: str) -> bool:
        """Return whether a file exists at `uri`, regardless of its content."""
        return self.describe(uri).is_file

    def describe(self, uri: str) -> fs.FileInfo:
        """Return the type, size and modification time of the entry at `uri`."""
        filesystem, path = self._locate(uri)
        return filesystem.get_file_info(path)

    def open(self, uri: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        filesystem, path = self._locate(uri)
        return filesystem.open_input_file(path)

    def unpacked(self, uri: str) -> Iterator[bytes]:
        """Yield a file's content in chunks, decompressing it based on its extension."""
        filesystem, path = self._locate(uri)
        with filesystem.open_input_stream(path, compression="detect") as source:
            yield from iter(lambda: source.read(STREAM_BYTES), b"")

    def read(
        self, uri: str, max_bytes: int | None = None, offset: int = 0
    ) -> tuple[bytes, int]:
        """Return a file's content from `offset`, up to `max_bytes` if given, and its total size."""
        with self.open(uri) as source:
            source.seek(offset)
            return source.read(max_bytes), source.size()

    def write(self, uri: str, content: bytes) -> None:
        """Write a file atomically."""
        self.write_pieces(uri, [content])

    def write_pieces(self, uri: str, chunks: Iterable[bytes]) -> None:
        """Stream chunks to a file atomically, without holding the full content in memory."""
        filesystem, path = self._locate(uri)
        folder, _, name = path.rpartition("/")
        temp_path = f"{folder}/.{name}.{uuid4().hex}.tmp"
        filesystem.create_dir(folder)
        try:
            with filesystem.open_output_stream(temp_path, compression=None) as sink:
                for chunk in chunks:
                    sink.write(chunk)
            filesystem.move(temp_path, path)
        except BaseException:
            with suppress(OSError):
                filesystem.delete_file(temp_path)
            raise

    def listing(self, folder: str) -> Iterator[list[fs.FileInfo]]:
        """List a folder's files non-recursively, in batches; a missing folder is treated as empty.

        Local folders are listed lazily. Arrow can only list other filesystems all at once.
        """
        filesystem, path = self._locate(folder)
        if isinstance(filesystem, fs.LocalFileSystem) and os.path.isdir(path):
            entries = (
                filesystem.get_file_info(entry.path) for entry in os.scandir(path)
            )
        else:
            entries = iter(
                filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
            )
        files = (entry for entry in entries if entry.is_file)
        while batch := list(islice(files, LISTING_BATCH_ROWS)):
            yield batch

    def _locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        scheme, authority, path = re.fullmatch(
            r"(?s)([\w+.-]+):(?://([^/]*))?(.*)", uri
        ).groups()
        base_uri = f"{ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
        if base_uri not in self._stores:
            self._stores[base_uri] = fs.FileSystem.from_uri(base_uri)
        filesystem, root = self._stores[base_uri]
        return filesystem, root.rstrip("/") + path


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """List files, including empty ones, as `LISTING_SCHEMA` rows, using one task per folder."""
    uris = [folders.qualify_path(spark, path) for path in paths]

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (
            uris[index] for batch in batches for index in batch["id"].to_pylist()
        ):
            for entries in Files().listing(folder):
                columns = {
                    "file_path": [f"{folder}/{entry.base_name}" for entry in entries],
                    "file_name": [entry.base_name for entry in entries],
                    "modified_at": pa.array(
                        [e.mtime for e in entries], pa.timestamp("us", "UTC")
                    ),
                    "n_bytes": [entry.size for entry in entries],
                }
                yield pa.record_batch(columns)

    listing = spark.range(0, len(uris), 1, len(uris)).mapInArrow(
        list_folders, LISTING_SCHEMA
    )
    return materialize(
        listing.repartition(spark.sparkContext.defaultParallelism, "file_path")
    )


def list_files_by_name(file_names: DataFrame, folder: str) -> DataFrame:
    """Like `list_files`, but look up each `file_name` in `folder` in parallel; skip missing ones."""

    def stat_files(batch: pa.RecordBatch) -> list[list]:
        entries = list(map(Files().describe, batch["file_path"].to_pylist()))
        return [[entry.mtime for entry in entries], [entry.size for entry in entries]]

    cores = file_names.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(MAX_TASKS, max(cores, file_names.count() // LISTING_BATCH_ROWS))
    path = F.concat(F.lit(f"{folder}/"), "file_name").alias("file_path")
    paths = (
        file_names.repartition(n_tasks, "file_name")
        .distinct()
        .select(path, "file_name")
    )
    listing = add_columns(paths, stat_files, "modified_at timestamp, n_bytes bigint")
    return materialize(listing.filter("n_bytes IS NOT NULL"))


def with_file_content(listing: DataFrame) -> DataFrame:
    """Add a `content` column with the bytes of the file at each row's `file_path`."""

    def read_content(batch: pa.RecordBatch) -> list[list[bytes]]:
        files = Files()
        return [[files.read(path)[0] for path in batch["file_path"].to_pylist()]]

    return add_columns(
        listing, read_content, "content binary", batch_rows=lambda _: FILES_PER_BATCH
    )
