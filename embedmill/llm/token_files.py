"""Compressed binary token id files that support random access by a training data loader.

Documents are range-partitioned by id, and each task tokenizes one partition and writes it to files
of bounded size. A document never spans files. The layout is little-endian:

    blocks        the concatenated token ids of all documents, as `pfor` blocks
    block starts  8 bytes per block
    doc ids       8 bytes per document
    doc ends      8 bytes per document: its end offset, in tokens
    footer        the block count, the document count (8 bytes each), and `MAGIC`

A Parquet manifest lists the files in order, each with its global token offset. It only includes
files from successful tasks, and the new version is committed only after the manifest is written.
"""

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from embedmill.batches import build_list_array
from embedmill.llm.arrays import lengths_to_offsets
from embedmill.llm.fitting import cache_per_worker
from embedmill.llm.pfor import BLOCK_SIZE, pack_blocks, unpack_blocks
from embedmill.llm.text_encoder import TextEncoder
from embedmill.llm.texts import (
    limit_arrow_batch_size,
    from_flat_bytes,
    split_text_batches,
    sanitized_text,
)
from embedmill.scratch import materialize
from embedmill.sizing import MAX_TASKS, MIB, estimate_input_bytes
from embedmill.sources import folders
from embedmill.sources.files import Files
from embedmill.sources.versions import new_version, require_version, write_parquet

MAGIC = b"PFORIDS1"
FOOTER = np.dtype([("n_blocks", "<i8"), ("n_docs", "<i8"), ("magic", "S8")])
MANIFEST = "manifest"
RANGE_BYTES = 32 * MIB
# Larger batches have a lower proportion of distinct words but use more memory.
BATCH_BYTES = 3 * MIB
IDS_PER_BATCH = 1 << 21


def write_token_files(
    docs_df: DataFrame,
    root: str,
    tokenizer_path: str,
    end_id: int,
    *,
    ids_per_file: int = 1 << 24,
    percentile: float = 0.9,
) -> DataFrame:
    """Write each document's token ids followed by `end_id`, in `doc_id` order; return the manifest.

    `tokenizer_path` is a local Hugging Face tokenizers file, and no special tokens are added. Texts
    are never truncated, and a null or empty text produces only `end_id`. Rows with a null `doc_id`
    are dropped; rows with a duplicate `doc_id` are all written, ordered by text. A file is closed
    after the document that brings it to `ids_per_file` tokens. Each block is packed at the bit
    width that fits the fraction `percentile` of its ids.
    """
    if not 0 < percentile <= 1:
        raise ValueError("the percentile must be above 0 and at most 1")
    spark = docs_df.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    get_encoder = cache_per_worker(spark, lambda: TextEncoder(tokenizer_json))
    parallelism = spark.sparkContext.defaultParallelism
    n_partitions = max(
        parallelism, math.ceil(estimate_input_bytes(docs_df) / RANGE_BYTES)
    )
    sorted_df = (
        limit_arrow_batch_size(docs_df)
        .select(F.col("doc_id").cast("bigint"), sanitized_text())
        .filter("doc_id IS NOT NULL")
        .repartitionByRange(min(MAX_TASKS, n_partitions), "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    with new_version(spark, folders.qualify_path(spark, root)) as version_dir:

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            token_offset = 0
            encoded_batches = (
                (
                    batch["doc_id"].to_numpy(),
                    _append_end_token(get_encoder().encode(batch["text"]), end_id),
                )
                for batch in split_text_batches(batches, BATCH_BYTES)
            )
            for file_index, builder in enumerate(
                _pack_token_files(encoded_batches, ids_per_file, percentile)
            ):
                file_name = f"tokens-{partition_id:05d}-{file_index:05d}.pfor"
                content = builder.content()
                Files().write(f"{version_dir}/{file_name}", content)
                stats = {
                    "n_docs": builder.n_docs,
                    "n_tokens": builder.n_ids,
                    "n_bytes": len(content),
                }
                entry = {
                    "file_name": file_name,
                    "part": partition_id,
                    "before": token_offset,
                    **stats,
                }
                yield pa.RecordBatch.from_pylist([entry])
                token_offset += builder.n_ids

        stats_schema = ", ".join(
            f"{name} bigint" for name in ("n_docs", "n_tokens", "n_bytes")
        )
        schema = f"file_name string, part bigint, before bigint, {stats_schema}"
        files_df = materialize(sorted_df.mapInArrow(write_partition, schema))
        return write_parquet(_add_start_offsets(files_df), f"{version_dir}/{MANIFEST}")


def read_token_files(
    spark: SparkSession, root: str, *, as_bytes: bool = False
) -> DataFrame:
    """Return `doc_id`, `start`, `n_tokens` and `ids` for each stored document.

    `start` is the document's global token offset. `ids` is an array or, with `as_bytes`, a binary
    value of little-endian unsigned 32-bit integers.
    """
    version_dir = require_version(spark, folders.qualify_path(spark, root))
    manifest_df = spark.read.parquet(f"{version_dir}/{MANIFEST}")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            token_file = TokenFile(Files().open(f"{version_dir}/{entry['file_name']}"))
            split_points = np.flatnonzero(
                np.diff(token_file.offsets[:-1] // IDS_PER_BATCH, prepend=-1)
            )
            for start_doc, end_doc in zip(
                split_points, [*split_points[1:], len(token_file.doc_ids)]
            ):
                offsets = token_file.offsets[start_doc : end_doc + 1]
                ids = token_file.ids(offsets[0], offsets[-1])
                lengths = np.diff(offsets)
                if as_bytes:
                    blobs = from_flat_bytes(
                        ids,
                        ids.itemsize * lengths_to_offsets(lengths),
                        pa.large_binary(),
                    )
                    ids_column = blobs.cast(pa.binary())
                else:
                    ids_column = build_list_array(pa.array(ids, pa.int32()), lengths)
                columns = [
                    token_file.doc_ids[start_doc:end_doc],
                    entry["start"] + offsets[:-1],
                    lengths,
                    ids_column,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    ids_type = "binary" if as_bytes else "array<int>"
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    return manifest_df.repartition(min(MAX_TASKS, manifest_df.count() or 1)).mapInArrow(
        read_partition, schema
    )


class TokenFile:
    """Random-access token file reader. Document i spans tokens `offsets[i]` to `offsets[i + 1]`.

    Only the footer and index are read eagerly; blocks are read on demand.
    """

    def __init__(self, source: pa.NativeFile):
        footer_start = source.size() - FOOTER.itemsize
        footer = (
            source.read_at(FOOTER.itemsize, footer_start) if footer_start >= 0 else b""
        )
        if not footer.endswith(MAGIC):
            raise ValueError("this is not a complete token file")
        n_blocks, n_docs, _ = np.frombuffer(footer, FOOTER)[0]
        index_start = footer_start - 8 * (n_blocks + 2 * n_docs)
        index = np.frombuffer(
            source.read_at(footer_start - index_start, index_start), "<i8"
        )
        block_starts, self.doc_ids, doc_ends = np.split(
            index, [n_blocks, n_blocks + n_docs]
        )
        self._source = source
        self._block_starts = np.append(block_starts, index_start)
        self.offsets = np.append(0, doc_ends)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in `[start, end)`, reading and unpacking only the blocks needed."""
        block_offsets = self._block_starts[
            start // BLOCK_SIZE : -(-end // BLOCK_SIZE) + 1
        ]
        data = np.frombuffer(
            self._source.read_at(
                block_offsets[-1] - block_offsets[0], block_offsets[0]
            ),
            np.uint8,
        )
        return unpack_blocks(data, block_offsets[:-1] - block_offsets[0])[
            start % BLOCK_SIZE :
        ][: end - start]


class _TokenFileBuilder:
    """Builds a token file in memory, keeping all ids packed except the trailing partial block."""

    def __init__(self, percentile: float):
        self._percentile = percentile
        self.n_docs = 0
        self.n_ids = 0
        self._packed = []
        self._docs = []
        self._rest = np.empty(0, np.int32)

    def add(self, doc_ids: np.ndarray, lists: pa.ListArray) -> None:
        """Append documents, given their ids and one list of token ids for each."""
        new_ids = lists.flatten().to_numpy()
        ids = np.concatenate([self._rest, new_ids])
        full_block_ids, self._rest = np.split(ids, [len(ids) - len(ids) % BLOCK_SIZE])
        self._packed.append(pack_blocks(full_block_ids, self._percentile))
        self._docs.append((doc_ids.copy(), lists.value_lengths().to_numpy()))
        self.n_docs, self.n_ids = self.n_docs + len(doc_ids), self.n_ids + len(new_ids)

    def content(self) -> bytes:
        """Serialize the blocks, index and footer into the complete file contents."""
        blocks, block_sizes = zip(
            *self._packed, pack_blocks(self._rest, self._percentile)
        )
        doc_ids, doc_lengths = map(np.concatenate, zip(*self._docs))
        block_starts = lengths_to_offsets(np.concatenate(block_sizes))[:-1]
        index = np.concatenate(
            [block_starts, doc_ids, lengths_to_offsets(doc_lengths)[1:]]
        ).astype("<i8")
        footer = np.array((len(block_starts), len(doc_ids), MAGIC), FOOTER)
        return b"".join([*blocks, index, footer.tobytes()])


def _append_end_token(lists: pa.ListArray, end_id: int) -> pa.ListArray:
    lengths = lists.value_lengths().to_numpy()
    return build_list_array(
        np.insert(lists.flatten(), np.cumsum(lengths), end_id), lengths + 1
    )


def _pack_token_files(
    encoded_batches: Iterator[tuple[np.ndarray, pa.ListArray]],
    ids_per_file: int,
    percentile: float,
) -> Iterator[_TokenFileBuilder]:
    """Yield one builder per file. Splits ignore batch boundaries, so retries are deterministic."""
    builder = _TokenFileBuilder(percentile)
    for doc_ids, token_lists in encoded_batches:
        while len(doc_ids):
            doc_ends = builder.n_ids + np.cumsum(token_lists.value_lengths().to_numpy())
            n_docs = np.searchsorted(doc_ends, ids_per_file) + 1
            builder.add(doc_ids[:n_docs], token_lists[:n_docs])
            doc_ids = doc_ids[n_docs:]
            token_lists = token_lists[n_docs:]
            if builder.n_ids >= ids_per_file:
                yield builder
                builder = _TokenFileBuilder(percentile)
    if builder.n_docs:
        yield builder


def _add_start_offsets(files_df: DataFrame) -> DataFrame:
    """Add each file's global token offset. At most `MAX_TASKS` totals are summed and broadcast."""
    partition_totals_df = files_df.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    partition_offset = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    joined_df = files_df.join(
        F.broadcast(
            partition_totals_df.select("part", partition_offset.alias("earlier"))
        ),
        "part",
    )
    start = (F.col("earlier") + F.col("before")).alias("start")
    return joined_df.select("file_name", start, "n_docs", "n_tokens", "n_bytes")
