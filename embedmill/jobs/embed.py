"""Stage two: embed a corpus into one NPY shard per chunk, and write a run report.

Tasks write each shard as soon as the model responds. After any failure, from a lost executor to
a lost cluster, the next attempt reuses those shards instead of repeating paid model requests.
A run is processed in waves (batches of consecutive chunks) to keep task size bounded as the corpus
grows. Each wave appends its outcomes to the ledger before the next one starts.
"""

import logging
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedmill.batches import add_columns
from embedmill.functions.names import REPORT_FORMAT, format_shard_name
from embedmill.models import Request
from embedmill.operators.chunks import (
    build_chunk_grid,
    chunk_start,
    flatten_chunks,
    explode_dims,
    build_request_batches,
    request_fingerprint,
    filter_row_range,
    filter_rows_by_chunks,
)
from embedmill.operators.edits import apply_edits_with_flags, find_stale_chunks
from embedmill.operators.embedding import Embedder, embed_with_bisection, iter_requests
from embedmill.operators.ledger import find_outdated_chunks
from embedmill.operators.reports import (
    get_failed_chunk_starts,
    parse_latest_reports,
    find_unreadable_reports,
)
from embedmill.operators.shards import expected_shards
from embedmill.scratch import materialize, create_scratch_folder, stage
from embedmill.sizing import task_count
from embedmill.sources import folders, npy
from embedmill.sources.files import Files
from embedmill.sources.reports import filter_report_files, write_reports
from embedmill.sources.shards import LEDGER_DIR, REVISIONS_DIR, ShardFolder, load_shards
from embedmill.sources.versions import (
    commit,
    list_committed_versions,
    new_version,
    write_table,
)

REPORTS = "reports"
UNREADABLE_REPORTS = "unreadable_reports"
CHUNKS_PER_TASK = 1024

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EmbeddingRun:
    """The result of an embedding run.

    `outcomes` holds the run's ledger entries: one row per chunk and `dim`, with a `status` of
    "embedded", "skipped" or "failed". `summaries` holds the metrics and `report_name` per `dim`.
    """

    shards: ShardFolder
    outcomes: DataFrame
    summaries: DataFrame

    def rows(self, *keep: str) -> DataFrame:
        """Return the run's rows, including the outcome columns named in `keep`.

        `embedding` is read back from the shards, and is null unless this run embedded the row.
        """
        paths = F.expr("IF(status = 'embedded', paths, array())")
        with_paths = self.shards.locate(self.outcomes).withColumn("paths", paths)
        return flatten_chunks(load_shards(with_paths), *keep)


def embed_corpus(
    corpus: DataFrame,
    output: str,
    embedder: Embedder,
    dims: Sequence[int],
    *,
    skiprows: int = 0,
    nrows: int | None = None,
    archived: DataFrame | None = None,
    carry: Sequence[str] = (),
    shard_prefix: str | None = None,
) -> EmbeddingRun:
    """Embed every chunk that has no shard in `output` yet, with one request for each of `dims`.

    `archived` lists, by `file_name`, shards of this folder that are stored elsewhere. A chunk that
    exhausts its retries is recorded without failing the job. Outcomes are appended to the folder's
    ledger, and the report is written to `<output>/reports`. See `ShardFolder` for `shard_prefix`.
    """
    spark = corpus.sparkSession
    run_id = time.time_ns()
    shards = ShardFolder(spark, output, shard_prefix)
    is_resumed = folders.exists(spark, shards.path)
    shards.claim_for(embedder.model.name)

    columns = dict.fromkeys(["pos", "title", "text", *carry])
    corpus = filter_row_range(corpus, skiprows, nrows, embedder.chunk_size).select(
        *columns
    )
    expected = expected_shards(corpus, dims, embedder.chunk_size)
    expected = shards.announce(
        expected.sortWithinPartitions("chunk_start"), is_all=not is_resumed
    )

    ledger_paths = []
    for wave_rows, wave_shards in _waves(corpus, expected, embedder):
        completed_dfs = [] if archived is None else [archived.select("file_name")]
        if is_resumed:
            completed_dfs.append(
                materialize(shards.existing(wave_shards.select("file_name")))
            )
        requests = _build_shard_requests(
            build_request_batches(wave_rows, embedder.chunk_size, carry), dims
        )
        for completed_df in completed_dfs:
            flagged = requests.join(
                completed_df.withColumn("done", F.lit(True)), "file_name", "left"
            )
            requests = flagged.withColumn(
                "inputs", F.expr("IF(done, NULL, inputs)")
            ).drop("done")
        outcomes = _embed_and_write_shards(requests, shards, embedder, run_id)
        with new_version(spark, f"{shards.newest_layer}/{LEDGER_DIR}") as folder:
            outcomes.write.parquet(folder)
        ledger_paths.append(folder)
    outcomes = spark.read.schema(outcomes.schema).parquet(*ledger_paths)
    summaries = _write_reports(outcomes, shards, dims)
    shards.seal()
    return EmbeddingRun(shards, outcomes, summaries)


def retry_failed_chunks(
    corpus: DataFrame,
    reports: DataFrame,
    output: str,
    embedder: Embedder,
    dim: int,
    *,
    archived: DataFrame | None = None,
    shard_prefix: str | None = None,
) -> EmbeddingRun:
    """Embed only the chunks that each folder's latest report lists as failed.

    There is no fallback to an older report if the latest is unreadable. Unreadable reports are
    logged and listed in `<output>/unreadable_reports`; other folders' chunks are still retried.
    """
    latest_reports = materialize(
        parse_latest_reports(filter_report_files(reports).filter(F.col("dim") == dim))
    )
    retry_rows = filter_rows_by_chunks(
        corpus, get_failed_chunk_starts(latest_reports).distinct(), embedder.chunk_size
    )
    run = embed_corpus(
        retry_rows,
        output,
        embedder,
        [dim],
        archived=archived,
        shard_prefix=shard_prefix,
    )
    errors_path = f"{output}/{UNREADABLE_REPORTS}"
    if not write_table(find_unreadable_reports(latest_reports), errors_path).isEmpty():
        log.error(
            "some newest reports are unreadable and gave no work; see %s", errors_path
        )
    run.shards.seal()
    return run


def refresh_stale_chunks(
    corpus: DataFrame,
    edits: DataFrame,
    output: str,
    embedder: Embedder,
    dims: Sequence[int],
    *,
    revision: str,
    first_free: int | None,
) -> EmbeddingRun:
    """Re-embed, as a revision, the chunks of `corpus` that merging `edits` will change.

    `first_free` is the first position for inserted entities, or None if the merge skips inserts.
    """
    edited = apply_edits_with_flags(corpus, edits, first_free)
    active_rows = edited.filter("NOT deleted")
    stale_chunks = find_stale_chunks(edited, embedder.chunk_size)
    return embed_revision(
        active_rows,
        stale_chunks,
        output,
        embedder,
        dims,
        revision=revision,
        carry=["changed"],
    )


def refresh_from_ledger(
    corpus: DataFrame,
    output: str,
    embedder: Embedder,
    dims: Sequence[int],
    *,
    revision: str,
) -> EmbeddingRun:
    """Re-embed, as a revision, the chunks whose rows differ from those recorded in the ledger."""
    ledger = ShardFolder(corpus.sparkSession, output).ledger()
    if ledger is None:
        raise FileNotFoundError(
            f"{output} has no ledger; refresh it from the edits instead"
        )
    ledger_entries = ledger.filter(F.col("dim").isin(list(dims)))
    stale_chunks = find_outdated_chunks(corpus, ledger_entries, embedder.chunk_size)
    return embed_revision(
        corpus, stale_chunks, output, embedder, dims, revision=revision
    )


def embed_revision(
    corpus: DataFrame,
    chunks: DataFrame,
    output: str,
    embedder: Embedder,
    dims: Sequence[int],
    *,
    revision: str,
    carry: Sequence[str] = (),
) -> EmbeddingRun:
    """Re-embed `chunks`, identified by `chunk_start`, as a named revision of `output`.

    Once every chunk has succeeded, the new shards atomically supersede all older shards of those
    chunks; the old files are not modified. A chunk with no remaining rows gets an empty tombstone
    shard. Rerunning the same `revision` resumes it.
    """
    spark = corpus.sparkSession
    chunks = materialize(chunks)
    shards = ShardFolder(spark, output)
    shards.claim_for(embedder.model.name)
    shards.notice_changes()
    revisions_root = f"{shards.path}/{REVISIONS_DIR}"
    rows = filter_rows_by_chunks(corpus, chunks, embedder.chunk_size)
    rows = stage(rows)
    embed_kwargs = {"carry": carry, "shard_prefix": shards.prefix}
    run = embed_corpus(
        rows, f"{revisions_root}/{revision}", embedder, dims, **embed_kwargs
    )
    if not run.summaries.filter("failed_chunks > 0").isEmpty():
        log.error(
            "revision %s has failed chunks and is not in use yet; run it again",
            revision,
        )
    elif revision not in list_committed_versions(spark, revisions_root):
        empty_chunks = chunks.join(
            build_chunk_grid(rows, embedder.chunk_size), "chunk_start", "left_anti"
        )
        _write_tombstone_shards(empty_chunks, run.shards, embedder, dims)
        commit(spark, revisions_root, revision)
    shards.seal()
    return run


def isolate_rejected_rows(
    corpus: DataFrame, output: str, embedder: Embedder, dim: int
) -> DataFrame:
    """Embed all rows the model accepts, and write rejected rows to the partition `refused=true`."""
    requests = explode_dims(build_request_batches(corpus, embedder.chunk_size), [dim])
    rows = embed_with_bisection(requests, embedder).withColumn(
        "refused", F.isnotnull("error")
    )
    return write_table(rows, output, partition_by=["refused"])


def _waves(
    corpus: DataFrame, expected: DataFrame, embedder: Embedder
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the rows and expected shards of each wave, sized at `CHUNKS_PER_TASK` chunks per task.

    A multi-wave corpus is read once and staged, partitioned by wave, so that each wave scans only
    its own files.
    """
    spark = corpus.sparkSession
    n_tasks = embedder.concurrency or spark.sparkContext.defaultParallelism
    wave_size = n_tasks * CHUNKS_PER_TASK * embedder.chunk_size
    wave_starts_df = expected.select(chunk_start(wave_size, "chunk_start")).distinct()
    wave_starts = sorted(wave_starts_df.toArrow()[0].to_pylist())
    if len(wave_starts) <= 1:
        yield corpus, expected
        return
    folder = create_scratch_folder(spark)
    partitioned = corpus.repartitionByRange(task_count(corpus), "pos")
    partitioned.withColumn("_wave", chunk_start(wave_size)).write.parquet(
        folder, "append", "_wave"
    )
    for wave_number, start in enumerate(wave_starts, 1):
        log.info(
            "wave %d of %d, from position %d", wave_number, len(wave_starts), start
        )
        rows = spark.read.schema(corpus.schema).parquet(f"{folder}/_wave={start}")
        yield rows, expected.filter(
            F.col("chunk_start").between(start, start + wave_size - 1)
        )


def _build_shard_requests(chunks: DataFrame, dims: Sequence[int]) -> DataFrame:
    requests = explode_dims(
        chunks.withColumn("input_hash", request_fingerprint()), dims
    )
    return requests.withColumn("file_name", format_shard_name())


def _write_tombstone_shards(
    chunks: DataFrame, shards: ShardFolder, embedder: Embedder, dims: Sequence[int]
) -> None:
    """Write an empty shard and a ledger entry for each chunk, without calling the model."""
    empty_chunks = chunks.selectExpr(
        "chunk_start",
        "0L AS n_rows",
        "CAST(array() AS array<struct<pos: bigint>>) AS rows",
        "CAST(array() AS array<string>) AS inputs",
    )
    requests = _build_shard_requests(empty_chunks, dims)
    shards.announce(requests.select("file_name"), is_all=False)
    outcomes = _embed_and_write_shards(requests, shards, embedder, time.time_ns())
    write_table(outcomes, f"{shards.newest_layer}/{LEDGER_DIR}")


def _embed_and_write_shards(
    requests: DataFrame, shards: ShardFolder, embedder: Embedder, run_id: int
) -> DataFrame:
    """Send each request that has `inputs`, write its shard immediately, and return ledger rows."""

    def process_request(
        request: Request, positions: list[int], path: str, files: Files
    ) -> tuple:
        if request.inputs is None:
            return "skipped", 0, None
        if not request.inputs:
            files.write(path, npy.encode(np.empty((0, request.dim))))
            return "emptied", 0, None
        if files.exists(path):
            # An earlier attempt of this task wrote the shard before failing; don't pay for it twice.
            return (
                "embedded",
                npy.read_metadata(files.read(path)[0]).get("attempts", 1),
                None,
            )
        response = embedder.send(request)
        if response.error is not None:
            return "failed", response.attempts, response.error
        metadata = {"attempts": response.attempts} if response.attempts > 1 else {}
        if positions[-1] - request.start >= len(positions):
            metadata["positions"] = positions
        files.write(
            path,
            npy.encode(response.vectors, metadata, compact=embedder.compact_shards),
        )
        return "embedded", response.attempts, None

    def process_batch(batch: pa.RecordBatch) -> list:
        positions = (rows.values.field("pos").to_pylist() for rows in batch["rows"])
        files = Files()
        chunks = zip(iter_requests(batch), positions, batch["path"].to_pylist())
        return list(
            zip(
                *[
                    (*process_request(*chunk, files), datetime.now(UTC))
                    for chunk in chunks
                ]
            )
        )

    path = F.concat(F.lit(f"{shards.newest_layer}/"), shards.stored_name())
    outcome_schema = "status string, attempts int, error string, finished_at timestamp"
    throttled_requests = embedder.throttled(requests.withColumn("path", path))
    # Failed chunks are recorded in the ledger with zero rows and a null file name.
    success = F.col("status") != "failed"
    ledger_columns = {
        "outcome_id": F.xxhash64(F.lit(run_id), "dim", "chunk_start"),
        "run_id": F.lit(run_id),
        "model": F.lit(embedder.model.name),
        "success": success,
        "n_rows": F.when(success, F.col("n_rows")).otherwise(0),
        "file_name": F.when(success, F.col("file_name")),
    }
    return add_columns(
        throttled_requests, process_batch, outcome_schema, consumes=["inputs", "path"]
    ).withColumns(ledger_columns)


def _write_reports(
    outcomes: DataFrame, shards: ShardFolder, dims: Sequence[int]
) -> DataFrame:
    """Write the run's reports, advancing the timestamp by a second on each file name collision."""
    folder = f"{shards.path}/{REPORTS}"

    def report_exists(timestamp: datetime) -> bool:
        names = (REPORT_FORMAT % (dim, f"{timestamp:%Y%m%d_%H%M%S}") for dim in dims)
        return any(
            folders.exists(outcomes.sparkSession, f"{folder}/{name}") for name in names
        )

    finished_at = datetime.now(UTC)
    while report_exists(finished_at):
        finished_at += timedelta(seconds=1)
    timestamped = outcomes.withColumns(
        {"folder": F.lit(folder), "finished_at": F.lit(finished_at)}
    )
    return write_reports(timestamped.withColumn("file_name", shards.stored_name()))
