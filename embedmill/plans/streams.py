"""Queries that replay a table through a streaming job and return the job's stored output."""

from pyspark.sql import DataFrame, SparkSession

from embedmill.models import DigestModel
from embedmill.operators.embedding import Embedder
from embedmill.plans import sql_fragments as sql
from embedmill.plans.inputs import DIM
from embedmill.plans.neighbors import KNN_COSINE_JOIN_SQL
from embedmill.scratch import create_scratch_folder
from embedmill.sizing import task_count
from embedmill.sources.tables import load
from embedmill.streaming.deliveries import replay_table
from embedmill.streaming.ledger import FailureBurstJob, RunProgressJob
from embedmill.streaming.search import IncrementalGroundTruthJob, QueryAnsweringJob
from embedmill.streaming.vectors import (
    CorpusEmbeddingJob,
    EditUpsertJob,
    ShardIngestJob,
)


def stream_embed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Embed corpus rows as they arrive and append them to the output dataset."""
    job = CorpusEmbeddingJob(
        spark, create_scratch_folder(spark), Embedder(DigestModel()), dim=16
    )
    dataset = job.catch_up(replay_table(load(spark, folder, "corpus_rows")))
    return dataset.select("pos", "_id", "embedding")


STREAM_EMBED_CORPUS_SQL = f"""
    SELECT pos, _id, {sql.digest_vector(16, sql.MODEL_INPUT)} AS embedding FROM corpus_rows
"""


def stream_shard_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert incoming shards into a vector table, keeping the latest vector per (dim, pos)."""
    job = ShardIngestJob(spark, create_scratch_folder(spark))
    return job.catch_up(replay_table(load(spark, folder, "shard_files"))).drop(
        "modified_at"
    )


STREAM_SHARD_INGEST_SQL = (
    f"SELECT dim, pos, file_name, embedding FROM ({sql.NEWEST_VECTORS})"
)


def stream_edit_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Apply edits and deletes to an embedding table, handling late and duplicate events."""
    job = EditUpsertJob(
        spark, create_scratch_folder(spark), Embedder(DigestModel()), dim=16
    )
    return job.catch_up(replay_table(load(spark, folder, "corpus_edits"))).drop("error")


STREAM_EDIT_UPSERT_SQL = f"""
    SELECT _id, edit_id, edited_at, {sql.digest_vector(16, sql.MODEL_INPUT)} AS embedding
    FROM ({sql.LATEST_EDITS}) WHERE NOT deleted
"""


def stream_run_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Track hourly counts of successful, skipped and failed chunks, and of rows processed."""
    job = RunProgressJob(spark, create_scratch_folder(spark))
    outcomes = load(spark, folder, "chunk_outcomes")
    return job.catch_up(replay_table(outcomes), task_count(outcomes))


STREAM_RUN_PROGRESS_SQL = f"""
    SELECT to_timestamp(3600 * floor(epoch_us(finished_at) / 3600000000)) AS hour_start, model, dim,
           count(*) FILTER (success) AS successful_chunks,
           count(*) FILTER (success AND attempts = 0) AS skipped_chunks,
           count(*) FILTER (NOT success) AS failed_chunks,
           coalesce(sum(n_rows) FILTER (success), 0)::BIGINT AS rows_processed
    FROM ({sql.OUTCOMES}) GROUP BY ALL
"""


def stream_failure_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize failures to detect service outages, and report each one's corpus range."""
    job = FailureBurstJob(spark, create_scratch_folder(spark))
    outcomes = load(spark, folder, "chunk_outcomes")
    return job.catch_up(replay_table(outcomes), task_count(outcomes))


STREAM_FAILURE_BURSTS_SQL = f"""
    SELECT run_id, min(finished_at) AS first_at, max(finished_at) AS last_at, count(*) AS failures,
           min(chunk_start) AS min_chunk_start, max(chunk_start) AS max_chunk_start
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY run_id ORDER BY finished_at) AS burst
        FROM (
            SELECT *, epoch_us(finished_at) - lag(epoch_us(finished_at))
                          OVER (PARTITION BY run_id ORDER BY finished_at) > 60000000 AS opens
            FROM ({sql.OUTCOMES}) WHERE NOT success))
    GROUP BY run_id, burst HAVING count(*) > 1
"""


def stream_ground_truth(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each query's exact neighbors, scanning each new dataset row once."""
    job = IncrementalGroundTruthJob(
        load(spark, folder, "query_vectors"), create_scratch_folder(spark), DIM
    )
    return job.catch_up(
        replay_table(load(spark, folder, "dataset_rows").select("pos", "embedding"))
    )


STREAM_GROUND_TRUTH_SQL = KNN_COSINE_JOIN_SQL


def stream_query_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten nearest dataset entities for each incoming query vector."""
    job = QueryAnsweringJob(
        load(spark, folder, "dataset_rows"), create_scratch_folder(spark), DIM
    )
    return job.catch_up(replay_table(load(spark, folder, "query_vectors")))


STREAM_QUERY_SEARCH_SQL = f"""
    SELECT query_id, rank, pos, _id, title, distance
    FROM ({KNN_COSINE_JOIN_SQL}) JOIN dataset_rows USING (pos) WHERE rank <= 10
"""
