"""Queries on embedding run metadata: the ledger, run reports and model call traces."""

from pyspark.sql import DataFrame, SparkSession

from embedmill.jobs.ledger import ChunkStateTable, scan_run_reports, write_run_reports
from embedmill.operators import calls, ledger
from embedmill.operators.reports import get_retry_status
from embedmill.plans import sql_fragments as sql
from embedmill.scratch import create_scratch_folder
from embedmill.sources.tables import load
from embedmill.streaming.deliveries import DEFAULT_REPLAY_BATCHES, assign_batch_number


def run_report_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write a JSON progress report for each run in the ledger, and return their summaries."""
    summaries = write_run_reports(
        load(spark, folder, "chunk_outcomes"), create_scratch_folder(spark)
    )
    metric_cols = [
        "successful_chunks",
        "failed_chunks",
        "skipped_chunks",
        "total_rows_processed",
    ]
    return summaries.select(
        "run_id", "model", "dim", "finished_at", "report_name", *metric_cols
    )


RUN_REPORT_WRITE_SQL = f"""
    SELECT run_id, model, dim, max(finished_at) AS finished_at,
           concat('progress_report_dim_', dim, '_',
                  strftime(make_timestamp(epoch_us(max(finished_at))), '%Y%m%d_%H%M%S'),
                  '.json') AS report_name,
           count(*) FILTER (success) AS successful_chunks,
           count(*) FILTER (NOT success) AS failed_chunks,
           count(*) FILTER (success AND attempts = 0) AS skipped_chunks,
           coalesce(sum(n_rows) FILTER (success), 0)::BIGINT AS total_rows_processed
    FROM ({sql.OUTCOMES}) GROUP BY run_id, model, dim
"""


def run_report_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten all stored run reports into one ledger, quarantining unreadable reports."""
    return scan_run_reports(
        load(spark, folder, "run_reports"), create_scratch_folder(spark)
    )


RUN_REPORT_SCAN_SQL = f"""
    SELECT file_path, success, entry_no::INT AS entry_no, dim, reported_at,
           try_cast(entry ->> 'chunk_start' AS BIGINT) AS chunk_start,
           (entry ->> 'rows')::BIGINT AS n_rows, entry ->> 'filename' AS filename,
           entry ->> 'error' AS error
    FROM (
        SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) - 1 AS entry_no
        FROM (
            SELECT file_path, dim, ((body ->> 'timestamp') || 'Z')::TIMESTAMPTZ AS reported_at,
                   unnest([true, false]) AS success,
                   unnest([json_extract(body, '$.successful_chunks[*]'),
                           json_extract(body, '$.failed_chunks[*]')]) AS entries
            FROM ({sql.REPORTS})))
"""


def latest_report_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest report's status and the chunks to retry for each job and dimension."""
    return get_retry_status(load(spark, folder, "run_reports"))


LATEST_REPORT_STATUS_SQL = f"""
    SELECT folder, dim, n_reports, file_path,
           CASE WHEN body IS NULL THEN 'corrupt' WHEN len(starts) = 0 THEN 'clean'
                ELSE 'retry' END AS status,
           list_sort(list_distinct(starts)) AS retry_starts,
           len([s FOR s IN starts IF s IS NULL]) AS unknown_failures
    FROM ({sql.NEWEST_REPORTS})
"""


def failure_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's first five failures and a count of the remaining ones."""
    return ledger.get_first_failures(load(spark, folder, "chunk_outcomes"))


FAILURE_SAMPLE_SQL = f"""
    SELECT run_id,
           row_number() OVER (run ORDER BY chunk_start NULLS LAST, outcome_id)::INT AS rank,
           outcome_id, chunk_start, error, greatest(count(*) OVER run - 5, 0) AS more_failures
    FROM ({sql.OUTCOMES}) WHERE NOT success
    WINDOW run AS (PARTITION BY run_id) QUALIFY rank <= 5
"""


def pending_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """List pending chunks per model and dimension; progress is not shared between models."""
    corpus = load(spark, folder, "corpus_rows")
    outcomes = load(spark, folder, "chunk_outcomes")
    return ledger.pending_chunks(corpus, outcomes)


PENDING_CHUNKS_SQL = f"""
    SELECT model, dim, chunk_start, c.n_rows, count(*) FILTER (NOT success) AS failures
    FROM (SELECT * FROM (SELECT DISTINCT model, dim FROM chunk_outcomes), ({sql.CHUNKS})) AS c
    LEFT JOIN ({sql.OUTCOMES}) AS o USING (model, dim, chunk_start)
    GROUP BY ALL HAVING count(*) FILTER (success AND o.n_rows = c.n_rows) = 0
"""


def chunk_state_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the ledger into a persisted chunk state table in several batches."""
    outcomes = load(spark, folder, "chunk_outcomes")
    state_table = ChunkStateTable(spark, create_scratch_folder(spark))
    for batch_number in range(DEFAULT_REPLAY_BATCHES):
        state_table.merge(outcomes.filter(assign_batch_number() == batch_number))
    return state_table.states.read()


CHUNK_STATE_MERGE_SQL = f"""
    SELECT model, dim, chunk_start, run_id, success, error, finished_at,
           count(*) OVER chunk AS n_outcomes,
           (sum(coalesce(attempts, 0)) OVER chunk)::BIGINT AS total_attempts,
           min(finished_at) FILTER (success) OVER chunk AS first_success_at
    FROM ({sql.OUTCOMES}) WHERE chunk_start IS NOT NULL
    WINDOW chunk AS (PARTITION BY model, dim, chunk_start)
    QUALIFY row_number() OVER (chunk ORDER BY finished_at DESC, outcome_id DESC) = 1
"""


def failure_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Count chunk failures by cause, including how many recovered on a rerun."""
    return ledger.failure_causes(load(spark, folder, "chunk_outcomes"))


FAILURE_CAUSES_SQL = f"""
    SELECT model, dim, cause, count(*) AS failures, count(DISTINCT run_id) AS runs,
           count(DISTINCT chunk_start) AS chunks, count(*) FILTER (cured) AS recovered
    FROM (
        SELECT *,
               CASE WHEN error IS NULL OR error = '' THEN 'unstated'
                    WHEN regexp_matches(error, '^Error code: [0-9]{{3}}') THEN error[13:15]
                    WHEN error LIKE 'Process error%' THEN 'process' ELSE 'other' END AS cause,
               EXISTS (FROM chunk_outcomes AS s
                       WHERE s.success AND s.model = f.model AND s.dim = f.dim
                         AND s.chunk_start = f.chunk_start
                         AND s.finished_at > f.finished_at) AS cured
        FROM ({sql.OUTCOMES}) AS f WHERE NOT success)
    GROUP BY ALL
"""


def ledger_shard_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the ledger with the output folder to flag lost, unlogged and mixed-model shards."""
    outcomes = load(spark, folder, "chunk_outcomes")
    files = load(spark, folder, "shard_files")
    return ledger.reconcile_with_shards(outcomes, files)


LEDGER_SHARD_RECONCILE_SQL = f"""
    SELECT file_name,
           CASE WHEN count(kind) = 0 THEN 'lost' WHEN count(run_id) = 0 THEN 'unlogged'
                WHEN count(DISTINCT model) > 1 THEN 'mixed_models' ELSE 'ok' END AS status,
           count(DISTINCT run_id) AS n_runs, count(DISTINCT model) AS n_models,
           max(finished_at) AS last_claimed_at
    FROM (SELECT * FROM chunk_outcomes WHERE success AND file_name IS NOT NULL)
    FULL JOIN (SELECT file_name, kind FROM ({sql.FILE_KINDS}) WHERE kind = 'shard')
        USING (file_name)
    GROUP BY file_name
"""


def validate_model_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Check that every traced response has one vector of the requested length per input."""
    return calls.get_reply_verdicts(load(spark, folder, "model_calls"))


VALIDATE_MODEL_REPLIES_SQL = f"""
    SELECT call_id, run_id, chunk_start, attempt, len(reply)::INT AS n_vectors, bad_vectors,
           CASE WHEN error IS NOT NULL THEN 'error' WHEN reply IS NULL THEN 'no_reply'
                WHEN bad_vectors > 0 THEN 'wrong_length'
                WHEN len(reply) != n_inputs THEN 'wrong_count' ELSE 'ok' END AS verdict
    FROM ({sql.CALLS})
"""


def collect_reply_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Recover already billed vectors from traced responses and join them to their corpus IDs."""
    model_calls = load(spark, folder, "model_calls")
    corpus = load(spark, folder, "corpus_rows")
    return calls.recover_vectors(model_calls, corpus)


COLLECT_REPLY_VECTORS_SQL = f"""
    SELECT model, dim, pos, call_id, _id, entry.embedding
    FROM (
        SELECT *, unnest(reply) AS entry, chunk_start + generate_subscripts(reply, 1) - 1 AS pos
        FROM ({sql.CALLS}) WHERE good)
    LEFT JOIN corpus_rows USING (pos)
    QUALIFY row_number() OVER (PARTITION BY model, dim, pos ORDER BY sent_at, call_id) = 1
"""


def retry_backoff_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit traced retries against the policy: three attempts, with 1-2 s then 2-3 s of backoff."""
    return calls.audit_backoff(load(spark, folder, "model_calls"))


RETRY_BACKOFF_AUDIT_SQL = f"""
    SELECT call_id, attempt, before.call_id AS previous_call_id,
           (epoch_us(sent_at) - epoch_us(before.sent_at)) // 1000 - before.latency_ms AS wait_ms,
           CASE WHEN attempt > 3 THEN 'over_budget' WHEN wait_ms IS NULL THEN 'unknown'
                WHEN wait_ms < 1000 * (attempt - 1) THEN 'early'
                WHEN wait_ms > 1000 * attempt THEN 'late' ELSE 'ok' END AS verdict
    FROM (
        SELECT *, IF(lag(attempt) OVER request = attempt - 1,
                     lag(struct_pack(call_id, sent_at, latency_ms)) OVER request, NULL) AS before
        FROM ({sql.CALLS})
        WINDOW request AS (PARTITION BY run_id, model, dim, chunk_start ORDER BY sent_at, call_id))
    WHERE attempt > 1
"""


def model_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily billed tokens, including those wasted on failed and duplicate calls."""
    return calls.aggregate_daily_usage(load(spark, folder, "model_calls"))


MODEL_USAGE_SQL = f"""
    SELECT make_timestamp(epoch_us(sent_at))::DATE AS day, model, dim, count(*) AS calls,
           coalesce(sum(n_inputs) FILTER (good AND turn = 1), 0)::BIGINT AS rows_embedded,
           coalesce(sum(c.tokens), 0)::BIGINT AS tokens,
           coalesce(sum(c.tokens) FILTER (NOT good), 0)::BIGINT AS failed_tokens,
           coalesce(sum(c.tokens) FILTER (good AND turn > 1), 0)::BIGINT AS repeated_tokens
    FROM (
        SELECT *, row_number() OVER (PARTITION BY good, model, dim, chunk_start, n_inputs
                                     ORDER BY sent_at, call_id) AS turn
        FROM ({sql.CALLS})) AS c
    GROUP BY ALL
"""


def call_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate model latency percentiles for tuning timeouts and concurrency."""
    return calls.estimate_latency_quantiles(load(spark, folder, "model_calls"))
