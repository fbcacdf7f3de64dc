"""Analytics over the ledger, which stores one outcome per run and chunk.

Outcomes may be delivered more than once, so all results are deduplicated by `outcome_id`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embedmill.functions.clock import MICROS_PER_SECOND, floor_timestamp
from embedmill.operators.chunks import (
    DEFAULT_CHUNK_SIZE,
    compute_chunk_fingerprints,
    build_chunk_grid,
)
from embedmill.operators.joins import cross_join_settings, lookup_join
from embedmill.operators.ordering import get_latest_per_key
from embedmill.operators.shards import filter_shard_files

CHUNK_KEY = ("model", "dim", "chunk_start")
SAMPLE_SIZE = 5
BURST_GAP_SECONDS = 60

FAILURE_CAUSE_SQL = """
    CASE WHEN coalesce(error, '') = '' THEN 'unstated'
         WHEN error RLIKE '^Error code: [0-9]{3}' THEN substring(error, 13, 3)
         WHEN startswith(error, 'Process error') THEN 'process'
         ELSE 'other' END
"""


def deduplicate_outcomes(outcomes: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `outcome_id` and `columns`, dropping duplicate rows."""
    return outcomes.select("outcome_id", *columns).distinct()


def progress_aggregates() -> list[Column]:
    """Return the progress metric aggregates. Skipped chunks and their rows count as successful."""
    return [
        F.expr("count_if(success) AS successful_chunks"),
        F.expr("count_if(NOT success) AS failed_chunks"),
        F.expr("count_if(success AND attempts = 0) AS skipped_chunks"),
        F.expr("sum(IF(success, n_rows, 0)) AS total_rows_processed"),
    ]


def summarize_runs(outcomes: DataFrame, run_key: Sequence[str]) -> DataFrame:
    """Return `finished_at` and progress metrics per run. Expects deduplicated outcomes."""
    return outcomes.groupBy(*run_key).agg(
        F.max("finished_at").alias("finished_at"), *progress_aggregates()
    )


def get_first_failures(outcomes: DataFrame, limit: int = SAMPLE_SIZE) -> DataFrame:
    """Return each run's first `limit` failures in chunk order, with a count of the rest."""
    failures = deduplicate_outcomes(
        outcomes.filter("NOT success"), "run_id", "chunk_start", "error"
    )
    window = Window.partitionBy("run_id").orderBy(
        F.asc_nulls_last("chunk_start"), "outcome_id"
    )
    # Spark also applies the row number limit before the shuffle, so a large run causes no skew.
    top_n = failures.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= limit
    )
    n_remaining = F.greatest(F.count("*") - limit, F.lit(0)).alias("more_failures")
    return top_n.join(failures.groupBy("run_id").agg(n_remaining), "run_id").select(
        "run_id", "rank", "outcome_id", "chunk_start", "error", "more_failures"
    )


def pending_chunks(
    corpus: DataFrame, outcomes: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Return the chunks never completed for each model and dimension, with failure counts."""
    settings = outcomes.select("model", "dim").distinct()
    expected_chunks = cross_join_settings(
        build_chunk_grid(corpus, chunk_size), settings
    )
    chunk_outcomes = outcomes.filter("chunk_start IS NOT NULL")
    history = deduplicate_outcomes(
        chunk_outcomes, *CHUNK_KEY, "success", "n_rows"
    ).groupBy(*CHUNK_KEY)
    is_completed = F.col("success") & F.col("n_rows").between(1, chunk_size)
    history = history.agg(
        F.collect_set(F.when(is_completed, F.col("n_rows"))).alias("done_sizes"),
        F.expr("count_if(NOT success) AS failures"),
    )
    return (
        expected_chunks.join(history, list(CHUNK_KEY), "left")
        .filter("array_contains(done_sizes, n_rows) IS NOT TRUE")
        .selectExpr(*CHUNK_KEY, "n_rows", "coalesce(failures, 0) AS failures")
    )


def find_stale_shards(
    corpus: DataFrame, outcomes: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Return the shards whose input hash differs from their chunk's current input hash.

    `outcomes` is a `ShardFolder.ledger`. A shard's input hash comes from the run that wrote it
    or, if that run was not logged, from the first run that skipped it as already complete.
    """
    fingerprints = compute_chunk_fingerprints(corpus, chunk_size)
    joined = _get_embedded_inputs(outcomes).join(
        fingerprints, ["chunk_start", "n_rows"]
    )
    return joined.filter("input_hash != paid_for").select(
        "file_name", "dim", "chunk_start"
    )


def find_outdated_chunks(
    corpus: DataFrame, outcomes: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Return chunks whose rows or inputs differ from an active shard's, even if now empty."""
    is_active = F.col("revision_no") == F.max("revision_no").over(
        Window.partitionBy(*CHUNK_KEY[1:])
    )
    shards = (
        _get_embedded_inputs(outcomes).withColumn("in_use", is_active).filter("in_use")
    )
    joined = shards.join(
        compute_chunk_fingerprints(corpus, chunk_size), "chunk_start", "left"
    )
    return joined.filter("NOT input_hash <=> paid_for").select("chunk_start").distinct()


def _get_embedded_inputs(outcomes: DataFrame) -> DataFrame:
    records = outcomes.filter("success").selectExpr(
        "file_name",
        "dim",
        "chunk_start",
        "n_rows",
        "IF(n_rows > 0, input_hash, NULL) AS paid_for",
        "revision_no",
        "IF(attempts > 0, 1, -1) * unix_micros(finished_at) AS precedence",
    )
    return get_latest_per_key(records, ["file_name"], ["revision_no", "precedence"])


def chunk_states(outcomes: DataFrame) -> DataFrame:
    """Return each chunk's latest outcome and overall totals. Expects deduplicated outcomes."""
    latest_sql = "max_by(struct(run_id, success, error, finished_at), struct(finished_at, outcome_id))"
    states = outcomes.groupBy(*CHUNK_KEY).agg(
        F.expr(f"{latest_sql} AS latest"),
        F.expr("count(*) AS n_outcomes"),
        F.expr("coalesce(sum(attempts), 0) AS total_attempts"),
        F.expr("min(finished_at) FILTER (WHERE success) AS first_success_at"),
    )
    return states.select(
        *CHUNK_KEY, "latest.*", "n_outcomes", "total_attempts", "first_success_at"
    )


def failure_causes(outcomes: DataFrame) -> DataFrame:
    """Count failures by model, dimension and cause, and how many were followed by a success."""
    cause = F.expr(FAILURE_CAUSE_SQL).alias("cause")
    failures = outcomes.filter("NOT success")
    failures = deduplicate_outcomes(
        failures, *CHUNK_KEY, "run_id", "finished_at", cause
    )
    successes = outcomes.filter("success").groupBy(*CHUNK_KEY)
    successes = successes.agg(F.max("finished_at").alias("last_success_at"))
    joined = lookup_join(
        failures, successes, CHUNK_KEY, salt_by=["outcome_id"], how="left"
    )
    return joined.groupBy("model", "dim", "cause").agg(
        F.expr("count(*) AS failures"),
        F.expr("count(DISTINCT run_id) AS runs"),
        F.expr("count(DISTINCT chunk_start) AS chunks"),
        F.expr("count_if(last_success_at > finished_at) AS recovered"),
    )


def reconcile_with_shards(outcomes: DataFrame, files: DataFrame) -> DataFrame:
    """Classify each logged or stored shard as "lost", "unlogged", "mixed_models" or "ok"."""
    logged = outcomes.filter("success AND file_name IS NOT NULL").groupBy("file_name")
    logged = logged.agg(
        F.expr("count(DISTINCT run_id) AS n_runs"),
        F.expr("count(DISTINCT model) AS n_models"),
        F.expr("max(finished_at) AS last_claimed_at"),
    )
    stored = filter_shard_files(files).selectExpr("file_name", "true AS is_stored")
    return logged.join(stored, "file_name", "full").selectExpr(
        "file_name",
        """CASE WHEN is_stored IS NULL THEN 'lost'
                WHEN n_runs IS NULL THEN 'unlogged'
                WHEN n_models > 1 THEN 'mixed_models'
                ELSE 'ok' END AS status""",
        "coalesce(n_runs, 0) AS n_runs",
        "coalesce(n_models, 0) AS n_models",
        "last_claimed_at",
    )


def aggregate_hourly_progress(outcomes: DataFrame) -> DataFrame:
    """Return progress metrics per UTC hour, model and dimension. Supports streaming input."""
    hour = floor_timestamp("finished_at", 3600).alias("hour_start")
    grouped = outcomes.dropDuplicates(["outcome_id"]).groupBy(hour, "model", "dim")
    metrics = grouped.agg(*progress_aggregates())
    return metrics.withColumnRenamed("total_rows_processed", "rows_processed")


def aggregate_failure_windows(
    outcomes: DataFrame, gap_seconds: int = BURST_GAP_SECONDS
) -> DataFrame:
    """Aggregate each run's failures into tumbling windows of `gap_seconds`. Supports streaming.

    Failures in the same window always belong to the same burst, so `detect_failure_bursts` only
    needs these aggregates. Their count scales with a run's duration rather than its size.
    """
    failures = outcomes.filter("NOT success").dropDuplicates(["outcome_id"])
    return failures.groupBy(
        "run_id", floor_timestamp("finished_at", gap_seconds).alias("slot")
    ).agg(
        F.expr("min(finished_at) AS first_at"),
        F.expr("max(finished_at) AS last_at"),
        F.expr("count(*) AS failures"),
        F.expr("min(chunk_start) AS min_chunk_start"),
        F.expr("max(chunk_start) AS max_chunk_start"),
    )


def detect_failure_bursts(
    failure_windows: DataFrame, gap_seconds: int = BURST_GAP_SECONDS
) -> DataFrame:
    """Sessionize each run's windows into bursts of 2+ failures at most `gap_seconds` apart."""
    run_window = Window.partitionBy("run_id").orderBy("slot")
    gap_micros = F.unix_micros("first_at") - F.unix_micros(
        F.lag("last_at").over(run_window)
    )
    flagged = failure_windows.withColumn(
        "opens", gap_micros > gap_seconds * MICROS_PER_SECOND
    )
    sessionized = flagged.withColumn("burst", F.count_if("opens").over(run_window))
    bursts = sessionized.groupBy("run_id", "burst").agg(
        F.expr("min(first_at) AS first_at"),
        F.expr("max(last_at) AS last_at"),
        F.expr("sum(failures) AS failures"),
        F.expr("min(min_chunk_start) AS min_chunk_start"),
        F.expr("max(max_chunk_start) AS max_chunk_start"),
    )
    return bursts.filter("failures > 1").drop("burst")
