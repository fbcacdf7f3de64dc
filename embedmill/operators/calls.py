"""Analytics over model call traces, which have one row per attempt.

Calls may be delivered more than once; rows with the same `call_id` are always counted once. Replies
are reduced to a verdict before any shuffle, unless their vectors are needed in the output.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedmill.functions.clock import utc_date
from embedmill.models import RetryPolicy
from embedmill.operators.ordering import add_row_numbers
from embedmill.scratch import materialize

REQUEST_KEY = ("run_id", "model", "dim", "chunk_start")


def validate_replies(calls: DataFrame) -> DataFrame:
    """Validate each call's reply, adding `n_vectors`, `bad_vectors` and `verdict`."""
    with_counts = calls.selectExpr(
        "*",
        "array_size(reply) AS n_vectors",
        "array_size(filter(reply, e -> NOT array_size(e.embedding) <=> dim)) AS bad_vectors",
    )
    return with_counts.selectExpr(
        "*",
        """CASE WHEN error IS NOT NULL THEN 'error'
                WHEN reply IS NULL THEN 'no_reply'
                WHEN bad_vectors > 0 THEN 'wrong_length'
                WHEN n_vectors != n_inputs THEN 'wrong_count'
                ELSE 'ok' END AS verdict""",
    )


def get_reply_verdicts(calls: DataFrame) -> DataFrame:
    """Return the verdict and vector counts for each distinct call."""
    columns = [
        "call_id",
        "run_id",
        "chunk_start",
        "attempt",
        "n_vectors",
        "bad_vectors",
        "verdict",
    ]
    return validate_replies(calls).select(columns).distinct()


def recover_vectors(calls: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return the earliest valid vector per model, dimension and position, with the row's `_id`."""
    valid_calls = validate_replies(calls).filter("verdict = 'ok'")
    vectors = valid_calls.selectExpr(
        "model",
        "dim",
        "chunk_start",
        "sent_at",
        "call_id",
        "posexplode(reply.embedding) AS (i, embedding)",
    )
    earliest = vectors.groupBy("model", "dim", F.expr("chunk_start + i AS pos")).agg(
        F.expr("min_by(struct(call_id, embedding), struct(sent_at, call_id)) AS first")
    )
    return earliest.join(corpus.select("pos", "_id"), "pos", "left").select(
        "model", "dim", "pos", "first.call_id", "_id", "first.embedding"
    )


def audit_backoff(calls: DataFrame, policy: RetryPolicy = RetryPolicy()) -> DataFrame:
    """Check the backoff before each retry against the retry policy.

    The previous call is found by a self-join on row number rather than with `lag`, which would put
    all the calls of a runaway retry loop into one task.
    """
    columns = [*REQUEST_KEY, "call_id", "attempt", "sent_at", "latency_ms"]
    deduplicated = materialize(calls.select(columns).distinct())
    numbered = add_row_numbers(
        deduplicated, ["sent_at", "call_id"], "turn", group_by=REQUEST_KEY
    )
    previous_calls = numbered.selectExpr(
        *REQUEST_KEY,
        "turn + 1 AS turn",
        "try_add(attempt, 1) AS attempt",
        "struct(call_id, sent_at, latency_ms) AS previous",
    )
    join_keys = [*REQUEST_KEY, "turn", "attempt"]
    retries = numbered.filter("attempt > 1").join(previous_calls, join_keys, "left")
    waits = retries.selectExpr(
        "call_id",
        "attempt",
        "previous.call_id AS previous_call_id",
        """(unix_micros(sent_at) - unix_micros(previous.sent_at)) DIV 1000
               - previous.latency_ms AS wait_ms""",
    )
    wait_ms = F.col("wait_ms")
    min_wait_ms = F.expr("1000 * power(2, attempt - 2)")
    verdict = (
        F.when(F.col("attempt") > policy.attempts, "over_budget")
        .when(wait_ms.isNull(), "unknown")
        .when(wait_ms < min_wait_ms, "early")
        .when(wait_ms > min_wait_ms + 1000, "late")
        .otherwise("ok")
    )
    return waits.withColumn("verdict", verdict)


def aggregate_daily_usage(calls: DataFrame) -> DataFrame:
    """Aggregate total, failed and repeated token usage by UTC day, model and dimension.

    Only a chunk's first successful call, across all runs and days, counts as useful.
    """
    group_keys = ["day", "model", "dim"]
    billed = validate_replies(calls).selectExpr(
        "call_id",
        "model",
        "dim",
        "chunk_start",
        "n_inputs",
        "sent_at",
        "coalesce(tokens, 0) AS tokens",
        "verdict = 'ok' AS good",
    )
    billed = materialize(billed.distinct().withColumn("day", utc_date("sent_at")))
    totals = billed.groupBy(group_keys).agg(
        F.expr("count(*) AS calls"),
        F.expr("sum(tokens) AS tokens"),
        F.expr("sum(IF(good, 0, tokens)) AS failed_tokens"),
    )
    by_chunk = billed.filter("good").groupBy("model", "dim", "chunk_start", "n_inputs")
    useful = by_chunk.agg(
        F.expr("min_by(struct(day, tokens), struct(sent_at, call_id)) AS first")
    )
    useful = useful.groupBy("first.day", "model", "dim").agg(
        F.expr("sum(n_inputs) AS rows_embedded"),
        F.expr("sum(first.tokens) AS useful_tokens"),
    )
    return totals.join(useful, group_keys, "left").selectExpr(
        *group_keys,
        "calls",
        "coalesce(rows_embedded, 0) AS rows_embedded",
        "tokens",
        "failed_tokens",
        "tokens - failed_tokens - coalesce(useful_tokens, 0) AS repeated_tokens",
    )


def estimate_latency_quantiles(calls: DataFrame) -> DataFrame:
    """Estimate latency percentiles by model, dimension and outcome, using mergeable sketches."""
    latencies = calls.filter("latency_ms IS NOT NULL").selectExpr(
        "call_id", "model", "dim", "error IS NOT NULL AS errored", "latency_ms"
    )
    quantiles = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99])
    grouped = latencies.distinct().groupBy("model", "dim", "errored")
    return grouped.agg(
        F.count("*").alias("calls"),
        quantiles[0].alias("p50_ms"),
        quantiles[1].alias("p90_ms"),
        quantiles[2].alias("p99_ms"),
        F.max("latency_ms").alias("max_ms"),
    )
