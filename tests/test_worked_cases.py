"""Hand-computed boundary cases for model call and chunk outcome analyses, with synthetic errors."""

from datetime import UTC, date, datetime, timedelta

from embedmill.operators.calls import (
    audit_backoff,
    aggregate_daily_usage,
    get_reply_verdicts,
)
from embedmill.operators.ledger import (
    detect_failure_bursts,
    failure_causes,
    aggregate_failure_windows,
    get_first_failures,
)
from embedmill.sources.tables import SCHEMAS
from tests.doubles import collect_tuples

MIDNIGHT = datetime(2025, 3, 10, tzinfo=UTC)
VECTOR_DEFAULTS = {"embedding": [1.0, None]}
CALL_DEFAULTS = {
    "run_id": 1,
    "model": "m1",
    "dim": 2,
    "chunk_start": 0,
    "n_inputs": 2,
    "attempt": 1,
}
FAILURE_DEFAULTS = {
    "run_id": 1,
    "model": "m1",
    "dim": 2,
    "chunk_start": 0,
    "success": False,
    "n_rows": 0,
}


def timestamp_at(seconds):
    return MIDNIGHT + timedelta(seconds=seconds)


def calls(spark, *overrides):
    """Build one call per override, successful by default, with IDs from 0 and duplicated rows."""
    defaults = {**CALL_DEFAULTS, "sent_at": MIDNIGHT, "reply": [VECTOR_DEFAULTS] * 2}
    rows = [
        {**defaults, "call_id": i, **override} for i, override in enumerate(overrides)
    ]
    return spark.createDataFrame(rows * 2, SCHEMAS["model_calls"])


def outcomes(spark, *overrides):
    """Build one outcome per override, failed by default, with IDs from 0 and duplicated rows."""
    defaults = {**FAILURE_DEFAULTS, "finished_at": MIDNIGHT}
    rows = [
        {**defaults, "outcome_id": i, **override}
        for i, override in enumerate(overrides)
    ]
    return spark.createDataFrame(rows * 2, SCHEMAS["chunk_outcomes"])


def test_reply_gets_first_matching_verdict(spark):
    cases = [
        ({}, (2, 0, "ok")),
        ({"error": ""}, (2, 0, "error")),
        ({"reply": None}, (None, None, "no_reply")),
        (
            {"reply": [None, {"embedding": None}, {"embedding": [1.0]}]},
            (3, 3, "wrong_length"),
        ),
        ({"reply": []}, (0, 0, "wrong_count")),
    ]
    verdicts = get_reply_verdicts(calls(spark, *(override for override, _ in cases)))
    assert [row[-3:] for row in collect_tuples(verdicts)] == [
        expected for _, expected in cases
    ]


def test_backoff_audit_uses_millisecond_precision(spark):
    # Keys are (attempt, seconds since the previous attempt started). That attempt took 100 ms.
    cases = {
        (2, 1.0999): (999, "early"),
        (2, 1.1): (1000, "ok"),
        (2, 2.1009): (2000, "ok"),
        (2, 2.101): (2001, "late"),
        (3, 2.099): (1999, "early"),
        (3, 3.1): (3000, "ok"),
        (4, 4.6): (4500, "over_budget"),
    }
    overrides = []
    for run_id, (attempt, seconds) in enumerate(cases):
        overrides.append({"run_id": run_id, "attempt": attempt - 1, "latency_ms": 100})
        overrides.append(
            {"run_id": run_id, "attempt": attempt, "sent_at": timestamp_at(seconds)}
        )
    overrides += [
        {"run_id": 99, "latency_ms": 0},
        {"run_id": 99, "attempt": 3, "sent_at": timestamp_at(2)},
    ]
    audited = audit_backoff(calls(spark, *overrides)).filter("call_id % 2 = 1")
    assert [row[-2:] for row in collect_tuples(audited)] == [
        *cases.values(),
        (None, "unknown"),
    ]


def test_chunk_counts_as_useful_only_on_day_of_first_valid_reply(spark):
    usage = aggregate_daily_usage(
        calls(
            spark,
            {"sent_at": timestamp_at(-2), "tokens": 1, "error": "busy"},
            {"sent_at": timestamp_at(-0.000001), "tokens": 10},
            {"run_id": 2, "tokens": 100},
            {"chunk_start": 50},
        )
    )
    assert collect_tuples(usage.drop("model", "dim")) == [
        (date(2025, 3, 9), 2, 2, 11, 1, 0),
        (date(2025, 3, 10), 2, 2, 100, 0, 100),
    ]


def test_burst_allows_gaps_of_at_most_one_minute(spark):
    overrides = [
        {"finished_at": timestamp_at(seconds)}
        for seconds in (59, 119, 179.000001, 239, 400)
    ]
    bursts = detect_failure_bursts(
        aggregate_failure_windows(outcomes(spark, *overrides))
    )
    durations = bursts.selectExpr(
        "unix_micros(last_at) - unix_micros(first_at) AS n", "failures"
    )
    assert collect_tuples(durations) == [(59_999_999, 2), (60_000_000, 2)]


def test_recovery_requires_strictly_later_success(spark):
    ledger = outcomes(
        spark,
        {"error": "Error code: 429 - slow down", "finished_at": timestamp_at(-1)},
        {"error": "Error code: 429"},
        {"error": "Error code: 42", "chunk_start": None},
        {"error": "", "finished_at": timestamp_at(1)},
        {"success": True},
    )
    causes = collect_tuples(
        failure_causes(ledger), "cause", "failures", "chunks", "recovered"
    )
    assert causes == [("429", 2, 1, 1), ("other", 1, 0, 0), ("unstated", 1, 1, 0)]


def test_first_five_failures_sort_null_chunk_start_last(spark):
    ledger = outcomes(
        spark, *({"chunk_start": start} for start in (None, 200, 50, 50, 0, 100))
    )
    sample = collect_tuples(
        get_first_failures(ledger), "rank", "outcome_id", "more_failures"
    )
    assert sample == [(1, 4, 1), (2, 2, 1), (3, 3, 1), (4, 5, 1), (5, 1, 1)]
