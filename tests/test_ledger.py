"""Tests for run reports, the chunk state table, and approximate call and corpus statistics."""

import json
from datetime import datetime

import numpy as np
import pytest

from embedmill.jobs.ledger import ChunkStateTable, scan_run_reports, write_run_reports
from embedmill.operators.reports import get_retry_status
from embedmill.plans.corpus import approximate_corpus_profile
from embedmill.plans.ledger import CHUNK_STATE_MERGE_SQL, call_latency_quantiles
from embedmill.plans.sql_fragments import CALLS
from embedmill.sources import reports
from embedmill.sources.tables import load
from embedmill.sources.versions import read_table
from tests.comparing import assert_same_rows, run_sql
from tests.doubles import to_local_path, collect_tuples


@pytest.fixture
def outcomes(spark, awkward_tables):
    return load(spark, awkward_tables, "chunk_outcomes")


def assert_near_quantile(estimate, values, quantile):
    values = np.array(values)
    assert estimate in values
    assert np.mean(values <= estimate) >= quantile - 0.01
    assert np.mean(values < estimate) <= quantile + 0.01


def test_writes_one_sorted_report_per_run(outcomes, output):
    summaries = write_run_reports(outcomes, output).collect()
    assert len({row.report_name for row in summaries}) < len(summaries)
    for row in summaries:
        report = json.loads((to_local_path(row.folder) / row.report_name).read_text())
        assert (
            f"{datetime.fromisoformat(report['timestamp']):%Y%m%d_%H%M%S}"
            in row.report_name
        )
        for name in ("successful_chunks", "failed_chunks"):
            starts = [entry["chunk_start"] for entry in report[name]]
            assert len(starts) == report["summary"][name] == row[name]
            assert starts == sorted(
                starts, key=lambda start: (start is None, start or 0)
            )


def test_large_report_is_written_as_single_complete_file(spark, output):
    outcomes_df = spark.range(100_010).selectExpr(
        "id AS outcome_id",
        "1L AS run_id",
        "'m1' AS model",
        "8 AS dim",
        "50 * id AS chunk_start",
        "id < 100005 AS success",
        "IF(success, 50L, 0L) AS n_rows",
        "1 AS attempts",
        "IF(success, 'shard', NULL) AS file_name",
        "IF(success, NULL, 'made up') AS error",
        "timestamp_seconds(0) AS finished_at",
    )
    (summary,) = write_run_reports(outcomes_df, output).collect()
    (path,) = to_local_path(summary.folder).iterdir()
    report = json.loads(path.read_text())
    succeeded, failed = (
        [entry["chunk_start"] for entry in report[name]] for name in reports.LIST_FIELDS
    )
    assert succeeded + failed == list(range(0, 50 * 100_010, 50)) and len(failed) == 5

    files = reports.list_report_files(spark, summary.folder)
    assert collect_tuples(get_retry_status(files), "status", "retry_starts") == [
        ("retry", failed)
    ]
    entries = scan_run_reports(files, f"{output}/bad")
    assert entries.select("success", "entry_no").distinct().count() == 100_010
    columns = ["success", "chunk_start", "n_rows", "error"]
    assert entries.select(columns).exceptAll(outcomes_df.select(columns)).isEmpty()


def test_unreadable_reports_are_quarantined(spark, awkward_tables, output):
    scan_run_reports(load(spark, awkward_tables, "run_reports"), output)
    assert collect_tuples(read_table(spark, output), "folder") == list(zip("bcdeij"))


def test_any_valid_json_object_is_a_readable_report(spark):
    # These edge-case and malformed report bodies are synthetic.
    expected = {
        '{"a": 1, "a": 2, "failed_chunks": [{"chunk_start": 50}]}': ("retry", [50], 0),
        '{"failed_chunks": [7, {"chunk_start": "50"}, {"chunk_start": 0.5}]}': (
            "retry",
            [],
            3,
        ),
        '{"summary": "none", "failed_chunks": null}': ("clean", [], 0),
        "{'failed_chunks': []}": ("corrupt", None, None),
        '{"failed_chunks": [],}': ("corrupt", None, None),
        '{"a": 1, "a": 2}, {}': ("corrupt", None, None),
    }
    format_path = "{}/progress_report_dim_8_20250309_000000.json".format
    files = [(format_path(index), body) for index, body in enumerate(expected)]
    status = get_retry_status(
        spark.createDataFrame(files, "file_path string, body string")
    )
    assert [row[-3:] for row in collect_tuples(status)] == list(expected.values())


def test_chunk_state_merge_is_idempotent_and_recovers_from_interruption(
    spark, monkeypatch, awkward_tables, outcomes, output
):
    table = ChunkStateTable(spark, output)
    early_df = outcomes.filter("outcome_id < 250")
    late_df = outcomes.filter("outcome_id > 150")
    table.merge(late_df)
    states_before = collect_tuples(table.states.read())
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("embedmill.jobs.ledger.chunk_states", lambda _: 1 / 0)
        table.merge(early_df)
    assert collect_tuples(table.states.read()) == states_before
    table.merge(early_df)
    table.merge(late_df)
    assert_same_rows(
        table.states.read().toArrow(), run_sql(CHUNK_STATE_MERGE_SQL, awkward_tables)
    )
    assert collect_tuples(table.quarantine.read()) == collect_tuples(
        outcomes.filter("chunk_start IS NULL").distinct()
    )


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_latency_quantiles_are_within_one_percent_rank_error(request, spark, tables):
    folder = request.getfixturevalue(tables)
    expected_sql = f"""
        SELECT model, dim, error IS NOT NULL AS errored, list(latency_ms) AS latencies
        FROM ({CALLS}) WHERE latency_ms IS NOT NULL GROUP BY ALL ORDER BY ALL
    """
    result = sorted(call_latency_quantiles(spark, folder).collect())
    for row, latencies in zip(
        result, run_sql(expected_sql, folder)["latencies"].to_pylist(), strict=True
    ):
        assert (row.calls, row.max_ms) == (len(latencies), max(latencies))
        for percentile in (50, 90, 99):
            assert_near_quantile(row[f"p{percentile}_ms"], latencies, percentile / 100)


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_corpus_profile_is_exact_or_within_error_bounds(request, spark, tables):
    folder = request.getfixturevalue(tables)
    expected_sql = """
        SELECT split_name, count(DISTINCT _id) AS ids, list(length(title || text) + 1) AS lengths
        FROM source_entities WHERE _id || title || text IS NOT NULL GROUP BY ALL ORDER BY ALL
    """
    result = sorted(approximate_corpus_profile(spark, folder).collect())
    for row, split in zip(
        result, run_sql(expected_sql, folder).to_pylist(), strict=True
    ):
        lengths = np.array(split["lengths"])
        assert row[1:5] == (
            len(lengths),
            -(-len(lengths) // 50),
            sum(lengths),
            sum(lengths > 8192),
        )
        assert row.distinct_ids == pytest.approx(split["ids"], rel=0.05, abs=2)
        assert_near_quantile(row.p50_length, lengths, 0.5)
        assert_near_quantile(row.p99_length, lengths, 0.99)
