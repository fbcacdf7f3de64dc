"""Tests for the query plan properties that determine how jobs scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrame

from embedmill.jobs import ground_truth
from embedmill.jobs.publish import attach_vectors
from embedmill.operators import joins
from embedmill.operators.chunks import (
    compute_chunk_fingerprints,
    build_request_batches,
    filter_row_range,
)
from embedmill.plans import get_all_queries
from embedmill.sizing import broadcast_if_small, is_marked_for_broadcast, get_conf_bytes
from embedmill.sources.bundles import Bundle
from embedmill.sources.incremental import KeyedTable
from embedmill.sources.shards import ShardFolder, ShardTable
from embedmill.sources.tables import load
from tests.comparing import assert_same_rows, run_sql, get_query_sql
from tests.doubles import get_executed_plan, count_scanned_rows

QUERIES = get_all_queries()


@pytest.fixture(scope="module")
def no_broadcasts(spark):
    """Return a session with auto-broadcast disabled, so small tables are planned like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.mark.parametrize(
    "name, unread",
    [
        ("missing_shards", "content|text"),
        ("pending_chunks", "text|error"),
        ("knn_cosine_join", "text"),
    ],
)
def test_unused_wide_columns_are_pruned(no_broadcasts, awkward_tables, name, unread):
    plan = get_executed_plan(QUERIES[name](no_broadcasts, awkward_tables))
    schemas = re.findall(r"ReadSchema: (.*)", plan)
    assert schemas and not any(re.search(unread, schema) for schema in schemas)


def test_row_range_is_pushed_down_and_batching_shuffles_once(
    no_broadcasts, awkward_tables
):
    df = filter_row_range(
        load(no_broadcasts, awkward_tables, "corpus_rows"), skiprows=30, nrows=100
    )
    plan = get_executed_plan(build_request_batches(df))
    assert "GreaterThanOrEqual(pos,50), LessThan(pos,130)" in plan
    assert plan.count("Exchange") == 1


def test_publishing_from_folder_does_not_shuffle_vectors(
    no_broadcasts, awkward_tables, output
):
    corpus_df = load(no_broadcasts, awkward_tables, "corpus_rows")
    plan = get_executed_plan(
        attach_vectors(corpus_df, ShardFolder(no_broadcasts, output), 4)
    )
    assert (
        plan.index("MapInArrow") < plan.index("Exchange")
        and plan.count("Exchange") == 1
    )


def test_publishing_from_table_pushes_down_dimension_and_shuffles_once(
    no_broadcasts, awkward_tables
):
    corpus_df, files_df = (
        load(no_broadcasts, awkward_tables, n) for n in ("corpus_rows", "shard_files")
    )
    plan = get_executed_plan(attach_vectors(corpus_df, ShardTable(files_df), 4))
    assert (
        "StringStartsWith(file_name,embedded_dim_4_)" in plan
        and plan.count("Exchange") == 1
    )


def test_ground_truth_validates_vectors_once(
    spark, monkeypatch, awkward_tables, output
):
    def record_plans(func):
        def wrapper(*args, **kwargs):
            dfs = [
                arg for arg in (*args, *kwargs.values()) if isinstance(arg, DataFrame)
            ]
            plans.extend(
                df._jdf.queryExecution().optimizedPlan().toString() for df in dfs
            )
            return func(*args, **kwargs)

        return wrapper

    plans = []
    dataset_df = load(spark, awkward_tables, "dataset_rows")
    for target, name in [
        (ground_truth, "materialize"),
        (Bundle, "add"),
        (Bundle, "add_parts"),
    ]:
        monkeypatch.setattr(target, name, record_plans(getattr(target, name)))
    bundle = ground_truth.build_ground_truth(dataset_df, output, 128)
    assert len(plans) > 4 and sum("array_max(embedding" in plan for plan in plans) == 1
    row_counts = [bundle.part(name).count() for name in ("train", "test", "quarantine")]
    assert min(row_counts) > 0 and sum(row_counts) == dataset_df.count()


def test_fingerprinting_does_not_shuffle_text(no_broadcasts, awkward_tables):
    plan = get_executed_plan(
        compute_chunk_fingerprints(load(no_broadcasts, awkward_tables, "corpus_rows"))
    )
    assert plan.index("Exchange") < plan.index("partial_bit_xor")


def test_small_lookup_scans_small_fraction_of_large_table(spark, output):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    table = KeyedTable(session, output, "key string, id bigint", ["key"])
    df = session.range(0, 100_000, 1, 100).selectExpr("md5(string(id)) AS key", "id")
    table.upsert(df)
    matched_df = table.read(df.filter("id < 3000 AND id % 100 = 0").select("key"))
    assert matched_df.count() == 30 and count_scanned_rows(matched_df) <= 4000


def test_only_tables_below_size_threshold_get_broadcast_hint(spark, monkeypatch):
    monkeypatch.setattr("embedmill.sizing.BROADCAST_BYTES", 1000)
    dfs = [
        spark.range(10),
        spark.range(100),
        spark.sql("SELECT repeat('x', 1000) AS key"),
    ]
    has_hint = [is_marked_for_broadcast(broadcast_if_small(df)) for df in dfs]
    assert has_hint == [True, False, False]


@pytest.mark.parametrize(
    "value, n_bytes", [("-1", -1), ("700b", 700), ("64k", 64 << 10), ("10MB", 10 << 20)]
)
def test_parses_broadcast_threshold_in_any_unit(spark, value, n_bytes):
    session = spark.newSession()
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    session.conf.set(conf_key, value)
    assert get_conf_bytes(session, conf_key) == n_bytes


def test_failure_sample_applies_per_run_limit_before_shuffle(
    no_broadcasts, awkward_tables
):
    plan = get_executed_plan(QUERIES["failure_sample"](no_broadcasts, awkward_tables))
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "dataset_release_history",
        "embed_distinct_inputs",
        "failure_causes",
        "ground_truth",
        "merge_corpus_edits",
        "refresh_stale_chunks",
        "rescore_search_hits",
        "search_recall",
        "split_leakage",
    ],
)
def test_results_match_sql_without_broadcast_joins(
    no_broadcasts, monkeypatch, awkward_tables, name
):
    monkeypatch.setattr(joins, "SKEW_MATTERS_BYTES", 0)
    monkeypatch.setattr("embedmill.sizing.BROADCAST_BYTES", 0)
    monkeypatch.setattr("embedmill.search.pairing.QUERY_BLOCK_ROWS", 8)
    monkeypatch.setattr("embedmill.search.pairing.MAX_PASSES", 0)
    result_df = QUERIES[name](no_broadcasts, awkward_tables)
    assert_same_rows(
        result_df.toArrow(), run_sql(get_query_sql(QUERIES[name]), awkward_tables)
    )
    assert not re.search("Broadcast|Cartesian", get_executed_plan(result_df))
