"""Test that each streaming job gives the same result when a restart replays a micro-batch."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from embedmill.functions.text import build_model_input
from embedmill.jobs.embed import embed_corpus
from embedmill.models import DigestModel
from embedmill.operators.embedding import Embedder
from embedmill.plans import streams
from embedmill.sources.tables import SCHEMAS, load, table_path
from embedmill.streaming.deliveries import (
    replay_table,
    read_shard_stream,
    read_table_stream,
)
from embedmill.streaming.ledger import FailureBurstJob, RunProgressJob
from embedmill.streaming.search import IncrementalGroundTruthJob, QueryAnsweringJob
from embedmill.streaming.vectors import (
    CorpusEmbeddingJob,
    EditUpsertJob,
    ShardIngestJob,
)
from tests.comparing import assert_same_rows, run_sql, get_query_sql
from tests.doubles import (
    RecordingModel,
    make_corpus,
    collect_tuples,
    get_expected_vector,
)

EMBEDDER = Embedder(DigestModel())

# Maps each query to its source table and a job factory taking (session, tables dir, output dir).
JOBS = {
    streams.stream_embed_corpus: (
        "corpus_rows",
        lambda s, _, o: CorpusEmbeddingJob(s, o, EMBEDDER, 16),
    ),
    streams.stream_shard_ingest: ("shard_files", lambda s, _, o: ShardIngestJob(s, o)),
    streams.stream_edit_upsert: (
        "corpus_edits",
        lambda s, _, o: EditUpsertJob(s, o, EMBEDDER, 16),
    ),
    streams.stream_run_progress: (
        "chunk_outcomes",
        lambda s, _, o: RunProgressJob(s, o),
    ),
    streams.stream_failure_bursts: (
        "chunk_outcomes",
        lambda s, _, o: FailureBurstJob(s, o),
    ),
    streams.stream_ground_truth: (
        "dataset_rows",
        lambda s, tables, o: IncrementalGroundTruthJob(
            load(s, tables, "query_vectors"), o, 128
        ),
    ),
    streams.stream_query_search: (
        "query_vectors",
        lambda s, tables, o: QueryAnsweringJob(load(s, tables, "dataset_rows"), o, 128),
    ),
}


@pytest.mark.parametrize("query", JOBS)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, tmp_path, awkward_tables, output, query
):
    table_name, make_job = JOBS[query]
    table = pq.read_table(table_path(awkward_tables, table_name))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_and_process(rows, file_name):
        pq.write_table(rows, input_dir / file_name)
        job = make_job(spark, awkward_tables, output)
        return job.catch_up(
            read_table_stream(spark, str(input_dir), SCHEMAS[table_name])
        )

    write_and_process(table[len(table) // 2 :], "first.parquet")
    # Simulate a crash after the batch was written but before Spark committed it to the checkpoint.
    for commit_file in Path(output, "_checkpoint", "commits").iterdir():
        commit_file.unlink()
    result = write_and_process(table[: len(table) // 2], "second.parquet")

    expected = run_sql(get_query_sql(query), awkward_tables)
    assert_same_rows(result.select(expected.column_names).toArrow(), expected)


def test_request_size_is_capped_and_rejected_requests_lose_no_rows(
    spark, tmp_path, awkward_tables, output
):
    model = RecordingModel(tmp_path / "log", max_length=8192)
    corpus = load(spark, awkward_tables, "corpus_rows")
    dataset = CorpusEmbeddingJob(spark, output, model.embedder(), 4).catch_up(
        replay_table(corpus)
    )
    assert max(map(len, model.logged("inputs"))) == 50
    assert collect_tuples(dataset, "pos") == collect_tuples(corpus, "pos")
    states = dataset.selectExpr(
        "embedding IS NULL AS empty", "error IS NULL AS fine"
    ).distinct()
    assert collect_tuples(states) == [(False, True), (True, False)]
    too_long = corpus.filter(F.length(build_model_input()) > 8192)
    assert collect_tuples(dataset.filter("embedding IS NULL"), "pos") == collect_tuples(
        too_long, "pos"
    )


@pytest.mark.parametrize(
    "query", [streams.stream_embed_corpus, streams.stream_edit_upsert]
)
def test_pending_rows_are_embedded_after_outage(
    spark, tmp_path, awkward_tables, output, query
):
    table_name, make_job = JOBS[query]
    table = pq.read_table(table_path(awkward_tables, table_name))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = make_job(spark, awkward_tables, output)
    stream = read_table_stream(spark, str(input_dir), SCHEMAS[table_name])
    pq.write_table(table[: len(table) // 2], input_dir / "first.parquet")
    job.catch_up(stream)

    job.embedder = RecordingModel(tmp_path / "outage", failing=(0,)).embedder()
    pq.write_table(table[len(table) // 2 :], input_dir / "second.parquet")
    assert (
        job.catch_up(stream).filter("embedding IS NULL").isEmpty()
        and not job.pending().isEmpty()
    )

    job.embedder, expected = EMBEDDER, run_sql(get_query_sql(query), awkward_tables)
    assert_same_rows(
        job.catch_up(stream).select(expected.column_names).toArrow(), expected
    )
    assert job.pending().isEmpty()


def test_stale_and_duplicate_edits_are_not_embedded(
    spark, tmp_path, awkward_tables, output
):
    model = RecordingModel(tmp_path / "log")
    edits = load(spark, awkward_tables, "corpus_edits")
    job = EditUpsertJob(spark, output, model.embedder(), 4)
    job.merge(edits)
    job.merge(edits.filter("edit_id < 300"))
    assert sum(map(len, model.logged("inputs"))) == job.result().count()


def test_ingests_shard_directory_and_quarantines_corrupt_files(spark, tmp_path, output):
    shard_dir = tmp_path / "shards"
    embed_corpus(make_corpus(spark), str(shard_dir), EMBEDDER, [4])
    (shard_dir / "embedded_dim_4_900_1.npy").write_bytes(b"made-up damage")
    job = ShardIngestJob(spark, output)
    vectors = job.catch_up(read_shard_stream(spark, str(shard_dir), max_files=2))
    expected = [(n, get_expected_vector(f"title{n} text{n}", 4)) for n in range(130)]
    assert collect_tuples(vectors, "pos", "embedding") == expected
    assert collect_tuples(job.quarantine.read(), "status") == [("unreadable",)]


def test_progress_matches_ledger_written_by_embed_corpus(spark, tmp_path, output):
    embed_corpus(make_corpus(spark), f"{tmp_path}/shards", EMBEDDER, [4])
    ledger = read_table_stream(
        spark, f"{tmp_path}/shards/ledger", SCHEMAS["chunk_outcomes"]
    )
    hourly_progress = RunProgressJob(spark, output).catch_up(ledger, partitions=2)
    assert hourly_progress.agg(
        F.sum("successful_chunks"), F.sum("rows_processed")
    ).first() == (3, 130)


def test_every_query_is_answered_or_quarantined(spark, awkward_tables, output):
    queries = load(spark, awkward_tables, "query_vectors")
    job = QueryAnsweringJob(load(spark, awkward_tables, "dataset_rows"), output, 128)
    job.answer(queries, 0)
    answered = job.result().filter("rank = 1")
    quarantined = job.quarantine.read()
    assert not quarantined.isEmpty()
    processed_ids = answered.select("query_id").union(quarantined.select("query_id"))
    assert collect_tuples(processed_ids) == collect_tuples(queries, "query_id")
