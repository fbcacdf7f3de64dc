"""Tests for the embedding and publishing jobs: model requests, stored output and resumption."""

import json
import threading
import time
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from embedmill.jobs import embed
from embedmill.jobs.corpus import write_corpus
from embedmill.jobs.embed import (
    embed_corpus,
    embed_revision,
    isolate_rejected_rows,
    refresh_from_ledger,
    refresh_stale_chunks,
    retry_failed_chunks,
)
from embedmill.jobs.end_to_end import run_all_stages
from embedmill.jobs.hosted import embed_hosted
from embedmill.jobs.publish import IncompleteDataset, build_variants, publish_datasets
from embedmill.jobs.shards import rechunk_shards
from embedmill.models import OfflineService, Request, RetryPolicy, UnreliableModel
from embedmill.operators.edits import merge_edits
from embedmill.operators.embedding import Embedder
from embedmill.operators.ledger import failure_causes, pending_chunks, find_stale_shards
from embedmill.operators.shards import expected_shards, decode_shard_vectors
from embedmill.plans import embedding as plans
from embedmill.plans.sql_fragments import CHUNKED_ROWS, digest_vector
from embedmill.sources import versions
from embedmill.sources.reports import list_report_files
from embedmill.sources.shards import ShardFolder
from embedmill.sources.versions import list_committed_versions, read_table, write_table
from tests.comparing import assert_same_rows, run_sql
from tests.doubles import (
    RecordingModel,
    make_corpus,
    collect_tuples,
    get_expected_vector,
)

SHARD_NAMES = [
    "embedded_dim_4_0_50.npy",
    "embedded_dim_4_50_50.npy",
    "embedded_dim_4_100_30.npy",
]


@pytest.fixture
def model(tmp_path):
    return RecordingModel(tmp_path / "requests")


@pytest.fixture
def outage(tmp_path):
    """A model that always fails on the second chunk."""
    return RecordingModel(tmp_path / "requests in the outage", failing=(50,))


def reports(output):
    return [
        json.loads(path.read_text())
        for path in sorted(Path(output).glob("reports/*.json"))
    ]


def assert_expected_vectors(dataset, n_rows=130, dim=4):
    rows = dataset.collect()
    assert len({row.pos for row in rows}) == len(rows) == n_rows
    assert all(
        row.embedding == get_expected_vector(f"{row.title} {row.text}", dim)
        for row in rows
    )


def test_failed_chunk_is_reported_and_rerun_retries_only_that_chunk(
    spark, output, model, outage
):
    embed_corpus(make_corpus(spark), output, outage.embedder(), [4])
    assert outage.logged("start") == [0, 50, 50, 50, 100]
    assert np.load(Path(output, SHARD_NAMES[2]))[29].tolist() == get_expected_vector(
        "title129 text129", 4
    )
    mtimes = {path: path.stat().st_mtime_ns for path in Path(output).glob("*.npy")}
    assert {path.name for path in mtimes} == {SHARD_NAMES[0], SHARD_NAMES[2]}

    run = embed_corpus(make_corpus(spark), output, model.embedder(), [4])
    assert model.logged("start") == [50]
    assert collect_tuples(run.outcomes, "status") == [
        ("embedded",),
        ("skipped",),
        ("skipped",),
    ]
    assert mtimes == {path: path.stat().st_mtime_ns for path in mtimes}
    first_report, second_report = reports(output)
    assert first_report["embedding_dimension"] == 4
    assert first_report["failed_chunks"] == [
        {"success": False, "rows": 0, "chunk_start": 50, "error": "made-up outage"}
    ]
    assert [
        list(report["summary"].values()) for report in (first_report, second_report)
    ] == [[2, 1, 80], [3, 0, 130]]
    assert [
        entry["filename"] for entry in second_report["successful_chunks"]
    ] == SHARD_NAMES


def test_task_retry_does_not_resend_completed_chunks(spark, output, model):
    crashing_embedder = replace(model, fatal=(90,)).embedder(
        chunk_size=10, concurrency=1
    )
    run = embed_corpus(
        make_corpus(spark), output, crashing_embedder, [4], carry=["title", "text"]
    )
    assert model.logged("start") == list(range(0, 130, 10))
    assert collect_tuples(run.outcomes.select("status", "attempts").distinct()) == [
        ("embedded", 1)
    ]
    assert_expected_vectors(run.rows())


def test_task_retry_preserves_shard_attempt_counts(spark, output, model):
    flaky_model = UnreliableModel(replace(model, fatal=(50,)), chunk_size=10)
    embedder = Embedder(
        flaky_model, chunk_size=10, concurrency=1, retry=RetryPolicy(sleep=False)
    )
    run = embed_corpus(make_corpus(spark), output, embedder, [4])
    expected = [(start, min(3, start // 10 % 5 + 1)) for start in range(0, 130, 10)]
    assert collect_tuples(run.outcomes, "chunk_start", "attempts") == expected


def test_interrupted_run_keeps_ledger_of_completed_waves(
    spark, monkeypatch, output, model
):
    monkeypatch.setattr(embed, "CHUNKS_PER_TASK", 2)
    job_args = make_corpus(spark), output, model.embedder(chunk_size=10, concurrency=2)
    original_waves = embed._waves

    def interrupt_after_first_wave(*args):
        yield next(original_waves(*args))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(embed, "_waves", interrupt_after_first_wave)
        embed_corpus(*job_args, [4])
    changed_df = job_args[0].replace("text37", "other")
    ledger = ShardFolder(spark, output).ledger()
    assert collect_tuples(ledger, "chunk_start") == [(0,), (10,), (20,), (30,)]
    assert collect_tuples(find_stale_shards(changed_df, ledger, 10), "chunk_start") == [
        (30,)
    ]

    run = embed_corpus(*job_args, [4])
    assert len(list_committed_versions(spark, f"{output}/ledger")) == 1 + 4
    assert model.logged("start") == [*range(0, 130, 10)] and run.outcomes.count() == 13


def test_request_timeout_fails_only_affected_chunk(spark, output, model):
    embedder = replace(model, hanging=(50,)).embedder(retry=RetryPolicy(time_limit=1))
    outcomes = embed_corpus(make_corpus(spark), output, embedder, [4]).outcomes
    assert collect_tuples(outcomes, "chunk_start", "error") == [
        (0, None),
        (50, "Request timed out."),
        (100, None),
    ]


def test_hanging_calls_do_not_exceed_concurrency_limit(
    spark, monkeypatch, tmp_path, output
):
    class HangingModel:
        name = "m1"

        def embed(self, request):
            start = time.time()
            try:
                threading.Event().wait()
            finally:
                (tmp_path / f"call {request.start}").write_text(
                    json.dumps([start, time.time()])
                )

    monkeypatch.setattr(embed, "CHUNKS_PER_TASK", 3)
    embedder = Embedder(
        HangingModel(), 10, concurrency=2, retry=RetryPolicy(time_limit=0.1)
    )
    outcomes = embed_corpus(make_corpus(spark, 120), output, embedder, [4]).outcomes
    assert collect_tuples(outcomes, "error") == [("Request timed out.",)] * 12
    calls = [json.loads(path.read_text()) for path in tmp_path.glob("call *")]
    assert len(calls) == 12
    assert max(sum(start <= ts < end for start, end in calls) for ts, _ in calls) <= 2


def test_each_wave_reads_only_its_own_files(spark, monkeypatch, tmp_path, model):
    monkeypatch.setattr(embed, "CHUNKS_PER_TASK", 2)
    corpus = write_table(make_corpus(spark).repartition(5), f"{tmp_path}/unordered")
    embedder = model.embedder(chunk_size=10, concurrency=2)
    input_files = []
    waves = embed._waves(corpus, expected_shards(corpus, [4], 10), embedder)
    for start, (wave_df, shards_df) in zip(range(0, 130, 40), waves, strict=True):
        input_files += wave_df.inputFiles()
        scanned_df = spark.read.parquet(*wave_df.inputFiles())
        assert (
            collect_tuples(scanned_df, "pos")
            == [(pos,) for pos in range(130)][start : start + 40]
        )
        assert shards_df.agg({"n_rows": "sum"}).first()[0] == scanned_df.count()
    assert len(set(input_files)) == len(input_files)


def test_folder_is_read_from_manifest_after_interrupted_run(
    spark, monkeypatch, output, model
):
    def get_file_names():
        return {
            name
            for (name,) in collect_tuples(
                ShardFolder(spark, output).files(), "file_name"
            )
        }

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        commit = versions.commit
        patch.setattr(
            versions,
            "commit",
            lambda *args: 1 / 0 if "/ledger" in args[1] else commit(*args),
        )
        embed_corpus(make_corpus(spark), output, model.embedder(), [4], nrows=100)
    Path(output, SHARD_NAMES[1]).unlink()
    Path(output, "embedded_dim_4_500_1.npy").touch()
    with monkeypatch.context() as patch:
        patch.delattr("embedmill.sources.shards.list_files")
        embed_corpus(make_corpus(spark), output, model.embedder(), [4], skiprows=100)
        assert get_file_names() == {SHARD_NAMES[0], SHARD_NAMES[2]}

    ShardFolder(spark, output).take_inventory()
    monkeypatch.delattr("embedmill.sources.shards.list_files")
    assert get_file_names() == {
        path.name for path in Path(output).iterdir() if path.is_file()
    }


def test_detects_shards_copied_in_after_run(spark, monkeypatch, output, model):
    def add_external_shard(start):
        np.save(Path(output, f"embedded_dim_4_{start}_1.npy"), np.ones((1, 4)))

    def count_shards():
        return (
            ShardFolder(spark, output).files().filter("file_name LIKE '%.npy'").count()
        )

    corpus = make_corpus(spark)
    job_args = (output, model.embedder(), [4])
    embed_corpus(corpus, *job_args, nrows=100)
    add_external_shard(500)
    assert count_shards() == 3

    # Later runs add the copied shards to the manifest, so subsequent reads need no file listing.
    embed_corpus(corpus, *job_args)
    assert count_shards() == 4
    add_external_shard(600)
    embed_revision(
        corpus, spark.range(1).toDF("chunk_start"), *job_args, revision="again"
    )
    monkeypatch.delattr("embedmill.sources.shards.list_files")
    assert count_shards() == 5


def test_resumes_folder_with_custom_shard_prefix(spark, tmp_path, output, model):
    Path(output).mkdir()
    first_chunk = [get_expected_vector(f"title{n} text{n}", 4) for n in range(50)]
    np.save(Path(output, "embedded_wiki_dim_4_0_50.npy"), first_chunk)
    embed_corpus(
        make_corpus(spark), output, model.embedder(), [4], shard_prefix="embedded_wiki"
    )
    assert model.logged("start") == [50, 100]
    successful_chunks = reports(output)[0]["successful_chunks"]
    assert all(Path(output, entry["filename"]).exists() for entry in successful_chunks)
    result = publish_datasets(
        make_corpus(spark), ShardFolder(spark, output), str(tmp_path), "m1"
    )
    assert_expected_vectors(result.datasets[4])


def test_concurrency_limits_number_of_request_tasks(spark, output, model):
    embed_corpus(
        make_corpus(spark), output, model.embedder(chunk_size=5, concurrency=2), [4]
    )
    assert set(model.logged("task")) == {0, 1}


def test_skips_out_of_range_rows_and_archived_chunks(spark, output, model):
    archived_df = spark.createDataFrame([(SHARD_NAMES[1],)], "file_name string")
    options = {"skiprows": 30, "nrows": 72, "archived": archived_df}
    embed_corpus(make_corpus(spark), output, model.embedder(), [4], **options)
    assert model.logged("inputs") == [["title100 text100", "title101 text101"]]


def test_resume_and_publish_reject_model_mismatch(spark, output, model):
    run = embed_corpus(make_corpus(spark, 1), output, model.embedder(), [4])
    with pytest.raises(ValueError, match="m2"):
        publish_datasets(make_corpus(spark, 1), run.shards, output, "m2")
    with pytest.raises(ValueError, match="m2"):
        embed_corpus(
            make_corpus(spark), output, replace(model, name="m2").embedder(), [4]
        )


def test_retry_mode_uses_only_latest_report(spark, output, model, outage):
    def retry():
        report_files = list_report_files(spark, f"{output}/reports")
        retry_failed_chunks(
            make_corpus(spark), report_files, output, model.embedder(), 4
        )

    embed_corpus(make_corpus(spark), output, outage.embedder(), [4], nrows=100)
    retry()
    assert model.logged("start") == [50]

    Path(output, SHARD_NAMES[1]).unlink()
    retry()
    Path(output, "reports", "progress_report_dim_4_29990101_000000.json").touch()
    retry()
    assert model.logged("start") == [50]
    assert read_table(spark, f"{output}/unreadable_reports").count() == 1


def test_bisection_does_not_resend_accepted_rows(spark, output, model):
    corpus = make_corpus(spark, 7).replace("text5", "x" * 99)
    embedder = replace(model, max_length=50).embedder(retry=RetryPolicy(attempts=1))
    result_df = isolate_rejected_rows(corpus, output, embedder, 4)
    assert sorted(map(len, model.logged("inputs"))) == [1, 1, 1, 2, 3, 4, 7]
    assert collect_tuples(result_df.filter("refused"), "pos", "error") == [
        (5, "Error code: 400 - input too long")
    ]


def test_publish_reports_all_problems_and_skips_only_affected_dimension(
    spark, tmp_path, output, model
):
    corpus = make_corpus(spark)
    publish_dir = tmp_path / "published"
    shards = embed_corpus(corpus, output, model.embedder(), [2, 4]).shards
    Path(output, SHARD_NAMES[0]).rename(Path(output, f"{SHARD_NAMES[0]}.tmp"))
    Path(output, SHARD_NAMES[2]).write_bytes(
        Path(output, SHARD_NAMES[2]).read_bytes()[:-1]
    )
    result = publish_datasets(corpus, shards, str(publish_dir), "m1")
    assert collect_tuples(result.problems, "chunk_start", "status") == [
        (0, "missing"),
        (100, "truncated"),
    ]
    assert {path.name for path in publish_dir.iterdir()} == {"corpus-m1-2d", "problems"}
    assert collect_tuples(
        read_table(spark, str(publish_dir / "problems"))
    ) == collect_tuples(result.problems)
    assert_expected_vectors(result.datasets[2], dim=2)
    files = sorted(result.datasets[2].inputFiles())
    assert [
        row.pos for file in files for row in spark.read.parquet(file).collect()
    ] == [*range(130)]


def test_adding_dimension_does_not_rebuild_completed_dimensions(spark, output, model):
    build_variants(make_corpus(spark), output, model.embedder(), [2])
    datasets = build_variants(make_corpus(spark), output, model.embedder(), [2, 4])
    assert model.logged("dim") == [2, 2, 2, 4, 4, 4]
    assert len(list_committed_versions(spark, f"{output}/corpus-m1-2d")) == 1
    assert_expected_vectors(datasets[4])


def test_refresh_replaces_stale_chunks_atomically(
    spark, tmp_path, output, model, outage
):
    corpus = make_corpus(spark)
    # The last chunk has one delete and one insert, so its shard name is unchanged.
    edits = spark.sql("""SELECT *, timestamp_seconds(0) AS edited_at FROM VALUES
               (1, 'e1', 'title1', 'text1', false), (2, 'e60', 'new', 'words', false),
               (3, 'e100', NULL, NULL, true), (4, 'new', 'new', 'entity', false)
               AS t(edit_id, _id, title, text, deleted)""")
    options = {"revision": "monday", "first_free": 130}
    embed_corpus(corpus, output, RecordingModel(tmp_path / "first run").embedder(), [4])
    refresh_stale_chunks(corpus, edits, output, outage.embedder(), [4], **options)
    assert list_committed_versions(spark, f"{output}/revisions") == []
    refresh_stale_chunks(corpus, edits, output, model.embedder(), [4], **options)
    assert (set(outage.logged("start")), model.logged("start")) == ({50, 100}, [50])

    edited_df = merge_edits(corpus, edits)
    shards = ShardFolder(spark, output)
    result = publish_datasets(edited_df, shards, str(tmp_path / "published"), "m1")
    assert_expected_vectors(result.datasets[4])


@pytest.mark.parametrize("source", ["edits", "ledger"])
def test_refresh_after_deletes_keeps_vectors_aligned_with_positions(
    spark, tmp_path, output, model, source
):
    deleted = [3, *range(50, 100)]
    corpus = make_corpus(spark)
    job_args = (output, model.embedder(), [4])
    edits = corpus.filter(corpus.pos.isin(deleted)).selectExpr(
        "pos AS edit_id",
        "* EXCEPT (pos)",
        "true AS deleted",
        "timestamp_seconds(0) AS edited_at",
    )
    edited_df = corpus.filter(~corpus.pos.isin(deleted))
    shards = embed_corpus(corpus, *job_args).shards
    if source == "edits":
        refresh_stale_chunks(
            corpus, edits, *job_args, revision="deletes", first_free=130
        )
    else:
        refresh_from_ledger(edited_df, *job_args, revision="deletes")
    assert refresh_from_ledger(
        edited_df, *job_args, revision="again"
    ).outcomes.isEmpty()
    assert model.logged("start") == [0, 0, 50, 100]
    assert np.load(Path(output, "revisions/deletes/embedded_dim_4_0_49.npy")).shape == (
        49,
        4,
    )

    expected = [
        (n, get_expected_vector(f"title{n} text{n}", 4))
        for n in range(130)
        if n not in deleted
    ]
    rechunk_shards(shards, f"{tmp_path}/regridded")
    for folder in (shards, ShardFolder(spark, f"{tmp_path}/regridded")):
        assert (
            collect_tuples(decode_shard_vectors(folder.files()), "pos", "embedding")
            == expected
        )
    published_df = publish_datasets(
        edited_df, shards, f"{tmp_path}/published", "m1"
    ).datasets[4]
    assert collect_tuples(published_df, "pos", "embedding") == expected


def test_adding_dimension_rejects_corpus_mismatch(spark, output, model):
    build_variants(make_corpus(spark, 50), output, model.embedder(), [2])
    for changed_df in (
        make_corpus(spark, 100),
        make_corpus(spark, 50).replace("text7", "other"),
    ):
        for dims in ([2, 4], [4]):
            with pytest.raises(ValueError, match="another corpus"):
                build_variants(changed_df, output, model.embedder(), dims)
    assert model.logged("dim") == [2]


def test_publishing_changed_corpus_requires_all_dimensions(
    spark, tmp_path, output, model
):
    build_variants(make_corpus(spark, 50), output, model.embedder(), [2])
    (fingerprint_path,) = Path(output).glob("corpus-m1-2d/*/_corpus_fingerprint")
    fingerprint_path.unlink()
    larger_corpus = make_corpus(spark, 60)
    shards = embed_corpus(
        larger_corpus, f"{tmp_path}/shards", model.embedder(), [2, 4]
    ).shards
    with pytest.raises(ValueError, match="another corpus"):
        publish_datasets(larger_corpus, shards, output, "m1", [4])
    datasets = publish_datasets(larger_corpus, shards, output, "m1").datasets
    assert [df.count() for df in datasets.values()] == [60, 60]


def test_changed_text_blocks_publishing_until_chunk_is_refreshed(
    spark, tmp_path, output, model
):
    initial_embedder = RecordingModel(tmp_path / "first run").embedder()
    shards = embed_corpus(make_corpus(spark), output, initial_embedder, [4]).shards
    changed_df = make_corpus(spark).replace("text77", "other")
    publish_dir = str(tmp_path / "published")
    embed_corpus(changed_df, output, model.embedder(), [4])
    result = publish_datasets(changed_df, shards, publish_dir, "m1")
    assert collect_tuples(result.problems, "chunk_start", "status") == [(50, "stale")]
    assert not result.datasets

    refresh_from_ledger(changed_df, output, model.embedder(), [4], revision="tuesday")
    assert model.logged("start") == [50]
    assert_expected_vectors(
        publish_datasets(changed_df, shards, publish_dir, "m1").datasets[4]
    )


def test_first_run_sets_staleness_baseline_for_external_shard(spark, output, model):
    Path(output).mkdir()
    np.save(Path(output, SHARD_NAMES[0]), np.ones((50, 4)))
    corpus = make_corpus(spark, 50)
    changed_df = make_corpus(spark, 50).replace("text7", "other")
    for corpus_version in (corpus, changed_df):
        ledger = embed_corpus(
            corpus_version, output, model.embedder(), [4]
        ).shards.ledger()
    assert find_stale_shards(corpus, ledger).isEmpty()
    assert collect_tuples(find_stale_shards(changed_df, ledger), "file_name") == [
        (SHARD_NAMES[0],)
    ]


def test_job_ledger_is_compatible_with_ledger_operators(spark, output, model, outage):
    corpus = make_corpus(spark)
    shards = embed_corpus(corpus, output, outage.embedder(), [4]).shards
    assert collect_tuples(pending_chunks(corpus, shards.ledger())) == [
        ("m1", 4, 50, 50, 1)
    ]
    embed_corpus(corpus, output, model.embedder(), [4])
    assert collect_tuples(failure_causes(shards.ledger()), "failures", "recovered") == [
        (1, 1)
    ]


def test_pipeline_resumed_after_outage_matches_clean_run(
    spark, tmp_path, output, model, outage
):
    snapshot = make_corpus(spark).selectExpr(
        "pos AS row_no", "'corpus' AS split_name", "* EXCEPT (pos)"
    )
    with pytest.raises(IncompleteDataset):
        run_all_stages(snapshot, output, outage.embedder(), 4, k=5)
    _, resumed = run_all_stages(snapshot, output, model.embedder(), 4, k=5)
    _, rerun = run_all_stages(snapshot.limit(0), output, model.embedder(), 4, k=5)
    assert model.logged("start") == [50] and rerun == resumed
    with pytest.raises(ValueError, match="was begun with"):
        run_all_stages(snapshot, output, model.embedder(), 4, k=6)

    _, clean = run_all_stages(
        snapshot, str(tmp_path / "clean"), model.embedder(), 4, k=5
    )
    assert collect_tuples(resumed.ranked_neighbors()) == collect_tuples(
        clean.ranked_neighbors()
    )


def test_resume_after_completed_stage_rejects_different_settings(spark, output, model):
    snapshot = make_corpus(spark).selectExpr(
        "pos AS row_no", "'corpus' AS split_name", "*"
    )
    write_corpus(snapshot, f"{output}/corpus", limit=20)
    with pytest.raises(ValueError, match="was begun with"):
        run_all_stages(snapshot, output, model.embedder(), 4, limit=30)


def test_embed_with_retry_matches_simulated_failure_cycle(spark, awkward_tables):
    expected_sql = f"""
        SELECT chunk_start, least(3, chunk_start // 50 % 5 + 1)::INT AS attempts,
               chunk_start // 50 % 5 < 3 AS success, IF(success, count(*), 0) AS n_rows,
               IF(success, sum(list_sum({digest_vector(8)})), NULL) AS element_sum
        FROM ({CHUNKED_ROWS}) GROUP BY chunk_start
    """
    result = plans.embed_with_retry(spark, awkward_tables)
    assert_same_rows(
        result.drop("error", "wait_seconds").toArrow(),
        run_sql(expected_sql, awkward_tables),
    )
    for row in result.collect():
        min_wait, max_wait = {1: (0, 0), 2: (1, 2), 3: (3, 5)}[row.attempts]
        assert (
            min_wait <= row.wait_seconds <= max_wait
            and (row.error is None) == row.success
        )


def test_hosted_model_embeds_all_accepted_chunks(spark, awkward_tables):
    expected_sql = f"""
        SELECT DISTINCT chunk_start, n_rows, IF(refused, 'failed', 'embedded') AS status,
               IF(refused, 'Error code: 400 - input too long', NULL) AS error
        FROM ({CHUNKED_ROWS})
    """
    result = plans.embed_with_hosted_model(spark, awkward_tables)
    outcomes = result.select("chunk_start", "n_rows", "status", "error").toArrow()
    assert_same_rows(outcomes, run_sql(expected_sql, awkward_tables))
    assert collect_tuples(result.select("rehearsal").distinct()) == [(True,)]


def test_hosted_vectors_are_stored_as_float32_and_round_trip(spark, output):
    embed_hosted(
        make_corpus(spark), output, "m1", rehearse=True, dim=256, concurrency=2
    )
    sizes = [path.stat().st_size for path in Path(output).glob("*.npy")]
    assert len(sizes) == 3 and sum(sizes) == 130 * 256 * 4 + 3 * 128
    request = Request([f"title{pos} text{pos}" for pos in range(130)], 256)
    expected = [
        vector.tolist() for vector in OfflineService().model("m1").embed(request)
    ]
    stored_df = decode_shard_vectors(ShardFolder(spark, output).files())
    assert collect_tuples(stored_df, "pos", "embedding") == list(enumerate(expected))


def test_missing_url_raises_and_dry_run_cannot_be_published(spark, tmp_path, output):
    with pytest.raises(ValueError, match="URL"):
        embed_hosted(make_corpus(spark), output, "m1")
    embed_hosted(make_corpus(spark), output, "m1", rehearse=True, dim=4, concurrency=2)
    with pytest.raises(ValueError, match="rehearsal"):
        publish_datasets(
            make_corpus(spark), ShardFolder(spark, output), str(tmp_path), "m1"
        )
