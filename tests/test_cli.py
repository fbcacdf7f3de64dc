"""End-to-end tests that run CLI commands in the order a user would."""

import re
import subprocess
import sys
from pathlib import Path

import pytest

from embedmill.cli import main
from embedmill.functions.text import build_model_input
from embedmill.sources.bundles import Bundle
from embedmill.sources.tables import table_path
from embedmill.sources.versions import read_table
from tests.brute_force import make_vector_df
from tests.doubles import collect_tuples, get_expected_vector


@pytest.fixture
def run(spark, tmp_path, awkward_tables):
    """Return a CLI runner that expands `{out}` to a temp directory and `{tables}` to the input path."""
    return lambda command: main(
        command.format(out=tmp_path, tables=awkward_tables).split()
    )


def test_runs_four_pipeline_stages_in_sequence(spark, tmp_path, capsys, run):
    corpus_args = "--corpus {out}/corpus/csv --corpus-format csv --model m1"
    embed_cmd = f"embed {corpus_args} --stand-in --dim 4 --output {{out}}/shards"
    publish_cmd = f"publish {corpus_args} --shards {{out}}/shards --output {{out}}/sets"
    assert (
        run("prepare --source {tables}/source_entities.parquet --output {out}/corpus")
        == 0
    )
    assert run(f"{embed_cmd} --nrows 100") == 0
    assert run(publish_cmd) == 1
    assert "problems" in capsys.readouterr().err
    assert run(f"{embed_cmd} --skiprows 100") == 0
    assert run(publish_cmd) == 0
    search_args = "--max-vectors 90 --test-size 10 --k 3 --output {out}/truth"
    assert run(f"ground-truth --dataset {{out}}/sets/corpus-m1-4d {search_args}") == 0
    assert "80 train, 10 test" in capsys.readouterr().out
    assert Bundle.open(spark, f"{tmp_path}/truth").ranked_neighbors().count() == 30


def test_loads_model_from_factory(spark, tmp_path, run):
    model_args = "--factory embedmill.models:DigestModel --model m1 --dims 2"
    assert (
        run(
            f"variants --corpus {{tables}}/corpus_rows.parquet {model_args} --output {{out}}"
        )
        == 0
    )
    row = read_table(spark, f"{tmp_path}/corpus-m1-2d").filter("pos = 150").first()
    assert row.embedding == get_expected_vector("nan a b", 2)


def test_dataset_without_ids_is_numbered_in_storage_order(spark, tmp_path, run):
    vectors_df = make_vector_df(spark, [[1, n] for n in range(20)])
    vectors_df.drop("pos").write.parquet(table_path(str(tmp_path), "plain"))
    assert (
        run(
            "ground-truth --dataset {out}/plain.parquet --length 2 --output {out}/truth"
        )
        == 0
    )
    train_rows = collect_tuples(
        Bundle.open(spark, f"{tmp_path}/truth").part("train"), "id", "embedding"
    )
    assert len(train_rows) == 18 and all(
        vector == [1, row_id] for row_id, vector in train_rows
    )


def test_neighbors_runs_custom_queries_in_stages(capsys, run):
    input_args = "--queries {tables}/query_vectors.parquet --dataset {tables}/dataset_rows.parquet"
    assert run(f"neighbors {input_args} --k 3 --stages 2 --output {{out}}") == 0
    assert re.search(
        r"[1-9]\d* neighbors, [1-9]\d* quarantine", capsys.readouterr().out
    )
    assert run(f"neighbors {input_args} --stages 0 --output {{out}}") == 1


def test_query_saves_result(spark, tmp_path, run):
    assert run("query dataset_shape --tables {tables} --save {out}/shape") == 0
    assert "n_usable" in read_table(spark, f"{tmp_path}/shape").columns


def test_embed_fails_fast_without_api_key(tmp_path, monkeypatch, capsys, run):
    monkeypatch.delenv("EMBEDDING_API_KEY", raising=False)
    service_args = (
        "--service https://models.example.invalid --model big --output {out}/shards"
    )
    assert run(f"embed --corpus {{tables}}/corpus_rows.parquet {service_args}") == 1
    assert (
        "EMBEDDING_API_KEY" in capsys.readouterr().err
        and not (tmp_path / "shards").exists()
    )


def test_topic_probe_completes_as_first_query_in_new_process(awkward_tables):
    command = [
        "--master",
        "local[2]",
        "query",
        "topic_probe",
        "--tables",
        awkward_tables,
    ]
    result = subprocess.run(
        [sys.executable, "-m", "embedmill", *command],
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=180,
    )
    assert result.returncode == 0 and "predicted" in result.stdout


def test_publishing_edited_corpus_requires_refresh(spark, tmp_path, run):
    original_args = "--corpus {tables}/corpus_rows.parquet"
    edited_args = "--corpus {out}/corpus"
    model_args = "--model m1 --stand-in --output {out}/shards"
    edits_path = "{tables}/corpus_edits.parquet"
    publish_cmd = f"publish {edited_args} --model m1 --shards {{out}}/shards --output {{out}}/sets"
    assert run(f"embed {original_args} {model_args} --dim 2") == 0
    assert (
        run(f"merge-edits {original_args} --edits {edits_path} --output {{out}}/corpus")
        == 0
    )
    assert run(publish_cmd) == 1
    assert run(f"refresh {edited_args} {model_args} --dims 2 --revision first") == 0
    assert run(f"embed {edited_args} {model_args} --dim 2") == 0
    assert run(publish_cmd) == 0
    dataset_df = read_table(spark, f"{tmp_path}/sets/corpus-m1-2d")
    rows = dataset_df.select(build_model_input(), "embedding").collect()
    assert rows and all(vector == get_expected_vector(text, 2) for text, vector in rows)


def test_republishes_dataset_and_splits_by_order_column(spark, tmp_path, capsys, run):
    model_args = "--model m1 --stand-in"
    dataset_args = "--dataset {out}/corpus-m1-2d"
    corpus_args = "--corpus {tables}/corpus_rows.parquet"
    split_args = "--order-column pos --test-size 3"
    assert run(f"variants {corpus_args} {model_args} --dims 2 --output {{out}}") == 0
    assert (
        run(
            f"republish {dataset_args} --edits {{tables}}/corpus_edits.parquet {model_args} --dim 2"
        )
        == 0
    )
    assert len(re.findall(r"(?m)^replaced +[1-9]\d* /", capsys.readouterr().out)) == 1
    assert run(f"ground-truth {dataset_args} {split_args} --output {{out}}/truth") == 0
    expected_ids = collect_tuples(read_table(spark, f"{tmp_path}/corpus-m1-2d"), "pos")[
        :3
    ]
    assert (
        collect_tuples(Bundle.open(spark, f"{tmp_path}/truth").part("test"), "id")
        == expected_ids
    )


def test_repair_publishes_scanned_csv_after_partial_run(tmp_path, capsys, run):
    (tmp_path / "in.csv").write_text(
        "header\n" + 'id,5" disk,"two\nlines"\n' * 70 + "a,b,c,d"
    )
    corpus_args = "--corpus {out}/corpus/table --model m1 --stand-in"
    shard_args = "--shards {out}/shards"
    assert run("scan-csv --source {out}/in.csv --strict --output {out}/corpus") == 1
    assert run("scan-csv --source {out}/in.csv --output {out}/corpus") == 0
    assert (
        run(
            f"embed {corpus_args} --dim 2 --nrows 30 --chunk-size 7 --output {{out}}/shards"
        )
        == 0
    )
    assert run(f"inventory {shard_args}") == 0
    assert run(f"repair {corpus_args} {shard_args} --dims 2 --output {{out}}/sets") == 0
    assert "dimension 2: 41 gap, 30 reused" in capsys.readouterr().out


def test_exports_first_release_after_history_is_extended(
    spark, tmp_path, awkward_tables, run
):
    dataset_args = "--dataset {out}/words --model m1 --stand-in --dim 2"
    assert (
        run(f"begin-history {dataset_args} --corpus {{tables}}/corpus_rows.parquet")
        == 0
    )
    assert (
        run(f"extend-history {dataset_args} --edits {{tables}}/corpus_edits.parquet")
        == 0
    )
    assert (
        run("export-release --dataset {out}/words --release 0 --output {out}/first")
        == 0
    )
    corpus_df = spark.read.parquet(table_path(awkward_tables, "corpus_rows"))
    assert collect_tuples(
        read_table(spark, f"{tmp_path}/first").drop("embedding")
    ) == collect_tuples(corpus_df)

    search_args = "--test-size 4 --k 3 --bundle {out}/truth --output {out}/lists"
    assert run(f"release-ground-truth --dataset {{out}}/words {search_args}") == 0
    assert Bundle.open(spark, f"{tmp_path}/truth").ranked_neighbors().count() == 12


def test_verifies_third_party_bundles_and_recovers_ids(capsys, run):
    common_args = "--vectors {tables}/bundle_vectors.parquet --output {out}"
    assert (
        run(
            f"verify-bundles {common_args}/verdicts --lists {{tables}}/bundle_lists.parquet"
        )
        == 0
    )
    assert (
        run(f"recover-ids {common_args}/ids --dataset {{tables}}/dataset_rows.parquet")
        == 0
    )
    stdout = capsys.readouterr().out
    assert "all_ok" in stdout and "ambiguous" in stdout
