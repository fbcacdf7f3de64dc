"""Test corpus preparation, CSV import/export and edits. The malformed CSV inputs are synthetic."""

import csv
import io
import json
import random

import pyarrow.parquet as pq
import pytest

from embedmill.jobs.corpus import (
    apply_edits,
    export_csv,
    ingest_csv,
    prepare_corpus,
    read_corpus,
)
from embedmill.operators.chunks import (
    build_chunk_grid,
    add_request_metadata,
    build_request_batches,
    filter_row_range,
)
from embedmill.plans import corpus as plans
from embedmill.plans.sql_fragments import CHUNKED_ROWS
from embedmill.sources import blocks, corpus_csv
from embedmill.sources.snapshots import read_snapshot
from embedmill.sources.tables import CORPUS_FIELDS, SCHEMAS, load, table_path
from tests.comparing import assert_same_rows, run_sql
from tests.doubles import to_local_path, make_corpus, collect_tuples

HEADER = "_id,title,text"
TEXT_FRAGMENTS = [
    "a",
    " ",
    ",",
    '"',
    "\\",
    "\n",
    "\r",
    "\r\n",
    "\t",
    "\0",
    "#",
    "\u2028",
    "\ufeff",
    "😀",
    "NA",
]


def random_records(count):
    rng = random.Random(count)
    fields = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(4))) or None
        for _ in range(3 * count)
    ]
    return [*zip(*[iter(fields)] * 3), (None, None, None), CORPUS_FIELDS]


def to_csv_text(records, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([CORPUS_FIELDS, *records])
    return buffer.getvalue()


def parse_csv_text(text):
    reader = csv.reader(io.StringIO(text, newline=""), strict=True)
    return [tuple(field or None for field in row) for row in reader if row]


def test_prepare_rerun_overwrites_table_and_csv(spark, awkward_tables, output):
    snapshot_df = load(spark, awkward_tables, "source_entities")
    all_rows = collect_tuples(prepare_corpus(snapshot_df, output))
    prepare_corpus(snapshot_df, output, limit=40)
    limited_rows = collect_tuples(read_corpus(spark, f"{output}/table"))
    assert 0 < len(limited_rows) < 40 and limited_rows == all_rows[: len(limited_rows)]
    expected_csv_rows = [
        (pos, *(field or None for field in fields)) for pos, *fields in limited_rows
    ]
    assert (
        collect_tuples(read_corpus(spark, f"{output}/csv", "csv")) == expected_csv_rows
    )


def test_json_lines_are_numbered_in_storage_order(spark, tmp_path):
    for name, ids in {"b.jsonl": range(300, 900), "a.jsonl": range(300)}.items():
        lines = [json.dumps({"_id": str(n), "title": "t", "text": "x"}) for n in ids]
        (tmp_path / name).write_text("\n".join(lines))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    snapshot_df = read_snapshot(small_split_session, str(tmp_path), "json", "corpus")
    assert collect_tuples(snapshot_df, "row_no", "_id") == [
        (n, str(n)) for n in range(900)
    ]


def test_exported_csv_round_trips_through_read_corpus_and_stdlib(spark, output):
    records = random_records(3000)
    rows = [(3 * idx, *record) for idx, record in enumerate(records)]
    export_dir = export_csv(
        spark.createDataFrame(rows[::-1], SCHEMAS["corpus_rows"]), output
    )
    files = [
        parse_csv_text(path.read_bytes().decode())
        for path in sorted(to_local_path(export_dir).glob("*.csv"))
    ]
    assert len(files) > 1 and all(lines[0] == CORPUS_FIELDS for lines in files)
    assert [line for lines in files for line in lines[1:]] == records
    assert [
        row[1:] for row in collect_tuples(read_corpus(spark, output, "csv"))
    ] == records


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_third_party_csv_preserves_embedded_newlines(spark, tmp_path, line_end):
    records = random_records(500)
    path = tmp_path / "corpus.csv"
    path.write_bytes(
        to_csv_text(records, lineterminator=line_end, quoting=csv.QUOTE_ALL).encode()
    )
    assert [
        row[1:] for row in collect_tuples(read_corpus(spark, str(path), "csv"))
    ] == records


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_csv_file_is_read_in_splits(spark, monkeypatch, tmp_path, line_end):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 300)
    records = [*random_records(500), ("id", 'x"\n' * 500, None), *random_records(20)]
    for name, file_records in {
        "a large.csv": records[:-5],
        "b.csv": records[-5:],
    }.items():
        text = to_csv_text(file_records, lineterminator=line_end, quoting=csv.QUOTE_ALL)
        (tmp_path / name).write_bytes(text.encode())
    corpus_df = read_corpus(spark, str(tmp_path), "csv")
    assert collect_tuples(corpus_df) == [
        (pos, *record) for pos, record in enumerate(records)
    ]
    assert corpus_df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_malformed_split_rejects_entire_file(spark, monkeypatch, tmp_path, output):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 100)
    records = random_records(300)
    valid_csv = to_csv_text(records)
    texts = [
        valid_csv,
        "",
        f"x{valid_csv}",
        f"{valid_csv}a,b\n",
        f'{valid_csv}a\n{valid_csv}a,b,"open\n',
        valid_csv,
    ]
    texts[-1] = "\n" * 101 + valid_csv
    for idx, text in enumerate(texts):
        (tmp_path / f"{idx}.csv").write_bytes(text.encode())
    splits_df = corpus_csv.read_corpus_files(spark, str(tmp_path))
    assert splits_df.filter("octet_length(content) > 200").isEmpty()
    accepted_df, rejected_df = ingest_csv(splits_df, output)
    expected = [(pos, *record) for pos, record in enumerate(2 * records)]
    assert collect_tuples(accepted_df, "pos", *CORPUS_FIELDS) == expected
    assert collect_tuples(rejected_df) == [
        ("1.csv", "empty"),
        ("2.csv", "wrong_header"),
        ("3.csv", "wrong_field_count"),
        ("4.csv", "broken_quoting"),
    ]


def test_directory_without_csv_files_yields_empty_corpus(spark, tmp_path, output):
    accepted_df, rejected_df = ingest_csv(
        corpus_csv.read_corpus_files(spark, str(tmp_path)), output
    )
    assert accepted_df.isEmpty() and rejected_df.isEmpty()


def test_ingest_accepts_or_rejects_each_file_in_full(spark, output):
    records = random_records(800)
    long_record = ("id", 'x"\n' * 200_000, None)
    valid_csvs = [
        to_csv_text(records),
        to_csv_text(records, lineterminator="\n", quoting=csv.QUOTE_ALL),
        f"\n\r\n{HEADER}\n\n a ,lone\rreturn,\\\r\n\r\n,,",
        to_csv_text([long_record]),
        HEADER,
    ]
    malformed_csvs = {
        "\n": "empty",
        "a,b,c\n": "wrong_header",
        f"{HEADER} \na,b,c": "wrong_header",
        f"{HEADER}\na,b,c\na,b\n": "wrong_field_count",
        f"{HEADER}\na,b,c,\n": "wrong_field_count",
        f"{HEADER}\n \n": "wrong_field_count",
        f'{HEADER}\na,b,"open\n': "broken_quoting",
        f'{HEADER}\na,b,"closed" late\n': "broken_quoting",
        f'{HEADER}\na,in"si"de,c\n': "broken_quoting",
    }
    files = [
        (f"{idx:02}", text) for idx, text in enumerate([*valid_csvs, *malformed_csvs])
    ]
    accepted_df, rejected_df = ingest_csv(
        spark.createDataFrame(files, SCHEMAS["corpus_files"]), output
    )
    expected = [
        *records,
        *records,
        (" a ", "lone\rreturn", "\\"),
        (None, None, None),
        long_record,
    ]
    assert collect_tuples(accepted_df, "pos", *CORPUS_FIELDS) == [
        (n, *row) for n, row in enumerate(expected)
    ]
    assert [reason for _, reason in collect_tuples(rejected_df)] == list(
        malformed_csvs.values()
    )


def test_lists_rejected_files_with_reasons(spark, awkward_tables):
    rejected_df = plans.rejected_corpus_files(spark, awkward_tables)
    assert collect_tuples(rejected_df) == [
        ("1.csv", "empty"),
        ("3.csv", "broken_quoting"),
    ]


def test_ingest_matches_stdlib_csv_parser(spark, sample_tables):
    expected = []
    files = pq.read_table(table_path(sample_tables, "corpus_files"))
    for file in files.sort_by("file_name").to_pylist():
        lines = (
            parse_csv_text(file["content"])
            if file["content"].count('"') % 2 == 0
            else []
        )
        if lines[:1] == [CORPUS_FIELDS] and all(len(line) == 3 for line in lines):
            expected += [(file["file_name"], *line) for line in lines[1:]]
    actual = collect_tuples(plans.corpus_csv_ingest(spark, sample_tables))
    assert actual == [(pos, *row) for pos, row in enumerate(expected)]


@pytest.mark.parametrize(
    "skiprows, nrows, chunks",
    [
        (0, None, [(0, 50), (50, 50), (100, 30)]),
        (30, 100, [(50, 50), (100, 30)]),
        (50, 60, [(50, 50), (100, 10)]),
        (10, 20, []),
    ],
)
def test_row_range_starts_on_chunk_boundary(spark, skiprows, nrows, chunks):
    assert (
        collect_tuples(
            build_chunk_grid(filter_row_range(make_corpus(spark), skiprows, nrows))
        )
        == chunks
    )


def test_request_batches_contain_complete_inputs_in_order(spark, awkward_tables):
    expected_sql = f"""
        SELECT chunk_start, n_rows, list(input ORDER BY pos) AS inputs,
               sum(length(input))::BIGINT AS n_chars
        FROM ({CHUNKED_ROWS}) GROUP BY ALL
    """
    requests_df = plans.request_batches(spark, awkward_tables).drop("input_hash")
    assert_same_rows(requests_df.toArrow(), run_sql(expected_sql, awkward_tables))


def test_input_hash_depends_on_text_boundaries_and_order(spark):
    chunks = [("a", "b c"), ("a", "b\nc"), ("a b", "c"), ("b c", "a"), ("a", "b C")]
    rows = [
        (2 * n + i, "id", "", text)
        for n, chunk in enumerate(chunks)
        for i, text in enumerate(chunk)
    ]
    requests_df = build_request_batches(
        spark.createDataFrame(rows, SCHEMAS["corpus_rows"]), chunk_size=2
    )
    hashes = [
        input_hash
        for _, input_hash in collect_tuples(
            add_request_metadata(requests_df), "chunk_start", "input_hash"
        )
    ]
    assert hashes[0] == hashes[1] and len(set(hashes)) == 4


def test_apply_edits_is_idempotent(spark, awkward_tables, output):
    edits_df = load(spark, awkward_tables, "corpus_edits")
    apply_edits(load(spark, awkward_tables, "corpus_rows"), edits_df, output)
    first_run_rows = collect_tuples(read_corpus(spark, output))
    apply_edits(read_corpus(spark, output), edits_df, output)
    assert collect_tuples(read_corpus(spark, output)) == first_run_rows


def test_position_of_deleted_last_row_is_not_reused(spark, output):
    def make_edit_df(entity_id, deleted):
        fields = (
            f"'{entity_id}' AS _id, 't' AS title, 'x' AS text, {deleted} AS deleted"
        )
        return spark.sql(
            f"SELECT 1L AS edit_id, {fields}, timestamp_seconds(0) AS edited_at"
        )

    apply_edits(make_corpus(spark, 3), make_edit_df("e2", True), output)
    apply_edits(read_corpus(spark, output), make_edit_df("new", False), output)
    assert collect_tuples(read_corpus(spark, output), "pos", "_id") == [
        (0, "e0"),
        (1, "e1"),
        (3, "new"),
    ]
