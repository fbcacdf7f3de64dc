"""Queries that prepare, import, export and update the corpus."""

import math

from pyspark.sql import DataFrame, SparkSession

from embedmill.jobs import corpus as jobs
from embedmill.models.standins import MAX_INPUT_LENGTH
from embedmill.operators import chunks
from embedmill.operators.corpus import (
    assign_corpus_positions,
    profile_snapshot,
    select_split,
)
from embedmill.plans import sql_fragments as sql
from embedmill.scratch import create_scratch_folder
from embedmill.sources.blocks import spill_in_order
from embedmill.sources.corpus_csv import (
    validate_corpus_files,
    read_corpus_csv,
    get_rejected_files,
)
from embedmill.sources.tables import load

HEAD_LIMIT = 1_000_000


def prepare_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Build the corpus from the snapshot's complete rows, assigning positions in source order."""
    return jobs.prepare_corpus(
        load(spark, folder, "source_entities"), create_scratch_folder(spark)
    )


PREPARE_CORPUS_SQL = """
    SELECT row_number() OVER (ORDER BY row_no) - 1 AS pos, _id, title, text
    FROM source_entities
    WHERE split_name = 'corpus' AND _id IS NOT NULL AND title IS NOT NULL AND text IS NOT NULL
"""


def corpus_head(spark: SparkSession, folder: str) -> DataFrame:
    """Take the first half of the corpus, capped at a million rows, then drop incomplete rows."""
    rows = select_split(load(spark, folder, "source_entities"))
    return assign_corpus_positions(
        rows, limit=lambda n_rows: min(HEAD_LIMIT, math.ceil(n_rows / 2))
    )


CORPUS_HEAD_SQL = """
    SELECT row_number() OVER (ORDER BY row_no) - 1 AS pos, row_no, _id, title, text
    FROM (
        SELECT * FROM source_entities WHERE split_name = 'corpus'
        QUALIFY row_number() OVER (ORDER BY row_no) <= least(1000000, ceil(count(*) OVER () / 2)))
    WHERE _id IS NOT NULL AND title IS NOT NULL AND text IS NOT NULL
"""


def corpus_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the corpus to ordered CSV files and return the records read back from them."""
    files = jobs.export_csv(
        load(spark, folder, "corpus_rows"), create_scratch_folder(spark)
    )
    return read_corpus_csv(spark, files).withColumnRenamed("pos", "record_no")


CORPUS_CSV_EXPORT_SQL = """
    SELECT row_number() OVER (ORDER BY pos) - 1 AS record_no,
           nullif(_id, '') AS _id, nullif(title, '') AS title, nullif(text, '') AS text
    FROM corpus_rows
"""


def corpus_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest multi-line CSV files and assign positions, rejecting malformed files entirely."""
    accepted, _ = jobs.ingest_csv(
        load(spark, folder, "corpus_files"), create_scratch_folder(spark)
    )
    return accepted


def large_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the files as one CSV document split at arbitrary offsets, tolerating stray quotes."""
    file_listing = spill_in_order(load(spark, folder, "corpus_files"), "file_name")
    records, _ = jobs.scan_csv(file_listing, create_scratch_folder(spark))
    return records.drop("ends_in_quoting")


_FIELD = r'(?:"(?:[^"]|"")*"?[^,\r\n]*|[^,\r\n]*)'
_QUOTED = r'(?s)^"((?:[^"]|"")*)"?(.*)$'

LARGE_CSV_SCAN_SQL = rf"""
    WITH whole AS (
        SELECT regexp_extract_all(
            string_agg(content, '' ORDER BY file_name), '{_FIELD}(?:,{_FIELD})*') AS lines
        FROM corpus_files),
    records AS (
        SELECT row_number() OVER (ORDER BY place) - 2 AS pos,
               [nullif(IF(field LIKE '"%',
                          replace(regexp_extract(field, '{_QUOTED}', 1), '""', '"')
                              || regexp_extract(field, '{_QUOTED}', 2),
                          field), '')
                FOR field IN regexp_extract_all(',' || line, ',({_FIELD})', 1)] AS fields
        FROM (SELECT unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM whole)
        WHERE regexp_matches(line, '[^ \t]'))
    SELECT pos, len(fields)::INT AS n_fields,
           fields[1] AS _id, fields[2] AS title, fields[3] AS text
    FROM records WHERE pos >= 0
"""


def rejected_corpus_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the CSV files that fail ingest validation, with reasons, so they can be resent."""
    return get_rejected_files(
        validate_corpus_files(load(spark, folder, "corpus_files"))
    )


def merge_corpus_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each entity's latest edit into the corpus, preserving existing row positions."""
    corpus = load(spark, folder, "corpus_rows")
    edits = load(spark, folder, "corpus_edits")
    return jobs.apply_edits(corpus, edits, create_scratch_folder(spark))


MERGE_CORPUS_EDITS_SQL = f"""
    WITH latest AS ({sql.LATEST_EDITS})
    SELECT pos, _id, title, text, 'kept' AS change FROM corpus_rows ANTI JOIN latest USING (_id)
    UNION ALL
    SELECT pos, _id, latest.title, latest.text, 'updated'
    FROM corpus_rows JOIN latest USING (_id) WHERE NOT deleted
    UNION ALL
    SELECT (SELECT coalesce(max(pos), -1) FROM corpus_rows) + row_number() OVER (ORDER BY edit_id),
           _id, title, text, 'inserted'
    FROM latest ANTI JOIN corpus_rows USING (_id) WHERE NOT deleted
"""


def request_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batch the cleaned inputs into one request per chunk, with its length and fingerprint."""
    requests = chunks.build_request_batches(load(spark, folder, "corpus_rows"))
    return chunks.add_request_metadata(requests).drop("rows")


def approximate_corpus_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each split's row count, request count and input lengths before embedding it."""
    return profile_snapshot(load(spark, folder, "source_entities"), MAX_INPUT_LENGTH)
