"""Queries that inspect, read and rewrite NPY shards."""

from pyspark.sql import DataFrame, SparkSession

from embedmill.jobs import shards as jobs
from embedmill.operators import shards as operators
from embedmill.plans import sql_fragments as sql
from embedmill.plans.inputs import DIM
from embedmill.scratch import create_scratch_folder
from embedmill.sources.shards import ShardTable
from embedmill.sources.tables import load

EXPECTED_DIMS = (8, 16, 32)


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each file in an output folder as a shard, a temporary file or other."""
    files = operators.classify_files(_load_shard_table(spark, folder).files())
    return files.select("file_name", "kind", "dim", "chunk_start", "n_rows", "n_bytes")


SHARD_MANIFEST_SQL = f"""
    SELECT file_name, kind, IF(kind = 'other', NULL, dim) AS dim,
           IF(kind = 'other', NULL, chunk_start) AS chunk_start,
           IF(kind = 'other', NULL, n_rows) AS n_rows, octet_length(content) AS n_bytes
    FROM ({sql.FILE_KINDS})
"""


def shard_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid shards from all runs into one table with a vector per row."""
    return jobs.scan_shards(
        _load_shard_table(spark, folder), create_scratch_folder(spark)
    ).drop("modified_at")


SHARD_SCAN_SQL = f"SELECT file_name, dim, pos, embedding FROM ({sql.SHARD_VECTORS})"


def shard_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Flag shards that are corrupt or do not match their file name; a restart would skip them."""
    audit_df = operators.audit_shards(_load_shard_table(spark, folder).files())
    return audit_df.select("file_name", "status", "found_rows", "found_dim")


SHARD_AUDIT_SQL = (
    f"SELECT file_name, status, found_rows, found_dim FROM ({sql.AUDITED_SHARDS})"
)


def missing_shards(spark: SparkSession, folder: str) -> DataFrame:
    """List the shards required for publishing that are missing from the output folder."""
    corpus = load(spark, folder, "corpus_rows")
    return operators.missing_shards(
        corpus, _load_shard_table(spark, folder).files(), EXPECTED_DIMS
    )


MISSING_SHARDS_SQL = f"""
    SELECT *, file_name || '.tmp' IN (SELECT file_name FROM shard_files) AS has_temporary
    FROM (
        SELECT *, {sql.shard_name("dim")} AS file_name
        FROM (SELECT unnest([8, 16, 32]) AS dim, * FROM ({sql.CHUNKS})))
    ANTI JOIN shard_files USING (file_name)
"""


def uncovered_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Find the corpus ranges to backfill: those not covered by a valid shard of any size."""
    corpus = load(spark, folder, "corpus_rows")
    return operators.find_uncovered_ranges(
        corpus, _load_shard_table(spark, folder).files(), EXPECTED_DIMS
    )


UNCOVERED_RANGES_SQL = f"""
    SELECT dim, min(pos) AS first_pos, max(pos) AS last_pos, count(*) AS n_missing,
           50 * floor(first_pos / 50)::BIGINT AS skiprows,
           50 * floor(last_pos / 50)::BIGINT + 50 - skiprows AS nrows
    FROM (
        SELECT *, pos - row_number() OVER (PARTITION BY dim ORDER BY pos) AS run
        FROM (SELECT unnest([8, 16, 32]) AS dim, pos FROM corpus_rows)
        ANTI JOIN ({sql.SHARD_VECTORS}) USING (dim, pos))
    GROUP BY dim, run
"""


def shard_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find overlapping shards and count the rows that differ due to a text or model change."""
    return operators.find_shard_conflicts(_load_shard_table(spark, folder).files())


SHARD_CONFLICTS_SQL = f"""
    WITH vectors AS ({sql.SHARD_VECTORS})
    SELECT a.file_name AS file_a, b.file_name AS file_b, dim, count(*) AS shared_rows,
           count(*) FILTER (a.embedding != b.embedding) AS differing_rows,
           min(pos) FILTER (a.embedding != b.embedding) AS first_difference
    FROM vectors AS a JOIN vectors AS b USING (dim, pos)
    WHERE a.file_name < b.file_name GROUP BY ALL
"""


def rechunk_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite shards of mixed chunk sizes on 100-row boundaries, without calling the model."""
    manifest = jobs.rechunk_shards(
        _load_shard_table(spark, folder), create_scratch_folder(spark)
    )
    return manifest.drop("n_cols", "checksum")


RECHUNK_SHARDS_SQL = f"""
    SELECT {sql.shard_name("dim", "min(pos)", "count(*)")} AS file_name, dim,
           min(pos) AS chunk_start, count(*) AS n_rows, count(DISTINCT file_name) AS n_sources,
           {sql.payload_md5("pos")} AS payload_md5
    FROM (
        SELECT *, pos - row_number() OVER (PARTITION BY dim ORDER BY pos) AS run
        FROM ({sql.NEWEST_VECTORS}))
    GROUP BY dim, run, floor(pos / 100)
"""


def shard_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the dataset's valid vectors as ordered shards, for tools that load plain matrices."""
    manifest = jobs.export_shards(
        load(spark, folder, "dataset_rows"), create_scratch_folder(spark), DIM
    )
    return manifest.drop("n_cols", "checksum")


SHARD_EXPORT_SQL = f"""
    SELECT {sql.shard_name(128, "min(number)", "count(*)")} AS file_name,
           min(number) AS chunk_start, count(*) AS n_rows, min(pos) AS first_pos,
           max(pos) AS last_pos, {sql.payload_md5("pos")} AS payload_md5
    FROM (SELECT *, row_number() OVER (ORDER BY pos) - 1 AS number FROM ({sql.DATASET}))
    GROUP BY number // 100
"""


def _load_shard_table(spark: SparkSession, folder: str) -> ShardTable:
    return ShardTable(load(spark, folder, "shard_files"))
