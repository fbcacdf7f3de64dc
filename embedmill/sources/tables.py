"""Explicit schemas for the input tables."""

from pyspark.sql import DataFrame, SparkSession

CORPUS_FIELDS = ("_id", "title", "text")
RECORD_SCHEMA = "_id string, title string, text string"

SCHEMAS = {
    "source_entities": f"row_no bigint, split_name string, {RECORD_SCHEMA}",
    "corpus_files": "file_name string, content string",
    "corpus_rows": f"pos bigint, {RECORD_SCHEMA}",
    "corpus_edits": f"edit_id bigint, {RECORD_SCHEMA}, deleted boolean, edited_at timestamp",
    "shard_files": "file_name string, modified_at timestamp, content binary",
    "run_reports": "file_path string, modified_at timestamp, body string",
    "chunk_outcomes": (
        "outcome_id bigint, run_id bigint, model string, dim int, chunk_start bigint, "
        "success boolean, n_rows bigint, attempts int, file_name string, error string, "
        "finished_at timestamp"
    ),
    "model_calls": (
        "call_id bigint, run_id bigint, model string, dim int, chunk_start bigint, n_inputs int, "
        "attempt int, sent_at timestamp, latency_ms bigint, tokens bigint, error string, "
        "reply array<struct<embedding: array<double>>>"
    ),
    "dataset_rows": f"pos bigint, {RECORD_SCHEMA}, topic string, embedding array<double>",
    "variant_vectors": "pos bigint, dim int, embedding array<double>",
    "query_vectors": "query_id bigint, text string, topic string, embedding array<double>",
    "search_hits": (
        "search_id bigint, setup string, query_id bigint, latency_ms double, hit_rank int, "
        "pos bigint"
    ),
    "bundle_vectors": "bundle_id bigint, side string, idx bigint, embedding array<double>",
    "bundle_lists": (
        "bundle_id bigint, test_idx bigint, neighbors array<bigint>, distances array<double>"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def table_path(folder: str, name: str) -> str:
    """Return the Parquet path of table `name` in `folder`."""
    return f"{folder}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` from `folder` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
