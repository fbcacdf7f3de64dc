"""Expressions that format and parse the names of shards, run reports and datasets."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from embedmill.functions.clock import format_utc_compact

# File and dataset name formats, and the regular expressions that parse them.
SHARD_PREFIX = "embedded"
SHARD_FORMAT = SHARD_PREFIX + "_dim_%d_%d_%d.npy"
REPORT_FORMAT = "progress_report_dim_%d_%s.json"
DATASET_FORMAT = "corpus-%s-%dd"
TEMPORARY_SUFFIX = ".tmp"
NUMBER_PATTERN = "(0|[1-9][0-9]*)"
SHARD_PATTERN = rf"\A{SHARD_PREFIX}_dim_{NUMBER_PATTERN}_{NUMBER_PATTERN}_{NUMBER_PATTERN}\.npy(?:\.tmp)?\z"
REPORT_PATTERN = (
    rf"(?s)\A(.+)/progress_report_dim_{NUMBER_PATTERN}_[0-9]{{8}}_[0-9]{{6}}\.json\z"
)


def format_shard_name(
    dim: Column | str = "dim",
    start: Column | str = "chunk_start",
    n_rows: Column | str = "n_rows",
) -> Column:
    """Format the file name of a shard of `n_rows` vectors of size `dim`, starting at `start`."""
    return F.format_string(SHARD_FORMAT, dim, start, n_rows)


def matches_dimensions(dims: Sequence[int]) -> Column:
    """Check whether `file_name` matches any of `dims`, by prefix to allow predicate pushdown."""
    predicates = (
        F.col("file_name").startswith(f"{SHARD_PREFIX}_dim_{dim}_") for dim in dims
    )
    return reduce(or_, predicates, F.lit(False))


def replace_prefix(old_prefix: str, new_prefix: str) -> Column:
    """Replace `old_prefix`, which `file_name` must start with, with `new_prefix`."""
    return F.concat(
        F.lit(new_prefix), F.substr("file_name", F.lit(len(old_prefix) + 1))
    )


def parse_shard_name(file_name: str = "file_name") -> dict[str, Column]:
    """Parse `dim`, `chunk_start` and `n_rows` from the name of a shard or its temporary file."""
    return {
        "dim": F.regexp_extract(file_name, SHARD_PATTERN, 1).try_cast("int"),
        "chunk_start": F.regexp_extract(file_name, SHARD_PATTERN, 2).try_cast("bigint"),
        "n_rows": F.regexp_extract(file_name, SHARD_PATTERN, 3).try_cast("bigint"),
    }


def report_name(dim: str = "dim", finished_at: str = "finished_at") -> Column:
    """Format the file name of a run report; within a dimension, the latest report sorts last."""
    return F.format_string(REPORT_FORMAT, dim, format_utc_compact(finished_at))


def parse_report_path(file_path: str = "file_path") -> dict[str, Column]:
    """Parse `folder` and `dim` from a report path; `dim` is null for any other path."""
    return {
        "folder": F.regexp_extract(file_path, REPORT_PATTERN, 1),
        "dim": F.regexp_extract(file_path, REPORT_PATTERN, 2).try_cast("int"),
    }


def format_dataset_name(model_name: str, dim: Column | str = "dim") -> Column:
    """Format the dataset name for a model and dimension."""
    return F.format_string(DATASET_FORMAT, F.lit(model_name), dim)
