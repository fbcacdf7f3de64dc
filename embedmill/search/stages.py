"""Resumable exact search, for jobs that are too long to rerun from scratch after an interruption.

The searched table is split into id ranges, one per stage. The neighbor lists are committed after
each stage, so a restart resumes from the last commit, even on another cluster or with different
stage boundaries. The first stage is small. Its results give each query a distance threshold, so
later stages shuffle only the few hits within it rather than a full list for every query.
"""

import hashlib
import json
import logging
import math
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedmill.functions.literals import typed_literal
from embedmill.search.exact import extend_lists
from embedmill.sizing import MIB, estimate_input_bytes
from embedmill.sources.versions import (
    list_committed_versions,
    label_of,
    new_version,
    read_table,
    write_parquet,
)

PROGRESS = "_progress"
# A few minutes of work for 10,000 queries.
STAGE_BYTES_PER_CORE = 2048 * MIB
FIRST_STAGE_SHARE = 1 / 16
# Label prefix for each committed version of the lists, followed by the last id it covers.
THROUGH = "through_"

log = logging.getLogger(__name__)


class Stage(NamedTuple):
    """An id range, and the minimum and maximum paths of the files that contain its rows."""

    first_id: int
    last_id: int
    first_file: str
    last_file: str


def resolve_stage_count(df: DataFrame, requested: int | None = None) -> int:
    """Return `requested`, or by default a count that gives each core a few minutes per stage."""
    if requested is None:
        stage_bytes = (
            STAGE_BYTES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
        )
        n_full_stages = math.ceil(estimate_input_bytes(df) / stage_bytes)
        return n_full_stages + 1 if n_full_stages > 1 else 1
    if requested < 1:
        raise ValueError(f"a search needs at least one stage, got {requested}")
    return requested


def get_progress_folder(
    output: str, inputs: Sequence[DataFrame], settings: dict
) -> str:
    """Return a path in `output` keyed by input data and settings, so only matching runs resume."""
    row_hash = F.xxhash64(F.struct("*")).cast("decimal(38)")
    checksums = [str(df.agg(F.sum(row_hash)).first()[0]) for df in inputs]
    run_key = json.dumps(
        [checksums, settings],
        sort_keys=True,
        default=lambda obj: [type(obj).__name__, vars(obj)],
    )
    return f"{output}/{PROGRESS}/{hashlib.sha256(run_key.encode()).hexdigest()[:32]}"


def plan_stages(df: DataFrame, cut_by: str, n_stages: int) -> list[Stage]:
    """Split `df` into at most `n_stages` ranges of integer column `cut_by`, reading no other."""
    *cumulative_weights, total_weight = accumulate(
        [FIRST_STAGE_SHARE] + [1] * (n_stages - 1)
    )
    key = F.col(cut_by)
    file_path = F.col("_metadata.file_path")
    boundaries = []
    if cumulative_weights:
        boundaries = (
            df.agg(
                F.percentile_approx(key, [w / total_weight for w in cumulative_weights])
            ).first()[0]
            or []
        )
    stage_index = F.size(
        F.filter(
            typed_literal(boundaries, "array<bigint>"), lambda boundary: boundary < key
        )
    )
    ranges = df.groupBy(stage_index).agg(
        F.min(key), F.max(key), F.min(file_path), F.max(file_path)
    )
    return sorted(Stage(*bounds) for _, *bounds in ranges.collect())


def search_in_stages(
    queries: DataFrame,
    df: DataFrame,
    progress_path: str,
    k: int,
    *,
    cut_by: str,
    n_stages: int,
    searched_rows: Callable[[DataFrame], DataFrame],
    **search_kwargs,
) -> DataFrame:
    """Compute `hits` with `extend_lists`, skipping stages already committed to `progress_path`.

    `df` must be read directly from files, and `searched_rows` transforms a subset of it into the
    rows to search. If the file names sort in `cut_by` order, each stage opens only its own files.
    Any other layout gives the same result but reads more data.
    """
    spark = df.sparkSession
    lists = None
    next_id = -math.inf
    if committed_versions := list_committed_versions(spark, progress_path):
        lists = read_table(spark, progress_path)
        next_id = int(label_of(committed_versions[-1]).removeprefix(THROUGH)) + 1
    for stage in plan_stages(df, cut_by, n_stages):
        if stage.last_id < next_id:
            continue
        id_range = max(stage.first_id, next_id), stage.last_id
        log.info("searching %s %d to %d", cut_by, *id_range)
        file_filter = F.col("_metadata.file_path").between(
            stage.first_file, stage.last_file
        )
        rows = searched_rows(df.filter(file_filter & F.col(cut_by).between(*id_range)))
        with new_version(
            spark, progress_path, f"{THROUGH}{stage.last_id}"
        ) as version_path:
            lists = write_parquet(
                extend_lists(lists, queries, rows, k, **search_kwargs), version_path
            )
    if lists is None:
        return extend_lists(None, queries, searched_rows(df), k, **search_kwargs)
    return lists
