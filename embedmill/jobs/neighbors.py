"""Resumable job that computes and stores the exact nearest neighbours of a separate query set."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedmill.functions.vectors import invalid_reason
from embedmill.operators.vectors import filter_usable_vectors
from embedmill.scratch import materialize
from embedmill.search.exact import DEFAULT_K, explode_ranked_hits
from embedmill.search.metrics import COSINE, Metric
from embedmill.search.stages import (
    get_progress_folder,
    search_in_stages,
    resolve_stage_count,
)
from embedmill.sources.versions import new_version, write_parquet

# File metadata used to detect changes to a dataset without reading its vectors.
FILE_METADATA_FIELDS = ("file_path", "file_size", "file_modification_time")


class NeighborSearchResult(NamedTuple):
    """The ranked `neighbors` of the valid queries, and the invalid queries in `quarantine`."""

    neighbors: DataFrame
    quarantine: DataFrame


def find_neighbors(
    queries: DataFrame,
    dataset: DataFrame,
    output: str,
    dim: int,
    *,
    k: int = DEFAULT_K,
    id_column: str = "pos",
    metric: Metric = COSINE,
    n_stages: int | None = None,
) -> NeighborSearchResult:
    """Overwrite `output` with the k nearest rows for each `query_id`, or all rows if there are fewer.

    `dataset` must be read directly from files; its invalid vectors are skipped. Ids must be unique
    on both sides, and a null id raises an error. A rerun skips completed stages unless the queries,
    the dataset's files or a setting other than `n_stages` have changed.
    """
    n_stages = resolve_stage_count(dataset, n_stages)
    vector = F.col("embedding").cast("array<double>")
    if not dataset.filter(F.isnull(id_column)).isEmpty():
        raise ValueError(f"some rows of the dataset have no {id_column}")
    checked_queries = materialize(
        queries.select("query_id", vector).withColumn("status", invalid_reason(dim))
    )
    if checked_queries.agg(F.count("*") - F.count_distinct("query_id")).first()[0]:
        raise ValueError("every query needs a query_id of its own")

    valid_queries = checked_queries.filter("status IS NULL").drop("status")
    file_metadata = dataset.select(
        *(f"_metadata.{field}" for field in FILE_METADATA_FIELDS)
    )
    search_options = {"k": k, "dim": dim, "id_column": id_column, "metric": metric}
    neighbor_lists = search_in_stages(
        valid_queries,
        dataset,
        get_progress_folder(output, [valid_queries, file_metadata], search_options),
        cut_by=id_column,
        n_stages=n_stages,
        searched_rows=lambda df: filter_usable_vectors(
            df.select(id_column, vector), dim
        ),
        **search_options,
    )
    neighbors = explode_ranked_hits(neighbor_lists).select(
        "query_id", "rank", id_column, "distance"
    )
    quarantine = checked_queries.filter("status IS NOT NULL").drop("embedding")
    with new_version(dataset.sparkSession, output) as folder:
        tables = NeighborSearchResult(neighbors, quarantine)._asdict()
        return NeighborSearchResult(
            *(write_parquet(tables[name], f"{folder}/{name}") for name in tables)
        )
