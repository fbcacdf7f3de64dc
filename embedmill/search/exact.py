"""Exact (brute-force) search: every query is compared with every row.

Queries and rows must have a valid `embedding` (see `functions.vectors.is_valid_vector`) of at most
`dim` elements. All other columns are passed through to the result and their names must differ
between the two sides, so select only the narrow ones you need. Ties go to the smaller integer id.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedmill.batches import to_record_batch, extend_schema
from embedmill.operators.ordering import add_row_numbers
from embedmill.scratch import materialize
from embedmill.search.metrics import COSINE, Metric
from embedmill.search.pairing import (
    get_label_columns,
    merge_partial_results,
    scan_pairs,
)
from embedmill.search.scans import (
    LIMIT_DEFAULTS,
    BoundedNearestScan,
    NearestScan,
    ProfileScan,
    RadiusScan,
    MultiMetricScan,
)
from embedmill.search.tasks import ScanFactory
from embedmill.sizing import TASK_BYTES, collect_if_small, task_count_for_bytes

DEFAULT_K = 100
# Shuffle size of one hit (a distance and an id).
HIT_BYTES = 32


def find_nearest_neighbors(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    *,
    dim: int,
    id_column: str = "pos",
    metric: Metric = COSINE,
    by: str | None = None,
    across_groups: bool = False,
    stored_queries: bool = False,
) -> DataFrame:
    """Return `hits` (the k nearest rows with their `distance`) and `n_candidates` per query.

    With `by`, a query is compared only with rows that have the same non-null value in that column.
    If `across_groups` is set, a query that appears in several groups gets a single merged list.
    Queries with no candidate rows are omitted.

    Set `stored_queries` for a full query dataset that is cheap to re-read. This skips the extra
    checkpoint and scales the number of merge partitions with the query count.
    """
    scan_factory = _make_nearest_scan_factory(metric, k, id_column)
    added_schema = _build_hits_schema(rows, by)
    partials = scan_pairs(
        queries,
        rows,
        scan_factory,
        added_schema,
        dim=dim,
        by=by,
        stored_queries=stored_queries,
    )
    keys = get_label_columns(queries, by if across_groups else None)
    if stored_queries:
        n_tasks = task_count_for_bytes(
            queries.sparkSession, queries.count() * k * HIT_BYTES
        )
        partials = partials.repartition(n_tasks, *keys)
    return merge_partial_results(partials, keys, partial(merge_lists, k=k), rows)


def extend_lists(
    lists: DataFrame | None,
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    *,
    dim: int,
    id_column: str = "pos",
    metric: Metric = COSINE,
    by: str | None = None,
) -> DataFrame:
    """Return each query's k nearest `hits` across the existing `lists` and additional `rows`.

    The k-th hit of a full list acts as a threshold, so tasks shuffle only hits that can improve it.
    """
    if lists is None:
        initial_lists = find_nearest_neighbors(
            queries, rows, k, dim=dim, id_column=id_column, metric=metric, by=by
        )
        return initial_lists.drop("n_candidates")
    keys = get_label_columns(queries)
    kth_hit = F.get("hits", k - 1)
    limits = lists.select(*keys, kth_hit["distance"], kth_hit[id_column].cast("bigint"))
    bounded_queries = queries.join(limits.toDF(*keys, *LIMIT_DEFAULTS), keys, "left")
    scan_factory = partial(BoundedNearestScan, metric=metric, k=k, id_column=id_column)
    candidates = scan_pairs(
        bounded_queries,
        rows,
        scan_factory,
        _build_hits_schema(rows, by),
        dim=dim,
        by=by,
    )
    partials = candidates.drop(*LIMIT_DEFAULTS).unionByName(
        lists, allowMissingColumns=True
    )
    merged = merge_partial_results(partials, keys, partial(merge_lists, k=k), rows)
    return merged.drop("n_candidates")


def find_nearest_by_metric(
    queries: DataFrame,
    rows: DataFrame,
    metrics: Mapping[str, Metric],
    k: int = DEFAULT_K,
    *,
    dim: int,
    id_column: str = "pos",
) -> DataFrame:
    """Like `find_nearest_neighbors` for each named `metric`, reading the rows only once."""
    scan_factories = {
        name: _make_nearest_scan_factory(metric, k, id_column)
        for name, metric in metrics.items()
    }
    added_schema = f"metric string, {_build_hits_schema(rows)}"
    partials = scan_pairs(
        queries,
        rows,
        partial(MultiMetricScan, new_scans=scan_factories),
        added_schema,
        dim=dim,
    )
    keys = ["metric", *get_label_columns(queries)]
    return merge_partial_results(partials, keys, partial(merge_lists, k=k), rows)


def merge_lists(lists: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Merge each query's partial `hits`, computed over disjoint sets of rows, into its top k."""
    return lists.groupBy(*keys).agg(
        F.expr(f"slice(sort_array(flatten(collect_list(hits))), 1, {k}) AS hits"),
        F.expr("sum(n_candidates) AS n_candidates"),
    )


def find_nearest_targets(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    *,
    dim: int,
    id_column: str,
    metric: Metric = COSINE,
) -> DataFrame:
    """Like `find_nearest_neighbors` for many queries, broadcasting the targets if they fit."""
    collected_targets = collect_if_small(targets, TASK_BYTES // (8 * dim))
    if collected_targets is None:
        return find_nearest_neighbors(
            queries, targets, k, dim=dim, id_column=id_column, metric=metric
        )
    broadcast_targets = queries.sparkSession.sparkContext.broadcast(
        to_record_batch(collected_targets)
    )
    scan_factory = _make_nearest_scan_factory(metric, k, id_column)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for scan in map(scan_factory, filter(len, batches)):
            yield from scan.feed(broadcast_targets.value)
            yield from scan.finish()

    schema = extend_schema(queries, _build_hits_schema(targets), without=["embedding"])
    return queries.mapInArrow(search_partition, schema)


def explode_ranked_hits(lists: DataFrame) -> DataFrame:
    """Explode `hits` into one row per hit, with a 1-based `rank` and the hit's fields."""
    label_columns = [name for name in lists.columns if name != "hits"]
    hits = lists.selectExpr(*label_columns, "posexplode(hits) AS (_index, _hit)")
    return hits.selectExpr(*label_columns, "_index + 1 AS rank", "_hit.*")


def knn_join(
    queries: DataFrame,
    rows: DataFrame,
    k: int = DEFAULT_K,
    *,
    dim: int,
    id_column: str = "pos",
    metric: Metric = COSINE,
) -> DataFrame:
    """Join each query to its k nearest rows: query columns, `rank`, row columns and `distance`."""
    lists = find_nearest_neighbors(
        queries, rows, k, dim=dim, id_column=id_column, metric=metric
    )
    return explode_ranked_hits(lists).select(
        *get_label_columns(queries), "rank", *get_label_columns(rows), "distance"
    )


def radius_join(
    queries: DataFrame,
    rows: DataFrame,
    radius: float,
    *,
    dim: int,
    id_column: str = "pos",
    metric: Metric = COSINE,
) -> DataFrame:
    """Return all pairs within `radius`, uncapped, with `distance` and a per-query `rank`."""
    scan_factory = partial(RadiusScan, metric=metric, radius=radius)
    added_schema = f"{_build_label_schema(rows)}, distance double"
    pairs = materialize(scan_pairs(queries, rows, scan_factory, added_schema, dim=dim))
    sort_columns = ["distance", id_column]
    ranked = add_row_numbers(
        pairs, sort_columns, "rank", group_by=get_label_columns(queries), start=1
    )
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def compute_distance_profiles(
    queries: DataFrame,
    rows: DataFrame,
    k: int = DEFAULT_K,
    *,
    dim: int,
    metric: Metric = COSINE,
) -> DataFrame:
    """Compute summary statistics of each query's distances to all rows, in one pass.

    Returns `nearest`, `kth`, `mean_distance`, `contrast` (mean / k-th; low for hard queries),
    `n_at_zero`, and `n_tied_out`, the number of rows outside the top k that tie with the k-th.
    """
    added_schema = (
        "smallest array<double>, n_tied_out bigint, n_at_zero bigint, total double, "
        "n_candidates bigint"
    )
    partials = scan_pairs(
        queries, rows, partial(ProfileScan, metric=metric, k=k), added_schema, dim=dim
    )

    def merge_profiles(profiles: DataFrame, keys: Sequence[str]) -> DataFrame:
        sum_columns = ["n_at_zero", "total", "n_candidates"]
        aggregated = profiles.groupBy(*keys).agg(
            F.expr("sort_array(flatten(collect_list(smallest))) AS pool"),
            F.expr(
                "collect_list(struct(array_max(smallest) AS at, n_tied_out AS n)) AS ties"
            ),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
        with_kth = aggregated.selectExpr(
            "*", f"pool[least({k}, size(pool)) - 1] AS kth"
        )
        return with_kth.selectExpr(
            *keys,
            *sum_columns,
            f"slice(pool, 1, {k}) AS smallest",
            f"""size(filter(pool, (distance, i) -> i >= {k} AND distance = kth))
                + aggregate(ties, 0L, (n, tie) -> n + IF(tie.at = kth, tie.n, 0)) AS n_tied_out""",
        )

    return merge_partial_results(
        partials, get_label_columns(queries), merge_profiles, rows
    ).selectExpr(
        *get_label_columns(queries),
        "smallest[0] AS nearest",
        "array_max(smallest) AS kth",
        "total / n_candidates AS mean_distance",
        "try_divide(total / n_candidates, array_max(smallest)) AS contrast",
        "n_at_zero",
        "n_tied_out",
    )


def _make_nearest_scan_factory(metric: Metric, k: int, id_column: str) -> ScanFactory:
    if k < 1:
        raise ValueError(f"k must be positive, got {k}")
    return partial(NearestScan, metric=metric, k=k, id_column=id_column)


def _build_label_schema(rows: DataFrame, by: str | None = None) -> str:
    column_types = dict(rows.dtypes)
    return ", ".join(
        f"`{name}` {column_types[name]}" for name in get_label_columns(rows, by)
    )


def _build_hits_schema(rows: DataFrame, by: str | None = None) -> str:
    return f"hits array<struct<distance double, {_build_label_schema(rows, by)}>>, n_candidates bigint"
