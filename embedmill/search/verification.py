"""Validate externally generated neighbour lists against their source vectors.

A single scan of each bundle's train vectors computes, for every test vector, both its k smallest
distances and the true distances to its listed neighbours. Vectors are never joined to individual
list entries.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedmill.batches import build_list_array, to_lists
from embedmill.operators.joins import lookup_join
from embedmill.search.metrics import COSINE
from embedmill.search.pairing import merge_partial_results, scan_pairs
from embedmill.search.scans import QUERY_TILE_SIZE, Scan
from embedmill.sizing import broadcast_if_small

LIST_KEY = ["bundle_id", "test_idx"]
MEASURES_SCHEMA = (
    "smallest array<double>, listed array<struct<idx: bigint, distance: double>>"
)

# Checked in order; the first matching condition determines a list's verdict.
FAILURE_CONDITIONS = {
    "no_vector": "has_vector IS NULL",
    "no_list": "neighbors IS NULL OR distances IS NULL",
    "wrong_length": "size(neighbors) != k OR size(distances) != k",
    "bad_index": "size(truth) != k",
    "wrong_distance": """exists(zip_with(neighbors, distances, (idx, given) -> given - truth[idx]),
                                error -> (abs(error) <= tolerance) IS NOT TRUE)""",
    "unordered": "distances != sort_array(distances)",
    "not_nearest": "n_right < k",
}
VERDICTS = (*FAILURE_CONDITIONS, "ok")


def validate_neighbor_lists(
    vectors: DataFrame, neighbor_lists: DataFrame, k: int, tolerance: float, *, dim: int
) -> DataFrame:
    """Return `k`, `n_right` and one of `VERDICTS` for each test vector or neighbour list.

    `vectors` holds the valid vectors of all bundles. `k` is capped at the size of a bundle's train
    split. `n_right` counts the listed neighbours whose true distance is at most the k-th smallest
    distance plus `tolerance`.
    """
    train = vectors.filter("side = 'train'").select("bundle_id", "idx", "embedding")
    test = vectors.filter("side = 'test'").selectExpr(
        "bundle_id", "idx AS test_idx", "embedding"
    )
    distinct_neighbors = F.expr(
        "coalesce(array_distinct(array_compact(neighbors)), array()) AS named"
    )
    queries = test.join(neighbor_lists, LIST_KEY, "left").select(
        *LIST_KEY, distinct_neighbors, "embedding"
    )
    partials = scan_pairs(
        queries,
        train,
        partial(VerificationScan, k=k),
        MEASURES_SCHEMA,
        dim=dim,
        by="bundle_id",
    )

    def merge(partials_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return partials_df.groupBy(*keys).agg(
            F.expr(
                f"slice(sort_array(flatten(collect_list(smallest))), 1, {k}) AS smallest"
            ),
            F.expr("flatten(collect_list(listed)) AS listed"),
        )

    true_distances = merge_partial_results(partials, LIST_KEY, merge, train)
    test_lists = test.selectExpr(*LIST_KEY, "true AS has_vector").join(
        neighbor_lists, LIST_KEY, "full"
    )
    train_counts = broadcast_if_small(train.groupBy("bundle_id").count())
    with_counts = lookup_join(
        test_lists, train_counts, ["bundle_id"], salt_by=["test_idx"], how="left"
    )
    enriched = with_counts.join(true_distances, LIST_KEY, "left").withColumns(
        {
            "k": F.least(F.lit(k), F.coalesce("count", F.lit(0))).cast("int"),
            "tolerance": F.lit(tolerance),
            "farthest": F.array_max("smallest") + tolerance,
            "truth": F.expr("coalesce(map_from_entries(listed), map())"),
        }
    )
    n_correct = F.expr(
        "IF(has_vector, size(filter(map_values(truth), d -> d <= farthest)), NULL)"
    )
    failures = [
        F.when(F.expr(condition), name)
        for name, condition in FAILURE_CONDITIONS.items()
    ]
    verdict = F.coalesce(*failures, F.lit("ok"))
    validated = enriched.withColumn("n_right", n_correct).withColumn("verdict", verdict)
    return validated.select(*LIST_KEY, "k", "n_right", "verdict")


class VerificationScan(Scan):
    """Compute each query's k smallest distances and its distances to the rows in `named`.

    The result columns follow `MEASURES_SCHEMA`.
    """

    def __init__(self, queries: pa.RecordBatch, k: int):
        super().__init__(queries, COSINE, COSINE.queries(queries))
        self.k = k
        self.smallest = [np.empty((len(tile), 0)) for tile in self.tiles]
        self.named = queries["named"].flatten().to_numpy()
        self.namers = pc.list_parent_indices(queries["named"]).to_numpy()
        self.distances = np.full(len(self.named), np.nan)

    def _compare(self, payload, vectors):
        columns = pc.index_in(self.named, payload["idx"]).fill_null(-1).to_numpy()
        matches = np.flatnonzero(columns >= 0)
        tile_ids, tile_rows = np.divmod(self.namers[matches], QUERY_TILE_SIZE)
        for tile_id, queries in enumerate(self.tiles):
            distances = 1.0 - queries @ vectors.T
            in_tile = slice(*np.searchsorted(tile_ids, [tile_id, tile_id + 1]))
            self.distances[matches[in_tile]] = distances[
                tile_rows[in_tile], columns[matches[in_tile]]
            ]
            candidates = np.hstack([self.smallest[tile_id], distances])
            top_k = min(self.k, candidates.shape[1])
            self.smallest[tile_id] = np.partition(candidates, top_k - 1, axis=1)[
                :, :top_k
            ].copy()
        return ()

    def finish(self):
        is_matched = ~np.isnan(self.distances)
        fields = [self.named[is_matched], self.distances[is_matched]]
        match_counts = np.bincount(self.namers[is_matched], minlength=len(self.labels))
        listed = build_list_array(
            pa.StructArray.from_arrays(fields, ["idx", "distance"]), match_counts
        )
        smallest = to_lists(np.vstack(self.smallest))
        yield self.labels.append_column("smallest", smallest).append_column(
            "listed", listed
        )
