"""Incremental maintenance of exact neighbor lists under inserts, updates and deletes.

Each list stores a reserve of hits beyond the requested k, and a `horizon`: the (distance, pos)
bound up to which the list is known to be complete. The horizon is null if the list holds all rows.
Deleting rows and merging in hits from new rows both preserve this invariant. Only a list with
fewer than k hits left within its horizon requires a rescan of the unchanged rows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedmill.operators.joins import lookup_join
from embedmill.scratch import stage
from embedmill.search.exact import (
    DEFAULT_K,
    find_nearest_neighbors,
    explode_ranked_hits,
)
from embedmill.search.metrics import COSINE, Metric
from embedmill.sizing import broadcast_if_small

DEFAULT_RESERVE = 100
HIT_TYPE = "struct<distance: double, pos: bigint>"
NEIGHBOR_LISTS_SCHEMA = (
    f"query_id bigint, hits array<{HIT_TYPE}>, horizon {HIT_TYPE}, searched_all boolean"
)


@dataclass(frozen=True)
class NeighborListMaintainer:
    """Builds and incrementally updates neighbor lists with `NEIGHBOR_LISTS_SCHEMA`.

    Queries need a `query_id`, rows need a `pos`, and both need a valid `embedding`. `reserve`
    controls how often a query needs a full rescan (reported in `searched_all`) and does not
    affect its k nearest neighbors.
    """

    dim: int
    k: int = DEFAULT_K
    reserve: int = DEFAULT_RESERVE
    metric: Metric = COSINE

    def __post_init__(self) -> None:
        if self.k < 1 or self.reserve < 0:
            raise ValueError("k must be positive, and the reserve must not be negative")

    def search(self, queries: DataFrame, rows: DataFrame) -> DataFrame:
        """Compare every query with every row. The result is empty if `rows` is empty."""
        inputs = queries.select("query_id", "embedding"), rows.select(
            "pos", "embedding"
        )
        neighbors = find_nearest_neighbors(
            *inputs, self.k + self.reserve, dim=self.dim, metric=self.metric
        )
        horizon_expr = "IF(n_candidates > size(hits), array_max(hits), NULL) AS horizon"
        return neighbors.selectExpr(
            "query_id", "hits", horizon_expr, "true AS searched_all"
        )

    def revise(
        self,
        lists: DataFrame,
        queries: DataFrame,
        *,
        removed: DataFrame,
        added: DataFrame,
        rows: DataFrame,
    ) -> DataFrame:
        """Update the lists to match `rows`: the previous rows minus `removed`, plus `added`.

        An updated row appears in both `removed` and `added`. `rows` is read only if some list has
        fewer than k hits left within its horizon.
        """
        partials = _explode_remaining_hits(lists, removed).unionByName(
            self.search(queries, added)
        )
        merged = stage(self._merge(partials))
        needs_rescan = (F.size("hits") < self.k) & F.isnotnull("horizon")
        rescan_ids = merged.filter(needs_rescan).select("query_id")
        if rescan_ids.isEmpty():
            return merged
        recomputed = self.search(
            queries.join(rescan_ids, "query_id", "left_semi"), rows
        )
        return merged.filter(~needs_rescan).unionByName(recomputed)

    def nearest(self, lists: DataFrame) -> DataFrame:
        """Return `query_id`, `rank`, `pos` and `distance` of the k nearest hits in each list."""
        top_k = lists.select("query_id", F.slice("hits", 1, self.k).alias("hits"))
        return explode_ranked_hits(top_k).select("query_id", "rank", "pos", "distance")

    def _merge(self, partials: DataFrame) -> DataFrame:
        """Merge a query's lists of disjoint rows; the result is complete to the minimum horizon."""
        max_hits = self.k + self.reserve
        aggregated = partials.groupBy("query_id").agg(
            F.expr("sort_array(flatten(collect_list(hits))) AS hits"),
            F.min("horizon").alias("horizon"),
        )
        hits_within_horizon = F.expr(
            "filter(hits, hit -> horizon IS NULL OR hit <= horizon)"
        )
        return aggregated.withColumn("hits", hits_within_horizon).selectExpr(
            "query_id",
            f"slice(hits, 1, {max_hits}) AS hits",
            f"IF(size(hits) > {max_hits}, hits[{max_hits - 1}], horizon) AS horizon",
            "false AS searched_all",
        )


def _explode_remaining_hits(lists: DataFrame, removed: DataFrame) -> DataFrame:
    """Explode the lists into single-hit lists, leaving an empty list where the row was removed."""
    tombstones = broadcast_if_small(
        removed.selectExpr("pos", "true AS is_gone").distinct()
    )
    hits = lists.selectExpr("* EXCEPT (hits)", "inline(hits)")
    flagged_hits = lookup_join(
        hits, tombstones, ["pos"], salt_by=["query_id"], how="left"
    )
    remaining_hits_expr = "IF(is_gone, array(), array(struct(distance, pos))) AS hits"
    return flagged_hits.selectExpr(
        "query_id", remaining_hits_expr, "horizon", "searched_all"
    )
