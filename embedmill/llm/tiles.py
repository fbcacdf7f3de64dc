"""Find similarity links within overlapping groups of any size, without materializing the pairs.

A group that is too large for one task is split into blocks, and each pair of blocks forms a tile
that is processed independently. For each linked member, a tile outputs the number of rows it links
to and the smallest node id in its connected component within that tile.

An oversized group usually consists mostly of near-duplicates of one item. By the triangle
inequality, members within half the distance threshold of the group's centre all link to each other.
They form a clique whose links are counted without pairwise comparison, so clique blocks are only
compared with the blocks of the remaining members.
"""

import math
from collections.abc import Iterable
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embedmill.batches import add_columns, split_by_column
from embedmill.llm.arrays import parent_indices
from embedmill.llm.components import connected_components
from embedmill.llm.fitting import hash_uniform
from embedmill.operators.joins import lookup_join
from embedmill.scratch import stage
from embedmill.sizing import broadcast_if_small

CENTRE_SAMPLE = 31


class SimilarityRule(Protocol):
    """Decides whether two members are linked by comparing their payloads."""

    def find_links(
        self, payloads: pa.Array, n_left: int
    ) -> Iterable[tuple[int, np.ndarray]]:
        """Yield each member's index with the indices of its neighbors, reporting each link once.

        With more than `n_left` members, yield only links from the first `n_left` to the rest.
        """

    def centre(self, payloads: pa.Array) -> bytes:
        """Return a payload that represents the centre of `payloads`."""

    def are_central(self, payloads: pa.Array, centre: bytes) -> np.ndarray:
        """Return a mask of the payloads close enough to `centre` to all link to each other."""


def link_groups(
    members: DataFrame,
    similarity: SimilarityRule,
    lightest_block: int,
    heaviest_block: int,
) -> DataFrame:
    """Return `node`, `n_links` and `component` for each member with at least one link.

    Each member has a unique `node` id, the number of rows it represents (`copies`), its distinct
    `groups`, a binary `payload` and the payload's `weight`. `n_links` is the sum of its neighbors'
    `copies`; a pair that shares several groups is counted only in the one with the lowest id.
    `members` is scanned multiple times.

    A group is split if its weight exceeds the average per shuffle partition, but into no more tiles
    than there are partitions. Both rules are subject to the block weight bounds `lightest_block`
    and `heaviest_block`.
    """
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_group = _explode_groups(members).groupBy("group")
    group_stats_df = by_group.agg(
        F.sum("weight").alias("load"), F.count("*").alias("n_members")
    )
    total_weight = (
        members.agg(F.sum(F.col("weight") * F.size("groups"))).first()[0] or 0
    )
    split_threshold = min(
        heaviest_block, max(lightest_block, total_weight / n_partitions)
    )
    tile_limit_weight = F.sum("weight") / math.sqrt(2 * n_partitions)
    block_weight = F.least(
        F.lit(heaviest_block), F.greatest(F.lit(split_threshold), tile_limit_weight)
    )

    skewed_groups_df = broadcast_if_small(
        group_stats_df.filter(F.col("load") > split_threshold)
    )
    if skewed_groups_df.isEmpty():
        single_block_exprs = "0L AS block", "0L AS facing", "bigint(NULL) AS clique"
        single_block_df = _explode_groups(members).selectExpr("*", *single_block_exprs)
        links_df = _search_tiles(single_block_df, similarity, n_partitions)
    else:
        cliques_df = _assign_cliques(members, skewed_groups_df, similarity)
        tiled_df = _assign_blocks(
            members.join(cliques_df.drop("copies"), "node", "left"), block_weight
        )
        links_df = _search_tiles(tiled_df, similarity, n_partitions).unionByName(
            _count_clique_links(cliques_df)
        )
    links_df = stage(links_df)
    link_counts_df = links_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    joined_df = link_counts_df.join(connected_components(links_df), "node", "left")
    return joined_df.withColumn("component", F.coalesce("component", "node"))


def _explode_groups(members: DataFrame) -> DataFrame:
    return members.select("*", F.explode("groups").alias("group"))


def _assign_cliques(
    members: DataFrame, skewed_groups_df: DataFrame, similarity: SimilarityRule
) -> DataFrame:
    """Set each member's `clique` to the lowest id of the skewed groups whose centre it is near."""
    skewed_members_df = lookup_join(
        _explode_groups(members), skewed_groups_df, ["group"], salt_by=["node"]
    )
    downsampled_df = skewed_members_df.filter(
        hash_uniform("node") * F.col("n_members") < 2 * CENTRE_SAMPLE
    )
    sample_rank = F.row_number().over(
        Window.partitionBy("group").orderBy(hash_uniform("node"), "node")
    )
    sample_df = downsampled_df.select(
        "group", "payload", sample_rank.alias("n")
    ).filter(f"n <= {CENTRE_SAMPLE}")

    def find_centre(group_sample: pa.Table) -> pa.Table:
        centre = similarity.centre(group_sample["payload"].combine_chunks())
        return pa.table({"group": group_sample["group"][:1], "centre": [centre]})

    def flag_central(batch: pa.RecordBatch) -> list[np.ndarray]:
        is_central = np.zeros(len(batch), bool)
        for _, group_rows in split_by_column(
            batch.append_column("row", np.arange(len(batch))), "group"
        ):
            centre = group_rows["centre"][0].as_py()
            is_central[group_rows["row"].to_numpy()] = similarity.are_central(
                group_rows["payload"], centre
            )
        return [is_central]

    centres_df = sample_df.groupBy("group").applyInArrow(
        find_centre, "group bigint, centre binary"
    )
    with_centre_df = lookup_join(
        _explode_groups(members),
        broadcast_if_small(centres_df),
        ["group"],
        salt_by=["node"],
    )
    flagged_df = add_columns(
        with_centre_df,
        flag_central,
        "is_central boolean",
        consumes=["payload", "centre"],
    )
    central_by_node = flagged_df.filter("is_central").groupBy("node", "copies")
    return broadcast_if_small(central_by_node.agg(F.min("group").alias("clique")))


def _count_clique_links(cliques_df: DataFrame) -> DataFrame:
    totals_df = cliques_df.groupBy("clique").agg(
        F.sum("copies").alias("n"), F.min("node").alias("other")
    )
    joined_df = lookup_join(
        cliques_df, broadcast_if_small(totals_df), ["clique"], salt_by=["node"]
    )
    return joined_df.selectExpr("node", "n - copies AS n_links", "other")


def _assign_blocks(members: DataFrame, block_weight: Column) -> DataFrame:
    """Assign each member a `block` per group and replicate it for each `facing` block to compare.

    The first `n_inner` blocks of a group hold its largest clique by weight and are not compared
    with each other.
    """

    def count_blocks(weight: Column, n_members: Column) -> Column:
        return F.least(F.ceil(weight / block_weight), n_members)

    clique_stats = _explode_groups(members).groupBy("group", "clique")
    clique_stats = clique_stats.agg(
        F.sum("weight").alias("weight"), F.count("*").alias("n")
    )
    largest_clique = F.max(
        F.when(F.isnotnull("clique"), F.struct("weight", "n", "clique"))
    )
    clique_weight, clique_size = (
        F.coalesce(largest_clique[field], F.lit(0)) for field in ("weight", "n")
    )
    layouts_df = clique_stats.groupBy("group").agg(
        (F.sum("weight") > block_weight).alias("is_heavy"),
        largest_clique["clique"].alias("inner"),
        count_blocks(clique_weight, clique_size).alias("n_inner"),
        count_blocks(F.sum("weight") - clique_weight, F.sum("n") - clique_size).alias(
            "n_outer"
        ),
    )
    layouts_df = broadcast_if_small(layouts_df.filter("is_heavy"))
    with_layout_df = lookup_join(
        _explode_groups(members), layouts_df, ["group"], salt_by=["node"], how="left"
    )
    with_layout_df = with_layout_df.fillna({"n_inner": 0, "n_outer": 1}).filter(
        "n_outer > 0"
    )
    return with_layout_df.selectExpr(
        "*",
        """IF(clique = inner, pmod(xxhash64(node), n_inner),
              n_inner + pmod(xxhash64(node), n_outer)) AS block""",
        "explode(sequence(IF(clique = inner, n_inner, 0), n_inner + n_outer - 1)) AS facing",
    )


def _search_tiles(
    dealt: DataFrame, similarity: SimilarityRule, n_partitions: int
) -> DataFrame:
    """Find the links in each tile. A group's tiles go to consecutive partitions to avoid skew."""
    min_block = F.least("block", "facing")
    max_block = F.greatest("block", "facing")
    tile_id = F.shiftright(max_block * (max_block + 1), 1) + min_block
    tiles_df = dealt.select(
        *("group", "node", "copies", "clique", "payload", "block", "facing"),
        F.filter("groups", lambda group_id: group_id < F.col("group")).alias("earlier"),
        tile_id.alias("tile"),
        F.pmod(F.hash("group") + tile_id, F.lit(n_partitions))
        .cast("int")
        .alias("task"),
    )
    by_tile = tiles_df.repartitionById(n_partitions, "task").groupBy(
        "task", "group", "tile"
    )
    return by_tile.applyInArrow(
        lambda members: _summarize_tile_links(members, similarity),
        "node bigint, n_links bigint, other bigint",
    )


def _summarize_tile_links(tile: pa.Table, similarity: SimilarityRule) -> pa.Table:
    tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    links = similarity.find_links(
        tile["payload"].combine_chunks(), np.sum(blocks == blocks[0])
    )
    has_both_blocks = tile["facing"][0].as_py() == blocks[-1]
    pair_filter = _DuplicatePairFilter(tile)
    n_links = np.zeros(len(nodes), np.int64)
    roots = nodes.copy()
    for member, neighbors in links if has_both_blocks else ():
        neighbors = pair_filter.strangers(member, neighbors)
        n_links[neighbors] += copies[member]
        n_links[member] += copies[neighbors].sum()
        linked_roots = np.append(roots[neighbors], roots[member])
        if len(roots_to_merge := linked_roots[linked_roots > linked_roots.min()]):
            roots[np.isin(roots, roots_to_merge)] = linked_roots.min()
    return pa.table({"node": nodes, "n_links": n_links, "other": roots}).filter(
        n_links > 0
    )


class _DuplicatePairFilter:
    """Filters out a tile's pairs that are already counted in a clique or in a lower-id group."""

    def __init__(self, tile: pa.Table):
        encoded_cliques = pc.dictionary_encode(tile["clique"].combine_chunks())
        self._cliques = encoded_cliques.indices.fill_null(-1).to_numpy()
        self._groups = tile["earlier"].to_numpy()
        flat_groups = pc.list_flatten(tile["earlier"]).to_numpy()
        sort_order = np.argsort(flat_groups)
        groups, starts = np.unique(flat_groups[sort_order], return_index=True)
        members = parent_indices(pc.list_value_length(tile["earlier"]).to_numpy())[
            sort_order
        ]
        self._members = dict(zip(groups.tolist(), np.split(members, starts[1:])))

    def strangers(self, member: int, neighbors: np.ndarray) -> np.ndarray:
        """Return the neighbors whose link to `member` is not counted elsewhere."""
        is_duplicate = (self._cliques == self._cliques[member]) & (
            self._cliques[member] >= 0
        )
        for group in self._groups[member].tolist():
            is_duplicate[self._members[group]] = True
        return neighbors[~is_duplicate[neighbors]]
