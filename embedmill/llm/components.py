"""Distributed connected components for graphs that grow with the size of the dataset."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embedmill.operators.joins import lookup_join
from embedmill.scratch import stage
from embedmill.sizing import broadcast_if_small


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, the smallest reachable node; root nodes are omitted.

    `edges` has the columns `node` and `other`. In each iteration, a node's parent is its smallest
    neighbour; the node is relinked to its grandparent and its other edges move to its parent (Liu
    and Tarjan, 2019). Path lengths halve until every component is a star. Adjacency lists are never
    collected, and each iteration's result is staged on shared storage.
    """
    edges = _orient_edges(edges, F.col("node"), F.col("other"), F.lit(True))
    while not edges.filter("moved").isEmpty():
        parents = broadcast_if_small(
            edges.groupBy("node").agg(F.min("other").alias("above"))
        )
        with_parent = lookup_join(edges, parents, ["node"], salt_by=["other"])
        reversed_edges = with_parent.selectExpr(
            "node AS child", "above AS parent", "other AS node"
        )
        with_both_parents = lookup_join(
            reversed_edges, parents, ["node"], salt_by=["child"], how="left"
        )
        is_parent_edge = F.col("node") == F.col("parent")
        src = F.when(is_parent_edge, F.col("child")).otherwise(F.col("parent"))
        moved = ~is_parent_edge | F.col("above").isNotNull()
        edges = _orient_edges(
            with_both_parents, src, F.coalesce("above", "node"), moved
        )
    return edges.select("node", F.col("other").alias("component"))


def _orient_edges(df: DataFrame, src: Column, dst: Column, moved: Column) -> DataFrame:
    """Drop self-loops, orient edges from the larger to the smaller node, deduplicate and stage."""
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("other")
    edges = df.filter(src != dst).select(*endpoints, moved.alias("moved"))
    # A checkpoint would propagate its size estimate, which each iteration's joins would multiply.
    return stage(edges.groupBy("node", "other").agg(F.max("moved").alias("moved")))
