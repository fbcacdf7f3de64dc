"""An inverted file (IVF) index: vectors are clustered into cells, and queries probe the nearest.

An index of n vectors has about sqrt(n) cells, so the fraction that a query scans shrinks as the
dataset grows. Centroids are stored as a table, like the vectors; `routing` finds the nearest ones.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embedmill.batches import to_blobs, to_matrix
from embedmill.functions.geometry import sum_by_label
from embedmill.learning.passes import unit_blobs
from embedmill.operators.split import DEFAULT_SEED, sample_by_hash, sample_at_least_one
from embedmill.scratch import materialize, stage
from embedmill.search.exact import find_nearest_neighbors
from embedmill.search.routing import with_buckets
from embedmill.sizing import task_count
from embedmill.sources import folders
from embedmill.sources.versions import new_version, require_version, write_parquet

VECTORS_SCHEMA = "pos bigint, embedding binary, cell bigint"
CENTROIDS_SCHEMA = "pos bigint, embedding binary"
# Stop training when an iteration reduces the mean centroid distance by less than this fraction.
MIN_GAIN = 0.01
CALIBRATION_QUERIES = 256
CALIBRATION_NEIGHBORS = 10
TARGET_RECALL = 0.97
# Real queries are farther from the data than the sampled calibration rows, so probe more cells.
PROBE_MARGIN = 2
MIN_PROBES = 8


@dataclass(frozen=True)
class CellIndex:
    """A persisted IVF index. `probes` is the default number of cells scanned per query.

    A cell's ID is the `pos` of the vector that initialized its centroid. No cell is empty.
    """

    vectors: DataFrame
    centres: DataFrame
    dim: int
    n_cells: int
    probes: int

    @classmethod
    def build(
        cls, vectors: DataFrame, output: str, dim: int, *, seed: int = DEFAULT_SEED
    ) -> "CellIndex":
        """Index all valid vectors and calibrate `probes` against exact search on a sample."""
        spark = vectors.sparkSession
        normalized_df = materialize(unit_blobs(vectors))
        n_rows = normalized_df.count()
        n_cells = math.isqrt(n_rows)
        centres = _fit_centroids(
            normalized_df,
            sample_at_least_one(normalized_df, n_cells, f"{seed} cells"),
            n_cells,
            dim,
        )
        with new_version(spark, output) as folder:
            # Rebalancing writes each cell to few files and splits skewed cells across tasks.
            assigned_df = _assign_cells(normalized_df, centres, n_cells, dim)
            rebalanced_df = assigned_df.hint(
                "rebalance", task_count(normalized_df), "cell"
            )
            stored_df = write_parquet(rebalanced_df, f"{folder}/vectors", ["cell"])
            nonempty_cells = stored_df.selectExpr("cell AS pos").distinct()
            centres = write_parquet(
                centres.join(nonempty_cells, "pos"), f"{folder}/centres"
            )
            index = cls(stored_df, centres, dim, centres.count(), MIN_PROBES)
            index = index._calibrated(
                sample_by_hash(
                    normalized_df, n_rows // CALIBRATION_QUERIES, f"{seed} trials"
                )
            )
            metadata = {"dim": dim, "n_cells": index.n_cells, "probes": index.probes}
            folders.create_file(spark, f"{folder}/index.json", json.dumps(metadata))
        return index

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "CellIndex":
        """Open the latest version of the index at `root`."""
        folder = require_version(spark, root)
        return cls(
            spark.read.schema(VECTORS_SCHEMA).parquet(f"{folder}/vectors"),
            spark.read.schema(CENTROIDS_SCHEMA).parquet(f"{folder}/centres"),
            **json.loads(folders.read_text(spark, f"{folder}/index.json")),
        )

    def search(
        self, queries: DataFrame, k: int, probes: int | None = None
    ) -> DataFrame:
        """Run `find_nearest_neighbors` for each `query_id` over at least its k nearest cells."""
        probed_df = self._probed(queries, max(k, probes or self.probes))
        query_cells = probed_df.selectExpr(
            "query_id", "explode(cells) AS cell", "embedding"
        )
        search_kwargs = {"dim": self.dim, "by": "cell", "across_groups": True}
        return find_nearest_neighbors(
            materialize(query_cells), self.vectors, k, **search_kwargs
        )

    def _probed(self, queries: DataFrame, probes: int) -> DataFrame:
        query_df = queries.selectExpr("query_id AS pos", "embedding")
        routed_df = with_buckets(query_df, self.centres, self.n_cells, probes, self.dim)
        return routed_df.selectExpr("pos AS query_id", "buckets AS cells", "embedding")

    def _calibrated(self, sample_df: DataFrame) -> "CellIndex":
        """Return a copy with `probes` doubled until the sample queries reach `TARGET_RECALL`."""
        sample_df = materialize(sample_df.toDF("query_id", "embedding"))
        probes = self.probes
        ground_truth = materialize(
            find_nearest_neighbors(
                sample_df, self.vectors, CALIBRATION_NEIGHBORS + 1, dim=self.dim
            )
        )
        recall_expr = "avg(size(filter(hits, hit -> array_contains(cells, hit.cell))) / size(hits))"
        while probes < self.n_cells:
            probed_df = self._probed(sample_df, probes // PROBE_MARGIN).join(
                ground_truth, "query_id"
            )
            if (
                probed_df.selectExpr(f"coalesce({recall_expr}, 1)").first()[0]
                >= TARGET_RECALL
            ):
                break
            probes *= 2
        return replace(self, probes=probes)


def _assign_cells(
    vectors: DataFrame, centres: DataFrame, n_cells: int, dim: int
) -> DataFrame:
    routed_df = with_buckets(vectors, centres, n_cells, 1, dim)
    return routed_df.selectExpr("pos", "embedding", "buckets[0] AS cell")


def _fit_centroids(
    vectors: DataFrame, centres: DataFrame, n_cells: int, dim: int
) -> DataFrame:
    """Run spherical k-means on unit vectors to convergence; centroids are unnormalized sums."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cells, labels = np.unique(batch["cell"], return_inverse=True)
            sums = to_blobs(
                sum_by_label(to_matrix(batch["embedding"]), labels, len(cells))
            )
            yield pa.record_batch(
                {"pos": cells, "embedding": sums, "n": np.bincount(labels)}
            )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(dim), 0
        for batch in batches:
            total += to_matrix(batch["embedding"]).sum(axis=0)
            n += batch["n"].sum().as_py()
        # The cosine similarities between unit vectors and their sum add up to the sum's L2 norm.
        stats = {"n": [n], "distance": [n - np.linalg.norm(total)]}
        yield pa.record_batch(
            {"pos": batch["pos"][:1], "embedding": [total.tobytes()], **stats}
        )

    sums_schema = f"{CENTROIDS_SCHEMA}, n bigint"
    distance = math.inf
    centres = materialize(centres)
    while True:
        partial_sums = _assign_cells(vectors, centres, n_cells, dim).mapInArrow(
            compute_partial_sums, sums_schema
        )
        centres = stage(
            partial_sums.groupBy("pos").applyInArrow(
                merge_partial_sums, f"{sums_schema}, distance double"
            )
        )
        prev_distance = distance
        distance = centres.agg(F.sum("distance") / F.sum("n")).first()[0] or 0
        if distance <= 1e-9 or distance >= prev_distance * (1 - MIN_GAIN):
            return centres.select("pos", "embedding")
