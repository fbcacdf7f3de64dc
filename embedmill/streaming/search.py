"""Exact k-nearest-neighbor search over a streaming dataset or streaming queries."""

from pyspark.sql import DataFrame

from embedmill.functions.vectors import invalid_reason
from embedmill.operators.vectors import filter_usable_vectors
from embedmill.search.evaluation import SHORT_LIST
from embedmill.search.exact import (
    DEFAULT_K,
    knn_join,
    merge_lists,
    find_nearest_neighbors,
    explode_ranked_hits,
)
from embedmill.sizing import run_concurrently
from embedmill.sources.incremental import AppendTable
from embedmill.sources.versions import (
    list_committed_versions,
    has_version,
    new_version,
    read_versions,
)
from embedmill.streaming.job import StreamJob

NEIGHBOR_LISTS_SCHEMA = "query_id bigint, hits array<struct<distance: double, pos: bigint>>, n_candidates bigint"
ANSWERS_SCHEMA = (
    "query_id bigint, rank int, pos bigint, _id string, title string, distance double"
)
INVALID_QUERIES_SCHEMA = "query_id bigint, status string"


class IncrementalGroundTruthJob(StreamJob):
    """Maintains the k nearest neighbors of static queries, scanning each dataset row only once."""

    def __init__(self, queries: DataFrame, output: str, dim: int, k: int = DEFAULT_K):
        super().__init__(queries.sparkSession, output)
        self.queries = filter_usable_vectors(
            queries.select("query_id", "embedding"), dim
        )
        self.dim, self.k = dim, k
        self._root = f"{output}/lists"

    def result(self) -> DataFrame:
        """Read the current neighbors as `query_id`, `rank`, `pos` and `distance`."""
        return explode_ranked_hits(self._lists()).select(
            "query_id", "rank", "pos", "distance"
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Search new rows and merge the hits into the stored top-k lists, once per `batch_id`."""
        label = f"delivery{batch_id}"
        if has_version(self.spark, self._root, label):
            return
        candidates_df = filter_usable_vectors(
            batch_df.select("pos", "embedding"), self.dim
        )
        neighbors_df = find_nearest_neighbors(
            self.queries, candidates_df, self.k, dim=self.dim
        )
        merged_df = merge_lists(
            neighbors_df.unionByName(self._lists()), ["query_id"], self.k
        )
        with new_version(self.spark, self._root, label) as folder:
            merged_df.write.parquet(folder)

    def _lists(self) -> DataFrame:
        return read_versions(
            self.spark,
            self._root,
            list_committed_versions(self.spark, self._root)[-1:],
            NEIGHBOR_LISTS_SCHEMA,
        )

    def _writer(self, stream):
        return stream.writeStream.foreachBatch(self.merge)


class QueryAnsweringJob(StreamJob):
    """Answers each incoming query once with its k nearest neighbors in a static dataset."""

    def __init__(self, dataset: DataFrame, output: str, dim: int, k: int = SHORT_LIST):
        super().__init__(dataset.sparkSession, output)
        self.dataset = filter_usable_vectors(
            dataset.select("pos", "_id", "title", "embedding"), dim
        )
        self.dim, self.k = dim, k
        self.answers = AppendTable(self.spark, f"{output}/answers", ANSWERS_SCHEMA)
        self.quarantine = AppendTable(
            self.spark, f"{output}/quarantine", INVALID_QUERIES_SCHEMA
        )

    def result(self) -> DataFrame:
        """Read all answers so far."""
        return self.answers.read()

    def answer(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the answers to a batch of queries and quarantine queries with invalid vectors."""
        label, dim = f"delivery{batch_id}", self.dim
        valid_df = filter_usable_vectors(batch_df.select("query_id", "embedding"), dim)
        invalid_df = batch_df.select(
            "query_id", invalid_reason(dim).alias("status")
        ).dropna()
        writes = [
            lambda: self.answers.append(
                knn_join(valid_df, self.dataset, self.k, dim=dim), label
            ),
            lambda: self.quarantine.append(invalid_df, label),
        ]
        run_concurrently(self.spark, writes)

    def _writer(self, stream):
        return stream.writeStream.foreachBatch(self.answer)
