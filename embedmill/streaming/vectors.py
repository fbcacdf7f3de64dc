"""Streaming jobs that maintain a vector table from new corpus rows, shards or edits."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embedmill.functions.text import build_model_input
from embedmill.operators.edits import EDIT_ORDER, get_latest_edits
from embedmill.operators.embedding import Embedder, embed_rows
from embedmill.operators.shards import NEWEST_SHARD, get_latest_vectors, unsound_shards
from embedmill.scratch import materialize
from embedmill.sizing import run_concurrently
from embedmill.sources.incremental import AppendTable, KeyedTable
from embedmill.sources.shards import ShardTable
from embedmill.sources.tables import CORPUS_FIELDS, SCHEMAS
from embedmill.sources.versions import (
    list_committed_versions,
    read_versions,
    write_table,
)
from embedmill.streaming.job import StreamJob


class EmbeddingStreamJob(StreamJob):
    """Base job that calls a model. Rows left pending by an outage are retried in the next batch."""

    def __init__(self, spark: SparkSession, output: str, embedder: Embedder, dim: int):
        super().__init__(spark, output)
        self.embedder, self.dim = embedder, dim

    def catch_up(self, stream: DataFrame, partitions: int | None = None) -> DataFrame:
        """Process all available data, retry any pending rows and return the result."""
        self.start(stream, partitions=partitions).awaitTermination()
        if not (pending_df := self.pending()).isEmpty():
            self.merge(pending_df.limit(0))
        return self.result()

    @abstractmethod
    def pending(self) -> DataFrame:
        """Read the ingested rows that are still waiting to be embedded."""

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        """Embed and store a micro-batch together with the pending rows."""

    def _writer(self, stream):
        return stream.writeStream.foreachBatch(self.merge)


class CorpusEmbeddingJob(EmbeddingStreamJob):
    """Embeds incoming corpus rows and appends each to the dataset exactly once.

    An input rejected by the model is stored with its error instead of a vector and does not
    affect other rows.
    """

    def __init__(self, spark: SparkSession, output: str, embedder: Embedder, dim: int):
        super().__init__(spark, output, embedder, dim)
        schema = f"{SCHEMAS['corpus_rows']}, embedding array<double>, error string, pending boolean"
        self._deliveries = AppendTable(spark, f"{output}/dataset", schema)

    def result(self) -> DataFrame:
        """Read the dataset: the corpus columns, `embedding` and `error`."""
        return self._deliveries.read().filter("NOT pending").drop("pending")

    def pending(self) -> DataFrame:
        """Read the latest batch's pending rows, including those carried over from earlier ones."""
        return self._deliveries.last().filter("pending").select("pos", *CORPUS_FIELDS)

    def merge(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        """Embed and append the new and pending rows, unless `batch_id` is already committed."""
        input_df = batch_df.select("pos", *CORPUS_FIELDS).union(self.pending())
        embedded_df = embed_rows(
            input_df.withColumn("input", build_model_input()), self.embedder, self.dim
        )
        self._deliveries.append(
            embedded_df, None if batch_id is None else f"delivery{batch_id}"
        )


class ShardIngestJob(StreamJob):
    """Ingests incoming shards, keeping the vector from the latest shard per `dim` and `pos`."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        file_schema = "file_name string, modified_at timestamp"
        vector_schema = f"dim int, pos bigint, {file_schema}, embedding array<double>"
        quarantine_schema = (
            f"{file_schema}, status string, found_rows bigint, found_dim bigint"
        )
        self.vectors = KeyedTable(
            spark, f"{output}/vectors", vector_schema, ["dim", "pos"], NEWEST_SHARD
        )
        self.quarantine = KeyedTable(
            spark, f"{output}/quarantine", quarantine_schema, ["file_name"]
        )

    def result(self) -> DataFrame:
        """Read the vectors, each with the `file_name` and `modified_at` of its shard."""
        return self.vectors.read()

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert the vectors from a batch of shard files and quarantine invalid shards."""
        files_df = ShardTable(batch_df).files()
        writes = [
            lambda: self.vectors.upsert(get_latest_vectors(files_df)),
            lambda: self.quarantine.upsert(unsound_shards(files_df)),
        ]
        run_concurrently(self.spark, writes)

    def _writer(self, stream):
        return stream.writeStream.foreachBatch(lambda batch_df, _: self.merge(batch_df))


class EditUpsertJob(EmbeddingStreamJob):
    """Upserts entity embeddings from a stream of edits that may be late or duplicated.

    Deletes are stored as tombstones (rows without a vector), so an older edit cannot restore the
    entity. Only edits newer than the stored one are sent to the model. While an edit is pending,
    the entity keeps its previous vector.
    """

    def __init__(self, spark: SparkSession, output: str, embedder: Embedder, dim: int):
        super().__init__(spark, output, embedder, dim)
        schema = (
            "_id string, edit_id bigint, edited_at timestamp, deleted boolean, "
            "embedding array<double>, error string"
        )
        self._entities = KeyedTable(
            spark, f"{output}/entities", schema, ["_id"], EDIT_ORDER
        )
        self._pending = f"{output}/pending"

    def result(self) -> DataFrame:
        """Read the non-deleted entities; `error` is set if the model rejected the latest edit."""
        return self._entities.read().filter("NOT deleted").drop("deleted")

    def pending(self) -> DataFrame:
        """Read the edits that are still waiting to be embedded."""
        latest_version = list_committed_versions(self.spark, self._pending)[-1:]
        return read_versions(
            self.spark, self._pending, latest_version, SCHEMAS["corpus_edits"]
        )

    def merge(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        """Idempotently apply a batch of edits together with the pending ones."""
        pending_df = self.pending()
        edits_df = get_latest_edits(
            batch_df.select(pending_df.columns).union(pending_df)
        )
        newer_edits_df = self._entities.newer_than_stored(materialize(edits_df))
        input_df = newer_edits_df.withColumn(
            "input", F.when(~F.col("deleted"), build_model_input())
        )
        embedded_df = materialize(embed_rows(input_df, self.embedder, self.dim))
        self._entities.upsert(embedded_df.filter("NOT pending"))
        write_table(
            embedded_df.filter("pending").select(pending_df.columns), self._pending
        )
