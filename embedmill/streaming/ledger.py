"""Streaming jobs that monitor embedding runs using the ledger of chunk outcomes.

Deduplication and running aggregates use Spark's state store. There is no watermark, so late
outcomes are never dropped. Each micro-batch upserts the aggregates it changed. These are totals
rather than increments, so the writes are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from embedmill.operators.ledger import (
    BURST_GAP_SECONDS,
    detect_failure_bursts,
    aggregate_failure_windows,
    aggregate_hourly_progress,
)
from embedmill.sources.incremental import KeyedTable
from embedmill.streaming.job import StreamJob


class RunProgressJob(StreamJob):
    """Counts successful, skipped and failed chunks and processed rows for each UTC hour."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = (
            "hour_start timestamp, model string, dim int, successful_chunks bigint, "
            "skipped_chunks bigint, failed_chunks bigint, rows_processed bigint"
        )
        self._hours = KeyedTable(
            spark, f"{output}/hours", schema, ["hour_start", "model", "dim"]
        )

    def result(self) -> DataFrame:
        """Read the metrics per hour, model and dimension, including the current hour."""
        return self._hours.read()

    def _writer(self, stream):
        return _create_upsert_writer(aggregate_hourly_progress(stream), self._hours)


class FailureBurstJob(StreamJob):
    """Detects outages as bursts of failures in a run, each within `gap_seconds` of the previous.

    State is keyed by run and time window. This avoids the skew of a session window, which would
    send a large run to a single task, and still lets a late failure merge two bursts.
    """

    def __init__(
        self, spark: SparkSession, output: str, gap_seconds: int = BURST_GAP_SECONDS
    ):
        super().__init__(spark, output)
        self.gap_seconds = gap_seconds
        schema = (
            "run_id bigint, slot timestamp, first_at timestamp, last_at timestamp, "
            "failures bigint, min_chunk_start bigint, max_chunk_start bigint"
        )
        self._slots = KeyedTable(spark, f"{output}/slots", schema, ["run_id", "slot"])

    def result(self) -> DataFrame:
        """Read all bursts detected so far, including ongoing ones."""
        return detect_failure_bursts(self._slots.read(), self.gap_seconds)

    def _writer(self, stream):
        return _create_upsert_writer(
            aggregate_failure_windows(stream, self.gap_seconds), self._slots
        )


def _create_upsert_writer(
    aggregates_df: DataFrame, table: KeyedTable
) -> DataStreamWriter:
    writer = aggregates_df.writeStream.outputMode("update")
    return writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df))
