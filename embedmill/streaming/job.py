"""Base class for streaming jobs that store their results and checkpoint in one output folder."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_START_LOCK = Lock()


class StreamJob(ABC):
    """Incrementally updates a stored result, resuming from the output's checkpoint on restart.

    Spark may replay a micro-batch after a restart, so every job must write idempotently.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output = spark, output

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger `interval` such as "1 minute", or `availableNow` if unset.

        `partitions` overrides the session's shuffle partition count. For stateful queries, Spark
        does not tune this count adaptively, and it cannot be changed after the first start.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self.output}/_checkpoint"
        )
        with _override_shuffle_partitions(stream.sparkSession, partitions):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame, partitions: int | None = None) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream, partitions=partitions).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the stored result as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to `stream` and return a writer for its sink."""


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, count: int | None
) -> Iterator[None]:
    """Temporarily override the shuffle partition count; a query keeps the value it started with."""
    with _START_LOCK:
        previous_count = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, count or previous_count)
        try:
            yield
        finally:
            spark.conf.set(SHUFFLE_PARTITIONS_KEY, previous_count)
