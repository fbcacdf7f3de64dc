"""Spark transformations that call an embedding model.

Every action on a DataFrame returned here calls the model again, so write or checkpoint the result
once and derive everything else from the stored copy.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedmill.batches import (
    add_columns,
    chunks_per_batch,
    extend_schema,
    slice_batch,
    to_lists,
    to_nested_lists,
)
from embedmill.models import EmbeddingModel, Reply, Request, RetryPolicy, send
from embedmill.models.interface import build_probe_request
from embedmill.operators.chunks import DEFAULT_CHUNK_SIZE
from embedmill.operators.joins import lookup_join
from embedmill.scratch import stage
from embedmill.sizing import repartition_if_small

ISOLATED_ROWS_SCHEMA = (
    "pos bigint, round_no int, request_start bigint, request_rows int, "
    "embedding array<double>, error string"
)


@dataclass(frozen=True)
class Embedder:
    """A model with its batching, concurrency and retry settings.

    `chunk_size` caps the inputs per request. `concurrency` caps in-flight requests across the
    cluster; if unset, every core sends its own. With `compact_shards`, replies that fit float32
    losslessly, as those of hosted services do, are stored as float32 in half the space.
    """

    model: EmbeddingModel
    chunk_size: int = DEFAULT_CHUNK_SIZE
    concurrency: int | None = None
    retry: RetryPolicy = RetryPolicy()
    compact_shards: bool = False

    def __post_init__(self) -> None:
        if self.chunk_size < 1 or (
            self.concurrency is not None and self.concurrency < 1
        ):
            raise ValueError("chunk size and concurrency must be positive")

    def send(self, request: Request) -> Reply:
        """Send one request, with validation and retries."""
        return send(self.model, request, self.retry)

    def throttled(self, df: DataFrame) -> DataFrame:
        """Repartition into `concurrency` tasks, each of which sends one request at a time."""
        return df.repartition(self.concurrency) if self.concurrency else df


def iter_requests(batch: pa.RecordBatch) -> Iterator[Request]:
    """Yield one request per row, built from its `inputs`, `dim` and `chunk_start`."""
    for inputs, dim, start in zip(batch["inputs"], batch["dim"], batch["chunk_start"]):
        yield Request(inputs.as_py(), dim.as_py(), start.as_py())


def embed_chunks(requests: DataFrame, embedder: Embedder) -> DataFrame:
    """Replace each request's `inputs` with `vectors`, `attempts`, `error` and `wait_seconds`.

    A chunk that exhausts its retries gets an error and null vectors; other chunks are unaffected.
    """

    def embed_batch(batch: pa.RecordBatch) -> list:
        vectors, *status_columns = zip(*map(embedder.send, iter_requests(batch)))
        return [to_nested_lists(vectors), *status_columns]

    return add_columns(
        embedder.throttled(requests),
        embed_batch,
        "vectors array<array<double>>, attempts int, error string, wait_seconds double",
        consumes=["inputs"],
        batch_rows=chunks_per_batch,
    )


def summarize_replies(replies: DataFrame) -> DataFrame:
    """Summarize `embed_chunks` output as one row per chunk, with the sum of its vector elements."""
    success = F.isnull("error")
    return replies.select(
        "chunk_start",
        "attempts",
        success.alias("success"),
        F.when(success, F.col("n_rows")).otherwise(0).alias("n_rows"),
        F.expr(
            "aggregate(flatten(vectors), 0D, (total, x) -> total + x) AS element_sum"
        ),
        "error",
        "wait_seconds",
    )


def embed_rows(df: DataFrame, embedder: Embedder, dim: int) -> DataFrame:
    """Replace each row's `input` with `embedding`, `error` and `pending`; supports streaming.

    Rows are batched within each task, so no grouping is needed. If a request fails but a probe
    request succeeds, it is bisected until only the rejected rows have an error. If the probe also
    fails, the model is down and the rows are marked `pending` for a later retry. Rows with a null
    input are not sent and have neither a vector nor an error.
    """
    added_schema = "embedding array<double>, error string, pending boolean"
    schema = extend_schema(df, added_schema, without=["input"])
    names = schema.names
    empty_reply = Reply(None, 0, None, 0.0)

    def attach_reply(
        chunk: pa.RecordBatch, reply: Reply, pending: bool = False
    ) -> pa.RecordBatch:
        new_columns = [
            *_build_result_columns(reply, len(chunk)),
            pa.repeat(pending, len(chunk)),
        ]
        return pa.record_batch(
            chunk.drop_columns(["input"]).columns + new_columns, names=names
        )

    def embed_or_bisect(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        reply = embedder.send(Request(chunk["input"].to_pylist(), dim))
        is_down = (
            reply.error is not None
            and embedder.send(build_probe_request(dim)).error is not None
        )
        if reply.error is None or is_down or len(chunk) == 1:
            yield attach_reply(chunk, reply, is_down)
            return
        for half in slice_batch(chunk, (len(chunk) + 1) // 2):
            yield from embed_or_bisect(half)

    def embed_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch["input"].null_count:
                yield attach_reply(batch.filter(batch["input"].is_null()), empty_reply)
            for chunk in slice_batch(
                batch.filter(batch["input"].is_valid()), embedder.chunk_size
            ):
                yield from embed_or_bisect(chunk)

    return embedder.throttled(df).mapInArrow(embed_partition, schema)


def embed_distinct(df: DataFrame, embedder: Embedder, dim: int) -> DataFrame:
    """Like `embed_rows`, but eagerly embed each distinct input once; requires a `pos` column."""
    keyed = df.withColumn("_input_hash", F.unhex(F.sha2("input", 256)))
    distinct_inputs = repartition_if_small(
        keyed.select("_input_hash", "input").distinct(), "_input_hash"
    )
    embeddings = stage(embed_rows(distinct_inputs, embedder, dim))
    return lookup_join(keyed, embeddings, ["_input_hash"], salt_by=["pos"]).drop(
        "_input_hash", "input"
    )


def embed_with_bisection(requests: DataFrame, embedder: Embedder) -> DataFrame:
    """Embed every row that the model accepts by recursively bisecting failed requests.

    Returns `ISOLATED_ROWS_SCHEMA`: each row with the last request that included it. Only rows that
    fail individually have an error. A chunk is bisected within its task, so one pass suffices.
    """
    names = [column.split()[0] for column in ISOLATED_ROWS_SCHEMA.split(", ")]

    def embed_or_bisect(
        request: Request, positions: pa.Array, depth: int
    ) -> Iterator[pa.RecordBatch]:
        reply = embedder.send(request)
        n_rows = len(positions)
        if reply.error is None or n_rows == 1:
            metadata = [
                pa.scalar(depth, pa.int32()),
                positions[0],
                pa.scalar(n_rows, pa.int32()),
            ]
            columns = [positions, *(pa.repeat(value, n_rows) for value in metadata)]
            yield pa.record_batch(
                columns + _build_result_columns(reply, n_rows), names=names
            )
            return
        midpoint = (n_rows + 1) // 2
        for half in (slice(midpoint), slice(midpoint, None)):
            sub_request = replace(request, inputs=request.inputs[half])
            yield from embed_or_bisect(sub_request, positions[half], depth + 1)

    def embed_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request, rows in zip(iter_requests(batch), batch["rows"]):
                yield from embed_or_bisect(request, rows.values.field("pos"), 1)

    return embedder.throttled(requests).mapInArrow(
        embed_partition, ISOLATED_ROWS_SCHEMA
    )


def _build_result_columns(reply: Reply, n_rows: int) -> list[pa.Array]:
    """Return the `embedding` and `error` columns for the rows of one request."""
    errors = pa.repeat(pa.scalar(reply.error, pa.string()), n_rows)
    if reply.vectors is None:
        return [pa.nulls(n_rows, pa.list_(pa.float64())), errors]
    return [to_lists(reply.vectors), errors]
