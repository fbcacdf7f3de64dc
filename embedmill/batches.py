"""Helpers for converting vectors between Arrow batches and NumPy matrices inside tasks."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

INPUT_BATCH_BYTES = 8 << 20
OUTPUT_BATCH_BYTES = 16 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batch size, unless the session already configures one."""
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is not None:
        yield
        return
    spark.conf.set(ARROW_BATCH_BYTES_CONF, INPUT_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(ARROW_BATCH_BYTES_CONF)


def to_matrix(
    column: pa.Array | pa.ChunkedArray, blob_dtype: type = np.float64
) -> np.ndarray:
    """View equal-length vectors, stored as lists or as blobs of `blob_dtype`, as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.empty((0, 0))
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            [column.offset, column.offset + len(column)]
        ]
        values = np.frombuffer(data[bounds[0] : bounds[1]], blob_dtype)
    else:
        values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // len(column))


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a column with one list per row."""
    return build_list_array(
        pa.array(matrix.ravel()), np.full(len(matrix), matrix.shape[1])
    )


def to_blobs(matrix: np.ndarray) -> pa.BinaryArray:
    """Convert a matrix to one blob per row, which Spark copies in bulk rather than by element."""
    data = np.ascontiguousarray(matrix)
    offsets = np.arange(len(data) + 1, dtype=np.int32) * (data.shape[1] * data.itemsize)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(data), buffers)


def to_nested_lists(matrices: Sequence[np.ndarray | None]) -> pa.ListArray:
    """Convert matrices of any shape to an `array<array<double>>` column; None becomes null."""
    non_null = [to_lists(matrix) for matrix in matrices if matrix is not None]
    rows = (
        pa.concat_arrays(non_null) if non_null else pa.array([], pa.list_(pa.float64()))
    )
    row_counts = [0 if matrix is None else len(matrix) for matrix in matrices]
    return build_list_array(
        rows, row_counts, pa.array([matrix is None for matrix in matrices])
    )


def build_list_array(
    values: pa.Array, lengths: Sequence[int], null_mask: pa.BooleanArray | None = None
) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values, mask=null_mask)


def to_record_batch(table: pa.Table) -> pa.RecordBatch:
    """Combine the chunks of a table into a single record batch."""
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )


def slice_batch(batch: pa.RecordBatch, max_rows: int) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of at most `max_rows` rows."""
    return (
        batch.slice(start, max_rows) for start in range(0, batch.num_rows, max_rows)
    )


def split_by_column(
    batch: pa.RecordBatch, column: str
) -> Iterator[tuple[object, pa.RecordBatch]]:
    """Group a batch by `column` and yield each non-null key with its rows."""
    encoded = pc.dictionary_encode(batch[column])
    if len(encoded.dictionary) > 1 or encoded.null_count:
        batch = batch.take(pc.sort_indices(encoded.indices))
    counts = np.bincount(encoded.indices.drop_null().to_numpy())
    for key, end, count in zip(
        encoded.dictionary.to_pylist(), np.cumsum(counts), counts
    ):
        yield key, batch.slice(end - count, count)


def extend_schema(
    rows: DataFrame, added_ddl: str, without: Sequence[str] = ()
) -> StructType:
    """Return the schema of `rows` minus the `without` columns, plus the fields in `added_ddl`."""
    retained_fields = [field for field in rows.schema if field.name not in without]
    return StructType(retained_fields + StructType.fromDDL(added_ddl).fields)


def add_columns(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence[Sequence]],
    added_ddl: str,
    *,
    consumes: Sequence[str] = (),
    batch_rows: Callable[[pa.RecordBatch], int] = len,
) -> DataFrame:
    """Append the columns that `compute` returns for each batch, and drop those in `consumes`.

    Unlike a UDF, this step is never duplicated or pruned by the optimizer, so it can have side
    effects such as calling a service or writing files. `batch_rows` limits the number of rows per
    `compute` call.
    """
    schema = extend_schema(rows, added_ddl, consumes)
    names = schema.names
    passthrough = [name for name in rows.columns if name not in consumes]
    types = [
        to_arrow_type(field.dataType) for field in schema.fields[len(passthrough) :]
    ]

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for part in slice_batch(batch, batch_rows(batch)):
                added = [
                    pa.array(values, dtype)
                    for values, dtype in zip(compute(part), types)
                ]
                yield pa.record_batch(
                    part.select(passthrough).columns + added, names=names
                )

    return rows.mapInArrow(append_columns, schema)


def chunks_per_batch(batch: pa.RecordBatch) -> int:
    """Return how many chunks of `n_rows` by `dim` doubles fit into one output batch."""
    max_chunk_bytes = pc.max(batch["n_rows"]).as_py() * pc.max(batch["dim"]).as_py() * 8
    return max(1, OUTPUT_BATCH_BYTES // max(1, max_chunk_bytes))
