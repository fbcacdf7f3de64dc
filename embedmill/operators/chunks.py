"""Chunks: ranges of consecutive positions that are requested, retried and stored together."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embedmill.functions.literals import typed_literal
from embedmill.functions.text import fingerprint, build_model_input
from embedmill.scratch import materialize
from embedmill.sizing import broadcast_if_small, task_count
from embedmill.sources.skipping import covers_spans, few_keys, is_among

DEFAULT_CHUNK_SIZE = 50


def chunk_start(chunk_size: int = DEFAULT_CHUNK_SIZE, pos_col: str = "pos") -> Column:
    """Round a position down to a multiple of the chunk size."""
    if chunk_size < 1:
        raise ValueError(f"the chunk size must be positive, got {chunk_size}")
    return F.col(pos_col) - F.pmod(pos_col, F.lit(chunk_size))


def filter_row_range(
    corpus: DataFrame,
    skiprows: int = 0,
    nrows: int | None = None,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Keep the positions from `skiprows`, rounded up to a chunk boundary, to `skiprows + nrows`."""
    if skiprows < 0 or (nrows is not None and nrows < 0):
        raise ValueError("skiprows and nrows must not be negative")
    if skiprows:
        corpus = corpus.filter(F.col("pos") >= skiprows + -skiprows % chunk_size)
    return corpus if nrows is None else corpus.filter(F.col("pos") < skiprows + nrows)


def build_chunk_grid(
    corpus: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Return `chunk_start` and `n_rows` for every chunk, reading only the `pos` column."""
    start_col = chunk_start(chunk_size).alias("chunk_start")
    return corpus.groupBy(start_col).agg(F.count("*").alias("n_rows"))


def filter_rows_by_chunks(
    corpus: DataFrame, chunks: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Keep the corpus rows whose chunk is among the distinct `chunk_start` values of `chunks`.

    A small set of chunks is pushed down to the scan as position ranges, so other data is skipped.
    """
    chunks = materialize(chunks)
    keyed = corpus.withColumn("chunk_start", chunk_start(chunk_size))
    if (starts := few_keys(chunks)) is None:
        filtered = keyed.join(broadcast_if_small(chunks), "chunk_start", "left_semi")
    else:
        candidates = keyed.filter(covers_spans("pos", starts, chunk_size))
        filtered = candidates.filter(is_among("chunk_start", starts))
    return filtered.select(corpus.columns)


def compute_chunk_fingerprints(
    corpus: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Return the chunk grid with an `input_hash` of positions and inputs; no text is shuffled."""
    by_chunk = corpus.groupBy(chunk_start(chunk_size).alias("chunk_start"))
    input_hash = F.hex(F.bit_xor(F.xxhash64("pos", build_model_input())))
    return by_chunk.agg(F.count("*").alias("n_rows"), input_hash.alias("input_hash"))


def request_fingerprint() -> Column:
    """Hash a `build_request_batches` row to match its chunk in `compute_chunk_fingerprints`."""
    hashes_expr = "zip_with(rows.pos, inputs, (pos, input) -> xxhash64(pos, input))"
    return F.expr(f"hex(aggregate({hashes_expr}, 0L, (total, hash) -> total ^ hash))")


def explode_dims(df: DataFrame, dims: Sequence[int]) -> DataFrame:
    """Explode each row into one row per distinct dimension, stored in column `dim`."""
    if not dims or min(dims) < 1:
        raise ValueError(f"dimensions must be positive, got {list(dims)}")
    return df.withColumn(
        "dim", F.explode(typed_literal(sorted(set(dims)), "array<int>"))
    )


def group_into_chunks(
    df: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE, pos_col: str = "pos"
) -> DataFrame:
    """Return `chunk_start`, `n_rows` and the sorted array `rows` for every chunk.

    Positions are unique, so no array is longer than the chunk size.
    """
    record = F.struct(pos_col, *(name for name in df.columns if name != pos_col))
    return (
        df.select(
            chunk_start(chunk_size, pos_col).alias("chunk_start"), record.alias("row")
        )
        .repartition(task_count(df), "chunk_start")
        .groupBy("chunk_start")
        .agg(
            F.count("*").alias("n_rows"),
            F.sort_array(F.collect_list("row")).alias("rows"),
        )
    )


def build_request_batches(
    corpus: DataFrame,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Build one model request per chunk: `chunk_start`, `n_rows`, `rows` and `inputs`.

    `rows` holds `pos` and the `passthrough_cols` of each input, so vectors can be attached later.
    """
    key = F.struct("pos", *passthrough_cols).alias("key")
    model_inputs = corpus.select("pos", key, build_model_input().alias("input"))
    return group_into_chunks(model_inputs, chunk_size).selectExpr(
        "chunk_start", "n_rows", "rows.key AS rows", "rows.input AS inputs"
    )


def add_request_metadata(requests: DataFrame) -> DataFrame:
    """Add the total length `n_chars` and the fingerprint `input_hash` of each request."""
    n_chars = F.expr(
        "aggregate(inputs, 0L, (total, input) -> total + char_length(input))"
    )
    return requests.withColumns(
        {"n_chars": n_chars, "input_hash": fingerprint("inputs")}
    )


def flatten_chunks(chunks: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Zip each chunk's `rows` with its `vectors` and explode them into rows with an `embedding`.

    A chunk without vectors yields null embeddings. `passthrough_cols` are copied to every row.
    """
    filled = chunks.withColumn("vectors", F.expr("coalesce(vectors, array())"))
    exploded = filled.select(
        *passthrough_cols, F.inline(F.arrays_zip("rows", "vectors"))
    )
    return exploded.selectExpr("rows.*", *passthrough_cols, "vectors AS embedding")
