"""Build a corpus with row positions from a downloaded snapshot."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedmill.operators.chunks import DEFAULT_CHUNK_SIZE
from embedmill.operators.ordering import Ranking, add_row_numbers
from embedmill.sources.tables import CORPUS_FIELDS

DEFAULT_SPLIT = "corpus"
# 2 ** 14 HyperLogLog registers give distinct counts with a standard error below 1%.
SKETCH_PRECISION = 14


def select_split(snapshot: DataFrame, split: str = DEFAULT_SPLIT) -> DataFrame:
    """Select `row_no` and the corpus fields from the given split."""
    return snapshot.filter(F.col("split_name") == split).select(
        "row_no", *CORPUS_FIELDS
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null id, title or text; empty strings and values such as "NA" are kept."""
    return df.filter(" AND ".join(f"{field} IS NOT NULL" for field in CORPUS_FIELDS))


def limit_by_key(
    df: DataFrame, key: str, limit: int | Callable[[int], int]
) -> DataFrame:
    """Keep the `limit` rows with the smallest unique `key`; a callable receives the row count.

    The limit becomes a key filter, so it is pushed down to the scan and no task sees all the rows.
    """
    ranking = Ranking(df.select(key), [key])
    max_rows = limit(ranking.n_rows) if callable(limit) else limit
    if max_rows < 0:
        raise ValueError(f"the row limit must not be negative, got {max_rows}")
    if max_rows >= ranking.n_rows:
        return df
    if max_rows == 0:
        return df.limit(0)
    return df.filter(F.col(key) <= ranking.keys_at([max_rows - 1])[0][key])


def assign_corpus_positions(
    df: DataFrame, limit: int | Callable[[int], int] | None = None
) -> DataFrame:
    """Assign each complete row a zero-based `pos` in `row_no` order.

    The limit applies before incomplete rows are dropped, so a smaller corpus is always a prefix
    of a larger one and the vectors stored for it stay valid.
    """
    if limit is not None:
        df = limit_by_key(df, "row_no", limit)
    return add_row_numbers(drop_incomplete(df), ["row_no"]).select("pos", *df.columns)


def compute_corpus_fingerprint(corpus: DataFrame) -> str:
    """Hash all positions and fields in one scan, independent of row order and partitioning."""
    row_hash = F.xxhash64("pos", *CORPUS_FIELDS, *map(F.isnull, CORPUS_FIELDS))
    return corpus.agg(
        F.concat_ws("-", F.count("*"), F.hex(F.bit_xor(row_hash)))
    ).first()[0]


def profile_snapshot(
    snapshot: DataFrame, max_input_length: int, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Profile each split's workload in one pass, using sketches for distinct ids and quantiles."""
    lengths = drop_incomplete(snapshot).selectExpr(
        "split_name", "_id", "1L + char_length(title) + char_length(text) AS length"
    )
    id_sketch = F.hll_sketch_agg(F.xxhash64("_id"), SKETCH_PRECISION)
    quantiles = F.percentile_approx("length", [0.5, 0.99])
    return lengths.groupBy("split_name").agg(
        F.count("*").alias("n_rows"),
        F.ceil(F.count("*") / chunk_size).alias("n_requests"),
        F.sum("length").alias("total_length"),
        F.count_if(F.col("length") > max_input_length).alias("n_too_long"),
        F.hll_sketch_estimate(id_sketch).alias("distinct_ids"),
        quantiles[0].alias("p50_length"),
        quantiles[1].alias("p99_length"),
    )
