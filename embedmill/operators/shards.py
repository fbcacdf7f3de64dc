"""Inventory, coverage and consistency queries over a shard store.

`files` is always the result of `ShardStore.files`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from embedmill.functions.names import (
    TEMPORARY_SUFFIX,
    format_shard_name,
    parse_shard_name,
)
from embedmill.functions.vectors import vector_digest
from embedmill.operators.chunks import (
    DEFAULT_CHUNK_SIZE,
    build_chunk_grid,
    chunk_start,
    explode_dims,
)
from embedmill.operators.joins import lookup_join
from embedmill.operators.ordering import get_latest_per_key, add_row_numbers
from embedmill.scratch import materialize
from embedmill.sizing import task_count
from embedmill.sources.npy import STATUS_VALID
from embedmill.sources.shards import inspect_shards, load_shards

SHARDS_PER_BLOCK = 256
NEWEST_SHARD = ("modified_at", "file_name")


def classify_files(files: DataFrame) -> DataFrame:
    """Add `kind` ("shard", "temporary" or "other") and the three fields parsed from the name."""
    fields = parse_shard_name()
    has_shard_name = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in fields))
    kind = (
        F.when(~has_shard_name, "other")
        .when(F.col("file_name").endswith(TEMPORARY_SUFFIX), "temporary")
        .otherwise("shard")
    )
    validated_fields = {name: F.when(has_shard_name, F.col(name)) for name in fields}
    return files.withColumns(fields).withColumns({"kind": kind, **validated_fields})


def filter_shard_files(files: DataFrame) -> DataFrame:
    """Filter to files with a shard name, adding `dim`, `chunk_start` and `n_rows`."""
    return classify_files(files).filter("kind = 'shard'").drop("kind")


def audit_shards(files: DataFrame) -> DataFrame:
    """Validate the content of each shard file and add its `status`."""
    return inspect_shards(filter_shard_files(files))


def unsound_shards(files: DataFrame) -> DataFrame:
    """Return the shard files that fail validation, with their `status`."""
    invalid_shards = audit_shards(files).filter(F.col("status") != STATUS_VALID)
    return invalid_shards.select(
        "file_name", "modified_at", "status", "found_rows", "found_dim"
    )


def decode_shard_vectors(files: DataFrame) -> DataFrame:
    """Return `file_name`, `modified_at`, `dim`, `pos` and `embedding` for all valid shards."""
    shard_columns = ["file_name", "modified_at", "dim"]
    exploded = load_shards(filter_shard_files(files)).selectExpr(
        *shard_columns,
        "chunk_start",
        "positions",
        "posexplode(vectors) AS (i, embedding)",
    )
    return exploded.selectExpr(
        *shard_columns, "coalesce(positions[i], chunk_start + i) AS pos", "embedding"
    )


def get_latest_vectors(files: DataFrame) -> DataFrame:
    """Deduplicate vectors by `dim` and `pos`, keeping the one from the latest shard."""
    return get_latest_per_key(decode_shard_vectors(files), ["dim", "pos"], NEWEST_SHARD)


def check_vector_agreement(files: DataFrame) -> DataFrame:
    """Check whether all valid shards agree on each `dim` and `pos`, and return one `embedding`.

    NaN equals NaN and -0 equals 0. Positions that appear in many shards are partially aggregated
    before the shuffle.
    """
    grouped = (
        decode_shard_vectors(files)
        .withColumn("digest", vector_digest())
        .groupBy("dim", "pos")
    )
    is_agreed = (F.min("digest") == F.max("digest")).alias("is_agreed")
    return grouped.agg(F.min_by("embedding", "file_name").alias("embedding"), is_agreed)


def expected_shards(
    corpus: DataFrame, dims: Sequence[int], chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Return `chunk_start`, `n_rows`, `dim` and `file_name` of the shards a corpus needs."""
    return explode_dims(build_chunk_grid(corpus, chunk_size), dims).withColumn(
        "file_name", format_shard_name()
    )


def missing_shards(
    corpus: DataFrame,
    files: DataFrame,
    dims: Sequence[int],
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Return the expected shards that have no file, flagging leftover temporary files."""
    file_name = F.col("file_name")
    final_name = F.regexp_replace(file_name, r"\.tmp\z", "").alias("file_name")
    existing = files.groupBy(final_name).agg(
        F.bool_and(file_name.endswith(TEMPORARY_SUFFIX)).alias("only_temporary")
    )
    expected = expected_shards(corpus, dims, chunk_size).join(
        existing, "file_name", "left"
    )
    return expected.filter("only_temporary IS NOT FALSE").selectExpr(
        "dim",
        "chunk_start",
        "n_rows",
        "file_name",
        "only_temporary IS TRUE AS has_temporary",
    )


def find_uncovered_ranges(
    corpus: DataFrame,
    files: DataFrame,
    dims: Sequence[int],
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Find position ranges no valid shard covers, with the `skiprows` and `nrows` to backfill."""
    shards = inspect_shards(
        filter_shard_files(files).filter(F.col("dim").isin(list(dims)))
    )
    covered = shards.filter(
        (F.col("status") == STATUS_VALID) & (F.col("n_rows") > 0)
    ).selectExpr(
        "dim",
        "explode(sequence(chunk_start, chunk_start + n_rows - 1)) AS pos",
        "true AS covered",
    )
    expected = explode_dims(corpus.selectExpr("pos", "false AS covered"), dims)
    positions = expected.unionByName(covered).groupBy("dim", "pos")
    uncovered = positions.agg(F.bool_or("covered").alias("covered")).filter(
        "NOT covered"
    )
    # Gaps and islands: position minus row number is constant within a contiguous range.
    numbered = add_row_numbers(
        materialize(uncovered.drop("covered")), ["dim", "pos"], "number"
    )
    ranges = numbered.groupBy("dim", F.expr("pos - number AS run")).agg(
        F.min("pos").alias("first_pos"),
        F.max("pos").alias("last_pos"),
        F.count("*").alias("n_missing"),
    )
    skiprows = chunk_start(chunk_size, "first_pos")
    nrows = chunk_start(chunk_size, "last_pos") + chunk_size - skiprows
    return ranges.drop("run").withColumns({"skiprows": skiprows, "nrows": nrows})


def find_shard_conflicts(files: DataFrame) -> DataFrame:
    """Compare each pair of valid shards of the same dimension at their overlapping positions.

    Vectors are hashed to digests first, and positions found in only one shard are dropped. To
    limit skew in the self-join, each position's shards are hashed into blocks, and each pair of
    blocks is compared in a single task.
    """
    digests = materialize(
        decode_shard_vectors(files).select(
            "dim", "pos", "file_name", vector_digest().alias("digest")
        )
    )
    overlaps = digests.groupBy("dim", "pos").count().filter("count > 1")
    overlaps = overlaps.selectExpr(
        "dim", "pos", f"int(ceil(count / {SHARDS_PER_BLOCK})) AS n_blocks"
    )
    replicated = lookup_join(
        digests, overlaps, ["dim", "pos"], salt_by=["file_name"]
    ).selectExpr(
        "*",
        "pmod(hash(file_name), n_blocks) AS own_block",
        "explode(sequence(0, n_blocks - 1)) AS other_block",
    )
    join_keys = ["dim", "pos", "block_a", "block_b"]

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return replicated.selectExpr(
            "dim",
            "pos",
            f"own_block AS block_{suffix}",
            f"other_block AS block_{other_suffix}",
            f"file_name AS file_{suffix}",
            f"digest AS digest_{suffix}",
        ).repartition(task_count(files), *join_keys)

    pairs = (
        build_join_side("a", "b")
        .join(build_join_side("b", "a").hint("merge"), join_keys)
        .filter("file_a < file_b")
    )
    is_mismatch = F.expr("digest_a != digest_b")
    return pairs.groupBy("file_a", "file_b", "dim").agg(
        F.count("*").alias("shared_rows"),
        F.count_if(is_mismatch).alias("differing_rows"),
        F.min(F.when(is_mismatch, F.col("pos"))).alias("first_difference"),
    )


def rechunk_vectors(vectors: DataFrame, chunk_size: int) -> DataFrame:
    """Regroup the output of `get_latest_vectors` into new shards aligned to `chunk_size`.

    Shards are split at gaps, so each holds the consecutive positions its file name specifies.
    """
    bucketed = vectors.withColumn("cell", chunk_start(chunk_size))
    bucketed = bucketed.repartition(task_count(vectors), "dim", "cell")
    row_number = F.row_number().over(Window.partitionBy("dim", "cell").orderBy("pos"))
    ranges = bucketed.withColumn("run", F.col("pos") - row_number).groupBy(
        "dim", "cell", "run"
    )
    shards = ranges.agg(
        F.min("pos").alias("chunk_start"),
        F.count("*").alias("n_rows"),
        F.expr("bigint(size(collect_set(file_name))) AS n_sources"),
        F.expr("sort_array(collect_list(struct(pos, embedding))).embedding AS vectors"),
    )
    return shards.select(
        format_shard_name().alias("file_name"),
        "dim",
        "chunk_start",
        "n_rows",
        "n_sources",
        "vectors",
    )
