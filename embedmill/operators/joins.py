"""Joins that tolerate skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from embedmill.functions.literals import typed_literal
from embedmill.sizing import (
    MIB,
    estimate_input_bytes,
    collect_if_small,
    task_count,
    will_broadcast,
)

# Below this size skew is harmless: one task can easily process every row.
SKEW_MATTERS_BYTES = 16 * MIB
MAX_SALTS = 4096
SETTINGS_PER_BLOCK = 1024


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    *,
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `rows`, whose join keys may be skewed, to a lookup table with unique keys.

    When both sides are large, rows are salted by the `salt_by` columns, which must vary within a
    key. A lookup row is replicated only for the salts that occur with its key.
    """
    if estimate_input_bytes(rows) <= SKEW_MATTERS_BYTES or will_broadcast(lookup):
        return rows.join(lookup, list(on), how)
    n_salts = min(MAX_SALTS, task_count(rows))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*salt_by), F.lit(n_salts)))
    salted_lookup = salted.select(*on, "_salt").distinct().join(lookup, list(on))
    return salted.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


def cross_join_settings(rows: DataFrame, settings: DataFrame) -> DataFrame:
    """Cross join `rows` with `settings`, such as each model and dimension in use.

    A small settings table becomes an array literal that each task explodes locally. A large one is
    packed into blocks of bounded size, which are joined to the rows by block number.
    """
    collected = collect_if_small(settings, SETTINGS_PER_BLOCK)
    if collected is not None:
        return rows.select(
            "*",
            F.inline(typed_literal(collected.to_pylist(), ArrayType(settings.schema))),
        )
    n_blocks = math.ceil(settings.count() / SETTINGS_PER_BLOCK)
    block_id = F.pmod(F.hash(*settings.columns), F.lit(n_blocks)).alias("_block")
    blocks = settings.groupBy(block_id).agg(
        F.collect_list(F.struct("*")).alias("_settings")
    )
    exploded = rows.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    joined = lookup_join(exploded, blocks, ["_block"], salt_by=rows.columns)
    return joined.select(*rows.columns, F.inline("_settings"))
