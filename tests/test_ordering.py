"""Tests for row numbering, the seeded train/test split, and joins on skewed keys."""

import random
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from embedmill.operators import joins, ordering, split
from embedmill.operators.corpus import limit_by_key
from embedmill.operators.ordering import Ranking, add_row_numbers
from embedmill.operators.split import (
    ColumnOrder,
    SeededOrder,
    split_holdout,
    train_test_split,
)
from tests.brute_force import get_shuffle_indices
from tests.doubles import get_executed_plan, collect_tuples


@pytest.fixture
def many_tasks(monkeypatch):
    for module in (ordering, split, joins):
        monkeypatch.setattr(module, "task_count", lambda _: 13)


def largest_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_row_numbers_are_contiguous_and_sorted(spark, many_tasks):
    keys = [*random.Random(1).sample(range(1000), 300), -(2**63), 2**63 - 1]
    numbered_df = add_row_numbers(
        spark.createDataFrame(zip(keys), "key bigint"), ["key"]
    )
    assert [(row.pos, row.key) for row in numbered_df.collect()] == list(
        enumerate(sorted(keys))
    )


def test_skewed_group_is_numbered_across_partitions(spark, many_tasks):
    rng = random.Random(2)
    start = datetime(2025, 1, 1, tzinfo=UTC)
    groups = ["hot"] * 6 + [None, "", 'q"\\\n😀', "z"]
    data = [
        (
            rng.choice(groups),
            start + timedelta(microseconds=n % 9),
            rng.choice([None, 1 / 3]),
            n,
        )
        for n in range(900)
    ]
    df = spark.createDataFrame(data, "g string, at timestamp, x double, id int")
    numbered_df = add_row_numbers(df, ["at", "x", "id"], "n", group_by=["g"], start=1)
    window = Window.partitionBy("g").orderBy("at", "x", "id")
    assert collect_tuples(numbered_df) == collect_tuples(
        df.withColumn("n", F.row_number().over(window))
    )
    assert largest_partition_fraction(numbered_df) < 0.15


@pytest.mark.parametrize("size", [7, 150])
def test_builds_complete_chunks_with_one_shuffle(spark, many_tasks, size):
    df = spark.range(0, 2000, 5)
    keys = list(range(0, 2000, 5))
    chunks_df = Ranking(df, ["id"]).chunks(df, size).select("chunk_start", "rows.id")
    assert collect_tuples(chunks_df) == [
        (n, keys[n : n + size]) for n in range(0, len(keys), size)
    ]
    assert get_executed_plan(chunks_df).count("Exchange") == 1


@pytest.mark.parametrize("limit", [0, 1, 37, 100, 101])
def test_limit_by_key_keeps_smallest_keys(spark, limit):
    df = spark.range(700, 0, -7)
    assert collect_tuples(limit_by_key(df, "id", limit)) == collect_tuples(df)[:limit]


@pytest.mark.parametrize("seed, first", [(12345, [0, 7, 3]), (42, [8, 5, 6])])
def test_seeded_split_selects_known_test_ids(spark, seed, first):
    split_df = train_test_split(spark.range(10), id_column="id", test_size=3, seed=seed)
    assert collect_tuples(split_df.filter("side = 'test'"), "idx", "id") == list(
        enumerate(first)
    )


def test_all_split_variants_match_global_sort(spark, many_tasks):
    df = spark.range(500).toDF("pos").repartition(5)
    order = get_shuffle_indices(range(500)).tolist()
    split_df = train_test_split(df, test_size=177)
    assert [pos for *_, pos in collect_tuples(split_df, "side", "idx", "pos")] == order
    train_df, test_df = split_holdout(df, test_size=177)
    assert collect_tuples(test_df) == sorted(zip(order[:177]))
    assert collect_tuples(train_df) == sorted(zip(order[177:]))
    assert [row.pos for row in SeededOrder(df).head(df, 90).collect()] == order[:90]


def test_column_order_reproduces_external_permutation(spark):
    permuted = (10 * np.random.RandomState(12345).permutation(300)).tolist()
    df = spark.createDataFrame(
        sorted(zip(permuted, range(300))), "pos bigint, place int"
    )
    split_df = ColumnOrder(df, "place").split(df, test_size=7)
    assert collect_tuples(split_df.filter("side = 'test'"), "idx", "pos") == list(
        enumerate(permuted[:7])
    )
    assert collect_tuples(split_df.filter("side = 'train'"), "idx", "pos") == list(
        enumerate(permuted[7:])
    )


@pytest.mark.parametrize("test_size", [-1, 0, 10, 11])
def test_split_rejects_empty_train_or_test_set(spark, test_size):
    with pytest.raises(ValueError, match="test size"):
        train_test_split(spark.range(10), id_column="id", test_size=test_size)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, monkeypatch, many_tasks, how):
    monkeypatch.setattr(joins, "SKEW_MATTERS_BYTES", 0)
    monkeypatch.setattr(joins, "will_broadcast", lambda _: False)
    df = spark.range(600).selectExpr(
        "id", "IF(id % 3 = 0, 4, nullif(id % 50, 7)) AS key"
    )
    lookup_df = spark.range(40).selectExpr("id AS key", "-id AS value")
    joined_df = joins.lookup_join(df, lookup_df, ["key"], salt_by=["id"], how=how)
    assert "_salt" in get_executed_plan(joined_df)
    assert collect_tuples(joined_df) == collect_tuples(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("per_block", [3, 100])
def test_cross_join_pairs_each_row_with_each_setting_once(
    spark, monkeypatch, per_block
):
    monkeypatch.setattr(joins, "SETTINGS_PER_BLOCK", per_block)
    joined_df = joins.cross_join_settings(spark.range(4), spark.range(10).toDF("dim"))
    assert collect_tuples(joined_df) == [
        (row, dim) for row in range(4) for dim in range(10)
    ]
