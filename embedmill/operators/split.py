"""Deterministic train/test splits based on a seeded shuffle.

Rows are ordered by the MD5 of `<seed>:<id>`, which is independent of the cluster and of the input
order. The hash is uniform, so equal-width buckets of the hash space hold equal shares of the rows,
and one count per bucket is enough to compute every row's exact rank.
"""

import math
from abc import ABC, abstractmethod
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embedmill.functions.literals import typed_literal
from embedmill.operators.ordering import Ranking
from embedmill.scratch import materialize
from embedmill.sizing import task_count

DEFAULT_SEED = 42
MAX_DEFAULT_TEST_ROWS = 10_000
WHOLE_TABLE = ""

# A test row count, or a function computing it from the total. None uses `default_test_size`.
SplitSize = int | Callable[[int], int] | None


def default_test_size(n_rows: int) -> int:
    """Return 10% of the row count, rounded up and capped at `MAX_DEFAULT_TEST_ROWS`."""
    return min(MAX_DEFAULT_TEST_ROWS, math.ceil(n_rows / 10))


class SplitOrder(ABC):
    """A per-group row ordering whose first rows are held out as the test set."""

    def __init__(self, group: Column, group_sizes: dict[str, int]):
        self._group, self.group_sizes = group, group_sizes
        self.n_rows = sum(group_sizes.values())

    def test_sizes(self, test_size: SplitSize = None) -> dict[str, int]:
        """Return each group's test size. A fixed size must leave both splits non-empty."""
        if not isinstance(test_size, int):
            size_fn = test_size or default_test_size
            return {
                group: size_fn(n_rows) for group, n_rows in self.group_sizes.items()
            }
        min_group_size = min(self.group_sizes.values(), default=0)
        if not 0 < test_size < min_group_size:
            raise ValueError(
                f"a test size of {test_size} leaves one side of {min_group_size} rows empty"
            )
        return dict.fromkeys(self.group_sizes, test_size)

    def split(self, rows: DataFrame, test_size: SplitSize = None) -> DataFrame:
        """Add `side` ("test" for the first rows, else "train") and a zero-based `idx` per split."""
        n_test = typed_literal(self.test_sizes(test_size), "map<string, bigint>")[
            self._group
        ]
        rank = F.col("_place")
        return self._placed(rows).select(
            *rows.columns,
            F.when(rank < n_test, "test").otherwise("train").alias("side"),
            F.when(rank < n_test, rank).otherwise(rank - n_test).alias("idx"),
        )

    @abstractmethod
    def _placed(self, rows: DataFrame) -> DataFrame:
        """Add `_place`, each row's zero-based rank within its group."""


class SeededOrder(SplitOrder):
    """A seeded shuffle of unique ids, applied separately to each value of `by` if given.

    `by` should be a low-cardinality column, such as a dataset's dimension. The methods accept any
    DataFrame with exactly the rows of `ids`, so the counts can be computed on a narrow projection.
    """

    def __init__(
        self,
        ids: DataFrame,
        *,
        id_column: str = "pos",
        seed: int = DEFAULT_SEED,
        by: str | None = None,
    ):
        self._ids = ids
        self._id_column = id_column
        self._by = [by] if by else []
        self._n_slices = task_count(ids)
        self._hash = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_column).cast("string")))
        leading_bits = F.conv(F.substring(self._hash, 1, 8), 16, 10).cast("bigint")
        self._slice = F.shiftright(leading_bits * self._n_slices, 32).cast("int")
        group = F.col(by).cast("string") if by else F.lit(WHOLE_TABLE)

        counts = defaultdict(lambda: [0] * self._n_slices)
        for name, bucket, n_rows in ids.groupBy(group, self._slice).count().collect():
            counts[name][bucket] = n_rows
        self._offsets = {
            name: [0, *accumulate(sizes)] for name, sizes in counts.items()
        }
        super().__init__(
            group, {name: offsets[-1] for name, offsets in self._offsets.items()}
        )

    def head(self, rows: DataFrame, limit: int) -> DataFrame:
        """Return the first `limit` rows in order, sorting only the buckets that contain them."""
        if min(limit, self.n_rows) == 0:
            return rows.limit(0)
        last_bucket, _ = self._find(min(limit, self.n_rows) - 1)
        candidates = rows.filter(self._slice <= last_bucket).withColumn(
            "_hash", self._hash
        )
        return candidates.orderBy("_hash", self._id_column).limit(limit).drop("_hash")

    def is_test(self, test_size: SplitSize = None) -> Column:
        """Return a predicate that selects the test set, to split a table without a shuffle."""
        n_test = sum(self.test_sizes(test_size).values())
        if n_test == 0:
            return F.lit(False)
        bucket, rank_in_bucket = self._find(n_test - 1)
        sort_keys = [self._hash.alias("hash"), F.col(self._id_column).alias("id")]
        bucket_keys = self._ids.filter(self._slice == bucket).select(*sort_keys)
        cutoff = bucket_keys.orderBy("hash", "id").offset(rank_in_bucket).first()
        return F.struct(*sort_keys) <= typed_literal(
            cutoff.asDict(), bucket_keys.schema
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        offsets = typed_literal(self._offsets, "map<string, array<bigint>>")[
            self._group
        ]
        window = Window.partitionBy("_slice", *self._by).orderBy(
            "_hash", self._id_column
        )
        return (
            rows.withColumns({"_hash": self._hash, "_slice": self._slice})
            .repartitionById(self._n_slices, "_slice")
            .withColumn(
                "_place", F.get(offsets, "_slice") + F.row_number().over(window) - 1
            )
        )

    def _find(self, rank: int) -> tuple[int, int]:
        """Map a rank in the ungrouped ordering to its bucket and its rank within that bucket."""
        offsets = self._offsets[WHOLE_TABLE]
        bucket = bisect_right(offsets, rank) - 1
        return bucket, rank - offsets[bucket]


class ColumnOrder(SplitOrder):
    """An ordering by a caller-supplied column, with ties broken by ascending id.

    To reproduce another tool's split, supply each row's index in that tool's permutation.
    """

    def __init__(self, ids: DataFrame, order_column: str, *, id_column: str = "pos"):
        self._ranking = Ranking(ids, [order_column, id_column])
        n_rows = self._ranking.n_rows
        super().__init__(F.lit(WHOLE_TABLE), {WHOLE_TABLE: n_rows} if n_rows else {})

    def _placed(self, rows: DataFrame) -> DataFrame:
        return self._ranking.number(rows, "_place")


def train_test_split(
    rows: DataFrame,
    *,
    id_column: str = "pos",
    test_size: SplitSize = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `side` and `idx` to `rows`, holding out exactly `test_size` of them."""
    return SeededOrder(rows, id_column=id_column, seed=seed).split(rows, test_size)


def split_holdout(
    rows: DataFrame,
    *,
    id_column: str = "pos",
    test_size: SplitSize = None,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets of `train_test_split`, omitting `idx` to avoid a shuffle."""
    order = SeededOrder(
        materialize(rows.select(id_column)), id_column=id_column, seed=seed
    )
    is_test = order.is_test(test_size)
    return rows.filter(~is_test), rows.filter(is_test)


def sample_by_hash(rows: DataFrame, stride: int, salt: str) -> DataFrame:
    """Sample about one in `stride` rows by hashing `pos` and `salt`, regardless of partitioning."""
    return rows.filter(_is_sampled(stride, salt))


def sample_at_least_one(rows: DataFrame, stride: int, salt: str) -> DataFrame:
    """Like `sample_by_hash`, but always keep the first row so non-empty input yields a sample."""
    min_pos = rows.agg(F.min("pos")).first()[0]
    return rows.filter(_is_sampled(stride, salt) | (F.col("pos") == min_pos))


def _is_sampled(stride: int, salt: str) -> Column:
    return F.pmod(F.xxhash64("pos", F.lit(salt)), F.lit(max(1, stride))) == 0
