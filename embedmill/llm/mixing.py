"""Weighted source mixing by deterministic hash sampling, with thresholds derived from histograms.

Each document gets a sampling hash from its id. A source is repeated for as many full epochs as fit
in its target, and the remaining budget is filled with the documents whose hash is below a
threshold. The threshold is found by summing word counts per source and hash bucket, then refining
only the bucket where the budget runs out. Documents are never sorted, and because the hashes are
stable, a mix with a smaller budget is a subset of every larger one. Sources are stored as table
rows, so their number is unlimited; no text is shuffled while that table can be broadcast.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embedmill.functions.literals import typed_literal
from embedmill.operators.joins import lookup_join
from embedmill.operators.ordering import add_row_numbers
from embedmill.scratch import stage
from embedmill.sizing import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"
DRAW_BITS = 60
BUCKET_BITS = 12


class SourceMixer:
    """Builds weighted mixes of documents with `doc_id`, `text` and `source` columns.

    Sizes are computed once and reused across mixes. A document's size is the number of words in its
    full text, split on ASCII whitespace; null or empty text has size 0. A null source is treated as
    a separate source. Rows with the same id (including null) are all counted and get the same
    number of copies. `sources` holds each `source` and its `source_size`.
    """

    def __init__(self, docs: DataFrame, seed: int = 0):
        id_hash = F.xxhash64(F.lit("mix"), F.lit(seed), "doc_id")
        self._docs = docs
        self._draw = F.shiftrightunsigned(id_hash, 64 - DRAW_BITS)
        word_count = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast(
            "bigint"
        )
        self._sizes = stage(
            docs.select("doc_id", "source", _source_key(), word_count.alias("size"))
        )
        source_sizes = self._sizes.groupBy("source", "key").agg(
            F.sum("size").alias("source_size")
        )
        self.sources = stage(source_sizes)

    def cyclic_weights(self, *pattern: float) -> DataFrame:
        """Assign weights to the sources round-robin, in code point order with null last."""
        weight = typed_literal(pattern, "array<double>")[F.col("place") % len(pattern)]
        return add_row_numbers(self.sources, ["key"], "place").select(
            "source", weight.alias("weight")
        )

    def quotas(
        self,
        weights: DataFrame | Mapping[str | None, float],
        share: float = 1.0,
        max_epochs: float = 3,
    ) -> DataFrame:
        """Compute each source's `target`, `epochs` and `threshold` for a weighted mix.

        The total budget is `share` times the corpus word count. `weights` maps each `source` to a
        `weight`; sources without a positive weight are excluded from the mix. A target is capped at
        `max_epochs` times the source size, and the excess is redistributed to the other sources by
        weight. Each source ends up within half a document of its target, rounded to whole words.
        """
        if share < 0 or max_epochs < 0:
            raise ValueError("the share and the most epochs must not be negative")
        if isinstance(weights, Mapping):
            columns = [
                pa.array(weights.keys(), "string"),
                pa.array(weights.values(), "double"),
            ]
            table = pa.table(columns, ["source", "weight"])
            weights = self._docs.sparkSession.createDataFrame(table)
        positive_weights = (
            weights.filter("weight > 0")
            .groupBy(_source_key())
            .agg(F.sum("weight").alias("weight"))
        )
        weighted_sources = stage(
            self.sources.join(positive_weights, "key", "left").fillna(0, "weight")
        )
        targets = weighted_sources.withColumn(
            "target", _compute_max_min_fair_target(weighted_sources, share, max_epochs)
        )
        target_expr = "bigint(round(target))"
        size_expr = "greatest(source_size, 1)"
        quota_exprs = (
            f"int({target_expr} DIV {size_expr}) AS epochs",
            f"{target_expr} % {size_expr} AS budget",
        )
        plan = targets.selectExpr("key", "source_size", "target", *quota_exprs)
        thresholds = self._thresholds(plan.select("key", "budget"))
        return broadcast_if_small(plan.drop("budget").join(thresholds, "key"))

    def account(self, quotas: DataFrame) -> DataFrame:
        """Return the number of `copies` and words (`taken`) each row contributes to the mix."""
        with_copies = self._with_copies(self._sizes, quotas)
        sampled_words = (F.col("copies") * F.col("size")).alias("taken")
        return with_copies.select(
            "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
        )

    def mix(self, quotas: DataFrame) -> DataFrame:
        """Return the documents with all their columns, sampled and repeated per `quotas`."""
        packed = self._docs.select("doc_id", _source_key(), F.struct("*").alias("row"))
        copies = F.explode(F.array_repeat(F.lit(0), "copies"))
        return self._with_copies(packed, quotas).select("row", copies).select("row.*")

    def _thresholds(self, budgets: DataFrame) -> DataFrame:
        """Find the hash threshold that samples about `budget` words from each source."""
        resolved = budgets.filter("budget = 0").selectExpr("key", "0L AS threshold")
        pending = budgets.filter("budget > 0").selectExpr(
            "key", "0L AS parent", "budget"
        )
        threshold_expr = "lowest + int(2 * left >= words)"
        shift = DRAW_BITS
        while not pending.isEmpty():
            shift -= BUCKET_BITS
            boundaries = stage(self._boundary_buckets(pending, shift))
            resolved = resolved.union(
                boundaries.filter("lowest = highest").selectExpr("key", threshold_expr)
            )
            pending = boundaries.filter("lowest < highest")
            pending = pending.selectExpr("key", "bucket AS parent", "left AS budget")
        return resolved

    def _boundary_buckets(self, parent_buckets: DataFrame, shift: int) -> DataFrame:
        """Split each source's `parent` bucket and return the sub-bucket where `budget` runs out."""
        histogram = (
            lookup_join(
                self._sizes,
                broadcast_if_small(parent_buckets),
                ["key"],
                salt_by=["doc_id"],
            )
            .filter(F.shiftright(self._draw, shift + BUCKET_BITS) == F.col("parent"))
            .groupBy("key", "budget", F.shiftright(self._draw, shift).alias("bucket"))
            .agg(
                F.sum("size").alias("words"),
                F.min(self._draw).alias("lowest"),
                F.max(self._draw).alias("highest"),
            )
        )
        cumulative_words = F.sum("words").over(
            Window.partitionBy("key").orderBy("bucket")
        )
        with_remaining = histogram.withColumn(
            "left", F.col("budget") - cumulative_words + F.col("words")
        )
        return with_remaining.filter(
            (F.col("left") >= 0) & (F.col("left") < F.col("words"))
        )

    def _with_copies(self, rows: DataFrame, quotas: DataFrame) -> DataFrame:
        extra_copy = (self._draw < F.col("threshold")).cast("int")
        joined = lookup_join(rows, quotas, ["key"], salt_by=["doc_id"])
        return joined.withColumn("copies", F.col("epochs") + extra_copy)


def _source_key() -> Column:
    """Return a non-null string join key for `source` that sorts a null source last."""
    return F.expr("coalesce(concat('0', source), '1') AS key")


def _compute_max_min_fair_target(
    sources: DataFrame, share: float, max_epochs: float
) -> Column:
    """Water-fill the targets: raise the words per unit weight until no more sources are capped."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        remaining_budget = share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return F.least(cap, level * weight)
        level = next_level
