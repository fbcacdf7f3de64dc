"""Term distribution divergence between the sources of each language, in exact integer arithmetic.

A *group* is a (language, source) pair. For each group, and for each language overall, every term in
the language's vocabulary has the smoothed share `p = 1 + floor(SCALE * (count + 1) / (N + V))`,
where `V` is the vocabulary size and `N` is the total count. The divergence between two shares is
the chi-square term `floor((p - q)^2 / q)`.

The all-pairs comparison within a language forms a group x group x term cube, which is partitioned
along all three axes into cells of bounded size. Shares are replicated to the cells of their group's
block, each cell computes partial divergence sums, and these are aggregated along the term axis.
Only terms that occur in a group are shuffled; all absent terms have the same baseline share.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embedmill.llm.arrays import lengths_to_offsets, parent_indices
from embedmill.llm.texts import (
    limit_arrow_batch_size,
    from_flat_bytes,
    find_runs,
    to_space_terminated_bytes,
    split_text_batches,
    sanitized_text,
)
from embedmill.operators.joins import lookup_join
from embedmill.scratch import stage
from embedmill.sizing import MAX_TASKS, MIB, broadcast_if_small, estimate_input_bytes

SCALE = 1_000_000_000
GROUP = ["lang", "source"]
BLOCK_GROUPS = 32
SLICE_SHARES = 1 << 17
# Number of per-batch count rows that a task buffers before merging and emitting them.
MERGED_COUNTS = 1 << 20
COUNTING_TASK_BYTES = 16 * MIB
COUNTS = "lang string, source string, term string, n bigint, n_docs bigint"


class SourceAudit:
    """Per-group term distributions of a DataFrame with `text`, `lang` and `source` columns.

    A term is a run of ASCII letters and non-ASCII characters; only A-Z are lowercased. A language's
    vocabulary consists of the terms that occur in at least `min_docs` of its rows. Texts are not
    truncated and rows are not deduplicated. Nulls are treated as empty strings, and groups with no
    terms are still included.
    """

    def __init__(self, docs: DataFrame, *, min_docs: int = 3):
        group_cols = [F.coalesce(name, F.lit("")).alias(name) for name in GROUP]
        docs = docs.select(*group_cols, sanitized_text())
        self._counts = stage(_count_vocabulary_terms(docs, min_docs))
        self._groups = broadcast_if_small(_compute_group_totals(docs, self._counts))

    def pair_divergences(
        self,
        *,
        against: Sequence[str | None] | None = None,
        block_groups: int = BLOCK_GROUPS,
        slice_shares: int = SLICE_SHARES,
    ) -> DataFrame:
        """Return each group's divergence (`value`) from every other source (`item`) in its language.

        `rank` starts at 1 within each group, ordered by descending value with ties broken by item
        in UTF-8 order. A cell holds two blocks of `block_groups` groups, with about `slice_shares`
        shares per block; neither setting affects the result.

        `against` restricts the items to the given sources, such as a few trusted ones. Only that
        part of the cube is computed, so the cost is linear rather than quadratic in the number of
        sources. Languages with none of these sources produce no rows.
        """
        groups = self._groups.withColumn("is_item", _matches_sources("source", against))
        group_blocks = broadcast_if_small(
            _assign_cube_blocks(groups, block_groups, slice_shares)
        )
        shares = lookup_join(
            self._counts, group_blocks, GROUP, salt_by=["term"]
        ).withColumns(
            {"p": _share("n", "total"), "slice": F.pmod(F.xxhash64("term"), "n_slices")}
        )
        # A row with a null term carries the group's baseline share to each of its cells.
        baselines = group_blocks.withColumn("p", _share("0", "total"))
        baselines = baselines.withColumn(
            "slice", F.explode(F.expr("sequence(0L, n_slices - 1)"))
        )
        other_block = F.explode(
            F.expr("sequence(0L, IF(is_item, n_blocks, n_item_blocks) - 1)")
        )
        replicas = shares.unionByName(baselines, allowMissingColumns=True).withColumn(
            "facing", other_block
        )
        cells = replicas.selectExpr(
            *(
                "lang",
                "least(block, facing) AS low",
                "greatest(block, facing) AS high",
                "slice",
            ),
            *(
                "source",
                "term",
                "p",
                "block",
                "IF(term IS NULL, n_terms, NULL) AS n_terms",
            ),
        )
        cell_keys = ["lang", "low", "high", "slice"]
        by_cell = cells.repartition(_get_task_count(group_blocks), *cell_keys).groupBy(
            *cell_keys
        )
        schema = "lang string, source string, item string, value bigint"
        sums = by_cell.applyInArrow(_sum_cell, schema).filter(
            _matches_sources("item", against)
        )
        return _add_rank(
            sums.groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))
        )

    def telling_terms(self, limit: int = 200) -> DataFrame:
        """Return each group's top `limit` overrepresented terms, in the `pair_divergences` schema.

        A term is overrepresented if it occurs in the group with a higher share than in the
        language overall.
        """
        shares = lookup_join(
            self._counts, self._groups, GROUP, salt_by=["term"]
        ).withColumns({"p": _share("n", "total"), "q": _share("lang_n", "lang_total")})
        value_expr = "(p - q) * (p - q) DIV q AS value"
        overrepresented = shares.filter("p > q").selectExpr(
            *GROUP, "term AS item", value_expr
        )
        return _add_rank(overrepresented).filter(F.col("rank") <= limit)

    def report(self, n_terms: int = 200) -> DataFrame:
        """Return the union of pair divergences and top terms, with `part` set to "pair" or "term"."""
        pairs = self.pair_divergences().withColumn("part", F.lit("pair"))
        terms = self.telling_terms(n_terms).withColumn("part", F.lit("term"))
        return pairs.unionByName(terms).select(*GROUP, "part", "item", "value", "rank")


def _share(count: str, total: str) -> Column:
    """Return the smoothed share `p`, using decimals where the product would overflow a bigint."""
    divisor = f"greatest({total} + n_terms, 1)"
    long_expr, decimal_expr = (
        f"({count} + 1) * {SCALE}{suffix} DIV {divisor}" for suffix in ("L", "BD")
    )
    return F.expr(
        f"1 + IF({count} < {2**63 // SCALE - 1}, {long_expr}, {decimal_expr})"
    )


def _matches_sources(column: str, sources: Sequence[str | None] | None) -> Column:
    return (
        F.lit(True)
        if sources is None
        else F.col(column).isin([name or "" for name in sources])
    )


def _add_rank(df: DataFrame) -> DataFrame:
    window = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    return df.withColumn("rank", F.row_number().over(window))


def _count_vocabulary_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """Count occurrences of each vocabulary term per group (`n`) and per language (`lang_n`).

    Counts are pre-aggregated by group and term within each task, and only one shuffle is needed.
    """
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        MAX_TASKS, max(n_cores, estimate_input_bytes(docs) // COUNTING_TASK_BYTES)
    )
    partial_counts = limit_arrow_batch_size(docs).mapInArrow(_count_terms, COUNTS)
    by_term = partial_counts.repartition(n_tasks, "lang", "term").groupBy(
        *GROUP, "term"
    )
    term_window = Window.partitionBy("lang", "term")
    counts = by_term.agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")).select(
        *(*GROUP, "term", "n"),
        F.sum("n").over(term_window).alias("lang_n"),
        F.sum("n_docs").over(term_window).alias("lang_docs"),
        (F.col("source") == F.min("source").over(term_window)).alias("is_first"),
    )
    return counts.filter(F.col("lang_docs") >= min_docs).drop("lang_docs")


def _compute_group_totals(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute `total` and `n_shares` per group, and `lang_total` and `n_terms` per language."""
    zero_counts = docs.selectExpr(*GROUP, "0L AS n", "false AS is_first")
    by_group = counts.select(zero_counts.columns).union(zero_counts).groupBy(*GROUP)
    totals = by_group.agg(
        F.sum("n").alias("total"),
        F.count_if(F.col("n") > 0).alias("n_shares"),
        F.count_if("is_first").alias("n_terms"),
    )
    lang_window = Window.partitionBy("lang")
    return totals.withColumns(
        {
            "lang_total": F.sum("total").over(lang_window),
            "n_terms": F.sum("n_terms").over(lang_window),
        }
    )


def _assign_cube_blocks(
    groups: DataFrame, block_groups: int, slice_shares: int
) -> DataFrame:
    """Assign each group a `block`, and add the `n_blocks` and `n_slices` of its language's cube.

    Groups with `is_item` go to the first `n_item_blocks` blocks, and other groups to the rest.
    """
    lang_window = Window.partitionBy("lang")
    is_item = F.col("is_item")
    row_num = F.row_number().over(
        lang_window.orderBy(is_item, F.desc("n_shares"), "source")
    )
    n_item_blocks, n_other_blocks = (
        F.ceil(F.count_if(c).over(lang_window) / block_groups)
        for c in (is_item, ~is_item)
    )
    # Assign groups round-robin, largest first, to balance the load across blocks.
    block = F.when(is_item, row_num % n_item_blocks).otherwise(
        n_item_blocks + row_num % n_other_blocks
    )
    block_cols = {
        "block": block,
        "n_item_blocks": n_item_blocks,
        "n_blocks": n_item_blocks + n_other_blocks,
    }
    group_blocks = groups.withColumns(block_cols).filter("n_item_blocks > 0")
    load = F.sum("n_shares").over(Window.partitionBy("lang", "block"))
    n_slices = F.floor(F.max("load").over(lang_window) / slice_shares) + 1
    return group_blocks.withColumn("load", load).withColumn("n_slices", n_slices)


def _get_task_count(group_blocks: DataFrame) -> int:
    """Return the total number of cube cells, clamped to between 1 and `MAX_TASKS`."""
    n_cells_expr = (
        "n_item_blocks * (2 * n_blocks - n_item_blocks + 1) DIV 2 * n_slices AS n"
    )
    cell_counts = group_blocks.selectExpr("lang", n_cells_expr).distinct()
    return min(MAX_TASKS, cell_counts.agg(F.sum("n")).first()[0] or 1)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        by_term = pa.concat_tables(tables).group_by([*GROUP, "term"], use_threads=False)
        sums = by_term.aggregate([("n", "sum"), ("n_docs", "sum")])
        return sums.rename_columns(tables[0].column_names).to_batches()

    buffer = []
    for batch in split_text_batches(batches):
        buffer.append(_count_batch_terms(batch))
        if sum(map(len, buffer)) >= MERGED_COUNTS:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _count_batch_terms(batch: pa.RecordBatch) -> pa.Table:
    """Return the term counts of one batch of documents, in the `COUNTS` schema."""
    data, offsets = to_space_terminated_bytes(pc.ascii_lower(batch["text"]))
    is_term_byte = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    _, lengths, n_words = find_runs(is_term_byte, offsets)
    terms = pc.dictionary_encode(
        from_flat_bytes(
            data[is_term_byte], lengths_to_offsets(lengths), pa.large_string()
        )
    )
    vocab_size = max(1, len(terms.dictionary))
    langs, sources = (
        pc.dictionary_encode(batch[name]).indices.to_numpy() for name in GROUP
    )
    group_keys = langs.astype(np.int64) * len(batch) + sources
    _, first_rows, group_ids = np.unique(
        group_keys, return_index=True, return_inverse=True
    )

    def count_by_group(doc_terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        doc, term = np.divmod(doc_terms, vocab_size)
        return np.unique(group_ids[doc] * vocab_size + term, return_counts=True)

    occurrences = np.sort(
        parent_indices(n_words) * vocab_size + terms.indices.to_numpy()
    )
    keys, n = count_by_group(occurrences)
    _, n_docs = count_by_group(occurrences[np.diff(occurrences, prepend=-1) != 0])
    group_cols = {
        name: batch[name].take(first_rows[keys // vocab_size]) for name in GROUP
    }
    term = terms.dictionary.cast(pa.string()).take(keys % vocab_size)
    return pa.table({**group_cols, "term": term, "n": n, "n_docs": n_docs})


def _sum_cell(cell: pa.Table) -> pa.Table:
    """Sum divergences over one term slice, in both directions, for the group pairs of two blocks.

    Slice 0 initializes each pair as if every term were absent from both groups. Each term that does
    occur then adds a correction, so the cost scales with the number of shares rather than the
    vocabulary size.
    """
    groups = cell.filter(cell["term"].is_null())
    shares = cell.filter(cell["term"].is_valid())
    baselines = groups["p"].to_numpy()
    blocks = groups["block"].to_numpy()
    group_ids = pc.index_in(shares["source"], groups["source"]).to_numpy()
    terms = pc.dictionary_encode(shares["term"].combine_chunks())
    term_ids = terms.indices.to_numpy()
    share_matrix = np.zeros((len(groups), len(terms.dictionary)), np.int32)
    share_matrix[group_ids, term_ids] = shares["p"].to_numpy()

    pair_mask = (
        blocks[:, None] != blocks
        if len(set(blocks)) > 1
        else ~np.eye(len(groups), dtype=bool)
    )
    base_divergence = _divergence(baselines[:, None], baselines)
    sums = base_divergence * (
        groups["n_terms"][0].as_py() if groups["slice"][0].as_py() == 0 else 0
    )
    for group in range(len(groups)):
        others = np.flatnonzero(pair_mask[group])
        group_terms = term_ids[group_ids == group]
        p = share_matrix[group, group_terms].astype(np.int64)
        other_shares = share_matrix[np.ix_(others, group_terms)]
        q = np.where(other_shares > 0, other_shares, baselines[others, None])
        sums[group, others] += (
            _divergence(p, q) - base_divergence[group, others, None]
        ).sum(axis=1)
        # In reverse, correct only for terms the other group lacks; its own iteration does the rest.
        corrections = _divergence(q, p) - base_divergence[others, group, None]
        sums[others, group] += corrections.sum(axis=1, where=other_shares == 0)

    source_idx, item_idx = np.nonzero(pair_mask)
    pairs = (
        groups.select(GROUP)
        .take(source_idx)
        .append_column("item", groups["source"].take(item_idx))
    )
    return pairs.append_column("value", [sums[pair_mask]])


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q
