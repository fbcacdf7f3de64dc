"""Exact top-k search over sparse vectors with a block-max inverted index (Ding and Suel, 2011)."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from embedmill.llm.arrays import top_k_per_group, lengths_to_offsets, concat_ranges

BLOCK = 32
LONG_LISTS = 1024
FIRST_BLOCKS = 12
# Queries are processed in batches that use about this many postings and accumulators.
GROUP_CELLS = 1 << 20


class SparseRows(NamedTuple):
    """Non-negative sparse vectors in coordinate (COO) format, sorted by row and then by term."""

    n_rows: int
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def between(self, first: int, end: int) -> "SparseRows":
        """Return the rows in `[first, end)`, reindexed from 0."""
        entries = slice(*np.searchsorted(self.rows, [first, end]))
        rows = self.rows[entries] - first
        return SparseRows(end - first, rows, self.terms[entries], self.weights[entries])


class BlockMaxIndex:
    """An inverted index that splits its longest posting lists into blocks with a stored maximum.

    A query first scores its short lists, which hold few postings but most of the weight. Adding the
    block maxima of the long lists gives an upper bound on each block's scores. The blocks with the
    highest bounds are fully scored first, followed by only those that can reach the k-th score.
    Similar vectors within a block allow more pruning; the result is the same either way.
    """

    def __init__(self, vectors: SparseRows, n_terms: int):
        self._n_blocks = vectors.n_rows // BLOCK + 1
        self._lengths = np.bincount(vectors.terms, minlength=n_terms)
        frequent_terms = np.argsort(-self._lengths, kind="stable")[:LONG_LISTS]
        self._lengths[frequent_terms] = 0
        self._starts = lengths_to_offsets(self._lengths)
        self._long_list = np.full(n_terms, -1, np.int16)
        self._long_list[frequent_terms] = np.arange(len(frequent_terms))

        list_ids, (blocks, slots) = self._long_list[vectors.terms], np.divmod(
            vectors.rows, BLOCK
        )
        long_idx = np.flatnonzero(list_ids >= 0)
        short_idx = np.flatnonzero(list_ids < 0)
        self._blocks = np.zeros((self._n_blocks, len(frequent_terms), BLOCK))
        self._blocks[blocks[long_idx], list_ids[long_idx], slots[long_idx]] = (
            vectors.weights[long_idx]
        )
        self._maxima = self._blocks.max(axis=2).T
        short_idx = short_idx[np.argsort(vectors.terms[short_idx], kind="stable")]
        # Lay out scores by slot and then by block, which makes per-block maxima cheap to compute.
        self._cells = (slots[short_idx] * self._n_blocks + blocks[short_idx]).astype(
            np.int32
        )
        self._weights = vectors.weights[short_idx]

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of each query's top `k` vectors by positive inner product.

        Hits are sorted by descending score, then by index, and padded with index -1 and score 0.
        """
        hits = np.full((queries.n_rows, k), -1)
        scores = np.zeros((queries.n_rows, k))
        n_postings = np.bincount(
            queries.rows, self._lengths[queries.terms], queries.n_rows
        )
        batch_ids = np.cumsum(n_postings + self._n_blocks * BLOCK) // GROUP_CELLS
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), queries.n_rows]
        ):
            query_idx, vector_idx, pair_scores = self._candidates(
                queries.between(start, end), k
            )
            top_k = top_k_per_group(query_idx, pair_scores, vector_idx, k)
            output_idx = start + query_idx[top_k], concat_ranges(
                0, np.bincount(query_idx[top_k])
            )
            hits[output_idx], scores[output_idx] = vector_idx[top_k], pair_scores[top_k]
        return hits, scores

    def _candidates(self, queries: SparseRows, k: int) -> tuple[np.ndarray, ...]:
        """Return the query index, vector index and exact score of every top-k candidate pair."""
        scores = self._sum_short_lists(queries)
        list_ids = self._long_list[queries.terms]
        weights = np.zeros((queries.n_rows, len(self._maxima)))
        weights[queries.rows[list_ids >= 0], list_ids[list_ids >= 0]] = queries.weights[
            list_ids >= 0
        ]
        short_max = scores.max(axis=1)
        long_bounds = weights @ self._maxima
        upper_bounds = short_max + long_bounds

        is_top_block = upper_bounds >= _kth_largest(upper_bounds, FIRST_BLOCKS)
        self._complete(scores, weights, is_top_block & (long_bounds > 0))
        is_candidate = upper_bounds >= _kth_largest(scores.max(axis=1), k)
        self._complete(
            scores, weights, is_candidate & ~is_top_block & (long_bounds > 0)
        )
        threshold = _kth_largest(scores.max(axis=1), k).clip(min=np.finfo(float).tiny)
        query_idx, slots, blocks = np.unravel_index(
            np.flatnonzero(scores >= threshold[:, None]), scores.shape
        )
        return query_idx, blocks * BLOCK + slots, scores[query_idx, slots, blocks]

    def _sum_short_lists(self, queries: SparseRows) -> np.ndarray:
        lengths = self._lengths[queries.terms]
        width = BLOCK * self._n_blocks
        postings = concat_ranges(self._starts[queries.terms], lengths)
        accumulator_idx = np.repeat(queries.rows * width, lengths) + self._cells.take(
            postings
        )
        products = np.repeat(queries.weights, lengths) * self._weights.take(postings)
        scores = np.bincount(accumulator_idx, products, queries.n_rows * width).astype(
            float, copy=False
        )
        return scores.reshape(queries.n_rows, BLOCK, self._n_blocks)

    def _complete(
        self, scores: np.ndarray, weights: np.ndarray, mask: np.ndarray
    ) -> None:
        """Add the long-list contributions to `scores` for the (query, block) pairs in `mask`."""
        for block in np.flatnonzero(mask.any(axis=0)):
            query_idx = np.flatnonzero(mask[:, block])
            scores[query_idx, :, block] += weights[query_idx] @ self._blocks[block]


def _kth_largest(values: np.ndarray, k: int) -> np.ndarray:
    """Return each row's k-th largest value as a column vector, or 0 if rows have fewer than k."""
    if values.shape[1] < k:
        return np.zeros((len(values), 1))
    return np.partition(values, -k, axis=1)[:, [-k]]
