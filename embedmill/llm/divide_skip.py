"""Jaccard similarity join within one task, using T-occurrence search (Li, Lu and Lu, 2008).

A set can be similar to a query only if it occurs in at least T of the query's inverted lists.
DivideSkip separates out the L longest lists, heap-merges the rest to find candidates that occur at
least T - L times, and then probes the long lists for those candidates by binary search.

With thousands of near-duplicates every list is long, so a list that contains most of the sets is
stored as its complement. This preserves the size of the symmetric difference between any two sets,
which determines their similarity, and the required overlap is derived from it.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction
from heapq import heapify, heappop, heappush

import numpy as np

from embedmill.llm.arrays import lengths_to_offsets, parent_indices

# The paper's coefficient for the number of long lists, L = T / (MU * log2(longest) + 1).
MU = 0.0085
# Lists up to this length are not worth complementing.
DENSE_LIST_RATIO = 16


def find_similar_sets(
    elements: np.ndarray, sizes: np.ndarray, n_indexed: int, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (set index, match indices) for sets with Jaccard similarity of at least `threshold`.

    The sets are concatenated in `elements`. The first `n_indexed` are indexed and the rest are
    queries; if all sets are indexed, this is a self-join. Each pair is yielded once.
    """
    n_sets = len(sizes)
    set_ids, lists = _postings(elements, sizes)
    n_lists = np.bincount(set_ids, minlength=n_sets)
    # With threshold p/q, x and y match if (q + p) * |x ^ y| <= (q - p) * (|x| + |y|), that is, if
    # they have at least (overlap_weights[x] + overlap_weights[y]) / divisor lists in common.
    p, q = threshold.numerator, threshold.denominator
    overlap_weights = (q + p) * n_lists - (q - p) * sizes
    divisor = 2 * (q + p)
    # Regardless of its size, a match y can be missing from at most (q - p) / p * |x| lists of x.
    min_overlaps = n_lists - (q - p) * sizes // p

    # Rank the indexed sets by weight so that the required overlap increases along each list.
    weight_order = np.argsort(overlap_weights[:n_indexed], kind="stable")
    ranks = np.argsort(weight_order)
    sorted_weights = overlap_weights[weight_order]
    offsets = lengths_to_offsets(n_lists)
    indexed = slice(offsets[n_indexed])
    index = InvertedIndex(lists[indexed], ranks[set_ids[indexed]], n_indexed)

    is_self_join = n_indexed == n_sets
    for query in weight_order[1:] if is_self_join else range(n_indexed, n_sets):
        candidate_weights = (
            sorted_weights[: ranks[query]] if is_self_join else sorted_weights
        )
        required_overlaps = -((candidate_weights + overlap_weights[query]) // -divisor)
        start, end = np.searchsorted(required_overlaps, [0, n_lists[query]], "right")
        matches = np.arange(start)
        if start < end:
            query_lists = lists[offsets[query] : offsets[query + 1]]
            min_count = int(max(required_overlaps[start], min_overlaps[query]))
            candidates, overlaps = index.divide_skip(query_lists, start, end, min_count)
            matches = np.append(
                matches, candidates[overlaps >= required_overlaps[candidates]]
            )
        if len(matches):
            yield query, weight_order[matches]


class InvertedIndex:
    """Posting lists of ascending set ids, concatenated into one sorted array."""

    def __init__(self, lists: np.ndarray, set_ids: np.ndarray, n_sets: int):
        self._n_sets = n_sets
        self._postings = np.sort(lists * n_sets + set_ids)
        self._numbers = memoryview(self._postings % n_sets)

    def divide_skip(
        self, lists: np.ndarray, start: int, end: int, min_count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the set ids in [start, end) found in at least `min_count` lists, with counts."""
        base_keys = lists * self._n_sets
        starts = np.searchsorted(self._postings, base_keys + start)
        ends = np.searchsorted(self._postings, base_keys + end)
        lengths = ends - starts
        longest_first = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
        n_long = int(min_count / (MU * math.log2(lengths.max(initial=1)) + 1))
        long_lists, short_lists = np.split(longest_first, [min(n_long, min_count - 1)])

        cursors = zip(starts[short_lists].tolist(), ends[short_lists].tolist())
        merged = list(
            merge_skip(self._numbers, list(cursors), min_count - len(long_lists))
        )
        candidates, counts = np.array(merged, np.int64).reshape(-1, 2).T
        probes = base_keys[long_lists, None] + candidates
        hits = (
            self._postings.take(np.searchsorted(self._postings, probes), mode="clip")
            == probes
        )
        counts = counts + hits.sum(axis=0)
        return candidates[counts >= min_count], counts[counts >= min_count]


def merge_skip(
    values: Sequence[int], lists: Sequence[tuple[int, int]], min_count: int
) -> Iterator[tuple[int, int]]:
    """Yield (value, count) for values in at least `min_count` of the sorted, non-empty ranges."""
    heap = [(values[pos], pos, end) for pos, end in lists]
    heapify(heap)
    while len(heap) >= min_count:
        value, popped = heap[0][0], []
        while heap and heap[0][0] == value:
            popped.append(heappop(heap))
        if len(popped) >= min_count:
            yield value, len(popped)
            target = value + 1
        else:
            # Values below the new heap top occur only in the popped lists, so cannot reach min_count.
            popped += [heappop(heap) for _ in range(min_count - 1 - len(popped))]
            target = heap[0][0]
        for _, pos, end in popped:
            if (pos := bisect_left(values, target, pos, end)) < end:
                heappush(heap, (values[pos], pos, end))


def _postings(elements: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the set id and list id of each posting, sorted by set, with dense lists complemented."""
    set_ids = parent_indices(sizes)
    _, lists, lengths = np.unique(elements, return_inverse=True, return_counts=True)
    is_dense = lengths > max(len(sizes) // 2, DENSE_LIST_RATIO)
    dense_lists = np.flatnonzero(is_dense)
    in_dense = is_dense[lists]
    is_absent = np.ones((len(sizes), len(dense_lists)), bool)
    is_absent[set_ids[in_dense], np.searchsorted(dense_lists, lists[in_dense])] = False
    absent_set_ids, dense_idx = np.nonzero(is_absent)
    set_ids = np.concatenate([set_ids[~in_dense], absent_set_ids])
    order = np.argsort(set_ids, kind="stable")
    return (
        set_ids[order],
        np.concatenate([lists[~in_dense], dense_lists[dense_idx]])[order],
    )
