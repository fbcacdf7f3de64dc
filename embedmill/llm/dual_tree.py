"""Nearest codebook entry search for integer points, using dual-tree traversal (Curtin, 2017).

Points and entries are stored in k-d trees whose nodes cache their bounding box and point sum. A
node pair is pruned if the minimum distance between its boxes exceeds the maximum distance of another
pair with the same point node. A point node with one remaining candidate is assigned to it in bulk;
per-point distances are computed only in leaves with several candidates. All arithmetic is exact. If
squared distances could overflow 64 bits, the tree stores Python integers and uses the same traversal.
"""

import math
from typing import NamedTuple

import numpy as np

from embedmill.llm.arrays import parent_indices, concat_ranges

ROOT = 1
UNREACHED = -1
# The difference of two values up to this magnitude fits in 32 bits.
HALF_RANGE = 2**30 - 1


class BoxTree(NamedTuple):
    """An array-backed balanced k-d tree in which node n has children 2n and 2n + 1.

    Node n covers `sizes[n]` rows of `points`, beginning at `starts[n]`. `order` maps each point to
    its original row index.
    """

    points: np.ndarray
    order: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_rows: int) -> "BoxTree":
        """Split a non-empty set at the median of its widest axis until no leaf exceeds `leaf_rows`."""
        points, n_rows = _downcast_if_safe(points), len(points)
        order = np.arange(n_rows, dtype=np.int32)
        depth = (-(-n_rows // leaf_rows) - 1).bit_length()
        levels = []
        for level in range(depth + 1):
            bounds = n_rows * np.arange((1 << level) + 1) >> level
            starts, sizes = bounds[:-1], np.diff(bounds)
            low = np.minimum.reduceat(points, starts)
            high = np.maximum.reduceat(points, starts)
            levels.append(
                (
                    starts,
                    sizes,
                    low,
                    high,
                    np.add.reduceat(_upcast_to_int64(points), starts),
                )
            )
            if level < depth:
                node = parent_indices(sizes)
                split_coords = points[
                    np.arange(n_rows), (high - low).argmax(axis=1)[node]
                ]
                # Bounding boxes are valid for any order, so it is safe to clip huge sort keys.
                sort_idx = np.argsort(
                    (node << 32)
                    + split_coords.clip(-HALF_RANGE, HALF_RANGE).astype(int)
                )
                points, order = points[sort_idx], order[sort_idx]
        # Duplicate the root so that it has index 1.
        return cls(points, order, *map(np.concatenate, zip(levels[0], *levels)))

    @property
    def first_leaf(self) -> int:
        """The index of the first leaf node."""
        return len(self.sizes) // 2

    def rows_of(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices into `points` of all points in the given nodes."""
        return concat_ranges(self.starts[nodes], self.sizes[nodes])


class Assignment(NamedTuple):
    """Codebook entries for the `nodes` assigned in bulk and for the remaining individual `rows`."""

    nodes: np.ndarray
    node_entries: np.ndarray
    rows: np.ndarray
    row_entries: np.ndarray

    def totals(self, tree: BoxTree, n_entries: int) -> np.ndarray:
        """Return one row per entry: the sum of its points, followed by their count."""
        totals = np.zeros((n_entries, tree.points.shape[1] + 1), tree.sums.dtype)
        node_totals = np.column_stack([tree.sums[self.nodes], tree.sizes[self.nodes]])
        np.add.at(totals, self.node_entries, node_totals)
        for entry in np.unique(self.row_entries):
            points = tree.points[self.rows[self.row_entries == entry]]
            totals[entry] += np.append(
                points.sum(axis=0, dtype=totals.dtype), len(points)
            )
        return totals

    def entries(self, tree: BoxTree) -> np.ndarray:
        """Return the entry assigned to each point, in the original input order."""
        entries = np.empty(len(tree.points), np.int64)
        repeated = np.repeat(self.node_entries, tree.sizes[self.nodes])
        entries[tree.order[tree.rows_of(self.nodes)]] = repeated
        entries[tree.order[self.rows]] = self.row_entries
        return entries


class CodebookTree:
    """A codebook indexed by a k-d tree with single-entry leaves, keeping the first of duplicates."""

    def __init__(self, codebook: np.ndarray):
        self.codebook = _upcast_to_int64(_downcast_if_safe(codebook))
        index_by_entry = {
            tuple(entry): index for index, entry in reversed(list(enumerate(codebook)))
        }
        first_indices = np.array(list(index_by_entry.values()))
        self._tree = BoxTree.build(codebook[first_indices], leaf_rows=1)
        self._first_entries = first_indices[self._tree.order[self._tree.starts]]

    def assign(self, points: BoxTree) -> Assignment:
        """Assign each point to its nearest entry, breaking ties by lowest index.

        All node pairs of a level are processed in one vectorized step, sorted by point node.
        """
        point_nodes = np.array([ROOT])
        entry_nodes = np.array([ROOT])
        resolved = []
        while True:
            point_nodes, entry_nodes = self._prune(points, point_nodes, entry_nodes)
            is_only_pair = (np.diff(point_nodes, prepend=0) != 0) & (
                np.diff(point_nodes, append=0) != 0
            )
            is_resolved = is_only_pair & (self._tree.sizes[entry_nodes] == 1)
            resolved.append(
                (
                    point_nodes[is_resolved],
                    self._first_entries[entry_nodes[is_resolved]],
                )
            )
            point_nodes = point_nodes[~is_resolved]
            entry_nodes = entry_nodes[~is_resolved]
            if np.all(point_nodes >= points.first_leaf) and np.all(
                entry_nodes >= self._tree.first_leaf
            ):
                break
            point_nodes, entry_nodes = _expand_children(
                points,
                *reversed(_expand_children(self._tree, entry_nodes, point_nodes))
            )
        row_assignments = self._compare(
            points, point_nodes, self._first_entries[entry_nodes]
        )
        return Assignment(*map(np.concatenate, zip(*resolved)), *row_assignments)

    def quantize(
        self, points: np.ndarray, leaf_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest entry, and its squared distance as a Python integer."""
        points = _downcast_if_safe(points)
        tree = BoxTree.build(points, leaf_rows)
        entries = self.assign(tree).entries(tree)
        return entries, _squared_norms(points - self.codebook[entries]).astype(object)

    def _prune(
        self, points: BoxTree, point_nodes: np.ndarray, entry_nodes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        gap_below = self._tree.low[entry_nodes] - points.high[point_nodes]
        gap_above = points.low[point_nodes] - self._tree.high[entry_nodes]
        min_distances = _squared_norms(np.maximum(np.maximum(gap_below, gap_above), 0))
        max_distances = _squared_norms(np.minimum(gap_below, gap_above))
        upper_bounds = np.full(
            len(points.sizes), max_distances.max(), max_distances.dtype
        )
        np.minimum.at(upper_bounds, point_nodes, max_distances)
        is_candidate = min_distances <= upper_bounds[point_nodes]
        return point_nodes[is_candidate], entry_nodes[is_candidate]

    def _compare(
        self, points: BoxTree, leaves: np.ndarray, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows of unresolved leaves and the nearest candidate entry for each row."""
        nearest = np.full(len(points.points), UNREACHED)
        min_distances = np.zeros(
            len(nearest), np.result_type(points.points, self.codebook)
        )
        for entry in np.unique(entries):
            rows = points.rows_of(leaves[entries == entry])
            distances = _squared_norms(
                points.points.take(rows, axis=0) - self.codebook[entry]
            )
            is_nearer = (distances < min_distances[rows]) | (nearest[rows] == UNREACHED)
            min_distances[rows[is_nearer]], nearest[rows[is_nearer]] = (
                distances[is_nearer],
                entry,
            )
        rows = np.flatnonzero(nearest != UNREACHED)
        return rows, nearest[rows]


def _downcast_if_safe(points: np.ndarray) -> np.ndarray:
    """Cast to int32 if squared distances are guaranteed to fit in int64, else to Python integers."""
    limit = min(math.isqrt((2**63 - 1) // points.shape[1]) // 2, HALF_RANGE)
    return points.astype(
        np.int32 if np.abs(points).max() <= limit else object, copy=False
    )


def _upcast_to_int64(values: np.ndarray) -> np.ndarray:
    return values.astype(np.result_type(values, np.int64), copy=False)


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    differences = _upcast_to_int64(differences)
    return np.einsum("ij,ij->i", differences, differences)


def _expand_children(
    tree: BoxTree, nodes: np.ndarray, paired_nodes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Replace the internal node of each pair with its non-empty children, and sort by node."""
    if nodes[0] < tree.first_leaf:
        nodes = np.concatenate([2 * nodes, 2 * nodes + 1])
        paired_nodes = np.tile(paired_nodes, 2)
    order = np.argsort(nodes, kind="stable")
    order = order[tree.sizes[nodes[order]] > 0]
    return nodes[order], paired_nodes[order]
