"""A hierarchical spherical k-means tree whose leaves are the cells used to partition vectors."""

import math
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np

from embedmill.llm.arrays import top_k_per_group, top_k_columns, normalize_rows

# Training stops once an iteration improves the mean cosine similarity by less than this.
CONVERGENCE_TOLERANCE = 1e-4
# A branch is scored by its leaves' mean plus this many standard deviations, to estimate its best leaf.
OPTIMISM_FACTOR = 3.0


class KMeansTree:
    """A tree of unit-length centroids; node 0 is the root, and leaves are numbered depth first."""

    def __init__(
        self,
        sample: np.ndarray,
        leaf_rows: float,
        branching: int,
        separation: float = 1 - 1e-9,
    ):
        """Recursively split a sample of unit vectors until each leaf has at most `leaf_rows` rows.

        Centroids with a cosine similarity above `separation` are merged, so a tight cluster stays
        in one leaf.
        """
        rng = np.random.default_rng(0)
        centroids = [np.zeros(sample.shape[1])]
        leaves = []
        self._children: list[range] = [range(0)]
        stack = [(0, sample)]
        while stack:
            node, vectors = stack.pop()
            k = min(branching, math.ceil(len(vectors) / max(1, leaf_rows)))
            child_centroids, labels = (
                spherical_kmeans(vectors, k, separation, rng) if k > 1 else ((), ())
            )
            if len(child_centroids) < 2:
                leaves.append(node)
                continue
            children = self._children[node] = range(
                len(centroids), len(centroids) + len(child_centroids)
            )
            centroids.extend(child_centroids)
            self._children.extend([range(0)] * len(child_centroids))
            stack.extend(
                (child, vectors[labels == i]) for i, child in enumerate(children)
            )
        self._centres = np.array(centroids)
        self.n_leaves = len(leaves)
        self._leaf_numbers = np.full(len(centroids), -1)
        self._leaf_numbers[leaves] = np.arange(len(leaves))
        self._means, self._bonuses = self._summarize_branches()

    def nearest_leaves(
        self, vectors: np.ndarray, n: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam search with width `n`; return row and leaf indices, each row's nearest leaf first."""
        rows, nodes = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        cosines = np.zeros(len(vectors))
        while len(internal := np.flatnonzero(self._leaf_numbers[nodes] < 0)):
            candidates = [
                [np.delete(values, internal) for values in (rows, nodes, cosines)]
            ]
            internal = internal[np.argsort(nodes[internal], kind="stable")]
            for group in np.split(
                internal, np.flatnonzero(np.diff(nodes[internal])) + 1
            ):
                children = self._children[nodes[group[0]]]
                scores = vectors[rows[group]] @ self._centres[children].T
                top = top_k_columns(scores, n)
                top_scores = np.take_along_axis(scores, top, axis=1).ravel()
                candidates.append(
                    [
                        rows[group].repeat(top.shape[1]),
                        top.ravel() + children[0],
                        top_scores,
                    ]
                )
            rows, nodes, cosines = map(np.concatenate, zip(*candidates))
            beam = top_k_per_group(rows, cosines, nodes, n)
            rows, nodes, cosines = rows[beam], nodes[beam], cosines[beam]
        return rows, self._leaf_numbers[nodes]

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, always expanding the highest-scoring node."""
        queue = [(0.0, 0)]
        while queue:
            node = heappop(queue)[1]
            if not (children := self._children[node]):
                yield self._leaf_numbers[node]
                continue
            span = slice(children.start, children.stop)
            for entry in zip(
                (-self._bonuses[span] - self._means[span] @ query).tolist(), children
            ):
                heappush(queue, entry)

    def _summarize_branches(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's mean leaf centroid and the estimated score bonus of its best leaf."""
        counts = (self._leaf_numbers >= 0).astype(float)
        sums = self._centres * counts[:, None]
        for node, children in reversed(list(enumerate(self._children))):
            if children:
                sums[node], counts[node] = (
                    sums[children].sum(axis=0),
                    counts[children].sum(),
                )
        means = sums / counts[:, None]
        variances = (1 - (means**2).sum(axis=1)).clip(min=0) / means.shape[1]
        return means, OPTIMISM_FACTOR * np.sqrt(variances)


def spherical_kmeans(
    vectors: np.ndarray, k: int, separation: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit centroids of up to `k` non-empty clusters, and each vector's cluster label."""
    centroids, prev_mean_cosine = (
        vectors[rng.choice(len(vectors), k, replace=False)],
        -np.inf,
    )
    # Also seed with the farthest vector, so the seeds are not all duplicates of a frequent vector.
    centroids[-1] = vectors[(vectors @ centroids[0]).argmin()]
    while True:
        centroids = centroids[
            ~np.tril(centroids @ centroids.T > separation, -1).any(axis=1)
        ]
        blocks = np.array_split(vectors, len(vectors) // 4096 + 1)
        labels = np.concatenate(
            [(block @ centroids.T).argmax(axis=1) for block in blocks]
        )
        non_empty, labels = np.unique(labels, return_inverse=True)
        sums = np.array(
            [vectors[labels == label].sum(axis=0) for label in range(len(non_empty))]
        )
        mean_cosine = (sums * centroids[non_empty]).sum() / len(vectors)
        if mean_cosine < prev_mean_cosine + CONVERGENCE_TOLERANCE:
            return centroids[non_empty], labels
        centroids, prev_mean_cosine = normalize_rows(sums), mean_cosine
