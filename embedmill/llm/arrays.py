"""NumPy helpers for ragged arrays: variable-length lists stored contiguously in one flat array."""

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    norms = np.sqrt(np.einsum("...i,...i->...", matrix, matrix))[..., None]
    return matrix / np.where(norms > 0, norms, 1)


def top_k_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted column indices of each row's top `k` scores; ties go to the lower index."""
    n_rows, n_cols = scores.shape
    if n_cols <= k:
        return np.broadcast_to(np.arange(n_cols), scores.shape)
    kth_score = np.partition(scores, n_cols - k, axis=1)[:, [n_cols - k]]
    selected = scores >= kth_score
    excess = np.count_nonzero(selected, axis=1) - k
    for row in np.flatnonzero(excess):
        selected[row, np.flatnonzero(scores[row] == kth_score[row])[-excess[row] :]] = (
            False
        )
    return np.flatnonzero(selected).reshape(n_rows, k) % n_cols


def top_k_per_group(
    groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each group's top `k` scores, highest first; ties go to the lower ID."""
    order = np.lexsort((ids, -scores, groups))
    return order[concat_ranges(0, np.bincount(groups)) < k]
