"""NumPy reference implementations of the library's Spark computations."""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from embedmill.sources.tables import table_path


def load_valid_vectors(
    folder: str, table_name: str = "dataset_rows"
) -> tuple[list[dict], np.ndarray]:
    """Return rows with finite 128-dim embeddings, sorted by ID, and their L2-normalized vectors."""
    table = pq.read_table(table_path(folder, table_name))
    rows = table.sort_by(table.column_names[0]).to_pylist()
    rows = [row for row in rows if len(row["embedding"] or []) == 128]
    rows = [row for row in rows if np.isfinite(np.array(row["embedding"], float)).all()]
    return rows, l2_normalize(np.array([row["embedding"] for row in rows]))


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each non-zero row to unit L2 norm."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms == 0, 1, norms)


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise cosine distance matrix."""
    return np.round(np.clip(1 - l2_normalize(left) @ l2_normalize(right).T, 0, 2), 9)


def get_shuffle_indices(ids, seed: int = 42) -> np.ndarray:
    """Return the indices that sort `ids` by their seeded hash, giving a deterministic shuffle."""
    return np.argsort(
        [hashlib.md5(f"{seed}:{id_}".encode()).hexdigest() for id_ in ids]
    )


def columns_by_rank(result: pa.Table, key: str, k: int) -> dict[str, np.ndarray]:
    """Return each column as a matrix with one row per `key`, asserting that ranks are 1 to `k`."""
    sorted_table = result.sort_by([(key, "ascending"), ("rank", "ascending")])
    columns = {
        name: sorted_table[name].to_numpy().reshape(-1, k)
        for name in sorted_table.column_names
    }
    assert (columns["rank"] == np.arange(1, k + 1)).all()
    return columns


def assert_strictly_ordered(scores: np.ndarray, ids: np.ndarray) -> None:
    """Assert that each list is sorted ascending by score, then ID, and has no duplicate IDs."""
    score_diffs = np.diff(scores)
    id_diffs = np.diff(ids)
    assert ((score_diffs > 0) | ((score_diffs == 0) & (id_diffs > 0))).all()
    assert (np.diff(np.sort(ids)) > 0).all()


def make_vector_df(spark, matrix, id_column: str = "pos", **columns):
    """Create a DataFrame with one row per vector and sequential IDs starting at 0."""
    data = {
        id_column: range(len(matrix)),
        **columns,
        "embedding": np.array(matrix, float).tolist(),
    }
    return spark.createDataFrame(pa.table(data))
