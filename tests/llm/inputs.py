"""Test data and helpers for the training-data operators. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Nulls, blanks, unusual whitespace, non-Latin scripts, control characters, very long word and text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "123 !?",
    "one",
    "One  two\n",
    "no break space \x1c\x85",
    "Жук ズボン é ÉΣ İ 😀",
    "nul\0 and \x01 bytes",
    "x" * 70_000,
    " ".join(f"w{i % 9973}" for i in range(150_000)),
]

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """
    score label size digest node copies row draw bucket threshold epochs listed target pack group
    payload leaf shard part vector query_id rank high low ids lines license place terms stretch
""".split()


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence | None = None,
    **columns,
) -> DataFrame:
    """Return a documents DataFrame with `CONFLICTING_COLUMNS` added. IDs default to 0, 1, ..."""
    texts = pa.array(list(texts), pa.string())
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    extra_columns = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    return _with_conflicting_columns(
        spark.createDataFrame(pa.table({"doc_id": ids, "text": texts, **extra_columns}))
    )


def vectors(
    spark: SparkSession, embeddings: Sequence, ids: Sequence | None = None
) -> DataFrame:
    """Return an embeddings DataFrame with `CONFLICTING_COLUMNS` added. IDs default to 0, 1, ..."""
    ids = pa.array(range(len(embeddings)) if ids is None else ids, pa.int64())
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(list(embeddings), pa.list_(pa.float64()))}
    )
    return _with_conflicting_columns(spark.createDataFrame(table))


def labels(
    spark: SparkSession, pairs: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    """Return a DataFrame with `doc_id` and `label` columns."""
    return spark.createDataFrame(list(pairs), "doc_id bigint, label int")


def random_text(rng: random.Random, n_words: int, alphabet: str = "aeinorst") -> str:
    """Return a string of `n_words` random words, each two to four letters long."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to its component ID by propagating the minimum label until convergence."""
    components, edges = {node: node for node in nodes}, list(edges)
    while pending_edges := [
        edge for edge in edges if components[edge[0]] != components[edge[1]]
    ]:
        for src, dst in pending_edges:
            components[src] = components[dst] = min(components[src], components[dst])
    return components


def _with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clutter")))
