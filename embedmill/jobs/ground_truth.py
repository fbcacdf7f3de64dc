"""Stage four: split a dataset into train and test, and write each test row's exact neighbors."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embedmill.batches import small_batches
from embedmill.functions.vectors import invalid_reason, is_valid_vector
from embedmill.operators.chunks import group_into_chunks
from embedmill.operators.corpus import limit_by_key
from embedmill.operators.split import DEFAULT_SEED, ColumnOrder, SeededOrder, SplitSize
from embedmill.scratch import materialize
from embedmill.search.exact import DEFAULT_K, find_nearest_neighbors
from embedmill.search.metrics import COSINE, Metric
from embedmill.search.stages import (
    get_progress_folder,
    search_in_stages,
    resolve_stage_count,
)
from embedmill.sizing import (
    broadcast_if_small,
    run_concurrently,
    is_marked_for_broadcast,
)
from embedmill.sources import folders
from embedmill.sources.bundles import Bundle
from embedmill.sources.shards import write_matrices
from embedmill.sources.versions import commit, list_committed_versions, new_version

ROWS_PER_FILE = 1000
# The source array column for each exported matrix.
MATRIX_COLUMNS = {
    "train": "embedding",
    "test": "embedding",
    "neighbors": "neighbors",
    "distances": "distances",
}
# Progress subfolders: names of bundles whose train/test split is written, and partial neighbor lists.
SPLITS = "splits"
LISTS = "lists"
# Marker file that prevents resuming a bundle whose final parts may be partially written.
SEARCHED_FILE = "_searched"

log = logging.getLogger(__name__)


def build_ground_truth(
    dataset: DataFrame,
    output: str,
    dim: int | None,
    *,
    id_column: str = "pos",
    max_vectors: int | None = None,
    test_size: SplitSize = None,
    k: int | None = None,
    seed: int = DEFAULT_SEED,
    order_column: str | None = None,
    metric: Metric = COSINE,
    n_stages: int | None = None,
    settings: dict | None = None,
) -> Bundle:
    """Overwrite the bundle at `output` with ground truth for a dataset's first `max_vectors` rows.

    If `dim` is None, the dataset must have a `dim` column, and one bundle per dimension is built
    in a single pass. Explicit `test_size` and `k` values raise an error if the data cannot satisfy
    them. `test_size` defaults to 10% of the rows, capped at 10,000, and `k` to 100, capped at the
    train size. Rows are shuffled using `seed`, or sorted by `order_column`. Ids must be unique.
    See `new_version` for `settings`.

    The search runs in stages if the dataset is large or `n_stages` requests it. If a staged run is
    interrupted, the next run with the same vectors and settings reuses its split and completed
    stages.
    """
    spark = dataset.sparkSession
    n_stages = resolve_stage_count(dataset, n_stages)
    group_by, group_columns, expected_dim = (
        ("dim", ["dim"], F.col("dim")) if dim is None else (None, [], dim)
    )
    if group_by and (max_vectors is not None or order_column):
        raise ValueError("max_vectors and order_column need a dataset of one dimension")
    sort_columns = [F.col(order_column).alias("turn")] if order_column else []
    value_columns = F.col(id_column).cast("bigint").alias("id"), F.col(
        "embedding"
    ).cast("array<double>")
    rows = dataset.select(*group_columns, *sort_columns, *value_columns)
    if max_vectors is not None:
        rows = limit_by_key(rows, "id", max_vectors)

    # Validate the vectors once; the sizes, train/test split and quarantine all derive from this.
    digest_column = {"digest": F.xxhash64("embedding")} if n_stages > 1 else {}
    statuses = materialize(
        rows.withColumns(
            {"status": invalid_reason(expected_dim), **digest_column}
        ).drop("embedding")
    )
    valid_ids = statuses.filter("status IS NULL")
    invalid_ids = broadcast_if_small(
        statuses.filter("status IS NOT NULL").drop("turn", "digest")
    )
    if is_marked_for_broadcast(invalid_ids):
        valid_rows = rows.join(invalid_ids, [*group_columns, "id"], "left_anti")
    else:
        # Too many ids to broadcast: a join would shuffle all vectors, so revalidating is cheaper.
        valid_rows = rows.filter(is_valid_vector(expected_dim))
    if order_column:
        order, order_settings = ColumnOrder(valid_ids, "turn", id_column="id"), {
            "order": order_column
        }
    else:
        order, order_settings = SeededOrder(
            valid_ids, id_column="id", seed=seed, by=group_by
        ), {"seed": seed}
    split_sizes = [
        _validate_split_sizes(dim or int(group), order.group_sizes[group], n_test, k)
        for group, n_test in order.test_sizes(test_size).items()
    ]

    summary = {**order_settings, "metric": type(metric).__name__, "splits": split_sizes}
    max_dim = max([1, *(size["dim"] for size in split_sizes)])
    search_kwargs = {
        "k": k or DEFAULT_K,
        "dim": max_dim,
        "id_column": "hit_id",
        "metric": metric,
        "by": group_by,
    }

    progress = resume_version = None
    if n_stages > 1:
        progress = get_progress_folder(output, [statuses], summary | search_kwargs)
        resume_version = _find_resumable_bundle(spark, output, progress, order.n_rows)
    with new_version(spark, output, settings=settings, resume=resume_version) as folder:
        bundle = Bundle(spark, folder, by_dimension=dim is None)
        if not resume_version:
            bundle.add(
                order.split(valid_rows, test_size)
                .drop("turn")
                .withColumnRenamed("side", "part")
            )
        with small_batches(spark):
            if progress:
                lists = _resume_search(bundle, progress, n_stages, search_kwargs)
            else:
                lists = _search(bundle, search_kwargs)
        bundle.add_parts(
            quarantine=invalid_ids, **_split_neighbor_lists(lists, group_columns)
        )
        bundle.add_summary(summary)
    return bundle


def export_npy(
    bundle: Bundle,
    output: str,
    name: str = "ground_truth",
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Write the four matrices as `<name>_<matrix>_<first index>.npy`; return the manifest."""
    if bundle.by_dimension:
        raise ValueError("export one dimension at a time; see Bundle.of_dimension")
    matrices = [
        _build_matrix_files(bundle, matrix, name, rows_per_file)
        for matrix in MATRIX_COLUMNS
    ]
    with new_version(bundle.spark, output) as folder:
        writes = [partial(write_matrices, files, folder) for files in matrices]
        manifests = run_concurrently(bundle.spark, writes)
    return reduce(DataFrame.unionByName, manifests)


def _validate_split_sizes(
    dim: int, n_vectors: int, n_test: int, k: int | None
) -> dict[str, int]:
    n_train = n_vectors - n_test
    log.info(
        "%d vectors of dimension %d: %d train, %d test", n_vectors, dim, n_train, n_test
    )
    if k is not None and not 0 < k <= n_train:
        raise ValueError(f"k = {k} is not between 1 and the train size, {n_train}")
    return {"dim": dim, "vectors": n_vectors, "train": n_train, "test": n_test}


def _find_resumable_bundle(
    spark: SparkSession, output: str, progress: str, n_rows: int
) -> str | None:
    """Return the bundle version of an interrupted search, if it still has all its vectors."""
    for name in list_committed_versions(spark, f"{progress}/{SPLITS}")[-1:]:
        child_names = folders.list_child_names(spark, f"{output}/{name}")
        if child_names and SEARCHED_FILE not in child_names:
            if (
                spark.read.schema("idx bigint").parquet(f"{output}/{name}").count()
                == n_rows
            ):
                return name
    return None


def _search(bundle: Bundle, search_kwargs: dict) -> DataFrame:
    """Find the nearest train rows for each test row in the bundle."""
    return materialize(
        find_nearest_neighbors(
            bundle.part("test"),
            _rename_train_columns(bundle.part("train")),
            **search_kwargs,
        )
    )


def _resume_search(
    bundle: Bundle, progress: str, n_stages: int, search_kwargs: dict
) -> DataFrame:
    """Run the same search as `_search` in stages, skipping those completed by an earlier run."""
    commit(bundle.spark, f"{progress}/{SPLITS}", bundle.folder.rpartition("/")[2])
    test_and_train = bundle.part("test"), bundle.part("train")
    stage_kwargs = {
        "cut_by": "idx",
        "n_stages": n_stages,
        "searched_rows": _rename_train_columns,
    }
    lists = search_in_stages(
        *test_and_train, f"{progress}/{LISTS}", **stage_kwargs, **search_kwargs
    )
    folders.create_file(bundle.spark, f"{bundle.folder}/{SEARCHED_FILE}")
    return lists


def _rename_train_columns(train: DataFrame) -> DataFrame:
    """Rename the train columns, putting the id first because it is the tie-breaker."""
    other_columns = [name for name in train.columns if name not in ("id", "idx")]
    return train.selectExpr("id AS hit_id", "idx AS hit_idx", *other_columns)


def _split_neighbor_lists(
    lists: DataFrame, group_columns: list[str]
) -> dict[str, DataFrame]:
    exprs_by_part = {
        "neighbors": ["id", "hits.hit_idx AS neighbors", "hits.hit_id AS neighbor_ids"],
        "distances": ["hits.distance AS distances"],
    }
    return {
        part: lists.selectExpr(*group_columns, "idx", *exprs)
        for part, exprs in exprs_by_part.items()
    }


def _build_matrix_files(
    bundle: Bundle, matrix: str, name: str, rows_per_file: int
) -> DataFrame:
    rows = bundle.part(matrix).selectExpr("idx", f"{MATRIX_COLUMNS[matrix]} AS values")
    file_name = F.format_string(
        "%s_%s_%012d.npy", F.lit(name), F.lit(matrix), "chunk_start"
    )
    return group_into_chunks(rows, rows_per_file, "idx").select(
        F.lit(matrix).alias("matrix"),
        F.col("chunk_start").alias("first_idx"),
        "n_rows",
        file_name.alias("file_name"),
        F.col("rows.values").alias("vectors"),
    )
