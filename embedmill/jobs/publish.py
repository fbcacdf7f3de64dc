"""Stage three: attach stored vectors to corpus rows and publish the complete datasets."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedmill.functions.names import (
    DATASET_FORMAT,
    format_dataset_name,
    format_shard_name,
)
from embedmill.jobs.embed import embed_corpus
from embedmill.operators.chunks import (
    DEFAULT_CHUNK_SIZE,
    build_chunk_grid,
    flatten_chunks,
    explode_dims,
)
from embedmill.operators.corpus import compute_corpus_fingerprint
from embedmill.operators.embedding import Embedder
from embedmill.operators.joins import cross_join_settings
from embedmill.operators.ledger import find_stale_shards
from embedmill.operators.shards import filter_shard_files
from embedmill.scratch import materialize
from embedmill.sizing import MIB, run_concurrently, task_count
from embedmill.sources import folders
from embedmill.sources.npy import STATUS_VALID
from embedmill.sources.shards import ShardStore, inspect_shards, load_shards
from embedmill.sources.tables import CORPUS_FIELDS, RECORD_SCHEMA
from embedmill.sources.versions import (
    get_current_version,
    new_version,
    read_table,
    write_parquet,
    write_table,
)

DATASET_SCHEMA = f"pos bigint, {RECORD_SCHEMA}, embedding array<double>"
TARGET_FILE_BYTES = 512 * MIB
PROBLEMS_DIR = "problems"
CORPUS_FINGERPRINT_FILE = "_corpus_fingerprint"


class IncompleteDataset(Exception):
    """Raised when a required dataset cannot be published because shards are missing or invalid."""


@dataclass(frozen=True)
class PublishResult:
    """The per-dimension `summary`, all shard `problems`, and the published `datasets`."""

    summary: DataFrame
    problems: DataFrame
    datasets: dict[int, DataFrame]


class DatasetFamily:
    """The datasets of one model in `output`, which must all contain the same `corpus`.

    Each version stores a fingerprint of its rows, so checking this takes one scan of the corpus.
    """

    def __init__(self, corpus: DataFrame, output: str, model_name: str):
        self._spark = corpus.sparkSession
        self._corpus = corpus
        self._output = output
        self._model_name = model_name

    @cached_property
    def fingerprint(self) -> str:
        """The `corpus_fingerprint` that all dimensions must have."""
        return compute_corpus_fingerprint(self._corpus)

    def path(self, dim: int) -> str:
        """Return the dataset path for a dimension."""
        return f"{self._output}/{DATASET_FORMAT % (self._model_name, dim)}"

    def published(self) -> dict[int, str]:
        """Map each published dimension to the folder of its current version."""
        parent = self.path(0).rpartition("/")[0]
        names = folders.list_child_names(self._spark, parent)
        dims = {
            int(match[1]) for name in names if (match := re.search(r"-(\d+)d\Z", name))
        }
        versions = {
            dim: get_current_version(self._spark, self.path(dim))
            for dim in sorted(dims)
        }
        return {dim: folder for dim, folder in versions.items() if folder is not None}

    def require_same_corpus(self, replacing: Sequence[int] = ()) -> None:
        """Raise if a published dimension not listed in `replacing` has a different corpus."""
        for dim, folder in self.published().items():
            if (
                dim not in replacing
                and self._fingerprint_of(folder) != self.fingerprint
            ):
                raise ValueError(
                    f"{folder} holds another corpus; refresh and publish it first"
                )

    def publish(self, sorted_rows: DataFrame, dim: int) -> DataFrame:
        """Publish embedded corpus rows, already sorted by position, as the dataset for `dim`."""
        settings = {"model": self._model_name, "dim": dim}
        with new_version(self._spark, self.path(dim), settings=settings) as folder:
            actions = [
                partial(write_dataset, sorted_rows, folder, dim),
                lambda: self.fingerprint,
            ]
            dataset, fingerprint = run_concurrently(self._spark, actions)
            folders.create_file(
                self._spark, f"{folder}/{CORPUS_FINGERPRINT_FILE}", fingerprint
            )
        return dataset

    def _fingerprint_of(self, folder: str) -> str:
        if folders.exists(
            self._spark, fingerprint_path := f"{folder}/{CORPUS_FINGERPRINT_FILE}"
        ):
            return folders.read_text(self._spark, fingerprint_path)
        return compute_corpus_fingerprint(
            read_table(self._spark, folder, DATASET_SCHEMA)
        )


def attach_vectors(
    corpus: DataFrame,
    shards: ShardStore,
    dim: int,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Return rows in position order with their `embedding`, null if the shard is missing or invalid.

    Chunks are sorted before their shards are read, so the text is shuffled once and vectors read
    from a shard folder are never shuffled.
    """
    chunks = shards.ordered_chunks(
        corpus.select("pos", *CORPUS_FIELDS), dim, chunk_size
    )
    return flatten_chunks(load_shards(chunks))


def sort_by_position(rows: DataFrame) -> DataFrame:
    """Sort rows by `pos` within and across partitions."""
    return rows.repartitionByRange(task_count(rows), "pos").sortWithinPartitions("pos")


def get_writer_options(dim: int) -> dict[str, int]:
    """Return writer options that keep files near `TARGET_FILE_BYTES` for vectors of length `dim`."""
    return {"maxRecordsPerFile": TARGET_FILE_BYTES // (8 * max(1, dim))}


def write_dataset(rows: DataFrame, folder: str, dim: int) -> DataFrame:
    """Write rows already sorted by position to a new folder; fail if any embedding is null."""
    missing_vector_error = F.raise_error(
        f"a vector of dimension {dim} went missing while it was published"
    )
    checked_rows = rows.withColumn(
        "embedding", F.coalesce("embedding", missing_vector_error)
    )
    return write_parquet(checked_rows, folder, options=get_writer_options(dim))


def publish_datasets(
    corpus: DataFrame,
    shards: ShardStore,
    output: str,
    model_name: str,
    dims: Sequence[int] | None = None,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> PublishResult:
    """Publish each of `dims` whose shards are all valid; `dims` defaults to all that have shards.

    Every expected shard is validated first: its header is checked and, if there is a ledger, so is
    whether it was embedded from the current corpus. A dimension that fails validation is skipped
    without blocking the others, and all problems are written to `<output>/problems`. A new
    dimension is rejected if another one in `output` would be left with a different corpus.
    """
    shards.check_model(model_name)
    spark = corpus.sparkSession
    chunks = build_chunk_grid(corpus, chunk_size)
    if dims is None:
        target_dims = filter_shard_files(shards.files()).select("dim").distinct()
        expected_shards = cross_join_settings(chunks, target_dims)
    else:
        target_dims = explode_dims(spark.range(1, numPartitions=1), dims).select("dim")
        expected_shards = explode_dims(chunks, dims)
    expected_shards = expected_shards.withColumn("file_name", format_shard_name())
    checks = inspect_shards(shards.headers(expected_shards, dims))
    if (ledger := shards.ledger()) is not None:
        checks = _mark_stale(checks, find_stale_shards(corpus, ledger, chunk_size))
    checks = materialize(checks)
    summary = _summarize_checks(
        target_dims.withColumn("dataset_name", format_dataset_name(model_name)), checks
    )

    family = DatasetFamily(corpus, output, model_name)

    def publish_dim(dim: int) -> DataFrame:
        return family.publish(attach_vectors(corpus, shards, dim, chunk_size), dim)

    complete_dims, n_dims = summary.selectExpr(
        "collect_list(dim) FILTER (WHERE first_problem IS NULL)", "count(*)"
    ).first()
    if set(complete_dims) - set(family.published()):
        family.require_same_corpus(replacing=complete_dims)
    problems = checks.filter(F.col("status") != STATUS_VALID)
    writes = [partial(publish_dim, dim) for dim in complete_dims]
    if len(complete_dims) < n_dims:
        writes.append(partial(write_table, problems, f"{output}/{PROBLEMS_DIR}"))
    return PublishResult(
        summary, problems, dict(zip(complete_dims, run_concurrently(spark, writes)))
    )


def build_variants(
    corpus: DataFrame, output: str, embedder: Embedder, dims: Sequence[int]
) -> dict[int, DataFrame]:
    """Embed and publish the corpus at each of `dims` that is not yet published in `output`.

    If any chunks fail, publishes every complete dimension and then raises `IncompleteDataset`.
    A rerun requests only the failed chunks. All dimensions of a model must have the same rows, so
    the corpus is rejected if any of them, even one not in `dims`, was built from a different corpus.
    """
    spark = corpus.sparkSession
    model_name = embedder.model.name
    family = DatasetFamily(corpus, output, model_name)
    family.require_same_corpus()
    if pending_dims := sorted(set(dims) - set(family.published())):
        run = embed_corpus(
            corpus, f"{output}/shards/{model_name}", embedder, pending_dims
        )
        result = publish_datasets(
            corpus, run.shards, output, model_name, pending_dims, embedder.chunk_size
        )
        if failed_dims := sorted(set(pending_dims) - set(result.datasets)):
            raise IncompleteDataset(
                f"dimensions {failed_dims} are blocked; see {output}/{PROBLEMS_DIR}"
            )
    return {dim: read_table(spark, family.path(dim), DATASET_SCHEMA) for dim in dims}


def _mark_stale(checks: DataFrame, stale_shards: DataFrame) -> DataFrame:
    flagged = checks.join(
        stale_shards.selectExpr("file_name", "true AS is_stale"), "file_name", "left"
    )
    status = F.expr(f"IF(is_stale AND status = '{STATUS_VALID}', 'stale', status)")
    return flagged.withColumn("status", status).drop("is_stale")


def _summarize_checks(dims: DataFrame, checks: DataFrame) -> DataFrame:
    counts = checks.groupBy("dim").agg(
        F.expr("count(*) AS expected_shards"),
        F.expr("count_if(status = 'missing') AS missing_shards"),
        F.expr(
            f"count_if(status NOT IN ('missing', '{STATUS_VALID}')) AS unsound_shards"
        ),
        F.expr(
            f"min(chunk_start) FILTER (WHERE status != '{STATUS_VALID}') AS first_problem"
        ),
        F.expr(
            f"IF(bool_and(status = '{STATUS_VALID}'), sum(n_rows), 0) AS published_rows"
        ),
    )
    fill_columns = [name for name in counts.columns if name != "first_problem"]
    return dims.join(counts, "dim", "left").fillna(0, fill_columns)
