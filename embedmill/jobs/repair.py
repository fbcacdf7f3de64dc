"""Build datasets from a folder with gaps, corrupt shards, mixed chunk sizes and conflicting runs.

Regular publishing relies on whole shards aligned to one chunk grid. A repair works row by row
instead: a stored vector is reused if all valid shards covering its position agree on it, and only
the remaining rows are sent to the model. The original files are never modified.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from embedmill.functions.names import matches_dimensions
from embedmill.jobs.publish import (
    DATASET_SCHEMA,
    DatasetFamily,
    IncompleteDataset,
    sort_by_position,
)
from embedmill.jobs.selection import embed_selection
from embedmill.operators.embedding import Embedder
from embedmill.operators.ledger import find_stale_shards
from embedmill.operators.shards import check_vector_agreement, unsound_shards
from embedmill.scratch import stage
from embedmill.sizing import broadcast_if_small
from embedmill.sources.shards import ShardStore
from embedmill.sources.tables import CORPUS_FIELDS
from embedmill.sources.versions import read_table, write_table

INVALID_SHARDS_DIR = "unsound_shards"
RESPONSE_CACHE_DIR = "replies"


@dataclass(frozen=True)
class RepairResult:
    """The published `datasets` by dimension, and the skipped invalid shards in `unsound`.

    Each row's `origin` is either "reused" or the reason it was re-embedded: "gap" or "conflict".
    """

    datasets: dict[int, DataFrame]
    unsound: DataFrame


def repair_and_publish(
    corpus: DataFrame,
    shards: ShardStore,
    output: str,
    embedder: Embedder,
    dims: Sequence[int],
) -> RepairResult:
    """Publish the corpus to `output` at each of `dims` that is not yet published there.

    Invalid shards are skipped and listed in `<output>/unsound_shards`. Shards that a ledger shows to
    be stale are skipped too. New vectors are cached in `<output>/replies` as they arrive, so a
    restart does not request them again. A dimension with a failed request is skipped without
    blocking the others, and `IncompleteDataset` is raised at the end.
    """
    shards.check_model(embedder.model.name)
    family = DatasetFamily(corpus, output, embedder.model.name)
    family.require_same_corpus()
    files = shards.files().filter(matches_dimensions(dims))
    invalid_shards = write_table(
        unsound_shards(files), f"{output}/{INVALID_SHARDS_DIR}"
    )
    if (ledger := shards.ledger()) is not None:
        stale_shards = broadcast_if_small(
            find_stale_shards(corpus, ledger, embedder.chunk_size)
        )
        files = files.join(stale_shards, "file_name", "left_anti")

    errors = []
    for dim in sorted(set(dims) - set(family.published())):
        stored_vectors = check_vector_agreement(
            files.filter(matches_dimensions([dim]))
        ).drop("dim")
        rows = corpus.select("pos", *CORPUS_FIELDS).join(
            stored_vectors.hint("merge"), "pos", "left"
        )
        origin_expr = "CASE is_agreed WHEN true THEN 'reused' WHEN false THEN 'conflict' ELSE 'gap' END"
        rows = stage(
            rows.selectExpr("* EXCEPT (is_agreed)", f"{origin_expr} AS origin")
        )
        rows_to_embed = rows.filter("origin != 'reused'").drop("embedding")
        try:
            embedded = embed_selection(
                rows_to_embed, f"{output}/{RESPONSE_CACHE_DIR}", embedder, dim
            )
        except IncompleteDataset as error:
            errors.append(str(error))
        else:
            repaired = rows.filter("origin = 'reused'").unionByName(embedded)
            family.publish(sort_by_position(repaired), dim)
    if errors:
        raise IncompleteDataset("; ".join(errors))
    spark = corpus.sparkSession
    schema = f"{DATASET_SCHEMA}, origin string"
    return RepairResult(
        {dim: read_table(spark, family.path(dim), schema) for dim in dims},
        invalid_shards,
    )
