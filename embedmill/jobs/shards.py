"""Jobs that write NPY shards from existing vectors, without calling a model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedmill.functions.names import format_shard_name
from embedmill.operators.ordering import Ranking
from embedmill.operators.shards import (
    get_latest_vectors,
    rechunk_vectors,
    decode_shard_vectors,
    unsound_shards,
)
from embedmill.operators.vectors import filter_usable_vectors
from embedmill.scratch import materialize
from embedmill.sources.shards import ShardFolder, ShardStore, write_matrices
from embedmill.sources.versions import new_version, write_table

EXPORT_CHUNK_SIZE = 100


def scan_shards(shards: ShardStore, quarantine: str) -> DataFrame:
    """Return the vectors of all valid shards and record the invalid shards in `quarantine`."""
    files = shards.files()
    write_table(unsound_shards(files), quarantine)
    return decode_shard_vectors(files)


def export_shards(
    dataset: DataFrame, output: str, dim: int, chunk_size: int = EXPORT_CHUNK_SIZE
) -> DataFrame:
    """Write a dataset's usable vectors, renumbered in `pos` order, and return the manifest."""
    vectors = filter_usable_vectors(dataset.select("pos", "embedding"), dim)
    ranking = Ranking(materialize(vectors.select("pos")), ["pos"])
    shards = ranking.chunks(vectors, chunk_size).select(
        format_shard_name(F.lit(dim)).alias("file_name"),
        "chunk_start",
        "n_rows",
        F.expr("rows[0].pos AS first_pos"),
        F.expr("element_at(rows, -1).pos AS last_pos"),
        F.expr("rows.embedding AS vectors"),
    )
    with new_version(dataset.sparkSession, output) as folder:
        return write_matrices(shards, folder)


def rechunk_shards(
    shards: ShardStore, output: str, chunk_size: int = EXPORT_CHUNK_SIZE
) -> DataFrame:
    """Write the latest vector for each position in aligned chunks and return the manifest."""
    rechunked = rechunk_vectors(get_latest_vectors(shards.files()), chunk_size)
    with new_version(rechunked.sparkSession, output) as folder:
        manifest = write_matrices(rechunked, folder)
        output_shards = ShardFolder(rechunked.sparkSession, folder)
        output_shards.announce(manifest, is_all=True)
        output_shards.seal()
    return manifest
