"""Queries that embed the corpus and publish datasets."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embedmill.functions.names import DATASET_FORMAT, format_dataset_name
from embedmill.functions.text import build_model_input
from embedmill.functions.vectors import element_sum
from embedmill.jobs import embed, publish, repair
from embedmill.jobs.end_to_end import run_all_stages
from embedmill.jobs.history import DatasetHistory
from embedmill.jobs.hosted import embed_hosted
from embedmill.jobs.release_truth import ReleaseGroundTruth
from embedmill.jobs.releases import Releases
from embedmill.models import DigestModel, RetryPolicy, UnreliableModel
from embedmill.models.interface import DEFAULT_DIM
from embedmill.models.standins import MAX_INPUT_LENGTH
from embedmill.operators.chunks import (
    DEFAULT_CHUNK_SIZE,
    explode_dims,
    build_request_batches,
)
from embedmill.operators.embedding import (
    Embedder,
    embed_chunks,
    embed_distinct,
    summarize_replies,
)
from embedmill.plans import sql_fragments as sql
from embedmill.plans.corpus import MERGE_CORPUS_EDITS_SQL, PREPARE_CORPUS_SQL
from embedmill.scratch import materialize, create_scratch_folder
from embedmill.sources.shards import ShardTable
from embedmill.sources.tables import load

MODEL = DigestModel()
STRICT_MODEL = DigestModel(max_length=MAX_INPUT_LENGTH)
# Stub model responses do not depend on timing, so retry backoff would only slow the run down.
NO_SLEEP = RetryPolicy(sleep=False)


def generate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embed the corpus into shards; an oversized input fails only its own chunk."""
    corpus = load(spark, folder, "corpus_rows")
    embedder = Embedder(STRICT_MODEL, retry=NO_SLEEP)
    run = embed.embed_corpus(
        corpus, _new_output_path(spark), embedder, [16], carry=["_id"]
    )
    return run.rows("chunk_start", "attempts")


GENERATE_EMBEDDINGS_SQL = f"""
    SELECT pos, _id, chunk_start, IF(refused, 3, 1) AS attempts,
           IF(refused, NULL, {sql.digest_vector(16)}) AS embedding
    FROM ({sql.CHUNKED_ROWS})
"""


def resume_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Resume an interrupted run, embedding only the chunks that have no shard yet."""
    corpus = load(spark, folder, "corpus_rows")
    archived = load(spark, folder, "shard_files")
    embedder = Embedder(STRICT_MODEL, retry=NO_SLEEP)
    run = embed.embed_corpus(
        corpus, _new_output_path(spark), embedder, [8], archived=archived
    )
    return run.rows("chunk_start", "status")


RESUME_EMBEDDINGS_SQL = f"""
    SELECT * EXCLUDE input, IF(status = 'embedded', {sql.digest_vector(8)}, NULL) AS embedding
    FROM (
        SELECT pos, chunk_start, input,
               CASE WHEN {sql.shard_name(8)} IN (SELECT file_name FROM shard_files) THEN 'skipped'
                    WHEN refused THEN 'failed' ELSE 'embedded' END AS status
        FROM ({sql.CHUNKED_ROWS}))
"""


def retry_failed_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Retry the chunks that a job's latest report lists as failed and that have no shard."""
    run = embed.retry_failed_chunks(
        load(spark, folder, "corpus_rows"),
        load(spark, folder, "run_reports"),
        _new_output_path(spark),
        Embedder(MODEL),
        dim=8,
        archived=load(spark, folder, "shard_files"),
    )
    return (
        run.rows("chunk_start", "status").filter("status = 'embedded'").drop("status")
    )


RETRY_FAILED_CHUNKS_SQL = f"""
    SELECT pos, chunk_start, {sql.digest_vector(8)} AS embedding
    FROM ({sql.CHUNKED_ROWS})
    WHERE chunk_start IN (SELECT unnest(starts) FROM ({sql.NEWEST_REPORTS}) WHERE dim = 8)
      AND {sql.shard_name(8)} NOT IN (SELECT file_name FROM shard_files)
"""


def embed_row_range(spark: SparkSession, folder: str) -> DataFrame:
    """Embed a row range at full dimension, e.g. to split an expensive run across sessions."""
    corpus = load(spark, folder, "corpus_rows")
    output_path = _new_output_path(spark)
    run = embed.embed_corpus(
        corpus, output_path, Embedder(MODEL), [DEFAULT_DIM], skiprows=30, nrows=10_000
    )
    return run.rows("file_name").select(
        "pos",
        "file_name",
        F.size("embedding").alias("n_elements"),
        element_sum().alias("element_sum"),
    )


EMBED_ROW_RANGE_SQL = f"""
    SELECT pos,
           {sql.shard_name(3072, n_rows="count(*) OVER (PARTITION BY chunk_start)")} AS file_name,
           3072 AS n_elements, list_sum({sql.digest_vector(3072)}) AS element_sum
    FROM ({sql.CHUNKED_ROWS}) WHERE pos >= 50 AND pos < 10030
"""


def embed_with_retry(spark: SparkSession, folder: str) -> DataFrame:
    """Exercise retries with a model that raises or returns invalid responses for 4 in 5 chunks."""
    requests = explode_dims(
        build_request_batches(load(spark, folder, "corpus_rows")), [8]
    )
    embedder = Embedder(UnreliableModel(MODEL, DEFAULT_CHUNK_SIZE), retry=NO_SLEEP)
    return materialize(summarize_replies(embed_chunks(requests, embedder)))


def embed_with_hosted_model(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the HTTP client offline at full dimension and return each chunk's outcome.

    For a real service call `jobs.hosted.embed_hosted` with its URL, or `embed --service`.
    """
    corpus = load(spark, folder, "corpus_rows")
    return embed_hosted(corpus, _new_output_path(spark), MODEL.name, rehearse=True)


def refresh_stale_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Re-embed only the chunks in which an edit deleted a row or changed a model input."""
    corpus = load(spark, folder, "corpus_rows")
    edits = load(spark, folder, "corpus_edits")
    run = embed.refresh_stale_chunks(
        corpus,
        edits,
        _new_output_path(spark),
        Embedder(MODEL),
        [16],
        revision="edits",
        first_free=None,
    )
    return run.rows("chunk_start").select("pos", "chunk_start", "changed", "embedding")


REFRESH_STALE_CHUNKS_SQL = f"""
    SELECT pos, chunk_start, changed, {sql.digest_vector(16, "current")} AS embedding
    FROM (
        SELECT pos, chunk_start, coalesce(deleted, false) AS gone,
               coalesce(edited, input) AS current, current != input AS changed
        FROM ({sql.CHUNKED_ROWS})
        LEFT JOIN (SELECT _id, deleted, {sql.MODEL_INPUT} AS edited FROM ({sql.LATEST_EDITS}))
            USING (_id))
    QUALIFY bool_or(gone OR changed) OVER (PARTITION BY chunk_start) AND NOT gone
"""


def isolate_refused_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Bisect rejected chunks to isolate the offending rows and embed the rest."""
    embedder = Embedder(STRICT_MODEL, retry=RetryPolicy(attempts=1))
    corpus = load(spark, folder, "corpus_rows")
    rows = embed.isolate_rejected_rows(corpus, _new_output_path(spark), embedder, dim=8)
    return rows.drop("error", "refused")


ISOLATE_REFUSED_ROWS_SQL = f"""
    WITH RECURSIVE requests AS (
        SELECT 1 AS round_no, list(struct_pack(pos, input) ORDER BY pos) AS items
        FROM ({sql.CHUNKED_ROWS}) GROUP BY chunk_start
        UNION ALL
        SELECT round_no + 1, unnest([items[:(len(items) + 1) // 2], items[(len(items) + 3) // 2:]])
        FROM requests WHERE len(items) > 1 AND list_max([length(i.input) FOR i IN items]) > 8192)
    SELECT item.pos, round_no, request_start, request_rows,
           IF(refused, NULL, {sql.digest_vector(8, "item.input")}) AS embedding
    FROM (
        SELECT round_no, items[1].pos AS request_start, len(items)::INT AS request_rows,
               list_max([length(i.input) FOR i IN items]) > 8192 AS refused, unnest(items) AS item
        FROM requests)
    WHERE request_rows = 1 OR NOT refused
"""


def embed_distinct_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Embed every corpus row, deduplicating inputs so that each is sent to the model once."""
    inputs = load(spark, folder, "corpus_rows").select(
        "pos", build_model_input().alias("input")
    )
    return embed_distinct(inputs, Embedder(MODEL), dim=16).select("pos", "embedding")


EMBED_DISTINCT_INPUTS_SQL = f"""
    SELECT pos, {sql.digest_vector(16, sql.MODEL_INPUT)} AS embedding FROM corpus_rows
"""


def generate_dimension_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Embed and publish the corpus at 8, 16 and 32 dimensions, and read the datasets back."""
    corpus = load(spark, folder, "corpus_rows")
    datasets = publish.build_variants(
        corpus, _new_output_path(spark), Embedder(MODEL), [8, 16, 32]
    )
    variant_dfs = [rows.withColumn("dim", F.lit(dim)) for dim, rows in datasets.items()]
    return reduce(DataFrame.unionByName, variant_dfs).select(
        "dim",
        "pos",
        "_id",
        format_dataset_name(MODEL.name).alias("dataset_name"),
        "embedding",
    )


GENERATE_DIMENSION_VARIANTS_SQL = f"""
    SELECT dim, pos, _id, concat('corpus-m1-', dim, 'd') AS dataset_name,
           {sql.digest_vector("dim")} AS embedding
    FROM (SELECT *, unnest([8, 16, 32]) AS dim FROM ({sql.CHUNKED_ROWS}))
"""


def assemble_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Join the corpus to its 16-dimension shards, and publish it if no vector is missing."""
    corpus = load(spark, folder, "corpus_rows")
    output_path = _new_output_path(spark)
    shards = ShardTable(load(spark, folder, "shard_files"))
    dim = 16
    datasets = publish.publish_datasets(
        corpus, shards, output_path, MODEL.name, [dim]
    ).datasets
    rows = (
        datasets[dim]
        if dim in datasets
        else publish.attach_vectors(corpus, shards, dim)
    )
    return rows.withColumn("published", F.lit(dim in datasets))


ASSEMBLE_DATASET_SQL = f"""
    SELECT c.pos, _id, title, text, embedding, bool_and(embedding IS NOT NULL) OVER () AS published
    FROM (
        SELECT *, {sql.shard_name(16)} AS file_name,
               row_number() OVER (PARTITION BY chunk_start ORDER BY pos) - 1 AS row_no
        FROM ({sql.CHUNKED_ROWS})) AS c
    LEFT JOIN ({sql.SHARD_VECTORS}) USING (file_name, row_no)
"""


def publish_all_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each dimension with complete, valid shards, and report what blocks the others."""
    corpus = load(spark, folder, "corpus_rows")
    output_path = _new_output_path(spark)
    shards = ShardTable(load(spark, folder, "shard_files"))
    return publish.publish_datasets(corpus, shards, output_path, MODEL.name).summary


PUBLISH_ALL_DIMENSIONS_SQL = f"""
    WITH shards AS ({sql.AUDITED_SHARDS})
    SELECT d.dim, concat('corpus-m1-', d.dim, 'd') AS dataset_name,
           count(c.chunk_start) AS expected_shards,
           count(c.chunk_start) FILTER (status IS NULL) AS missing_shards,
           count(*) FILTER (status != 'sound') AS unsound_shards,
           min(c.chunk_start) FILTER (status IS DISTINCT FROM 'sound') AS first_problem,
           IF(first_problem IS NULL, coalesce(sum(c.n_rows), 0), 0)::BIGINT AS published_rows
    FROM (SELECT DISTINCT dim FROM shards) AS d
    LEFT JOIN ({sql.CHUNKS}) AS c ON true
    LEFT JOIN shards ON file_name = {sql.shard_name("d.dim", "c.chunk_start", "c.n_rows")}
    GROUP BY d.dim
"""


def republish_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the corpus, apply its edits as a second release, and remove the first."""
    dim = 16
    dataset_name = DATASET_FORMAT % (MODEL.name, dim)
    releases = Releases(
        spark, _new_output_path(spark), dataset_name, Embedder(MODEL), dim
    )
    releases.publish(load(spark, folder, "corpus_rows"))
    releases.apply_edits(load(spark, folder, "corpus_edits"))
    releases.remove_replaced()
    return releases.current()


REPUBLISH_DATASET_SQL = f"""
    SELECT pos, _id, title, text, {sql.digest_vector(16, sql.MODEL_INPUT)} AS embedding
    FROM ({MERGE_CORPUS_EDITS_SQL})
"""


def dataset_release_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish an incremental release per week of edits and return each row's version history."""
    return _build_weekly_history(spark, folder).row_history()


DATASET_RELEASE_HISTORY_SQL = f"""
    WITH edits AS (
        SELECT *, dense_rank() OVER (
                   ORDER BY date_trunc('week', make_timestamp(epoch_us(edited_at)))) AS release
        FROM corpus_edits),
    releases AS (SELECT 0 AS release UNION SELECT release FROM edits),
    places AS (
        SELECT *, true AS is_original FROM corpus_rows
        UNION ALL
        SELECT (SELECT coalesce(max(pos), -1) FROM corpus_rows)
                   + row_number() OVER (ORDER BY min((edited_at, edit_id))), _id, NULL, NULL, false
        FROM edits ANTI JOIN corpus_rows USING (_id) GROUP BY _id),
    deciding AS (
        SELECT releases.release, _id, title, text, deleted
        FROM releases JOIN edits ON edits.release <= releases.release
        QUALIFY row_number() OVER (
            PARTITION BY releases.release, _id ORDER BY edited_at DESC, edit_id DESC) = 1),
    held AS (
        SELECT pos, release, _id, IF(deleted IS NULL, places.title, deciding.title) AS title,
               IF(deleted IS NULL, places.text, deciding.text) AS text
        FROM places JOIN releases ON true LEFT JOIN deciding USING (release, _id)
        WHERE coalesce(NOT deleted, is_original)),
    runs AS (
        SELECT pos, min(release)::INT AS first_release, max(release)::INT AS last_release,
               _id, title, text
        FROM (SELECT *, release - row_number() OVER (PARTITION BY pos, title, text ORDER BY release)
                        AS run FROM held)
        GROUP BY pos, _id, title, text, run)
    SELECT *, {sql.digest_vector(16, sql.MODEL_INPUT)} AS embedding FROM runs
"""


def ground_truth_by_release(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each test row's 100 exact nearest neighbours per weekly release."""
    ground_truth = ReleaseGroundTruth(
        _build_weekly_history(spark, folder), _new_output_path(spark)
    )
    release_dfs = [
        ground_truth.neighbors(n).selectExpr(f"{n} AS release", "*")
        for n in ground_truth.catch_up()
    ]
    return reduce(DataFrame.union, release_dfs)


_FIRST_SPLIT = sql.split("SELECT pos, embedding FROM versions WHERE first_release = 0")
_RELEASE_PAIRS = sql.ranked_pairs(
    "FROM held_out",
    """SELECT pos, unnest(range(first_release, last_release + 1))::INT AS release, embedding
       FROM versions ANTI JOIN held_out USING (pos)""",
    "r.release, q.pos",
)
GROUND_TRUTH_BY_RELEASE_SQL = f"""
    WITH versions AS MATERIALIZED ({DATASET_RELEASE_HISTORY_SQL}),
    held_out AS (SELECT pos, embedding FROM ({_FIRST_SPLIT}) WHERE side = 'test')
    SELECT r.release, q.pos AS test_pos, rank, r.pos, distance
    FROM ({_RELEASE_PAIRS}) WHERE rank <= 100
"""


def repair_and_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish dimensions 8 and 32, embedding only rows with missing or conflicting vectors."""
    corpus = load(spark, folder, "corpus_rows")
    shards = load(spark, folder, "shard_files")
    job_args = (
        corpus,
        ShardTable(shards),
        _new_output_path(spark),
        Embedder(MODEL),
        [8, 32],
    )
    datasets = [
        rows.selectExpr(
            f"{dim} AS dim", "pos", "_id", "title", "text", "origin", "embedding"
        )
        for dim, rows in repair.repair_and_publish(*job_args).datasets.items()
    ]
    return reduce(DataFrame.union, datasets)


REPAIR_AND_PUBLISH_SQL = f"""
    WITH stored AS (
        SELECT dim, pos, arg_min(embedding, file_name) AS vector,
               IF(min(embedding) = max(embedding), 'reused', 'conflict') AS verdict
        FROM ({sql.SHARD_VECTORS}) WHERE dim IN (8, 32) GROUP BY dim, pos)
    SELECT dim, pos, _id, title, text, coalesce(verdict, 'gap') AS origin,
           IF(verdict = 'reused', vector, {sql.digest_vector("dim", sql.MODEL_INPUT)}) AS embedding
    FROM (SELECT *, unnest([8, 32]) AS dim FROM corpus_rows) LEFT JOIN stored USING (dim, pos)
"""


def snapshot_to_ground_truth(spark: SparkSession, folder: str) -> DataFrame:
    """Run all four stages on the snapshot, and list the neighbours with their entity IDs."""
    snapshot = load(spark, folder, "source_entities")
    dataset, bundle = run_all_stages(
        snapshot, _new_output_path(spark), Embedder(MODEL), dim=16
    )
    pairs = bundle.ranked_neighbors().selectExpr(
        "test_id AS test_pos", "rank", "neighbor_id AS neighbor_pos", "distance"
    )
    # Join skew is bounded: a row appears at most once per list, so even a hot key has <= 1% of pairs.
    for side in ("test", "neighbor"):
        ids = dataset.selectExpr(f"pos AS {side}_pos", f"_id AS {side}_id")
        pairs = pairs.join(ids, f"{side}_pos")
    return pairs.select(
        "test_pos", "test_id", "rank", "neighbor_pos", "neighbor_id", "distance"
    )


_EMBEDDED_SNAPSHOT = f"""
    SELECT pos, _id, {sql.digest_vector(16, sql.MODEL_INPUT)} AS embedding
    FROM ({PREPARE_CORPUS_SQL})
"""
SNAPSHOT_TO_GROUND_TRUTH_SQL = f"""
    SELECT q.pos AS test_pos, q._id AS test_id, rank, r.pos AS neighbor_pos, r._id AS neighbor_id,
           distance
    FROM ({sql.held_out_pairs(sql.split(_EMBEDDED_SNAPSHOT))}) WHERE rank <= 100
"""


def _build_weekly_history(
    spark: SparkSession, folder: str, dim: int = 16
) -> DatasetHistory:
    history = DatasetHistory(
        spark, _new_output_path(spark), DATASET_FORMAT % (MODEL.name, dim)
    )
    history.begin(load(spark, folder, "corpus_rows"), Embedder(MODEL), dim)
    history.apply_edits(load(spark, folder, "corpus_edits"), Embedder(MODEL))
    return history


def _new_output_path(spark: SparkSession) -> str:
    """Return a path that does not exist yet, so jobs can skip scanning it for existing output."""
    return f"{create_scratch_folder(spark)}/output"
