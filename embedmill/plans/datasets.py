"""Queries that validate and profile a published dataset, and derive smaller variants from it."""

from pyspark.sql import DataFrame, SparkSession

from embedmill.functions.text import build_model_input
from embedmill.jobs import datasets as jobs
from embedmill.operators import split
from embedmill.operators.embedding import Embedder, embed_rows
from embedmill.operators.vectors import (
    check_alignment,
    compute_element_stats,
    find_leaked_test_rows,
    summarize_variants,
    find_duplicate_vectors,
)
from embedmill.plans import sql_fragments as sql
from embedmill.plans.inputs import DIM, VARIANT_DIMS, load_dataset_vectors
from embedmill.scratch import materialize, create_scratch_folder
from embedmill.sources.tables import load

TEXT_MODEL_DIM = 64
# A model that runs locally in the Spark task has no request limit and is faster on large batches.
LOCAL_REQUEST_ROWS = 4096


def validate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Check every vector for length and finite values, and quarantine those that fail."""
    validated = jobs.validate_dataset(
        load(spark, folder, "dataset_rows"), create_scratch_folder(spark), DIM
    )
    return validated.select("pos", "status", "accepted", "n_elements", "norm")


VALIDATE_VECTORS_SQL = f"""
    SELECT pos,
           CASE WHEN embedding IS NULL THEN 'missing' WHEN len(embedding) != 128 THEN 'wrong_length'
                WHEN NOT accepted THEN 'not_finite'
                WHEN len([x FOR x IN embedding IF x != 0]) = 0 THEN 'zero'
                WHEN abs(norm - 1) > 0.01 THEN 'not_unit' ELSE 'ok' END AS status,
           accepted, len(embedding)::INT AS n_elements, norm
    FROM (
        SELECT *, coalesce({sql.is_usable(128)}, false) AS accepted,
               IF(accepted, sqrt(list_sum([x * x FOR x IN embedding])), NULL) AS norm
        FROM dataset_rows)
"""


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Hold out an exact number of valid vectors using a seeded, deterministic shuffle."""
    return split.train_test_split(
        materialize(load_dataset_vectors(spark, folder).select("pos"))
    )


TRAIN_TEST_SPLIT_SQL = f"SELECT pos, side, idx FROM ({sql.split(sql.DATASET)})"


def split_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """List test vectors with exact duplicates in the train set, which inflate benchmark scores."""
    return find_leaked_test_rows(load_dataset_vectors(spark, folder))


SPLIT_LEAKAGE_SQL = f"""
    WITH sides AS ({sql.split(sql.DATASET)})
    SELECT test.pos, count(*) AS n_copies, min(train.pos) AS first_copy_pos
    FROM sides AS test JOIN sides AS train USING (embedding)
    WHERE test.side = 'test' AND train.side = 'train' GROUP BY ALL
"""


def repeated_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate vectors, such as placeholders, and count their distinct model inputs."""
    return find_duplicate_vectors(load_dataset_vectors(spark, folder, "title", "text"))


REPEATED_VECTORS_SQL = f"""
    SELECT min(pos) AS first_pos, count(*) AS n_rows, count(DISTINCT {sql.MODEL_INPUT}) AS n_inputs,
           len([x FOR x IN embedding IF x != 0]) = 0 AS is_zero
    FROM dataset_rows WHERE {sql.is_usable(128)} GROUP BY embedding HAVING n_rows > 1
"""


def dataset_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Report vector count, lengths and split sizes of each dimension variant."""
    return summarize_variants(load(spark, folder, "variant_vectors"))


DATASET_SHAPE_SQL = f"""
    SELECT *, (SELECT count(DISTINCT pos) FROM variant_vectors) - n_rows AS n_absent,
           least(10000, ceil(n_usable / 10))::BIGINT AS test_rows,
           n_usable - test_rows AS train_rows
    FROM (
        SELECT dim, count(*) AS n_rows, min(len(embedding))::INT AS min_length,
               max(len(embedding))::INT AS max_length,
               count(*) FILTER ({sql.is_usable("dim")}) AS n_usable
        FROM variant_vectors GROUP BY dim)
"""


def vector_element_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-element statistics, including the cumulative share of total variance."""
    return compute_element_stats(load_dataset_vectors(spark, folder))


VECTOR_ELEMENT_STATS_SQL = f"""
    SELECT *, sum(variance) OVER (ORDER BY element_no) / nullif(sum(variance) OVER (), 0)
                  AS cumulative_share
    FROM (
        SELECT element_no::INT AS element_no, count(*) AS n_vectors, avg(x) AS mean,
               var_pop(x) AS variance, min(x) AS minimum, max(x) AS maximum
        FROM (SELECT unnest(range(128)) AS element_no, unnest(embedding) AS x FROM ({sql.DATASET}))
        GROUP BY ALL)
"""


def shorten_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Derive 32- and 64-dimension variants by truncating the vectors, without a model call."""
    dataset = load(spark, folder, "dataset_rows")
    truncated = jobs.publish_truncated(
        dataset, create_scratch_folder(spark), DIM, [32, 64]
    )
    return truncated.select("dim", "pos", "embedding", "kept_share")


SHORTEN_VECTORS_SQL = f"""
    SELECT dim, pos, [IF(head = 0, x, x / sqrt(head)) FOR x IN embedding[:dim]] AS embedding,
           head / nullif(whole, 0) AS kept_share
    FROM (
        SELECT *, list_sum([x * x FOR x IN embedding[:dim]]) AS head,
               list_sum([x * x FOR x IN embedding]) AS whole
        FROM (SELECT *, unnest([32, 64]) AS dim FROM ({sql.DATASET})))
"""


def quantize_vectors_int8(spark: SparkSession, folder: str) -> DataFrame:
    """Publish an int8-quantized variant and measure each vector's quantization error."""
    return jobs.publish_int8(
        load(spark, folder, "dataset_rows"), create_scratch_folder(spark), DIM
    )


QUANTIZE_VECTORS_INT8_SQL = f"""
    WITH elements AS (
        SELECT pos, unnest(range(128)) AS j, unnest(embedding) / IF(norm = 0, 1, norm) AS x
        FROM (SELECT *, sqrt(list_sum([x * x FOR x IN embedding])) AS norm FROM ({sql.DATASET}))),
    coded AS (
        SELECT *, IF(hi = lo, 0, floor(255 * (x - lo) / (hi - lo) + 0.5)) AS step
        FROM elements
        JOIN (SELECT j, min(x) AS lo, max(x) AS hi FROM elements GROUP BY j) USING (j))
    SELECT pos, list((step - 128)::TINYINT ORDER BY j) AS codes,
           sum((lo + step * (hi - lo) / 255 - x) ** 2) AS squared_error
    FROM coded GROUP BY pos
"""


def variant_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Detect misaligned rows by comparing each variant with the highest-dimension variant."""
    return check_alignment(load(spark, folder, "variant_vectors"), max(VARIANT_DIMS))


VARIANT_ALIGNMENT_SQL = f"""
    WITH usable AS ({sql.VARIANTS})
    SELECT pos, dim, distance,
           CASE WHEN distance IS NULL THEN 'unchecked' WHEN distance > 0.01 THEN 'misaligned'
                ELSE 'aligned' END AS verdict
    FROM variant_vectors
    LEFT JOIN (
        SELECT pos, a.dim, {sql.cosine_distance("a.embedding", "b.embedding[:a.dim]")} AS distance
        FROM usable AS a JOIN usable AS b USING (pos) WHERE a.dim < 3072 AND b.dim = 3072)
        USING (pos, dim)
    WHERE dim < 3072
"""


def principal_axes(spark: SparkSession, folder: str) -> DataFrame:
    """Fit PCA with 16 components and publish the projected dataset."""
    dataset = load(spark, folder, "dataset_rows")
    return jobs.publish_pca(dataset, create_scratch_folder(spark), DIM, n_axes=16)


def topic_probe(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the embeddings with a linear probe that predicts the topics of held-out rows."""
    dataset = load(spark, folder, "dataset_rows")
    return jobs.evaluate_probe(
        dataset, create_scratch_folder(spark), DIM, label="topic"
    )


def train_text_embedder(spark: SparkSession, folder: str) -> DataFrame:
    """Train a text model on titles and texts only, then embed every row with the saved model."""
    corpus = load(spark, folder, "dataset_rows")
    model_path = create_scratch_folder(spark)
    jobs.publish_text_model(corpus, model_path, TEXT_MODEL_DIM)
    embedder = Embedder(
        jobs.load_text_model(spark, model_path), chunk_size=LOCAL_REQUEST_ROWS
    )
    inputs = corpus.select("pos", build_model_input().alias("input"))
    return embed_rows(inputs, embedder, TEXT_MODEL_DIM).select("pos", "embedding")
