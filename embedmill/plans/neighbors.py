"""Exact nearest-neighbor queries, and evaluations of datasets, queries and search engines."""

from pyspark.sql import DataFrame, SparkSession

from embedmill.jobs.ground_truth import build_ground_truth, export_npy
from embedmill.jobs.neighbors import find_neighbors
from embedmill.operators.split import split_holdout
from embedmill.plans import sql_fragments as sql
from embedmill.plans.inputs import (
    DIM,
    VARIANT_DIMS,
    load_dataset_vectors,
    query_vectors,
)
from embedmill.scratch import create_scratch_folder
from embedmill.search import evaluation, exact
from embedmill.search.metrics import METRICS
from embedmill.sources.tables import load

RADIUS = 0.3


def ground_truth(spark: SparkSession, folder: str) -> DataFrame:
    """Split the dataset, then write and return each test vector's exact cosine top 100."""
    bundle = build_ground_truth(
        load(spark, folder, "dataset_rows"), create_scratch_folder(spark), DIM
    )
    column_mapping = {"test_id": "test_pos", "neighbor_id": "neighbor_pos"}
    return bundle.ranked_neighbors().withColumnsRenamed(column_mapping)


GROUND_TRUTH_SQL = f"""
    SELECT q.idx AS test_idx, q.pos AS test_pos, rank, r.idx AS neighbor_idx,
           r.pos AS neighbor_pos, distance
    FROM ({sql.held_out_pairs(sql.split(sql.DATASET))}) WHERE rank <= 100
"""


def ground_truth_ten_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Build a small ground truth for ten held-out vectors from float32 input."""
    vectors = load(spark, folder, "embeddings")
    output_dir = create_scratch_folder(spark)
    bundle = build_ground_truth(
        vectors,
        output_dir,
        dim=64,
        id_column="vec_id",
        test_size=lambda n: min(10, n),
        seed=12345,
    )
    return bundle.ranked_neighbors().withColumnRenamed("test_id", "query_id")


_WIDENED = sql.usable_rows("vec_id AS pos", "embeddings", 64)
GROUND_TRUTH_TEN_QUERIES_SQL = f"""
    SELECT q.idx AS test_idx, q.pos AS query_id, rank, r.idx AS neighbor_idx,
           r.pos AS neighbor_id, distance
    FROM ({sql.held_out_pairs(sql.split(_WIDENED, test_size="10", seed=12345))}) WHERE rank <= 100
"""


def ground_truth_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build ground truth per dimension, as parallel neighbor and distance arrays per test row."""
    variants = load(spark, folder, "variant_vectors")
    knn_df = build_ground_truth(
        variants, create_scratch_folder(spark), dim=None
    ).lists()
    return knn_df.selectExpr(
        "dim", "idx AS test_idx", "id AS test_pos", "neighbors", "distances"
    )


_VARIANT_SIDES = sql.split(sql.VARIANTS, by="dim")
GROUND_TRUTH_BY_DIMENSION_SQL = f"""
    SELECT q.dim, q.idx AS test_idx, q.pos AS test_pos, list(r.idx ORDER BY rank) AS neighbors,
           list(distance ORDER BY rank) AS distances
    FROM ({sql.held_out_pairs(_VARIANT_SIDES, "q.dim, q.pos", "q.dim = r.dim")})
    WHERE rank <= 100 GROUP BY ALL
"""


def ground_truth_npy_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four ground-truth matrices as NPY files of 1000 rows, and list the files."""
    bundle = build_ground_truth(
        load(spark, folder, "dataset_rows"), create_scratch_folder(spark), DIM
    )
    manifest = export_npy(bundle, create_scratch_folder(spark))
    return manifest.select("matrix", "first_idx", "n_rows", "n_cols", "checksum")


GROUND_TRUTH_NPY_EXPORT_SQL = f"""
    WITH truth AS MATERIALIZED ({GROUND_TRUTH_SQL}),
    cells (matrix, idx, col, x) AS (
        SELECT side, idx, generate_subscripts(embedding, 1), unnest(embedding)
        FROM ({sql.split(sql.DATASET)})
        UNION ALL SELECT 'neighbors', test_idx, rank, neighbor_idx FROM truth
        UNION ALL SELECT 'distances', test_idx, rank, distance FROM truth)
    SELECT matrix, min(idx) AS first_idx, count(DISTINCT idx) AS n_rows, max(col)::INT AS n_cols,
           sum(abs(x) * (idx % 1000 + 1) * col) AS checksum
    FROM cells GROUP BY matrix, idx // 1000
"""


def knn_cosine_join(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 100 exact cosine neighbors in the dataset for each benchmark query."""
    return exact.knn_join(
        query_vectors(spark, folder), load_dataset_vectors(spark, folder), dim=DIM
    )


KNN_COSINE_JOIN_SQL = f"""
    SELECT q.query_id, rank, r.pos, distance FROM ({sql.QUERY_PAIRS}) WHERE rank <= 100
"""


def resumable_knn_join(spark: SparkSession, folder: str) -> DataFrame:
    """Run the exact top-100 kNN join in checkpointed stages; a restart repeats at most one."""
    queries = load(spark, folder, "query_vectors")
    dataset = load(spark, folder, "dataset_rows")
    return find_neighbors(
        queries, dataset, create_scratch_folder(spark), DIM, n_stages=4
    ).neighbors


RESUMABLE_KNN_JOIN_SQL = KNN_COSINE_JOIN_SQL


def ground_truth_by_size(spark: SparkSession, folder: str) -> DataFrame:
    """Find each query's neighbors in growing dataset prefixes, to measure how search scales."""
    queries = query_vectors(spark, folder)
    vectors = load_dataset_vectors(spark, folder)
    return evaluation.neighbors_by_size(queries, vectors, dim=DIM)


_PLACED = f"SELECT *, row_number() OVER (ORDER BY pos) AS place FROM ({sql.DATASET})"
_QUERIES_BY_SIZE = f"""
    SELECT * FROM ({sql.QUERIES}), (
        SELECT DISTINCT least((10 ** range)::BIGINT, (SELECT count(*) FROM ({sql.DATASET}))) AS size
        FROM range(2, 15))
"""
GROUND_TRUTH_BY_SIZE_SQL = f"""
    SELECT q.size AS dataset_size, q.query_id, rank, r.pos, distance
    FROM ({sql.ranked_pairs(_QUERIES_BY_SIZE, _PLACED, "q.size, q.query_id", "r.place <= q.size")})
    WHERE rank <= 100
"""


def filtered_ground_truth(spark: SparkSession, folder: str) -> DataFrame:
    """Find each query's 100 exact neighbors among the dataset rows with the same topic."""
    queries = query_vectors(spark, folder, "topic")
    vectors = load_dataset_vectors(spark, folder, "topic")
    knn_df = exact.find_nearest_neighbors(
        queries, vectors, exact.DEFAULT_K, dim=DIM, by="topic"
    )
    return exact.explode_ranked_hits(knn_df).select(
        "query_id", "rank", "pos", "distance", "n_candidates"
    )


FILTERED_GROUND_TRUTH_SQL = f"""
    SELECT q.query_id, rank, r.pos, distance,
           count(*) OVER (PARTITION BY q.query_id) AS n_candidates
    FROM ({sql.ranked_pairs(sql.QUERIES, sql.DATASET, "q.query_id", "q.topic = r.topic")})
    QUALIFY rank <= 100
"""


def radius_ground_truth(spark: SparkSession, folder: str) -> DataFrame:
    """Find all dataset rows within a cosine distance of 0.3 of each query, for range search."""
    queries = query_vectors(spark, folder)
    vectors = load_dataset_vectors(spark, folder)
    return exact.radius_join(queries, vectors, RADIUS, dim=DIM)


RADIUS_GROUND_TRUTH_SQL = f"""
    SELECT q.query_id, r.pos, distance, rank FROM ({sql.QUERY_PAIRS}) WHERE distance <= 0.3
"""


def ground_truth_other_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Find each query's 100 exact neighbors by Euclidean distance and by inner product."""
    queries = query_vectors(spark, folder)
    vectors = load_dataset_vectors(spark, folder)
    metrics = {name: METRICS[name] for name in ("euclidean", "inner_product")}
    knn_df = exact.find_nearest_by_metric(queries, vectors, metrics, dim=DIM)
    return exact.explode_ranked_hits(knn_df).select(
        "metric", "query_id", "rank", "pos", "distance"
    )


_OTHER_METRICS = {
    "euclidean": "round(list_distance(a.embedding, b.embedding), 9)",
    "inner_product": "round(-list_dot_product(a.embedding, b.embedding), 9)",
}
GROUND_TRUTH_OTHER_METRICS_SQL = "UNION ALL".join(f"""
    SELECT '{name}' AS metric, q.query_id, rank, r.pos, distance
    FROM ({sql.ranked_pairs(sql.QUERIES, sql.DATASET, "q.query_id", distance=distance)})
    WHERE rank <= 100
    """ for name, distance in _OTHER_METRICS.items())


def dimension_neighbor_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each variant's neighbor overlap with the largest one, to help choose a dimension."""
    return evaluation.dimension_overlap(
        load(spark, folder, "variant_vectors"), VARIANT_DIMS
    )


_COMPLETE_SIDES = sql.split(
    f"""{sql.VARIANTS} AND dim IN (512, 1024, 1536, 3072)
        QUALIFY count(*) OVER (PARTITION BY pos) = 4""",
    by="dim",
)
DIMENSION_NEIGHBOR_OVERLAP_SQL = f"""
    WITH lists AS (
        SELECT q.dim, q.pos AS test_pos, list(r.pos ORDER BY rank) AS found
        FROM ({sql.held_out_pairs(_COMPLETE_SIDES, "q.dim, q.pos", "q.dim = r.dim")})
        WHERE rank <= 10 GROUP BY ALL)
    SELECT a.dim, test_pos, len(b.found)::INT AS k,
           len(list_intersect(a.found, b.found))::INT AS shared,
           a.found[1] = b.found[1] AS same_nearest
    FROM lists AS a JOIN lists AS b USING (test_pos) WHERE a.dim < 3072 AND b.dim = 3072
"""


def shortened_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Compute recall@10 for embeddings truncated to their first 16, 32 and 64 dimensions."""
    queries = query_vectors(spark, folder)
    vectors = load_dataset_vectors(spark, folder)
    return evaluation.shortened_recall(queries, vectors, [16, 32, 64], dim=DIM)


_LEADING = [
    f"""SELECT * REPLACE (embedding[:dim] AS embedding)
        FROM (SELECT *, unnest([16, 32, 64, 128]) AS dim FROM ({source_sql}))"""
    for source_sql in (sql.QUERIES, sql.DATASET)
]
SHORTENED_RECALL_SQL = f"""
    WITH ranks AS (
        SELECT q.dim, q.query_id, r.pos, rank
        FROM ({sql.ranked_pairs(*_LEADING, "q.dim, q.query_id", "q.dim = r.dim")}))
    SELECT short.dim, count(DISTINCT query_id) AS queries, avg((short.rank <= 10)::INT) AS recall,
           avg((short.rank <= 100)::INT) AS shortlist_recall
    FROM ranks AS truth JOIN ranks AS short USING (query_id, pos)
    WHERE truth.dim = 128 AND truth.rank <= 10 AND short.dim < 128 GROUP BY ALL
"""


def query_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    """Score each query's difficulty, and count zero-distance matches and ties past the top k."""
    queries = query_vectors(spark, folder)
    vectors = load_dataset_vectors(spark, folder)
    return exact.compute_distance_profiles(queries, vectors, dim=DIM)


QUERY_DIFFICULTY_SQL = f"""
    SELECT q.query_id, min(distance) AS nearest, kth, avg(distance) AS mean_distance,
           avg(distance) / nullif(kth, 0) AS contrast, count(*) FILTER (distance = 0) AS n_at_zero,
           count(*) FILTER (rank > 100 AND distance = kth) AS n_tied_out
    FROM (
        SELECT *, max(distance) FILTER (rank <= 100) OVER (PARTITION BY q.query_id) AS kth
        FROM ({sql.QUERY_PAIRS}))
    GROUP BY q.query_id, kth
"""


def neighbor_hubness(spark: SparkSession, folder: str) -> DataFrame:
    """Count each train vector's occurrences in the ground truth, to find hubs and anti-hubs."""
    return evaluation.hubness(load_dataset_vectors(spark, folder), dim=DIM)


NEIGHBOR_HUBNESS_SQL = f"""
    SELECT pos, count(rank) AS n_lists, min(rank) AS best_rank
    FROM ({sql.split(sql.DATASET)}) LEFT JOIN ({GROUND_TRUTH_SQL}) ON neighbor_pos = pos
    WHERE side = 'train' GROUP BY pos
"""


def topic_neighbor_vote(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the dataset by predicting each held-out row's topic with a 10-NN majority vote."""
    labeled_df = load_dataset_vectors(spark, folder, "topic").filter(
        "topic IS NOT NULL"
    )
    return evaluation.neighbor_votes(*split_holdout(labeled_df), label="topic", dim=DIM)


TOPIC_NEIGHBOR_VOTE_SQL = f"""
    SELECT pos, topic, first(vote ORDER BY n DESC, best) AS predicted, max(n)::INT AS votes,
           coalesce(sum(n) FILTER (vote = topic), 0)::INT AS own_votes
    FROM (
        SELECT q.pos, q.topic, r.topic AS vote, count(*) AS n, min(rank) AS best
        FROM ({sql.held_out_pairs(sql.split(sql.DATASET + " AND topic IS NOT NULL"))})
        WHERE rank <= 10 GROUP BY ALL)
    GROUP BY ALL
"""


def search_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Compute recall@10 against exact neighbors, and latency, for each external engine setup."""
    queries = query_vectors(spark, folder)
    vectors = load_dataset_vectors(spark, folder)
    return evaluation.engine_recall(
        load(spark, folder, "search_hits"), queries, vectors, dim=DIM
    )


SEARCH_RECALL_SQL = f"""
    WITH near AS (
        SELECT q.query_id, r.pos, true AS is_near FROM ({sql.QUERY_PAIRS})
        QUALIFY distance <= max(distance) FILTER (rank <= 10) OVER (PARTITION BY q.query_id))
    SELECT setup, count(*) AS searches, avg(found / 10) AS mean_recall,
           avg(latency) AS mean_latency_ms
    FROM (
        SELECT setup, max(latency_ms) AS latency,
               count(DISTINCT pos) FILTER (is_near AND hit_rank BETWEEN 1 AND 10) AS found
        FROM search_hits SEMI JOIN ({sql.QUERIES}) USING (query_id)
        LEFT JOIN near USING (query_id, pos)
        GROUP BY search_id, setup, query_id)
    GROUP BY setup
"""


def rescore_search_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Rescore and rerank a search engine's candidates by exact cosine distance."""
    queries = query_vectors(spark, folder)
    vectors = load_dataset_vectors(spark, folder)
    return evaluation.rescore_hits(load(spark, folder, "search_hits"), queries, vectors)


RESCORE_SEARCH_HITS_SQL = f"""
    SELECT search_id, query_id, pos, hit_rank, distance,
           row_number() OVER (PARTITION BY search_id, query_id ORDER BY distance, pos)::INT
               AS exact_rank
    FROM (SELECT search_id, query_id, pos, min(hit_rank) AS hit_rank FROM search_hits GROUP BY ALL)
    JOIN (SELECT q.query_id, r.pos, distance FROM ({sql.QUERY_PAIRS})) USING (query_id, pos)
"""
