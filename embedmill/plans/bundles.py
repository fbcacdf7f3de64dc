"""Queries on ground-truth bundles that other tools made."""

from pyspark.sql import DataFrame, SparkSession

from embedmill.jobs.bundles import recover_ids, verify_bundles
from embedmill.plans import sql_fragments as sql
from embedmill.plans.inputs import DIM
from embedmill.scratch import create_scratch_folder
from embedmill.sources.tables import load


def verify_ground_truth(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each bundle's neighbour lists against its own vectors and return the verdicts."""
    vectors = load(spark, folder, "bundle_vectors")
    neighbor_lists = load(spark, folder, "bundle_lists")
    return verify_bundles(
        vectors, neighbor_lists, create_scratch_folder(spark), DIM
    ).verdicts


VERIFY_GROUND_TRUTH_SQL = f"""
    WITH vectors AS ({sql.usable_rows("bundle_id, side, idx", "bundle_vectors", 128)}),
    test AS (
        SELECT bundle_id, idx AS test_idx, embedding AS query FROM vectors WHERE side = 'test'),
    train AS (FROM vectors WHERE side = 'train'),
    pairs AS (
        SELECT bundle_id, test_idx, idx,
               1 - coalesce(nullif(list_cosine_similarity(query, embedding), 'NaN'::DOUBLE), 0) AS d
        FROM test JOIN train USING (bundle_id)),
    truths AS (
        SELECT bundle_id, test_idx, list(idx ORDER BY d, idx) AS rows, list(d ORDER BY d, idx) AS ds
        FROM pairs GROUP BY ALL),
    sizes AS (SELECT bundle_id, count(*) AS n FROM train GROUP BY ALL),
    facts AS (
        SELECT *, least(100, coalesce(n, 0))::INT AS k,
               [ds[list_position(rows, i)] FOR i IN neighbors] AS truth,
               [ds[list_position(rows, i)] FOR i IN list_distinct(neighbors)] AS distinct_truth
        FROM test FULL JOIN bundle_lists USING (bundle_id, test_idx)
        LEFT JOIN truths USING (bundle_id, test_idx) LEFT JOIN sizes USING (bundle_id))
    SELECT bundle_id, test_idx, k,
           IF(query IS NULL, NULL,
              coalesce(len([d FOR d IN distinct_truth IF d <= ds[k] + 0.00001]), 0)
           )::INT AS n_right,
           CASE WHEN query IS NULL THEN 'no_vector'
                WHEN neighbors IS NULL OR distances IS NULL THEN 'no_list'
                WHEN len(neighbors) != k OR len(distances) != k THEN 'wrong_length'
                WHEN list_count(distinct_truth) != k THEN 'bad_index'
                WHEN len([p FOR p IN list_zip(distances, truth)
                          IF abs(p[1] - p[2]) <= 0.00001]) != k THEN 'wrong_distance'
                WHEN distances != list_sort(distances) THEN 'unordered'
                WHEN n_right < k THEN 'not_nearest' ELSE 'ok' END AS verdict
    FROM facts
"""


def recover_bundle_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Match bundle vectors to dataset rows to map bundle indices to entity IDs."""
    vectors = load(spark, folder, "bundle_vectors")
    dataset = load(spark, folder, "dataset_rows")
    return recover_ids(vectors, dataset, create_scratch_folder(spark), DIM)


_SINGLE = f"IF({sql.is_usable(128)}, [x::FLOAT + 0::FLOAT FOR x IN embedding], NULL) AS single"
RECOVER_BUNDLE_IDS_SQL = f"""
    SELECT bundle_id, side, idx,
           CASE WHEN bool_and(b.single IS NULL) THEN 'unusable' WHEN count(pos) = 0 THEN 'unmatched'
                WHEN count(pos) = 1 THEN 'unique' ELSE 'ambiguous' END AS status,
           count(pos) AS n_matches, min(pos) AS pos,
           first(_id ORDER BY pos) AS _id, first(title ORDER BY pos) AS title
    FROM (SELECT *, {_SINGLE} FROM bundle_vectors) AS b
    LEFT JOIN (SELECT *, {_SINGLE} FROM dataset_rows) AS d ON b.single = d.single
    GROUP BY bundle_id, side, idx
"""
