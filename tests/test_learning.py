"""Tests for the fitted models, using full-table NumPy references or held-out evaluation."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from embedmill.batches import to_matrix
from embedmill.jobs.datasets import evaluate_probe, load_text_model, publish_text_model
from embedmill.jobs.embed import embed_corpus
from embedmill.learning.axes import fit_principal_axes
from embedmill.learning.quantizer import train_codebooks
from embedmill.learning.text_model import train_text_model
from embedmill.models import Request
from embedmill.operators.embedding import Embedder
from embedmill.plans import datasets
from embedmill.plans.inputs import load_dataset_vectors
from embedmill.sources.tables import load, table_path
from embedmill.sources.versions import get_current_version
from tests import brute_force
from tests.brute_force import make_vector_df
from tests.doubles import make_corpus


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_principal_axes_match_leading_eigenvectors(spark, folder):
    covariance = np.cov(brute_force.load_valid_vectors(folder)[1].T, bias=True)
    result = datasets.principal_axes(spark, folder).toArrow().sort_by("component")
    axes = to_matrix(result["axis"])
    variances = result["variance"].to_numpy()
    np.testing.assert_allclose(variances, np.linalg.eigvalsh(covariance)[:-17:-1])
    np.testing.assert_allclose(
        result["variance_share"], variances / np.trace(covariance)
    )
    np.testing.assert_allclose(axes @ covariance, variances[:, None] * axes, atol=1e-10)
    np.testing.assert_allclose(axes @ axes.T, np.eye(16), atol=1e-10)


def test_parallel_vectors_have_no_principal_axes(spark):
    vectors = make_vector_df(spark, np.outer([1, 3, 0.7, 1], [0.1, 0.2, 0.9]))
    assert len(fit_principal_axes(vectors, 3, 2).axes) == 0


def test_codebooks_depend_on_seed_but_not_partitioning(spark, sample_tables, tmp_path):
    def train_codewords(vectors, seed):
        return train_codebooks(vectors, 128, 16, max_iterations=2, seed=seed).codewords

    vectors = load_dataset_vectors(spark, sample_tables)
    vectors.repartition(7).write.parquet(str(tmp_path / "scattered"))
    repartitioned_df = spark.read.parquet(str(tmp_path / "scattered"))
    assert np.array_equal(
        train_codewords(vectors, 1), train_codewords(repartitioned_df, 1)
    )
    assert not np.array_equal(train_codewords(vectors, 1), train_codewords(vectors, 2))


def test_probe_accuracy_is_comparable_to_nearest_centroid_baseline(
    spark, folder, output
):
    rows, vectors = brute_force.load_valid_vectors(folder)
    has_label = [row["topic"] is not None for row in rows]
    positions, topics = (
        np.array([row[name] for row in rows])[has_label] for name in ("pos", "topic")
    )
    vectors = vectors[has_label]
    test, train = np.split(
        brute_force.get_shuffle_indices(positions), [math.ceil(len(positions) / 10)]
    )
    classes = np.unique(topics[train])
    centroids = np.array(
        [vectors[train][topics[train] == topic].mean(axis=0) for topic in classes]
    )
    baseline = np.mean(
        classes[brute_force.distances(vectors[test], centroids).argmin(1)]
        == topics[test]
    )

    result = evaluate_probe(
        load(spark, folder, "dataset_rows"), output, 128, "topic"
    ).collect()
    assert {row.pos for row in result} == set(positions[test])
    accuracy = np.mean([row.predicted == row.topic for row in result])
    assert accuracy >= baseline - 0.03
    score = spark.read.parquet(f"{get_current_version(spark, output)}/score").first()
    assert score.accuracy == accuracy


def test_same_topic_texts_have_similar_embeddings(spark, sample_tables):
    rows = (
        pq.read_table(table_path(sample_tables, "dataset_rows"))
        .sort_by("pos")
        .to_pylist()
    )
    result = datasets.train_text_embedder(spark, sample_tables).toArrow().sort_by("pos")
    vectors = to_matrix(result["embedding"])
    np.testing.assert_allclose(np.linalg.norm(vectors, axis=1), np.ones(len(rows)))
    by_input = {
        (row["title"], row["text"]): vector for row, vector in zip(rows, vectors)
    }
    assert len(by_input) < len(rows)
    np.testing.assert_array_equal(
        vectors, [by_input[row["title"], row["text"]] for row in rows]
    )

    topics = np.array([row["topic"] or "" for row in rows])
    pairs = np.triu(np.outer(topics != "", topics != ""), 1)
    similarities = vectors @ vectors.T
    same_topic = topics[:, None] == topics
    assert (
        similarities[pairs & same_topic].mean()
        - similarities[pairs & ~same_topic].mean()
        >= 0.2
    )


def test_embedding_job_accepts_saved_text_model(spark, tmp_path, output):
    corpus = make_corpus(spark, 5)
    publish_text_model(corpus, str(tmp_path / "model"), dim=64)
    model = load_text_model(spark, str(tmp_path / "model"))
    in_vocab, out_of_vocab, blank = model.embed(
        Request(["TEXT3, title3 and more", "never seen", ""], 64)
    )
    assert in_vocab.any() and not out_of_vocab.any() and not blank.any()
    embedded_df = embed_corpus(corpus, output, Embedder(model), [64]).rows()
    assert embedded_df.filter("pos = 3").first().embedding == in_vocab.tolist()


def test_large_vocabulary_is_not_truncated(spark):
    texts = spark.range(70_000).selectExpr("concat('word', id) AS input")
    vectors = train_text_model(texts, 4).embed(
        Request([f"word{n}" for n in range(70_000)], 4)
    )
    np.testing.assert_allclose(np.linalg.norm(vectors, axis=1), 1)
