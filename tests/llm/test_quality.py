"""Tests for quality scores: held-out accuracy and agreement with a reference k-NN vote."""

import random

import numpy as np
import pyarrow as pa
import pytest

from embedmill.llm.quality import QualityModel, count_hashed_features
from embedmill.llm.queries import quality_scores
from embedmill.llm.tables import load
from tests.doubles import get_executed_plan, collect_tuples
from tests.llm.inputs import EDGE_CASE_TEXTS, make_documents, labels, random_text

RNG = random.Random(1)
GOOD_TEXTS = [
    random_text(RNG, RNG.randint(20, 200)).capitalize() + "." for _ in range(60)
]
# Synthetic low-quality texts: all caps with exclamation marks, or a single repeated token.
BAD_TEXTS = [text.upper().replace(" ", "!! ") for text in GOOD_TEXTS[:15]]
BAD_TEXTS += [f"{text[:2]} " * 40 for text in GOOD_TEXTS[15:30]]
TEXTS = GOOD_TEXTS + BAD_TEXTS


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on the labels of even doc IDs, plus invalid, unmatched and duplicate labels."""
    valid_labels = [
        (doc_id, int(doc_id < len(GOOD_TEXTS))) for doc_id in range(0, len(TEXTS), 2)
    ]
    ignored_labels = [(1, None), (3, 7), (None, 1), (999, 0), valid_labels[0]]
    docs = make_documents(spark, TEXTS + TEXTS[:1], [*range(len(TEXTS)), 0])
    return QualityModel.fit(
        docs, labels(spark, valid_labels + ignored_labels), n_axes=8
    )


def test_scores_match_weighted_knn_vote_and_separate_classes(spark, model):
    assert len(model.labels) == len(TEXTS) // 2
    similarities = (
        model.latent_vectors(count_hashed_features(pa.array(TEXTS))) @ model.examples.T
    )
    expected = []
    for row in similarities.round(9):
        nearest = np.argsort(-row, kind="stable")[:5]
        expected.append(
            np.average(model.labels[nearest], weights=row[nearest].clip(min=0))
        )
    scored_df = model.score(make_documents(spark, TEXTS), neighbours=5)
    scores = [score for _, score in collect_tuples(scored_df)]
    assert scores == pytest.approx(expected)
    assert min(scores[: len(GOOD_TEXTS)]) > 0.7 and max(scores[len(GOOD_TEXTS) :]) < 0.3
    assert "Exchange" not in get_executed_plan(scored_df)


def test_scores_edge_case_and_duplicate_rows(spark, model):
    ids = [*range(len(EDGE_CASE_TEXTS)), 4, None]
    rows = collect_tuples(
        model.score(make_documents(spark, [*EDGE_CASE_TEXTS, "one", "one"], ids))
    )
    assert len(rows) == len(ids) and all(0 <= score <= 1 for _, score in rows)
    assert [score for doc_id, score in rows if doc_id in (0, 1, 2)] == [0, 0, 0]
    assert len({score for doc_id, score in rows if doc_id in (4, None)}) == 1


def test_long_text_is_not_truncated(spark, model):
    prefix = " ".join(GOOD_TEXTS)
    docs = make_documents(spark, [prefix, prefix + " ".join(BAD_TEXTS[:15]) * 100])
    assert [
        score > 0.5 for _, score in collect_tuples(model.score(docs, neighbours=5))
    ] == [True, False]


def test_ties_are_broken_by_lowest_doc_id(spark):
    docs = make_documents(spark, ["same words"] * 3)
    model = QualityModel.fit(docs, labels(spark, [(2, 1), (1, 1), (0, 0)]))
    assert collect_tuples(model.score(docs, neighbours=1), "score") == [(0,)] * 3


def test_max_examples_limits_training_set_without_changing_idf(spark, model):
    docs = make_documents(spark, TEXTS + TEXTS[:1])
    capped_model = QualityModel.fit(
        docs, labels(spark, [(n, 1) for n in range(50)]), max_examples=7
    )
    assert len(capped_model.examples) == 7
    np.testing.assert_array_equal(capped_model.idf, model.idf)


def test_model_without_labels_returns_neutral_score_and_handles_empty_input(spark):
    model = QualityModel.fit(make_documents(spark, []), labels(spark, []))
    assert collect_tuples(model.score(make_documents(spark, ["words", None]))) == [
        (0, 0.5),
        (1, 0),
    ]
    assert model.score(make_documents(spark, [])).isEmpty()


def test_held_out_predictions_are_accurate(spark, sample_tables):
    scores_df = quality_scores(spark, sample_tables)
    rows = (
        scores_df.join(load(spark, sample_tables, "labels"), "doc_id")
        .filter("held_out")
        .collect()
    )
    assert (
        len(rows) > 50
        and np.mean([row.predicted == row.quality for row in rows]) >= 0.9
    )
