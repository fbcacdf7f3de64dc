"""Tests for toxicity scores: index search against dense dot products, and held-out accuracy."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from embedmill.llm import block_max, toxicity
from embedmill.llm.block_max import BlockMaxIndex, SparseRows
from embedmill.llm.queries import toxicity_scores
from embedmill.llm.tables import load
from embedmill.llm.toxicity import ToxicityModel
from tests.brute_force import l2_normalize
from tests.doubles import get_executed_plan, collect_tuples
from tests.llm.inputs import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    labels,
    random_text,
)

# Made-up words that stand in for real insults.
INSULTS = ["blorp", "gruzz", "wumph", "yarck", "zibb"]


def text_of(number: int) -> str:
    """Return random text seeded by `number`, with two insults if it is a multiple of five."""
    rng = random.Random(number)
    insults = rng.sample(INSULTS, 2 * (number % 5 == 0))
    return random_text(rng, rng.randint(10, 300)) + "".join(
        f" “{word.title()}”" for word in insults
    )


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    return SparseRows(len(matrix), *np.nonzero(matrix), matrix[matrix > 0])


@pytest.mark.parametrize("n_vectors, k", [(0, 3), (2, 5), (64, 1), (1500, 7)])
@pytest.mark.parametrize("n_long", [0, 12, 30])
def test_index_returns_exact_top_k_dot_products(monkeypatch, n_vectors, k, n_long):
    monkeypatch.setattr(block_max, "GROUP_CELLS", 20_000)
    monkeypatch.setattr(block_max, "LONG_LISTS", n_long)
    rng = np.random.default_rng(n_vectors)
    vectors, queries = (
        rng.integers(1, 5, (n, 30)) * (rng.random((n, 30)) < 0.1) * 1.0
        for n in (n_vectors, 90)
    )
    hits, scores = BlockMaxIndex(to_sparse_rows(vectors), 30).search(
        to_sparse_rows(queries), k
    )
    dot_products = np.pad(queries @ vectors.T, ((0, 0), (0, k)))
    top_k = np.argsort(-dot_products, kind="stable")[:, :k]
    np.testing.assert_array_equal(
        scores, np.take_along_axis(dot_products, top_k, axis=1)
    )
    np.testing.assert_array_equal(hits, np.where(scores > 0, top_k, -1))


def test_index_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(to_sparse_rows(np.arange(1.0, 3201)[:, None]), 1)
    block_counts = []
    original_complete = index._complete
    monkeypatch.setattr(
        index,
        "_complete",
        lambda *args: block_counts.append(args[2].sum()) or original_complete(*args),
    )
    assert index.search(to_sparse_rows(np.ones((1, 1))), 2)[0].tolist() == [
        [3199, 3198]
    ]
    assert sum(block_counts) == block_max.FIRST_BLOCKS


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on 400 texts, 40 copies of a toxic one, a duplicate row and invalid labels."""
    seeds = [*range(400), *[0] * 40, 1]
    docs = make_documents(spark, map(text_of, seeds), [*range(440), 1])
    valid_labels = [
        (doc_id, int(seed % 5 == 0)) for doc_id, seed in enumerate(seeds[:-1])
    ]
    return ToxicityModel.fit(
        docs, labels(spark, [*valid_labels, (1, None), (None, 1), (999, 1)])
    )


def test_insults_are_top_cues_and_duplicate_texts_add_no_cues(model):
    cues = model.cues.to_pylist()
    assert sorted(cues[: len(INSULTS)]) == INSULTS and not set(cues) & set(
        text_of(0).split()
    )
    # About one of the roughly 4,000 other words passes the significance test by chance.
    assert len(cues) <= len(INSULTS) + 1


def test_classifies_unseen_texts(spark, model):
    scored_df = model.score(make_documents(spark, map(text_of, range(1000, 1100))))
    for doc_id, row in collect_by_id(scored_df).items():
        assert row.score > 0.9 if doc_id % 5 == 0 else row.score < 0.1
        assert len(set(row.cues) & set(INSULTS)) == 2 * (doc_id % 5 == 0)
    assert "Exchange" not in get_executed_plan(scored_df)


def test_neighbours_and_scores_match_dense_reference(spark, model):
    def count_words(text):
        return Counter(re.findall(r"\w+", text.lower()))

    examples = [count_words(text_of(n)) for n in range(400)]
    is_toxic = np.arange(400) % 5 == 0
    queries = [count_words(f"{text_of(seed)} unheard") for seed in range(1000, 1040)]
    vocabulary = sorted(set().union(*examples, *queries))
    counts = np.array(
        [
            [word_counts[word] for word in vocabulary]
            for word_counts in examples + queries
        ]
    )
    n = (counts[:400] > 0).sum(axis=0)
    n_toxic = (counts[:400][is_toxic] > 0).sum(axis=0)
    idf = 1 + np.log(442 / (1 + n + 40 * (counts[0] > 0) + (counts[1] > 0)))
    wilson_lower = (
        n_toxic + 4.5 - 3 * np.sqrt(n_toxic * (n - n_toxic) / n.clip(1) + 2.25)
    ) / (n + 9)
    lift = (wilson_lower - 80 / 401).clip(0) / (1 - 80 / 401)
    weights = (
        (counts > 0)
        * (1 + np.log(counts.clip(1)))
        * idf
        * (1 + toxicity.STRESS * lift**2)
    )
    cosines = l2_normalize(weights) @ l2_normalize(weights[:400]).T
    np.fill_diagonal(cosines, -1)
    nearest = np.argsort(-cosines)[:, :10]
    vote_weights = 1 / (1.05 - np.take_along_axis(cosines, nearest, axis=1)) ** 2
    votes = np.average(is_toxic[nearest], axis=1, weights=vote_weights)
    scores = 1 / (1 + np.exp(-model.slope * votes - model.intercept))
    # Platt scaling fits if leave-one-out residuals cancel; 80 toxic examples are weighted to 120.
    residuals = np.where(
        is_toxic, 1.5 * (scores[:400] - 121 / 122), scores[:400] - 1 / 322
    )
    assert abs(residuals.sum()) < 0.02 and abs(residuals @ votes[:400]) < 0.02

    assert model.terms.words.to_pylist() == sorted(set().union(*examples))
    rows = collect_by_id(
        model.score(
            make_documents(spark, [" ".join(query.elements()) for query in queries])
        )
    )
    for doc_id, row in rows.items():
        ids, similarities, neighbour_labels = zip(*row.evidence)
        assert list(ids) == list(
            nearest[400 + doc_id, :3]
        ) and neighbour_labels == tuple(is_toxic[list(ids)])
        assert similarities == pytest.approx(cosines[400 + doc_id, ids], abs=1e-6)
        assert row.score == pytest.approx(scores[400 + doc_id], abs=1e-6)
    clean_doc_neighbours = [
        row.evidence[0] for doc_id, row in rows.items() if doc_id % 5
    ]
    assert len({neighbour.doc_id for neighbour in clean_doc_neighbours}) > 20
    assert np.median([neighbour.similarity for neighbour in clean_doc_neighbours]) < 0.5


def test_example_sampling_respects_limits_and_balances_classes(spark):
    docs = make_documents(spark, map(text_of, range(300)))
    labels_df = labels(spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)])
    count_limited = toxicity.Examples.draw(docs, labels_df, 40, 10**9)
    assert np.bincount(count_limited.labels).tolist() == [20, 20]
    assert np.bincount(count_limited.labels, count_limited.stands_for).tolist() == [
        240,
        60,
    ]
    size_limited = toxicity.Examples.draw(docs, labels_df, 300, 20_000)
    assert 10_000 < toxicity.POSTING_BYTES * len(size_limited.counts.terms) <= 20_000


def test_scores_edge_cases_duplicates_and_long_text_with_trailing_insults(spark, model):
    long_toxic_text = f"{EDGE_CASE_TEXTS[-1]} " + " ".join(INSULTS * 20)
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50]
    rows = collect_tuples(
        model.score(
            make_documents(
                spark, [*EDGE_CASE_TEXTS, long_toxic_text, long_toxic_text], ids
            )
        )
    )
    assert (
        rows[:3] == [(doc_id, 0, [], []) for doc_id in range(3)]
        and rows[-1] == rows[-2]
    )
    assert [row[1] >= 0.5 for row in rows] == [doc_id == 50 for doc_id in ids]


@pytest.mark.parametrize(
    "known, score", [([], 0), ([(0, 0)], 1 / 3), ([(0, 1), (1, 0)], 1 / 2)]
)
def test_score_falls_back_to_smoothed_prior_without_informative_examples(
    spark, known, score
):
    docs = make_documents(spark, ["same words"] * len(known))
    model = ToxicityModel.fit(docs, labels(spark, known))
    assert model.score(
        make_documents(spark, ["other words"])
    ).first().score == pytest.approx(score)
    assert model.score(make_documents(spark, [])).isEmpty()


def test_held_out_scores_are_accurate_and_calibrated(spark, sample_tables):
    scores_df = toxicity_scores(spark, sample_tables).filter("held_out")
    rows = scores_df.join(load(spark, sample_tables, "labels"), "doc_id").collect()
    assert np.mean([row.predicted == row.toxic for row in rows]) >= 0.9
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.5
    assert abs(np.mean([row.score - row.toxic for row in rows])) < 0.06
