"""Tests for the Jaccard similarity join against brute force. All near-duplicates are synthetic."""

import hashlib
import random
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from embedmill.llm import frequencies, jaccard
from embedmill.llm.arrays import lengths_to_offsets
from embedmill.llm.components import connected_components
from embedmill.llm.divide_skip import merge_skip, find_similar_sets
from embedmill.llm.jaccard import cluster_near_duplicates, deduplicate_by_jaccard
from embedmill.llm.queries import SIMILAR_DOCUMENTS_SQL, similar_documents
from embedmill.operators import joins
from tests.comparing import assert_same_rows
from tests.doubles import collect_tuples
from tests.llm.inputs import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    reference_connected_components,
)
from tests.llm.test_texts import reference_shingles


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def make_near_duplicate_texts() -> list[str | None]:
    """Return near-duplicates, a chain of successive edits, shared passages and exact duplicates."""
    rng = random.Random(4)
    original = random_text(rng, 130)
    passage = random_text(rng, 60)
    edit_chain = [random_text(rng, 90)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = [apply_random_edits(rng, original, rng.randrange(5)) for _ in range(90)]
    texts += [f"{passage} {random_text(rng, rng.randrange(12))}" for _ in range(40)]
    texts += [random_text(rng, rng.randrange(6), "ab") for _ in range(40)]
    texts += [*edit_chain, *[original] * 100, original.upper(), *EDGE_CASE_TEXTS * 2]
    texts.append(apply_random_edits(rng, EDGE_CASE_TEXTS[-1], 20))
    return rng.sample(texts, len(texts))


def reference_clusters(
    texts: list[str | None], n_words: int, threshold: Fraction
) -> list[tuple]:
    shingle_sets = [reference_shingles(text, n_words) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and overlap >= threshold * (len(a) + len(b) - overlap)
    ]
    components = reference_connected_components(range(len(shingle_sets)), edges)
    degrees = Counter(chain(*edges))
    return [
        (i, len(shingles), components[i], degrees[i])
        for i, shingles in enumerate(shingle_sets)
    ]


@given(st.lists(st.sets(st.integers(0, 15), min_size=1), max_size=8), st.integers(1, 6))
@settings(deadline=None, database=None)
def test_merge_skip_matches_full_merge_counts(posting_lists, min_count):
    values = [v for postings in posting_lists for v in sorted(postings)]
    offsets = lengths_to_offsets(list(map(len, posting_lists)))
    expected = sorted(
        entry for entry in Counter(values).items() if entry[1] >= min_count
    )
    assert (
        list(merge_skip(values, list(zip(offsets, offsets[1:])), min_count)) == expected
    )


@given(st.integers(0, 10**6), st.integers(2, 70), st.integers(1, 10), st.booleans())
@settings(deadline=None, database=None)
def test_find_similar_sets_returns_each_pair_once(
    seed, n_sets, threshold_tenths, use_two_blocks
):
    rng = random.Random(seed)
    threshold = Fraction(threshold_tenths, 10)
    base_sets = [
        set(rng.sample(range(60), rng.randint(8, 40))) for _ in range(rng.randint(1, 3))
    ]
    mutations = [set(rng.sample(range(60), rng.randrange(7))) for _ in range(n_sets)]
    sets = [rng.choice(base_sets) ^ mutation for mutation in mutations]
    n_indexed = n_sets // 2 if use_two_blocks else n_sets
    expected = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if len(a & b) >= threshold * len(a | b)
        and (not use_two_blocks or i < n_indexed <= j)
    ]
    elements = np.array(list(chain(*sets)))
    sizes = np.array(list(map(len, sets)))
    actual = find_similar_sets(elements, sizes, n_indexed, threshold)
    assert (
        sorted(tuple(sorted((i, j))) for i, matches in actual for j in matches)
        == expected
    )


def test_clusters_match_brute_force(spark):
    texts = make_near_duplicate_texts()
    expected = reference_clusters(texts, 5, Fraction(4, 5))
    assert (
        collect_tuples(cluster_near_duplicates(make_documents(spark, texts)))
        == expected
    )


def test_clusters_match_brute_force_with_small_size_limits_and_no_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "PACK_BYTES", 50_000)
    monkeypatch.setattr(frequencies, "SLOT_BITS", 6)
    monkeypatch.setattr(frequencies, "FAN_OUT", 8)
    monkeypatch.setattr(joins, "SKEW_MATTERS_BYTES", 0)
    monkeypatch.setattr(joins, "will_broadcast", lambda _: False)
    monkeypatch.setattr("embedmill.sizing.BROADCAST_BYTES", 0)
    texts = make_near_duplicate_texts()
    options = {"shingle_words": 3, "threshold": 0.9, "block_shingles": 2000}
    expected = reference_clusters(texts, 3, Fraction(9, 10))
    assert (
        collect_tuples(cluster_near_duplicates(make_documents(spark, texts), **options))
        == expected
    )


def test_threshold_is_inclusive_and_duplicate_ids_count_as_one_document(spark):
    ten_words, nine_words, eight_words = (
        " ".join("abcdefghij"[:n]) for n in (10, 9, 8)
    )
    docs = make_documents(
        spark,
        [ten_words, nine_words, nine_words, eight_words, ten_words],
        [7, -3, -3, 2**40, None],
    )
    assert collect_tuples(
        cluster_near_duplicates(docs, shingle_words=1, threshold=0.9)
    ) == [(-3, 9, -3, 1), (-3, 9, -3, 1), (7, 10, -3, 1), (2**40, 8, 2**40, 0)]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_blank_texts(spark, texts):
    assert collect_tuples(
        cluster_near_duplicates(make_documents(spark, texts))
    ) == reference_clusters(texts, 5, 1)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    path = rng.sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(400, 700)), (5, 5)]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(220)
    ]
    expected = reference_connected_components(range(1400), edges)
    components_df = connected_components(
        spark.createDataFrame(edges, "node bigint, other bigint")
    )
    assert collect_tuples(components_df) == [
        (node, root) for node, root in expected.items() if node != root
    ]


def test_query_matches_reference_sql(spark, sample_tables, run_sql):
    expected = run_sql(SIMILAR_DOCUMENTS_SQL)
    assert_same_rows(similar_documents(spark, sample_tables).toArrow(), expected)


def test_duplicate_ids_keep_lowest_hash_text_regardless_of_row_order(spark):
    texts = [random_text(random.Random(seed), 30) for seed in range(6)]
    min_hash_text, *other_texts = sorted(
        texts, key=lambda text: hashlib.sha256(text.encode()).digest()
    )
    rows = [
        (1, text, source) for text in [*other_texts, min_hash_text] for source in "ab"
    ]
    rows.append((2, other_texts[0], "a"))
    results = []
    for ordered_rows in (rows, rows[::-1]):
        ids, doc_texts, sources = zip(*ordered_rows)
        docs = make_documents(spark, doc_texts, ids, source=sources)
        results.append(
            collect_tuples(deduplicate_by_jaccard(docs), "doc_id", "text", "source")
        )
    assert results[0] == results[1]
    assert [row[:2] for row in results[0]] == [(1, min_hash_text), (2, other_texts[0])]
