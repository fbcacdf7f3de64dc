"""Tests for histogram-based source mixing against a sort-based reference."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from embedmill.llm import mixing
from embedmill.llm.mixing import SourceMixer
from embedmill.llm.queries import source_mix
from tests.doubles import get_executed_plan, collect_tuples
from tests.llm.inputs import EDGE_CASE_TEXTS, collect_by_id, make_documents


@pytest.fixture(scope="module")
def mixer(spark):
    """Return a mixer over one large source, several small ones and one with only empty text."""
    rng = random.Random(6)
    sources = [
        *rng.choices(["hot", "Z", "é", "😀", "￿", None], [30, 1, 8, 8, 8, 8], k=3000),
        "",
    ]
    texts = ["word " * rng.randrange(40) * bool(source != "") for source in sources]
    return SourceMixer(make_documents(spark, texts, source=sources))


@pytest.mark.parametrize(
    "share, targets", [(1, [10, 50, 40, 0, 0]), (50, [10, 50, 100, 0, 0])]
)
def test_excess_quota_is_redistributed_to_other_sources(spark, share, targets):
    docs = make_documents(
        spark, ["w " * size for size in (5, 25, 50, 10, 10)], source=list("abcde")
    )
    mixer = SourceMixer(docs)
    weights = {"a": 3, "b": 2, "c": 1, "d": 0, "unknown": 5}
    allocation_df = mixer.account(mixer.quotas(weights, share, max_epochs=2))
    assert collect_tuples(allocation_df, "doc_id", "target") == list(enumerate(targets))


def test_sources_are_in_code_point_order_with_null_last(mixer):
    order = ["", "Z", "hot", "é", "\uffff", "😀", None]
    assert dict(mixer.cyclic_weights(1, 2, 3).collect()) == dict(
        zip(order, [1, 2, 3, 1, 2, 3, 1])
    )


@pytest.mark.parametrize("bucket_bits", [4, 12])
def test_mix_matches_sort_based_sampling(mixer, monkeypatch, bucket_bits):
    monkeypatch.setattr(mixing, "BUCKET_BITS", bucket_bits)
    allocation_df = mixer.account(mixer.quotas(mixer.cyclic_weights(1, 2, 3)))
    rows = allocation_df.orderBy(mixer._draw).collect()
    sizes = dict(collect_tuples(mixer.sources, "source", "source_size"))
    for source, size in sizes.items():
        source_rows = [row for row in rows if row.source == source]
        epochs, remaining = divmod(int(source_rows[0].target + 0.5), size or 1)
        for row in source_rows:
            assert (
                row.taken == row.size * (epochs + (2 * remaining >= row.size))
                and row.copies <= 3
            )
            remaining -= row.size
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) <= 20
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert targets["Z"] == 3 * sizes["Z"]


def test_smaller_budget_yields_subset_without_sort_or_shuffle(mixer):
    quotas = [
        mixer.quotas(mixer.cyclic_weights(1, 2), share) for share in (0.3, 0.31, 1.4)
    ]
    small, medium, large = (
        Counter(collect_tuples(mixer.mix(quota), "doc_id")) for quota in quotas
    )
    assert small < medium < large
    allocations = collect_by_id(mixer.account(quotas[2]))
    assert large == Counter(
        {(doc_id,): row.copies for doc_id, row in allocations.items()}
    )
    plan = get_executed_plan(mixer.mix(quotas[0]))
    assert "Sort" not in plan and "hashpartitioning" not in plan


def test_mix_preserves_all_columns_of_edge_case_and_duplicate_rows(spark):
    ids = [None, 4, *range(len(EDGE_CASE_TEXTS))]
    texts = ["no id", "one", *EDGE_CASE_TEXTS]
    docs = make_documents(spark, texts, ids, source=[None] * len(ids))
    mixer = SourceMixer(docs)
    quotas = mixer.quotas({None: 1}, share=2)
    sizes = [
        size for _, size in collect_tuples(mixer.account(quotas), "doc_id", "size")
    ]
    assert sizes == [2, 0, 0, 0, 2, 1, 1, 2, 2, 6, 4, 1, 150_000]
    assert mixer.mix(quotas).columns == docs.columns
    assert collect_tuples(mixer.mix(quotas)) == collect_tuples(docs.union(docs))


def test_empty_input_returns_empty_mix(spark):
    mixer = SourceMixer(make_documents(spark, [], source=[]))
    assert mixer.mix(mixer.quotas({})).isEmpty()
    assert mixer.account(mixer.quotas(mixer.cyclic_weights(1))).isEmpty()


def test_result_is_unchanged_when_sources_exceed_broadcast_threshold(
    mixer, monkeypatch
):
    expected = collect_tuples(mixer.account(mixer.quotas({"hot": 1, None: 2})))
    monkeypatch.setattr("embedmill.operators.joins.SKEW_MATTERS_BYTES", 0)
    monkeypatch.setattr("embedmill.operators.joins.will_broadcast", lambda _: False)
    monkeypatch.setattr("embedmill.sizing.BROADCAST_BYTES", 0)
    assert collect_tuples(mixer.account(mixer.quotas({"hot": 1, None: 2}))) == expected


def test_source_mix_is_within_half_a_document_of_each_target(spark, sample_tables):
    agg_exprs = (
        F.sum("taken") - F.max("target"),
        F.max("size"),
        F.sum("size") - F.max("source_size"),
    )
    for _, target_error, max_doc_size, size_diff in (
        source_mix(spark, sample_tables).groupBy("source").agg(*agg_exprs).collect()
    ):
        assert abs(target_error) <= (max_doc_size + 1) / 2 and size_diff == 0
