"""Tests for `SourceAudit` against a dense reference implementation using Python integers."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from embedmill.llm import divergence
from embedmill.llm.divergence import SourceAudit
from embedmill.llm.queries import SOURCE_DIVERGENCES_SQL, source_divergences
from tests.comparing import assert_same_rows
from tests.doubles import get_executed_plan, collect_tuples
from tests.llm.inputs import EDGE_CASE_TEXTS, make_documents, random_text


def reference_report(rows, n_terms):
    term_counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for text, lang, source in ([value or "" for value in row] for row in rows):
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        term_counts[lang, source].update(terms)
        term_counts[lang, None].update(terms)
        doc_freqs[lang].update(set(terms))

    def compute_distribution(lang, source):
        smoothed = {
            term: term_counts[lang, source][term] + 1
            for term, n in doc_freqs[lang].items()
            if n >= 3
        }
        return {
            term: 1 + 10**9 * n // sum(smoothed.values())
            for term, n in smoothed.items()
        }

    groups = [group for group in term_counts if group[1] is not None]
    report = []
    for lang, source in groups:
        p, q = compute_distribution(lang, source), compute_distribution(lang, None)
        other_dists = {
            i: compute_distribution(lang, i)
            for other_lang, i in groups
            if other_lang == lang and i != source
        }
        pairs = {
            item: sum((p[t] - r[t]) ** 2 // r[t] for t in p)
            for item, r in other_dists.items()
        }
        overrepresented = [t for t in p if term_counts[lang, source][t] and p[t] > q[t]]
        terms = {t: (p[t] - q[t]) ** 2 // q[t] for t in overrepresented}
        for part, values, limit in (("pair", pairs, None), ("term", terms, n_terms)):
            ranked = sorted(values, key=lambda item: (-values[item], item.encode()))[
                :limit
            ]
            report += [
                (lang, source, part, i, values[i], rank)
                for rank, i in enumerate(ranked, 1)
            ]
    return sorted(report)


def table(spark, rows):
    texts, langs, sources = zip(*rows) if rows else ([], [], [])
    return make_documents(spark, texts, lang=langs, source=sources)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = ["hot"] * 5 + [None, "", "é", "Z", *"abcde"]
    random_rows = [
        (
            random_text(rng, rng.randrange(60), "abÉé"),
            rng.choice(["x", None]),
            rng.choice(sources),
        )
        for _ in range(150)
    ]
    edge_case_rows = [
        (text, "odd", source) for text in EDGE_CASE_TEXTS for source in "aab"
    ]
    return [
        *random_rows,
        *edge_case_rows,
        (None, "x", "silent"),
        ("once", "rare", "a"),
        ("", "rare", "b"),
    ]


def test_report_matches_dense_reference(spark, monkeypatch, rows):
    monkeypatch.setattr(divergence, "MERGED_COUNTS", 50)
    report_df = SourceAudit(table(spark, [*rows, ("a", "alone", "a")])).report(
        n_terms=7
    )
    assert sorted(map(tuple, report_df.collect())) == reference_report(rows, 7)


@pytest.mark.parametrize("block_groups, slice_shares", [(1, 10_000), (4, 100)])
def test_pair_divergences_are_independent_of_block_and_slice_size(
    spark, rows, block_groups, slice_shares
):
    audit = SourceAudit(table(spark, rows))
    pairs_df = audit.pair_divergences(
        block_groups=block_groups, slice_shares=slice_shares
    )
    expected = [(*row[:2], *row[3:]) for row in reference_report(rows, 0)]
    assert sorted(map(tuple, pairs_df.collect())) == expected


@pytest.mark.parametrize("against", [["hot"], ["a", None, "é", "silent", "absent"], []])
def test_source_filter_returns_matching_subset_of_pairs(spark, rows, against):
    selected_sources = {name or "" for name in against}
    ranks = Counter()
    expected = []
    for lang, source, _, item, value, _ in sorted(
        reference_report(rows, 0), key=lambda row: row[-1]
    ):
        if item in selected_sources:
            ranks[lang, source] += 1
            expected.append((lang, source, item, value, ranks[lang, source]))
    audit = SourceAudit(table(spark, rows))
    pairs_df = audit.pair_divergences(against=against, block_groups=3, slice_shares=200)
    assert sorted(map(tuple, pairs_df.collect())) == sorted(expected)


def test_source_filter_prunes_unneeded_cells(spark, monkeypatch):
    def count_cell(_):
        return pa.table(
            {"lang": ["x"], "source": ["all"], "item": ["s0"], "value": [1]}
        )

    monkeypatch.setattr(divergence, "_sum_cell", count_cell)
    audit = SourceAudit(table(spark, [("word", "x", f"s{i}") for i in range(41)]))
    # The selected block pairs with itself and ten others: 11 cells instead of 66 for all pairs.
    assert audit.pair_divergences(against=["s0"], block_groups=4).first().value == 11


def test_shares_are_exact_for_counts_in_the_trillions(spark):
    counts = [9_223_372_034, 9_223_372_035, 9_223_372_036, 1_234_567_890_123]
    rows = [(n, 2 * 10**13, 7) for n in counts]
    counts_df = spark.createDataFrame(rows, "n long, total long, n_terms long")
    expected = [(1 + 10**9 * (n + 1) // (2 * 10**13 + 7),) for n in counts]
    assert (
        collect_tuples(counts_df.select(divergence._share("n", "total").alias("p")))
        == expected
    )


def test_top_terms_limit_is_applied_before_shuffle(spark, rows):
    plan = get_executed_plan(SourceAudit(table(spark, rows)).report())
    assert re.search(r"WindowGroupLimit .* 200, Partial", plan)
    assert not re.search("Cartesian|NestedLoop", plan)


def test_empty_input_returns_empty_report(spark):
    assert SourceAudit(table(spark, [])).report().isEmpty()


def test_query_matches_reference_sql(spark, sample_tables, run_sql):
    result = source_divergences(spark, sample_tables).toArrow()
    assert_same_rows(result, run_sql(SOURCE_DIVERGENCES_SQL))
