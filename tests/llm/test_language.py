"""Tests for language identification: parity with naive substring search, and held-out accuracy."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from embedmill.llm.language import (
    CrossParser,
    LanguageModel,
    PhraseAutomaton,
    to_letter_segments,
)
from embedmill.llm.queries import document_languages
from embedmill.llm.tables import load
from tests.doubles import get_executed_plan, collect_tuples
from tests.llm.inputs import EDGE_CASE_TEXTS, make_documents, random_text

ALPHABETS = {"first": "aeinrst", "second": "aeiklmu", "third": "аеикнор"}


def reference_phrase_count(text: str, corpus: str) -> int:
    count, phrase = 0, None
    for character in text:
        if phrase and phrase + character in corpus:
            phrase += character
        else:
            count, phrase = count + 1, character
    return count


@given(
    st.text("abc ", min_size=1, max_size=60),
    st.lists(st.text("abcd ", max_size=20), min_size=1),
)
@settings(deadline=None, database=None)
def test_automaton_finds_longest_matches(corpus, texts):
    padded = np.array(
        [list(text.encode().ljust(20, b"\0")) for text in texts], np.uint8
    )
    counts = PhraseAutomaton(corpus.encode()).count_phrases(
        padded.T, np.zeros(len(texts), bool)
    )
    assert list(counts) == [reference_phrase_count(text, corpus) for text in texts]


@pytest.mark.parametrize("seed", range(4))
def test_long_text_phrase_counts_and_languages_match_reference(seed):
    rng = random.Random(seed)
    corpora = {
        "a": random_text(rng, 900, "abc") + " " + "ab" * 350,
        "b": random_text(rng, 1100, "abcd"),
    }
    excerpts = [corpus[rng.randrange(500) :][:1500] for corpus in corpora.values()]
    texts = [
        random_text(rng, rng.randrange(1, 3000), "abcd"[: 2 + n % 3]) for n in range(12)
    ]
    texts += [
        "ab" * 5000,
        "abc " * 2000,
        " ".join(excerpts * 3),
        "a" * 255,
        "d" * 256,
        "z" * 600,
    ]
    segments, n_segments = to_letter_segments(pa.array(texts))
    text_indices = np.repeat(range(len(texts)), n_segments)
    costs = []
    for corpus in corpora.values():
        expected = [
            reference_phrase_count(re.sub(" +", " ", t.strip()) + " ", corpus)
            for t in texts
        ]
        is_continuation = np.diff(text_indices, prepend=-1) == 0
        counts = PhraseAutomaton(corpus.encode()).count_phrases(
            segments.T, is_continuation
        )
        assert np.bincount(text_indices, counts).tolist() == expected
        costs.append(np.array(expected) * np.log(len(corpus) + 256))
    parser = CrossParser({lang: corpus.encode() for lang, corpus in corpora.items()})
    assert list(parser(pa.array(texts))[0]) == [
        "ab"[best] for best in np.argmin(costs, axis=0)
    ]


def test_segments_preserve_all_letters():
    segments, counts = to_letter_segments(
        pa.array(["", "Ünd, 12 “so”!", "1.", "ab " * 100])
    )
    assert list(counts) == [0, 1, 0, 2]
    assert segments.tobytes().replace(b"\0", b"").decode() == "ünd so " + "ab " * 100


@pytest.fixture(scope="module")
def model(spark):
    """Fit a three-language model where the first has ten times the training text of each other."""
    rng = random.Random(2)
    langs = ["first"] * 30 + ["second", "third"] * 3
    texts = [random_text(rng, 200, ALPHABETS[lang]) for lang in langs]
    invalid_examples = {None: "zzz", "blank": None, "digits": "123"}
    return LanguageModel.fit(
        make_documents(
            spark,
            [*texts, *invalid_examples.values()],
            lang=[*langs, *invalid_examples],
        )
    )


def test_identifies_unseen_documents_using_full_text(spark, model):
    rng = random.Random(3)
    texts = [random_text(rng, 12, alphabet) for alphabet in ALPHABETS.values()]
    texts.append(
        random_text(rng, 3000, ALPHABETS["first"])
        + random_text(rng, 30_000, ALPHABETS["second"])
    )
    predictions_df = model.identify(make_documents(spark, texts))
    assert list(model.corpora) == list(ALPHABETS)
    assert [lang for _, lang, _ in collect_tuples(predictions_df)] == [
        *ALPHABETS,
        "second",
    ]
    assert predictions_df.filter(
        "score < 0.8"
    ).isEmpty() and "Exchange" not in get_executed_plan(predictions_df)


def test_handles_edge_case_and_duplicate_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, "これは知らない文字です", "one"]
    ids = [*range(len(EDGE_CASE_TEXTS) + 1), 4]
    rows = collect_tuples(model.identify(make_documents(spark, texts, ids)))
    assert (
        rows[:4] == [(doc_id, "und", 0) for doc_id in range(4)] and rows[4] == rows[5]
    )
    assert all(lang in ALPHABETS and 0 <= score <= 1 for _, lang, score in rows[4:])
    assert rows[-1][2] < 0.01


def test_ties_are_broken_alphabetically(spark):
    docs = make_documents(spark, ["the same words again"] * 2, lang=["b", "a"])
    for _, lang, score in collect_tuples(LanguageModel.fit(docs).identify(docs)):
        assert (lang, score) == ("a", pytest.approx(0.5))


def test_empty_model_predicts_undetermined(spark):
    model = LanguageModel.fit(make_documents(spark, [], lang=[]))
    assert collect_tuples(model.identify(make_documents(spark, ["word"], [None]))) == [
        (None, "und", 0)
    ]
    assert model.identify(make_documents(spark, [])).isEmpty()


def test_keep_identified_fills_null_language_and_rejects_empty_model(spark, model):
    texts = [random_text(random.Random(0), 30, ALPHABETS["third"])] * 2 + ["123"]
    docs = make_documents(
        spark, texts, lang=[None, "own", "own"], found=["a", "b", "c"]
    )
    identified_df = model.keep_identified(docs)
    assert collect_tuples(identified_df, "doc_id", "lang", "found") == [
        (0, "third", "a"),
        (1, "own", "b"),
    ]
    assert (
        identified_df.columns == docs.columns
        and get_executed_plan(identified_df).count("ArrowEvalPython") == 1
    )
    with pytest.raises(ValueError, match="no language"):
        LanguageModel({}).keep_identified(docs)


def test_corpus_is_filled_to_requested_size(spark):
    docs = make_documents(
        spark,
        [random_text(random.Random(n), 200_000) for n in range(2)],
        lang=list("ab"),
    )
    sizes = map(len, LanguageModel.fit(docs, corpus_bytes=700_000).corpora.values())
    assert all(699_000 < size <= 700_000 for size in sizes)


def test_fit_enforces_corpus_size_and_language_limits(spark):
    docs = make_documents(
        spark, [random_text(random.Random(n), 2000) for n in range(3)], lang=list("abc")
    )
    assert (
        max(map(len, LanguageModel.fit(docs, corpus_bytes=1024).corpora.values()))
        <= 1024
    )
    with pytest.raises(ValueError, match="languages"):
        LanguageModel.fit(docs, max_languages=2)


def test_held_out_accuracy_meets_threshold(spark, sample_tables):
    predictions_df = document_languages(spark, sample_tables).filter("held_out")
    rows = predictions_df.join(
        load(spark, sample_tables, "documents"), "doc_id"
    ).collect()
    assert (
        len(rows) > 150 and np.mean([row.lang_pred == row.lang for row in rows]) >= 0.98
    )
