"""Tests for vectorized tokenization and shingling against regex-based references."""

import re

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from embedmill.llm.arrays import top_k_columns, lengths_to_offsets
from embedmill.llm.fitting import bounded_sample
from embedmill.llm.texts import (
    map_texts,
    tokenize_words,
    compute_shingle_sets,
    split_text_batches,
)
from tests.doubles import collect_tuples

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "é",
    "É",
    "longerthan8",
    "\0",
    " ",
    " ",
    "\n",
    " ",
    "—",
    "7",
    "ズ",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)
TEXT_LIST_STRATEGY = st.lists(TEXT_STRATEGY, min_size=1, max_size=6)


def reference_shingles(text: str | None, n_words: int) -> set[tuple[str, ...]]:
    """Return a text's shingles as tuples of words."""
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
    starts = range(max(len(words) - n_words + 1, bool(words)))
    return {tuple(words[start : start + n_words]) for start in starts}


@given(TEXT_LIST_STRATEGY, st.integers(1, 4))
@settings(deadline=None, database=None)
def test_hashed_shingle_overlap_matches_reference(texts, n_words):
    hashes, sizes = compute_shingle_sets(pa.array(["skipped", *texts])[1:], n_words)
    hashed = [set(part) for part in np.split(hashes, lengths_to_offsets(sizes)[1:-1])]
    expected = [reference_shingles(text, n_words) for text in texts]
    assert list(sizes) == list(map(len, expected))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


@given(TEXT_LIST_STRATEGY)
@settings(deadline=None, database=None)
def test_tokenize_words_splits_on_any_punctuation(texts):
    expected = [regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower()) for text in texts]
    assert tokenize_words(pa.array(texts)).to_pylist() == expected


def test_batches_respect_row_limit_without_splitting_texts():
    batch = pa.record_batch({"text": ["ab"] * 10 + ["x" * 100] + [""] * 20})
    chunks = list(split_text_batches([batch[:0], batch], n_bytes=8, n_rows=8))
    assert pa.concat_batches(chunks) == batch and max(map(len, chunks)) <= 8


def test_top_k_columns_breaks_ties_by_lowest_index():
    scores = np.random.default_rng(0).integers(4, size=(50, 9))
    expected = np.sort(np.argsort(-scores, kind="stable")[:, :3])
    np.testing.assert_array_equal(top_k_columns(scores, 3), expected)


def test_invalid_utf8_bytes_are_replaced(spark):
    # Synthetic malformed text: 0xFF is not valid UTF-8.
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS string) AS text")
    words_df = map_texts(
        docs, lambda texts: [tokenize_words(texts)], "words array<string>"
    )
    assert collect_tuples(words_df) == [(1, ["a", "b"])]


def test_bounded_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    samples = [
        collect_tuples(bounded_sample(spark.range(0, 5000, 1, n), "id", 70, 5000))
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 70
