"""Tests that token files store the exact token IDs from `tokenizers`, in document order."""

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from embedmill.llm import token_files
from embedmill.llm.arrays import lengths_to_offsets
from embedmill.llm.pfor import pack_blocks, unpack_blocks
from embedmill.llm.queries import stored_token_ids
from embedmill.llm.tables import get_tokenizer_path
from embedmill.llm.text_encoder import TextEncoder
from embedmill.llm.token_files import TokenFile, read_token_files, write_token_files
from embedmill.sources.files import Files
from tests.doubles import collect_tuples
from tests.llm.inputs import EDGE_CASE_TEXTS, make_documents

TOKEN_ID_STRATEGY = st.one_of(
    st.integers(0, 9), st.integers(1000, 1300), st.integers(0, 2**32 - 1)
)
TEXT_FRAGMENTS = [
    " ",
    "\n",
    " ",
    "\x1c",
    "It",
    "'s",
    "Σ",
    "́",
    "42",
    "!",
    "\x01",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_path():
    return get_tokenizer_path("word_bpe_49k.json")


def reference_rows(
    path: str, doc_ids: list[int], texts: list[str | None]
) -> list[tuple]:
    encodings = Tokenizer.from_file(path).encode_batch(
        [t or "" for t in texts], False, False
    )
    sequences = [[*encoding.ids, 2] for encoding in encodings]
    return list(
        zip(
            doc_ids,
            accumulate(map(len, sequences), initial=0),
            map(len, sequences),
            sequences,
        )
    )


@given(
    st.lists(TOKEN_ID_STRATEGY),
    st.integers(1, 40),
    st.sampled_from([0.001, 0.5, 0.9, 1]),
)
@settings(deadline=None, database=None)
def test_pack_and_unpack_round_trip(values, repeats, percentile):
    token_ids = np.array(values * repeats, np.uint32)
    data, sizes = pack_blocks(token_ids, percentile)
    unpacked = unpack_blocks(data, lengths_to_offsets(sizes)[:-1])
    np.testing.assert_array_equal(unpacked[: len(token_ids)], token_ids)


def test_packed_block_matches_documented_byte_layout():
    token_ids = np.array([1000, 1001] * 64)
    token_ids[5] += 0x0102 << 1
    header = [0xE8, 0x03, 0, 0, 1, 1, 2]
    bit_plane = [0b10101010] * 16
    patch = [5, 0x02, 0x01]
    assert pack_blocks(token_ids, 0.9)[0].tolist() == header + bit_plane + patch


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text("utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@given(
    st.lists(
        st.one_of(st.text(), st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)),
        min_size=1,
    )
)
@settings(deadline=None, database=None)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference = encoders
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected


def test_edge_case_and_duplicate_rows_are_stored_in_order_across_files(
    spark, output, tokenizer_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a tie",
        "a tie",
        "b tie",
        *(f"text {n} " * n for n in range(60)),
    ]
    ids = [*range(-len(EDGE_CASE_TEXTS), 0), 5, 5, 5, *range(2**40, 2**40 + 60)]
    docs = make_documents(spark, ["no id", *texts[::-1]], [None, *ids[::-1]])
    manifest = write_token_files(
        docs, output, tokenizer_path, 2, ids_per_file=500
    ).collect()
    expected = reference_rows(tokenizer_path, ids, texts)
    assert (
        collect_tuples(read_token_files(spark, output)) == expected
        and len(manifest) > 10
    )

    token_stream = [token_id for *_, token_ids in expected for token_id in token_ids]
    for entry in manifest:
        token_file = TokenFile(
            pa.OSFile(str(next(Path(output).rglob(entry.file_name))))
        )
        start = entry.n_tokens // 3
        end = entry.n_tokens - 1
        assert (
            token_file.ids(start, end).tolist()
            == token_stream[entry.start + start : entry.start + end]
        )


def test_range_read_fetches_only_index_and_required_blocks(
    spark, output, tokenizer_path
):
    class CountingReader(pa.BufferReader):
        def read_at(self, n_bytes, offset):
            read_sizes.append(n_bytes)
            return super().read_at(n_bytes, offset)

    write_token_files(
        make_documents(spark, EDGE_CASE_TEXTS[-1:]), output, tokenizer_path, 2
    )
    content = next(Path(output).rglob("*.pfor")).read_bytes()
    read_sizes = []
    ((*_, expected),) = reference_rows(tokenizer_path, [0], EDGE_CASE_TEXTS[-1:])
    token_file = TokenFile(CountingReader(content))
    assert token_file.ids(90_000, 92_048).tolist() == expected[90_000:92_048]
    assert sum(read_sizes) < len(content) / 10


def test_task_retry_after_partial_write_is_idempotent(
    spark, monkeypatch, output, tokenizer_path
):
    class CrashingFiles(Files):
        def write(self, uri, content):
            super().write(uri, content)
            if TaskContext.get().attemptNumber() == 0:
                os._exit(1)

    monkeypatch.setattr(token_files, "Files", CrashingFiles)
    texts = [f"text {n} " * n for n in range(40)]
    write_token_files(
        make_documents(spark, texts), output, tokenizer_path, 2, ids_per_file=100
    )
    assert collect_tuples(read_token_files(spark, output)) == reference_rows(
        tokenizer_path, range(40), texts
    )


def test_empty_rerun_overwrites_output_and_truncated_file_is_rejected(
    spark, output, tokenizer_path
):
    for texts in (["first run"], []):
        write_token_files(make_documents(spark, texts), output, tokenizer_path, 2)
    assert read_token_files(spark, output).isEmpty()
    with pytest.raises(ValueError, match="complete"):
        TokenFile(pa.BufferReader(next(Path(output).rglob("*.pfor")).read_bytes()[:-1]))


def test_stored_token_ids_matches_reference_tokenizer(
    spark, sample_tables, run_sql, tokenizer_path
):
    ids, texts = (
        run_sql("SELECT doc_id, text FROM documents ORDER BY 1").to_pydict().values()
    )
    rows = reference_rows(tokenizer_path, ids, texts)
    expected = [(*row[:3], zlib.crc32(np.array(row[3], "<u4"))) for row in rows]
    assert collect_tuples(stored_token_ids(spark, sample_tables)) == expected
