"""Tests that token IDs match the sentencepiece package and decode back to the input text."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from embedmill.llm.queries import sentence_piece_ids
from embedmill.llm.sentence_pieces import SentencePieceTokenizer
from embedmill.llm.tables import get_tokenizer_path
from embedmill.llm.viterbi import SharedPrefixViterbi
from tests.doubles import get_executed_plan, collect_tuples
from tests.llm.inputs import EDGE_CASE_TEXTS, make_documents

TEXT_FRAGMENTS = ["  ", "aa", "the", "ing", "tion", "<s>", *"  a=-\n▁é梦𐍈"]
TEXT_LIST_STRATEGY = st.lists(
    st.one_of(
        st.text(), st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
    )
)


@pytest.fixture(scope="module")
def model_path():
    return get_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module", params=["bpe", "unigram", "unigram without bytes"])
def codecs(request, model_path, tmp_path_factory):
    """Return the codec under test and the reference, for the BPE model or a unigram variant."""
    model = ModelProto.FromString(Path(model_path).read_bytes())
    rng = random.Random(0)
    if request.param != "bpe":
        model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
        for piece in model.pieces:
            piece.score = -rng.randint(8, 40) / 4
    if request.param == "unigram without bytes":
        model.trainer_spec.byte_fallback = False
        model.normalizer_spec.remove_extra_whitespaces = True
        del model.pieces[3:259]
    path = tmp_path_factory.mktemp("model") / "pieces.model"
    path.write_bytes(model.SerializeToString())
    return SentencePieceTokenizer(str(path)).codec(), SentencePieceProcessor(
        model_file=str(path)
    )


@given(TEXT_LIST_STRATEGY)
@settings(deadline=None, database=None, max_examples=150)
def test_encode_and_decode_match_sentencepiece(codecs, texts):
    codec, reference = codecs
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(reference.encode, texts))
    assert [text.strip(" ") for text in codec.decode(ids).to_pylist()] == [
        reference.decode(token_ids).strip(" ") for token_ids in ids.to_pylist()
    ]


def test_each_trie_node_is_scored_once():
    viterbi = SharedPrefixViterbi({"ab": -1.0, "abc": -3.0, "c": -1.0}, is_bpe=False)
    calls = []
    original_best_step = viterbi._best_step
    viterbi._best_step = lambda *args: calls.append(1) or original_best_step(*args)
    segments = list(viterbi.segment(["ab", "abc", "abcab", "abd"]))
    assert (
        segments == [["ab"], ["ab", "c"], ["ab", "c", "ab"], ["ab", "d"]]
        and len(calls) == 6
    )


def test_full_cache_does_not_affect_encoding(model_path):
    codec = SentencePieceTokenizer(model_path, cache_bytes=60).codec()
    reference = SentencePieceProcessor(model_path)
    for text in ["one two three four", "four three five", "", "five one four four"]:
        assert codec.encode(pa.array([text])).to_pylist() == [reference.encode(text)]


def test_edge_case_and_duplicate_rows_round_trip_exactly(spark, model_path):
    tokenizer = SentencePieceTokenizer(model_path)
    reference = SentencePieceProcessor(model_path)
    ids = [None, 0, *range(len(EDGE_CASE_TEXTS))]
    texts = ["no id", None, *EDGE_CASE_TEXTS]
    encoded_df = tokenizer.encode(make_documents(spark, texts, ids))
    expected = [reference.encode(text or "") for text in texts]
    assert collect_tuples(encoded_df) == [
        (n, tokens, len(tokens), True) for n, tokens in zip(ids, expected)
    ]
    assert collect_tuples(tokenizer.decode(encoded_df)) == [
        (n, text or "") for n, text in zip(ids, texts)
    ]
    assert "Exchange" not in get_executed_plan(encoded_df)
    assert tokenizer.decode(tokenizer.encode(make_documents(spark, []))).isEmpty()


def test_literal_space_marker_fails_round_trip_and_invalid_ids_still_decode(
    spark, model_path
):
    tokenizer = SentencePieceTokenizer(model_path)
    assert not tokenizer.encode(make_documents(spark, ["a▁b"])).first().round_trip
    rows = enumerate([None, [1, 2], [None], [-1, 32_000], [3 + 0xFF]])
    decoded_df = tokenizer.decode(
        spark.createDataFrame(rows, "doc_id bigint, ids array<int>")
    )
    assert [text for _, text in collect_tuples(decoded_df)] == [
        "",
        "",
        "⁇ ",
        "⁇  ⁇ ",
        "�",
    ]


def test_rejects_model_with_multi_word_pieces(tmp_path, model_path):
    model = ModelProto.FromString(Path(model_path).read_bytes())
    model.pieces.add(piece="▁of▁the")
    (tmp_path / "phrases.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="not supported"):
        SentencePieceTokenizer(str(tmp_path / "phrases.model"))


def test_sentence_piece_ids_encodes_every_document(
    spark, sample_tables, run_sql, model_path
):
    texts = run_sql("FROM documents ORDER BY doc_id")["text"].to_pylist()
    result = sentence_piece_ids(spark, sample_tables).toArrow().sort_by("doc_id")
    assert result["ids"].to_pylist() == SentencePieceProcessor(model_path).encode(texts)
    assert all(result["round_trip"].to_pylist())
