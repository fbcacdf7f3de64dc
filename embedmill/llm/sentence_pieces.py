"""SentencePiece encoding and decoding for unigram and BPE models.

The sentencepiece package is only used to load the model and normalize text. Each task splits its
texts into space-prefixed words, sorts those missing from the worker's cache, and segments them with
the shared-prefix search in `viterbi`. No shuffle is required.
"""

from collections.abc import Iterator
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from embedmill.batches import add_columns
from embedmill.llm.fitting import cache_per_worker
from embedmill.llm.texts import (
    SPACE,
    limit_arrow_batch_size,
    from_flat_bytes,
    to_flat_bytes,
    map_texts,
)
from embedmill.llm.viterbi import SharedPrefixViterbi
from embedmill.llm.word_cache import TOKEN_IDS_TYPE, WordCache

# SentencePiece represents a space with this marker. We convert it back to a single-byte space.
WORD_BOUNDARY_MARKER = "▁"


class SentencePieceTokenizer:
    """A SentencePiece model loaded from a local file and broadcast to workers."""

    def __init__(
        self,
        model_path: str,
        *,
        batch_bytes: int = 3 << 20,
        cache_bytes: int = 24 << 20,
    ):
        """Load a model, rejecting any with user-defined pieces or pieces that span words.

        Lowering `batch_bytes` and `cache_bytes` reduces worker memory usage at the cost of speed.
        """
        self._batch_bytes = batch_bytes
        self._cache_bytes = cache_bytes
        self._content = Path(model_path).read_bytes()
        model = model_format.ModelProto.FromString(self._content)
        trainer_spec = model.trainer_spec
        piece_types = model_format.ModelProto.SentencePiece
        if trainer_spec.model_type not in (trainer_spec.UNIGRAM, trainer_spec.BPE):
            raise ValueError(f"{model_path} is neither a unigram nor a byte-pair model")
        for entry in model.pieces:
            if entry.type in (
                piece_types.USER_DEFINED,
                piece_types.UNUSED,
            ) or WORD_BOUNDARY_MARKER in entry.piece.lstrip(WORD_BOUNDARY_MARKER):
                raise ValueError(
                    f"the piece {entry.piece!r} of {model_path} is not supported"
                )
        self._is_bpe = trainer_spec.model_type == trainer_spec.BPE
        self._prefix = " " if model.normalizer_spec.add_dummy_prefix else ""

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Return `doc_id`, `ids`, `n_tokens` and `round_trip` for each row, including duplicates.

        `round_trip` is true if decoding the ids reproduces the text. It can be false because of
        normalization, or because the text contains U+2581, which is treated as a space. Texts are
        never truncated and no BOS or EOS tokens are added. A null text is treated as empty and has
        no ids. Ties between segmentations are broken as in the sentencepiece package.
        """
        get_codec = cache_per_worker(docs_df.sparkSession, self.codec)

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            ids = get_codec().encode(texts)
            return [ids, ids.value_lengths(), pc.equal(get_codec().decode(ids), texts)]

        added_schema = "ids array<int>, n_tokens bigint, round_trip boolean"
        return map_texts(docs_df, encode_batch, added_schema, n_bytes=self._batch_bytes)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode rows of `doc_id` and `ids` into `doc_id` and `text`.

        A null list is treated as empty. Control tokens produce no text, and null or out-of-range
        ids decode as the unknown token. Invalid UTF-8 is replaced with U+FFFD.
        """
        get_codec = cache_per_worker(encoded_df.sparkSession, self.codec)
        return add_columns(
            limit_arrow_batch_size(encoded_df).select("doc_id", "ids"),
            lambda batch: [get_codec().decode(batch["ids"])],
            "text string",
            consumes=["ids"],
            batch_rows=lambda batch: max(
                1, len(batch) * self._batch_bytes // batch.nbytes
            ),
        )

    def codec(self) -> "PieceCodec":
        """Build the codec that a worker uses to encode and decode batches."""
        processor = SentencePieceProcessor(model_proto=self._content)
        return PieceCodec(processor, self._is_bpe, self._prefix, self._cache_bytes)


class PieceCodec:
    """Batch encoder and decoder holding a model's vocabulary mappings, segmenter and word cache."""

    def __init__(
        self, model: SentencePieceProcessor, is_bpe: bool, prefix: str, cache_bytes: int
    ):
        self._model = model
        self._prefix = prefix
        self._unknown = model.unk_id()
        self._ids, self._byte_ids, surfaces = {}, {}, []
        for token_id in range(len(model)):
            piece = model.id_to_piece(token_id).replace(WORD_BOUNDARY_MARKER, " ")
            if model.is_byte(token_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = token_id
            elif model.is_control(token_id) or model.is_unknown(token_id):
                surfaces.append(model.decode([token_id]).encode())
            else:
                surfaces.append(piece.encode())
                self._ids[piece] = token_id
        self._surfaces = pa.array(surfaces, pa.large_binary())
        scores = {
            piece: model.get_score(token_id) for piece, token_id in self._ids.items()
        }
        self._search = SharedPrefixViterbi(scores, is_bpe)
        self._cache = WordCache(self._encode_words, cache_bytes)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, splitting it into words that keep leading spaces."""
        normalized = [
            self._model.normalize(text).replace(WORD_BOUNDARY_MARKER, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = to_flat_bytes(pa.array(normalized, pa.large_string()))
        is_space = data == SPACE
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = is_space[1:] > is_space[:-1]
        is_word_start[offsets] = True
        word_starts = np.flatnonzero(is_word_start)
        words = from_flat_bytes(data, word_starts, pa.large_string())
        return self._cache.encode(words, np.searchsorted(word_starts, offsets))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids into text."""
        flat_ids = ids.flatten().fill_null(self._unknown).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)), flat_ids, self._unknown
        )
        data, offsets = to_flat_bytes(self._surfaces.take(flat_ids))
        ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
        chunks = np.split(data, offsets[ends])[:-1]
        texts = [
            str(chunk, "utf-8", "replace").removeprefix(self._prefix)
            for chunk in chunks
        ]
        return pa.array(texts, pa.string())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        sort_order = pc.sort_indices(words)
        ids, offsets, piece_to_id = [], [0], self._ids.get
        for pieces in self._search.segment(
            words.take(sort_order).to_numpy(zero_copy_only=False)
        ):
            piece_ids = list(map(piece_to_id, pieces))
            ids += self._spell_unknown(pieces) if None in piece_ids else piece_ids
            offsets.append(len(ids))
        sorted_word_ids = pa.ListArray.from_arrays(
            offsets, pa.array(ids, TOKEN_IDS_TYPE.value_type)
        )
        return sorted_word_ids.take(np.argsort(sort_order))

    def _spell_unknown(self, pieces: list[str]) -> Iterator[int]:
        """Yield piece ids; an unknown run uses byte fallback if available, else one unknown id."""
        for is_known, run in groupby(pieces, self._ids.__contains__):
            if is_known:
                yield from map(self._ids.get, run)
            elif self._byte_ids:
                yield from map(self._byte_ids.get, "".join(run).encode())
            else:
                yield self._unknown
