"""Vectorized word tokenization and shingling of text batches, with no per-word Python loop."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from embedmill.batches import extend_schema, build_list_array
from embedmill.llm.arrays import lengths_to_offsets, splitmix64, concat_ranges

# Intermediate arrays use about 30 times as much memory as the input text.
BATCH_BYTES = 2 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SPACE, DIGIT, UPPER, LOWER, SYMBOL = b" 0Aa~"
LEADING_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
SHINGLE_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def sanitized_text() -> Column:
    """Return the `text` column, replacing nulls with "" and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size unless it is already configured, and return `df`.

    Spark defaults to 64 MiB, and each task holds several off-heap copies of a batch.
    """
    if df.sparkSession.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(ARROW_BATCH_BYTES_CONF, 3 * BATCH_BYTES)
    return df


def split_text_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = BATCH_BYTES, n_rows: int = 8192
) -> Iterator[pa.RecordBatch]:
    """Split batches to about `n_bytes` of `text` and at most `n_rows` rows; texts stay intact."""
    for batch in filter(len, batches):
        row_sizes = np.maximum(
            pc.binary_length(batch["text"]).to_numpy(), n_bytes // n_rows
        )
        split_points = np.flatnonzero(
            np.diff(lengths_to_offsets(row_sizes)[:-1] // n_bytes, prepend=-1)
        )
        yield from (
            batch[start:end] for start, end in pairwise([*split_points, len(batch)])
        )
        pa.default_memory_pool().release_unused()


def map_texts(
    docs_df: DataFrame,
    batch_fn: Callable[[pa.StringArray], Sequence[Sequence]],
    added_schema: str,
    *,
    keep: Sequence[str] = ("doc_id",),
    **batch_limits: int,
) -> DataFrame:
    """Apply `batch_fn` to `sanitized_text`; return the `keep` and then `added_schema` columns."""
    schema = extend_schema(docs_df.select(*keep), added_schema)
    arrow_types = [
        to_arrow_type(field.dataType) for field in schema.fields[len(keep) :]
    ]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, **batch_limits):
            added_columns = [
                pa.array(values, arrow_type)
                for values, arrow_type in zip(batch_fn(batch["text"]), arrow_types)
            ]
            yield pa.record_batch(
                batch.columns[:-1] + added_columns, names=schema.names
            )

    return (
        limit_arrow_batch_size(docs_df)
        .select(*keep, sanitized_text())
        .mapInArrow(map_batches, schema)
    )


def make_text_udf(
    batch_fn: Callable[[pa.StringArray], np.ndarray], return_type: str
) -> Callable:
    """Wrap `batch_fn` in an Arrow UDF that calls it on size-limited batches of texts."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        batches = split_text_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate([batch_fn(batch["text"]) for batch in batches]), arrow_type
        )

    return text_udf


def filter_texts(
    docs_df: DataFrame, predicate: Callable[[pa.StringArray], np.ndarray]
) -> DataFrame:
    """Filter rows by `predicate` on `sanitized_text`, keeping all columns, without a shuffle."""
    return limit_arrow_batch_size(docs_df).where(
        make_text_udf(predicate, "boolean")(sanitized_text())
    )


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType
) -> pa.Array:
    """Invert `to_flat_bytes` without copying; `arrow_type` must be large string or large binary."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def to_space_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `to_flat_bytes`, but append a space to each text so that no word spans two texts."""
    empty, space = pa.array(["", " "], texts.type)
    return to_flat_bytes(pc.binary_join_element_wise(texts, empty, space))


def classify_characters(data: np.ndarray) -> np.ndarray:
    """Return the character class of each UTF-8 byte; ASCII punctuation maps to itself."""
    ascii_classes = bytes(_classify_character(chr(code)) for code in range(128)).ljust(
        256
    )
    char_classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    lead_indices = non_ascii_indices[data[non_ascii_indices] >= 0xC0]
    widths = 2 + (data[lead_indices] >= 0xE0) + (data[lead_indices] >= 0xF0)
    codes, inverse = np.unique(
        _read_leading_bytes(data, lead_indices, widths), return_inverse=True
    )
    code_classes = [
        _classify_character(code.tobytes().rstrip(b"\0").decode()) for code in codes
    ]
    char_classes[non_ascii_indices] = np.repeat(
        np.array(code_classes, np.uint8)[inverse], widths
    )
    return char_classes


def find_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, lengths and per-text counts of the runs of true values in `mask`.

    `mask` and `offsets` must refer to the output of `to_space_terminated_bytes`.
    """
    edges = np.flatnonzero(np.diff(mask, prepend=False))
    starts = edges[::2].copy()
    return starts, edges[1::2] - starts, np.diff(np.searchsorted(starts, offsets))


def hash_runs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of the full contents of each run."""
    hashes = splitmix64(_read_leading_bytes(data, starts, lengths)) + lengths.astype(
        np.uint64
    )
    long_runs = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_runs] - 1) // 8
    run_indices = np.repeat(long_runs, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
    chunks = _read_leading_bytes(
        data, starts[run_indices] + chunk_offsets, lengths[run_indices] - chunk_offsets
    )
    np.add.at(
        hashes,
        run_indices,
        splitmix64(splitmix64(chunks) + chunk_offsets.astype(np.uint64)),
    )
    return splitmix64(hashes)


def tokenize_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercase alphanumeric words."""
    data, offsets = to_space_terminated_bytes(pc.utf8_lower(texts))
    char_classes = classify_characters(data)
    is_alnum = (
        (char_classes == LOWER) | (char_classes == UPPER) | (char_classes == DIGIT)
    )
    _, lengths, word_counts = find_runs(is_alnum, offsets)
    return build_list_array(
        from_flat_bytes(data[is_alnum], lengths_to_offsets(lengths), pa.large_string()),
        word_counts,
    )


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, concatenated, and their counts.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    `shingle_size` words yields one shingle of all its words, and a text with no words yields none.
    """
    data, offsets = to_space_terminated_bytes(pc.ascii_lower(texts))
    starts, lengths, word_counts = find_runs(
        (data != SPACE) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    # Zero-pad each text so that short texts still fill one shingle.
    padded_offsets = lengths_to_offsets(word_counts + shingle_size)
    word_hashes = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    word_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = hash_runs(
        data, starts, lengths
    )
    window_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(shingle_size):
        window_hashes *= SHINGLE_HASH_MULTIPLIER
        window_hashes += word_hashes[shift : shift + len(window_hashes)]
    n_windows = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    shingles = splitmix64(window_hashes[concat_ranges(padded_offsets[:-1], n_windows)])

    shingle_offsets = lengths_to_offsets(n_windows)
    for start, end in pairwise(shingle_offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[shingle_offsets] = True
    distinct_indices = np.flatnonzero(is_first_occurrence[:-1])
    return shingles[distinct_indices], np.diff(
        np.searchsorted(distinct_indices, shingle_offsets)
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return UPPER if category in ("Lu", "Lt") else LOWER
    if category[0] == "N":
        return DIGIT
    if character.isspace():
        return SPACE
    return ord(character) if character.isascii() else SYMBOL


def _read_leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to eight bytes at each start offset as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return uint64_view[starts] & LEADING_BYTE_MASKS[np.minimum(lengths, 8)]
