"""Encode and decode a matrix in NPY format. Values are read as float64; nothing is unpickled.

A file may have trailing metadata, `METADATA_MARKER` followed by a JSON object, which NumPy ignores.
A float32 file is read only if its header contains `EXACT_MARKER`, a comment NumPy also ignores.
The marker indicates that no value was rounded, which cannot be assumed for files from other tools.
"""

import io
import json
import warnings
from typing import NamedTuple

import numpy as np
from numpy.lib import format as npy_format

# Maximum header size that NumPy accepts, including the magic string, version and length prefix.
HEADER_BYTES = 10_012
STATUS_VALID = "sound"
METADATA_MARKER = b"\nnotes:"
EXACT_MARKER = b"} # exact"


class NpyHeader(NamedTuple):
    """The shape, dtype and memory order declared by an NPY header, and the offset of the data."""

    n_rows: int
    dim: int
    dtype: np.dtype
    by_columns: bool
    data_offset: int


class InspectionResult(NamedTuple):
    """A shard's validation status, and its declared shape if the header is readable."""

    status: str
    found_rows: int | None = None
    found_dim: int | None = None


def encode(
    matrix: np.ndarray, metadata: dict | None = None, *, compact: bool = False
) -> bytes:
    """Serialize a matrix to NPY bytes. With `compact`, downcast to float32 if that is lossless."""
    buffer = io.BytesIO()
    should_downcast = compact and _fits_single_precision(matrix)
    values = np.ascontiguousarray(matrix, "<f4" if should_downcast else None)
    np.save(buffer, values, allow_pickle=False)
    if metadata:
        buffer.write(METADATA_MARKER + json.dumps(metadata).encode())
    if should_downcast:
        # The marker overwrites padding spaces that NumPy adds to every header.
        return buffer.getvalue().replace(b"}".ljust(len(EXACT_MARKER)), EXACT_MARKER, 1)
    return buffer.getvalue()


def read_metadata(content: bytes | None) -> dict:
    """Return the metadata written by `encode`, or an empty dict if there is none."""
    header = _read_header(content) if content and content.endswith(b"}") else None
    if header is None:
        return {}
    trailer = content[
        header.data_offset + header.n_rows * header.dim * header.dtype.itemsize :
    ]
    return (
        json.loads(trailer[len(METADATA_MARKER) :])
        if trailer.startswith(METADATA_MARKER)
        else {}
    )


def examine(
    head: bytes | None, n_bytes: int | None, n_rows: int, dim: int
) -> InspectionResult:
    """Validate a file against the expected shape, using its size and first `HEADER_BYTES`."""
    if head is None:
        return InspectionResult("missing")
    if n_bytes == 0:
        return InspectionResult("empty")
    header = _read_header(head)
    if header is None:
        return InspectionResult("unreadable")
    return InspectionResult(
        _get_shard_status(header, n_bytes, n_rows, dim), header.n_rows, header.dim
    )


def decode(content: bytes | None, n_rows: int, dim: int) -> np.ndarray | None:
    """Deserialize an `n_rows` by `dim` matrix, or return None if the file is missing or invalid."""
    header = _read_header(content) if content else None
    if (
        header is None
        or _get_shard_status(header, len(content), n_rows, dim) != STATUS_VALID
    ):
        return None
    values = np.frombuffer(content, header.dtype, n_rows * dim, header.data_offset)
    matrix = values.reshape((n_rows, dim), order="F" if header.by_columns else "C")
    return np.require(matrix, np.float64, ["C_CONTIGUOUS", "ALIGNED"])


def _fits_single_precision(matrix: np.ndarray) -> bool:
    with np.errstate(over="ignore"):
        return np.array_equal(matrix.astype(np.float32), matrix)


def _get_shard_status(header: NpyHeader, n_bytes: int, n_rows: int, dim: int) -> str:
    if (
        n_bytes - header.data_offset
        < header.n_rows * header.dim * header.dtype.itemsize
    ):
        return "truncated"
    if header.dim != dim:
        return "wrong_dimension"
    return STATUS_VALID if header.n_rows == n_rows else "wrong_count"


def _read_header(content: bytes) -> NpyHeader | None:
    """Return the header if it is complete and declares a 2-D float64 or lossless float32 array."""
    readers = {
        (1, 0): npy_format.read_array_header_1_0,
        (2, 0): npy_format.read_array_header_2_0,
        (3, 0): npy_format.read_array_header_2_0,
    }
    stream = io.BytesIO(content[:HEADER_BYTES])
    try:
        with warnings.catch_warnings():
            warnings.simplefilter("ignore")
            shape, fortran_order, dtype = readers[npy_format.read_magic(stream)](stream)
    except Exception:
        # NumPy's parser raises many unrelated exception types on corrupt input.
        return None
    is_matrix = len(shape) == 2 and all(0 <= length < 2**63 for length in shape)
    is_exact = dtype.str == "<f4" and EXACT_MARKER in content[: stream.tell()]
    if not is_matrix or not (is_exact or dtype.str in ("<f8", ">f8")):
        return None
    return NpyHeader(int(shape[0]), int(shape[1]), dtype, fortran_order, stream.tell())
