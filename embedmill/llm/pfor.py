"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block of `BLOCK_SIZE` values is stored as its minimum plus the deltas from that minimum. Deltas
are bit-packed at the width needed for a given percentile, and the high bits of larger deltas are
stored as patches. Block layout (little-endian):

    minimum       4 bytes
    width         1 byte, in bits
    n_patches     1 byte
    patch_bytes   1 byte
    planes        `width` bit planes of 16 bytes; bit i of plane b is bit b of delta i
    patches       `n_patches` entries: position (1 byte), delta >> width (`patch_bytes` bytes)
"""

import math

import numpy as np

from embedmill.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

BLOCK_SIZE = 128
PLANE_BYTES = BLOCK_SIZE // 8
HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("n_patches", "u1"), ("patch_bytes", "u1")]
)


def pack_blocks(values: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and block sizes; a partial block is padded with the last value."""
    if not len(values):
        return np.empty(0, np.uint8), np.empty(0, np.int64)
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    headers = np.zeros(len(blocks), HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    deltas = blocks - headers["minimum"][:, None]
    sorted_deltas = np.sort(deltas, axis=1)
    widths = _bit_lengths(sorted_deltas[:, math.ceil(percentile * BLOCK_SIZE) - 1])
    max_packed = ((1 << widths) - 1).astype(np.uint32)
    block_indices, positions = np.divmod(
        np.flatnonzero(deltas > max_packed[:, None]), BLOCK_SIZE
    )
    headers["width"] = widths
    headers["n_patches"] = np.bincount(block_indices, minlength=len(blocks))
    headers["patch_bytes"] = (_bit_lengths(sorted_deltas[:, -1]) - widths + 7) // 8

    patch_sizes = 1 + headers["patch_bytes"].astype(np.int64)
    block_sizes = (
        HEADER_DTYPE.itemsize
        + widths * PLANE_BYTES
        + headers["n_patches"] * patch_sizes
    )
    data = np.zeros(block_sizes.sum(), np.uint8)
    block_starts = lengths_to_offsets(block_sizes)[:-1]
    _view_as_records(data, HEADER_DTYPE)[block_starts] = headers
    for bit in range(widths.max()):
        if bit % 8 == 0:
            delta_bytes = (deltas >> bit).astype(np.uint8)
        planes = np.packbits(delta_bytes & (1 << bit % 8), bitorder="little").view(
            f"V{PLANE_BYTES}"
        )
        has_plane = widths > bit
        _view_as_records(data, planes.dtype)[
            _plane_starts(block_starts, bit)[has_plane]
        ] = planes[has_plane]

    patch_starts = _patch_starts(headers, block_starts)
    patches = (
        deltas[block_indices, positions] >> widths[block_indices]
    ) << 8 | positions
    for byte_index in range(patch_sizes.max()):
        has_byte = patch_sizes[block_indices] > byte_index
        data[patch_starts[has_byte] + byte_index] = (
            patches[has_byte] >> 8 * byte_index
        ) & 0xFF
    return data, block_sizes


def unpack_blocks(data: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the byte offsets `block_starts` in `data`."""
    headers = _view_as_records(data, HEADER_DTYPE)[block_starts]
    widths = headers["width"].astype(np.int64)
    values = np.repeat(headers["minimum"], BLOCK_SIZE)
    for low_bit in range(0, widths.max(initial=0), 8):
        delta_bytes = np.zeros(len(values), np.uint8)
        for bit in reversed(range(low_bit, min(low_bit + 8, widths.max()))):
            planes = np.zeros(len(block_starts), f"V{PLANE_BYTES}")
            plane_starts = _plane_starts(block_starts, bit)[widths > bit]
            planes[widths > bit] = _view_as_records(data, planes.dtype)[plane_starts]
            delta_bytes += delta_bytes
            delta_bytes += np.unpackbits(planes.view(np.uint8), bitorder="little")
        values += delta_bytes * np.uint32(1 << low_bit)

    block_indices = parent_indices(headers["n_patches"])
    patch_starts = _patch_starts(headers, block_starts)
    patch_bytes = headers["patch_bytes"][block_indices]
    high_bits = np.zeros(len(block_indices), np.int64)
    for byte_index in range(patch_bytes.max(initial=0)):
        has_byte = patch_bytes > byte_index
        high_bits[has_byte] |= (
            data[patch_starts[has_byte] + 1 + byte_index].astype(np.int64)
            << 8 * byte_index
        )
    values[block_indices * BLOCK_SIZE + data[patch_starts]] += (
        high_bits << widths[block_indices]
    ).astype(np.uint32)
    return values


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)


def _view_as_records(data: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Return a strided view of `data` whose element i is the record at byte offset i."""
    return np.ndarray(max(0, len(data) - dtype.itemsize + 1), dtype, data, strides=(1,))


def _plane_starts(block_starts: np.ndarray, bit: np.ndarray | int) -> np.ndarray:
    return block_starts + HEADER_DTYPE.itemsize + bit * PLANE_BYTES


def _patch_starts(headers: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
    block_indices = parent_indices(headers["n_patches"])
    first_patch_starts = _plane_starts(block_starts, headers["width"].astype(np.int64))
    return first_patch_starts[block_indices] + concat_ranges(
        0, headers["n_patches"]
    ) * (1 + headers["patch_bytes"][block_indices])
