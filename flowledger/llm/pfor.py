"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski, Héman, Nes and Boncz, 2006).

Each block stores its values as residuals from the block minimum, bit-packed at a width that fits a chosen percentile
of them. The rest are exceptions, whose high bits are patched in from an exception list. The layout is little-endian:

    base uint32, width uint8, exceptions uint8, high_bytes uint8
    the low `width` bits of each of the 256 values
    per exception: its position uint8, and its high bits in `high_bytes` bytes
"""

from __future__ import annotations

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from flowledger.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    unique_counts,
)

BLOCK_SIZE = 256
HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _packed_size_bytes(widths: np.ndarray) -> np.ndarray:
    return widths.astype(np.int64) * (BLOCK_SIZE // 8)


def _locate_exceptions(
    headers: np.ndarray, block_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and byte offset of each exception entry."""
    exception_offsets = lengths_to_offsets(headers["exceptions"])
    block_indices = offsets_to_row_indices(exception_offsets)
    list_starts = (
        block_starts + HEADER_DTYPE.itemsize + _packed_size_bytes(headers["width"])
    )
    return block_indices, list_starts[block_indices] + (
        np.arange(len(block_indices)) - exception_offsets[block_indices]
    ) * (1 + headers["high_bytes"][block_indices])


def pack_blocks(values: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Encode a non-empty array and return its bytes and block sizes. The last block is padded with its last value."""
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    headers = np.empty(len(blocks), HEADER_DTYPE)
    headers["base"] = blocks.min(axis=1)
    residuals = blocks - headers["base"][:, None]
    percentile_index = max(math.ceil(percentile / 100 * BLOCK_SIZE) - 1, 0)
    headers["width"] = _bit_length(
        np.partition(residuals, percentile_index, axis=1)[:, percentile_index]
    )
    high_bits = residuals >> headers["width"][:, None].astype(np.uint32)
    headers["exceptions"] = np.count_nonzero(high_bits, axis=1)
    headers["high_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    exception_bytes = headers["exceptions"].astype(np.int64) * (
        1 + headers["high_bytes"]
    )
    block_offsets = lengths_to_offsets(
        HEADER_DTYPE.itemsize + _packed_size_bytes(headers["width"]) + exception_bytes
    )
    data = np.empty(block_offsets[-1], np.uint8)
    block_starts = block_offsets[:-1]
    sliding_window_view(data, HEADER_DTYPE.itemsize, writeable=True)[block_starts] = (
        headers.view(np.uint8).reshape(len(blocks), -1)
    )
    for width in unique_counts(headers["width"][headers["width"] > 0])[0].tolist():
        width_mask = headers["width"] == width
        packed = _pack_bits(residuals[width_mask], width)
        sliding_window_view(data, packed.shape[1], writeable=True)[
            block_starts[width_mask] + HEADER_DTYPE.itemsize
        ] = packed
    (block_indices, entry_offsets), exception_indices = _locate_exceptions(
        headers, block_starts
    ), np.flatnonzero(high_bits)
    data[entry_offsets] = exception_indices % BLOCK_SIZE
    for byte in range(headers["high_bytes"].max()):
        has_byte = headers["high_bytes"][block_indices] > byte
        data[entry_offsets[has_byte] + 1 + byte] = (
            high_bits.ravel()[exception_indices[has_byte]] >> 8 * byte & 0xFF
        )
    return data, np.diff(block_offsets)


def unpack_blocks(data: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the given byte offsets. At least one offset is required."""
    headers = sliding_window_view(data, HEADER_DTYPE.itemsize)[block_starts].view(
        HEADER_DTYPE
    )[:, 0]
    residuals = np.zeros((len(block_starts), BLOCK_SIZE), np.uint32)
    for width in unique_counts(headers["width"][headers["width"] > 0])[0].tolist():
        width_mask = headers["width"] == width
        packed = sliding_window_view(data, width * BLOCK_SIZE // 8)[
            block_starts[width_mask] + HEADER_DTYPE.itemsize
        ]
        residuals[width_mask] = _unpack_bits(packed, width)
    block_indices, entry_offsets = _locate_exceptions(headers, block_starts)
    high_bits = np.zeros(len(block_indices), np.uint32)
    for byte in range(headers["high_bytes"].max()):
        has_byte = headers["high_bytes"][block_indices] > byte
        high_bits[has_byte] |= (
            data[entry_offsets[has_byte] + 1 + byte].astype(np.uint32) << 8 * byte
        )
    residuals[block_indices, data[entry_offsets]] |= (
        high_bits << headers["width"][block_indices]
    )
    return (residuals + headers["base"][:, None]).ravel()


def _pack_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack blocks. Every 32 values fill exactly `width` words, so each of the 32 lanes has a constant shift."""
    lanes = np.ascontiguousarray(blocks.reshape(-1, 32).T) & np.uint32(2**width - 1)
    words = np.zeros((width, lanes.shape[1]), "<u4")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * width, 32)
        words[word] |= values << shift
        if shift + width > 32:
            words[word + 1] |= values >> (32 - shift)
    return np.ascontiguousarray(words.T).view(np.uint8).reshape(len(blocks), -1)


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.view("<u4").reshape(-1, width).T)
    lanes = np.empty((32, words.shape[1]), np.uint32)
    for lane in range(32):
        word, shift = divmod(lane * width, 32)
        lanes[lane] = words[word] >> shift
        if shift + width > 32:
            lanes[lane] |= words[word + 1] << (32 - shift)
    return (lanes & np.uint32(2**width - 1)).T.reshape(len(packed), BLOCK_SIZE)
