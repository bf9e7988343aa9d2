"""Vectorized 64-bit hashing of words and word shingles over batches of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from flowledger.llm.arrays import flatten_bytes, lengths_to_offsets, run_start_mask

# Longer words are rare, so they are hashed individually.
VECTORISED_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects all output bits."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def to_space_delimited_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten texts with `flatten_bytes`, appending a space to each so that words never span two texts."""
    return flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()).fill_null(b""), b"", b" ")
    )


def is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (tab through carriage return, and space)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def hash_tokens(
    data: np.ndarray,
    offsets: np.ndarray,
    word_mask: np.ndarray,
    prefix_bytes: int | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word in the output of `to_space_delimited_bytes`, and return the hashes and per-text offsets.

    A word is a run of bytes selected by `word_mask`. If `prefix_bytes` is set, only that many leading bytes of
    each word are hashed.
    """
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = boundaries[::2].copy()
    lengths = np.clip(boundaries[1::2] - boundaries[::2], 0, prefix_bytes)
    uint64_windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    chunks = uint64_windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    hashes = mix64(lengths.view(np.uint64) * _GOLDEN ^ chunks)
    pending_indices = np.flatnonzero(lengths > 8)
    for byte_offset in range(8, VECTORISED_WORD_BYTES, 8):
        remaining_bytes = lengths[pending_indices] - byte_offset
        chunks = uint64_windows[
            starts[pending_indices] + byte_offset
        ] & _LOW_BYTE_MASKS.take(remaining_bytes, mode="clip")
        hashes[pending_indices] = mix64(hashes[pending_indices] ^ chunks)
        pending_indices = pending_indices[remaining_bytes > 8]
    for i in pending_indices:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes, np.searchsorted(starts, offsets)


def sort_rows(values: np.ndarray, offsets: np.ndarray) -> None:
    """Sort each row in place."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct `width`-word shingles as hashes in ascending order, and the per-text offsets.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than `width`
    words produces a single shingle of all its words, and a text with no words produces none.
    """
    data, offsets = to_space_delimited_bytes(pc.ascii_lower(texts))
    word_hashes, offsets = hash_tokens(data, offsets, is_non_whitespace(data))
    word_counts = np.diff(offsets)
    # Zero-pad each text so that short texts still fill a shingle and no shingle spans two texts.
    padded_hashes = np.insert(word_hashes, np.repeat(offsets[1:], width), 0)
    shingles = padded_hashes.copy()
    for shift in range(1, width):
        shingles *= _GOLDEN
        shingles[:-shift] += padded_hashes[shift:]
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    run_lengths = np.column_stack(
        [shingle_counts, word_counts + width - shingle_counts]
    ).ravel()
    shingles = mix64(
        shingles[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    )
    offsets = lengths_to_offsets(shingle_counts)
    sort_rows(shingles, offsets)
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][shingle_counts > 0]] = True
    return shingles[distinct_mask], offsets - np.searchsorted(
        np.flatnonzero(~distinct_mask), offsets
    )
