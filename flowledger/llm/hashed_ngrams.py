"""Vectorized feature hashing of word n-grams into a fixed number of buckets, using CRC-32."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowledger.errors import UsageError
from flowledger.llm.arrays import lengths_to_offsets
from flowledger.llm.words import to_space_delimited_bytes

# Features of this length or more are rare, so they are hashed individually.
MAX_VECTORISED_BYTES = 64
_UINT32_MASK = 0xFFFFFFFF
# CRC-32 lookup table: the result of feeding each byte value into a zeroed register.
_CRC32_TABLE = np.array(
    [zlib.crc32(bytes([byte]), _UINT32_MASK) ^ _UINT32_MASK for byte in range(256)],
    np.uint32,
)


def crc32_of_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the CRC-32 of each byte span, one byte per step. Sorting by length keeps the active spans contiguous."""
    lengths = np.minimum(ends - starts, MAX_VECTORISED_BYTES).astype(np.uint8)
    order = np.argsort(lengths, kind="stable")
    sorted_starts = starts[order]
    registers = np.full(len(starts), _UINT32_MASK, np.uint32)
    for step, num_finished in enumerate(np.cumsum(np.bincount(lengths))[:-1]):
        active = registers[num_finished:]
        table_indices = active.astype(np.uint8) ^ data[step:].take(
            sorted_starts[num_finished:]
        )
        active >>= 8
        active ^= _CRC32_TABLE.take(table_indices)
    checksums = np.empty_like(registers)
    checksums[order] = ~registers
    for span in np.flatnonzero(lengths == MAX_VECTORISED_BYTES):
        checksums[span] = zlib.crc32(data[starts[span] : ends[span]])
    return checksums


@dataclass(frozen=True)
class WordBuffer:
    """Space-terminated words in `data`, so every n-gram is a contiguous span. `offsets` delimits each text's words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBuffer:
        """Tokenize ASCII-lowercased texts into runs of digits, letters and non-ASCII bytes. Null text has no words."""
        data, offsets = to_space_delimited_bytes(pc.ascii_lower(texts))
        word_mask = (
            (data - np.uint8(ord("a")) < 26)
            | (data - np.uint8(ord("0")) < 10)
            | (data > 127)
        )
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = boundaries[::2]
        ends = boundaries[1::2]
        delimited = data.copy()
        delimited[ends], word_mask[ends] = ord(" "), True
        word_offsets = lengths_to_offsets(ends - starts + 1)
        return cls(
            delimited[word_mask],
            word_offsets[:-1],
            word_offsets[1:] - 1,
            np.searchsorted(starts, offsets),
        )


@dataclass(frozen=True)
class NgramHasher:
    """Hashes every n-gram of `shortest` to `longest` words into one of `buckets` buckets, using CRC-32."""

    shortest: int = 1
    longest: int = 1
    buckets: int = 10_000

    def __post_init__(self):
        if not 1 <= self.shortest <= self.longest or self.buckets < 1:
            raise UsageError(
                "n-grams have at least one word, and need at least one bucket"
            )

    def buckets_of(self, words: WordBuffer) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the bucket of every n-gram (including repeats) and the per-text offsets."""
        for length in range(self.shortest, self.longest + 1):
            counts = np.maximum(np.diff(words.offsets) - length + 1, 0)
            offsets = lengths_to_offsets(counts)
            first_words = np.arange(offsets[-1]) + np.repeat(
                words.offsets[:-1] - offsets[:-1], counts
            )
            checksums = crc32_of_spans(
                words.data,
                words.starts[first_words],
                words.ends[first_words + length - 1],
            )
            yield checksums % self.buckets, offsets
