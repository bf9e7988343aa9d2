"""Exact filters for a set-similarity join between two bounded cells of sets.

The filters follow PPJoin+ (Xiao, Wang, Lin and Yu, 2008). A set is represented by its size and sorted *tokens*:
integers that order all shingles in the corpus by ascending frequency. Shingles unique to one document sort first
and cannot match anything, so they count towards the size but are not stored.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import zstandard

from flowledger.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    run_start_mask,
    unique_counts,
)

SUFFIX_PARTITIONS = 4
WORDS_PER_BATCH = 2**18


def suffix_length(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the number of tokens after the prefix: one less than the minimum overlap with any similar set."""
    return -(-sizes * threshold.numerator // threshold.denominator) - 1


@dataclass(frozen=True)
class Cell:
    """A group of distinct sets, each with a stored token in its prefix. `copies` counts the documents per set."""

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray
    tokens: np.ndarray

    def pack(self) -> bytes:
        """Serialize and compress the cell. Near-duplicates share most of their tokens, so they compress well."""
        parts = [
            [len(self.ids)],
            self.ids,
            self.copies,
            self.sizes,
            np.diff(self.offsets),
            self.tokens,
        ]
        return zstandard.compress(np.concatenate(parts).astype("<i8").tobytes())

    @classmethod
    def unpack(cls, packed: bytes) -> Cell:
        values = np.frombuffer(zstandard.decompress(packed), "<i8")
        ids, copies, sizes, lengths, tokens = np.split(
            values[1:], values[0] * np.arange(1, 5)
        )
        return cls(ids, copies, sizes, lengths_to_offsets(lengths), tokens)

    def prefix_index(
        self, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each distinct prefix token, the size of the smallest set with it in its prefix, and its *reach*.

        The reach is the maximum size of a set that could match one in this cell if this were their first shared
        token. It combines the length and positional filters into a single bound.
        """
        rows = offsets_to_row_indices(self.offsets)
        remaining = self.offsets[1:][rows] - np.arange(len(rows))
        sizes = self.sizes[rows]
        prefix = np.flatnonzero(remaining > suffix_length(sizes, threshold))
        prefix = prefix[np.argsort(self.tokens[prefix])]
        tokens, sizes = self.tokens[prefix], sizes[prefix]
        max_match_sizes = (
            remaining[prefix]
            * (threshold.numerator + threshold.denominator)
            // threshold.numerator
            - sizes
        )
        starts = np.flatnonzero(run_start_mask(tokens))
        return (
            tokens[starts],
            np.minimum.reduceat(sizes, starts),
            np.maximum.reduceat(max_match_sizes, starts),
        )


class _RankedCell:
    """A cell with its tokens encoded as ranks in the combined vocabulary of the two cells being compared."""

    def __init__(self, cell: Cell, vocabulary: np.ndarray, threshold: Fraction):
        self.rows = offsets_to_row_indices(cell.offsets)
        self.ranks = np.searchsorted(vocabulary, cell.tokens)
        self.ends = cell.offsets[1:]
        self.prefix_ends = self.ends - suffix_length(cell.sizes, threshold)
        self.in_prefix = np.arange(len(self.rows)) < self.prefix_ends[self.rows]
        self.width = len(vocabulary)
        self._keys = self.rows * self.width + self.ranks

    def position_after(self, rows: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """For each (row, rank), return the position of the row's first higher-ranked token, or the row's end."""
        return np.searchsorted(self._keys, rows * self.width + ranks, "right")

    def bitsets(self, token_mask: np.ndarray, rank_to_bit: np.ndarray) -> np.ndarray:
        """Build one bitset per set from the tokens selected by `token_mask`."""
        bits = rank_to_bit[self.ranks[token_mask]]
        words = np.zeros((len(self.ends), rank_to_bit[-1] // 64 + 1), np.uint64)
        np.add.at(
            words.ravel(),
            self.rows[token_mask] * words.shape[1] + bits // 64,
            1 << (bits % 64).astype(np.uint64),
        )
        return words


def find_similar_pairs(
    left_cell: Cell, right_cell: Cell, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices in each cell of all pairs at or above the threshold. A cell may be compared with itself.

    Each filter runs only on the candidates that passed the previous one, and each remaining pair is verified once.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    length_mask = (
        np.minimum.outer(left_cell.sizes, right_cell.sizes) * denominator
        >= np.maximum.outer(left_cell.sizes, right_cell.sizes) * numerator
    )
    pairs = np.stack(
        np.nonzero(np.triu(length_mask, 1) if left_cell is right_cell else length_mask)
    )
    min_overlap = -(
        -(left_cell.sizes[pairs[0]] + right_cell.sizes[pairs[1]])
        * numerator
        // (numerator + denominator)
    )

    vocabulary, _ = unique_counts(np.concatenate([left_cell.tokens, right_cell.tokens]))
    left = _RankedCell(left_cell, vocabulary, threshold)
    right = _RankedCell(right_cell, vocabulary, threshold)
    prefix_overlap = _overlaps(left, right, pairs, prefixes_only=True)
    candidates = np.flatnonzero(prefix_overlap)
    for parts in (1, SUFFIX_PARTITIONS):
        candidates = candidates[
            prefix_overlap[candidates]
            + _suffix_overlap_bound(left, right, pairs[:, candidates], parts)
            >= min_overlap[candidates]
        ]
    candidates = candidates[
        _overlaps(left, right, pairs[:, candidates], prefixes_only=False)
        >= min_overlap[candidates]
    ]
    return pairs[0, candidates], pairs[1, candidates]


def _suffix_overlap_bound(
    left: _RankedCell, right: _RankedCell, pairs: np.ndarray, parts: int
) -> np.ndarray:
    """Return an upper bound on each pair's overlap after the prefix that ends first.

    Both suffixes are split at the same tokens, and each part's overlap is bounded by its shorter side. With
    one part this is the positional filter; with more it is the suffix filter.
    """
    left_rows, right_rows = pairs
    boundary_rank = np.minimum(
        left.ranks[left.prefix_ends[left_rows] - 1],
        right.ranks[right.prefix_ends[right_rows] - 1],
    )
    left_splits = [left.position_after(left_rows, boundary_rank)]
    right_splits = [right.position_after(right_rows, boundary_rank)]
    for part in range(1, parts):
        left_splits.append(
            left_splits[0] + (left.ends[left_rows] - left_splits[0]) * part // parts
        )
        right_splits.append(
            right.position_after(
                right_rows, np.maximum(left.ranks[left_splits[-1] - 1], boundary_rank)
            )
        )
    lengths = np.diff([*left_splits, left.ends[left_rows]], axis=0), np.diff(
        [*right_splits, right.ends[right_rows]], axis=0
    )
    return np.minimum(*lengths).sum(axis=0)


def _overlaps(
    left: _RankedCell, right: _RankedCell, pairs: np.ndarray, prefixes_only: bool
) -> np.ndarray:
    """Count the tokens shared by each pair."""
    sides = [(side, side.in_prefix | (not prefixes_only)) for side in (left, right)]
    in_both = np.logical_and(
        *(np.bincount(side.ranks[mask], minlength=side.width) for side, mask in sides)
    )
    rank_to_bit = np.cumsum(in_both)
    left_bits, right_bits = (
        side.bitsets(mask & in_both[side.ranks], rank_to_bit) for side, mask in sides
    )
    overlaps = np.empty(pairs.shape[1], np.int64)
    batch_size = max(WORDS_PER_BATCH // left_bits.shape[1], 1)
    for start in range(0, len(overlaps), batch_size):
        batch = pairs[:, start : start + batch_size]
        overlaps[start : start + batch_size] = np.bitwise_count(
            left_bits[batch[0]] & right_bits[batch[1]]
        ).sum(axis=1)
    return overlaps
