"""Best-fit bin packing of a bounded number of document chunks, or bins of chunks, within a single task."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

BYTES_PER_TOKEN = 4


class DocumentChunk(NamedTuple):
    """A slice of a document: its zero-based chunk `number`, `start` offset, and token ids as little-endian uint32."""

    doc_id: int | None
    number: int
    start: int
    length: int
    ids: memoryview


@dataclass
class Bin:
    """A group of chunks packed together, with their total token count. May hold a single chunk."""

    filled: int
    pieces: list[DocumentChunk]

    @classmethod
    def of(cls, chunk: DocumentChunk) -> Bin:
        return cls(chunk.length, [chunk])


def split_document(
    doc_id: int | None, ids: memoryview, capacity: int
) -> Iterator[DocumentChunk]:
    """Split a document into chunks of at most `capacity` tokens. The first chunk takes the remainder."""
    length = len(ids) // BYTES_PER_TOKEN
    bounds = [0, *range(length % capacity or capacity, length + 1, capacity)]
    for chunk_index, (start, end) in enumerate(pairwise(bounds)):
        yield DocumentChunk(
            doc_id,
            chunk_index,
            start,
            end - start,
            ids[start * BYTES_PER_TOKEN : end * BYTES_PER_TOKEN],
        )


def best_fit_decreasing(items: Iterable[Bin], capacity: int) -> list[Bin]:
    """Pack items in decreasing size order, each into the fullest bin that fits it, or a new bin if none does."""
    bins: list[Bin] = []
    free_space: list[tuple[int, int]] = []
    for item in sorted(items, key=lambda item: -item.filled):
        position = bisect_left(free_space, (item.filled, 0))
        if position < len(free_space):
            _, bin_index = free_space.pop(position)
        else:
            bin_index = len(bins)
            bins.append(Bin(0, []))
        target_bin = bins[bin_index]
        target_bin.filled += item.filled
        target_bin.pieces += item.pieces
        if target_bin.filled < capacity:
            insort(free_space, (capacity - target_bin.filled, bin_index))
    return bins


def merge_underfull_bins(
    underfull_bins: list[Bin], capacity: int, min_fill: int
) -> list[Bin]:
    """Merge underfull bins by best-fit packing them as items. Never increases the number of bins.

    Two bins that are more than half full cannot be merged, so bins that remain underfull are unpacked and their
    chunks repacked, unless that would need more bins.
    """
    merged_bins = best_fit_decreasing(underfull_bins, capacity)
    closed_bins = [bin_ for bin_ in merged_bins if bin_.filled >= min_fill]
    open_bins = [bin_ for bin_ in merged_bins if bin_.filled < min_fill]
    repacked_bins = best_fit_decreasing(
        (Bin.of(chunk) for bin_ in open_bins for chunk in bin_.pieces), capacity
    )
    return closed_bins + min(repacked_bins, open_bins, key=len)
