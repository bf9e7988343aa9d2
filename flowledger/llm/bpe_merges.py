"""Apply BPE merge rules and compute the lookahead needed before a token is final."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from flowledger.errors import UsageError
from flowledger.llm.arrays import lengths_to_offsets, offsets_to_row_indices

NO_MERGE = np.iinfo(np.uint32).max


class MergeRules:
    """BPE merge rules as (left id, right id, merged id) in priority order. `token_bytes` is indexed by token id."""

    def __init__(
        self, rules: Sequence[tuple[int, int, int]], token_bytes: Sequence[bytes]
    ):
        left, right, self._merged = np.array(rules, np.int64).reshape(-1, 3).T
        creation_rank = np.full(len(token_bytes), -1)
        creation_rank[self._merged] = np.arange(len(rules))
        self._pairs = pd.Index(left << 32 | right)
        if (
            not self._pairs.is_unique
            or (
                np.maximum(creation_rank[left], creation_rank[right])
                >= np.arange(len(rules))
            ).any()
        ):
            raise UsageError(
                "streaming needs a merge list in which each rule joins tokens that earlier rules made"
            )
        self._lengths = np.array([len(token) for token in token_bytes])
        self.lookahead = compute_lookahead_bytes(
            [
                (token_bytes[left_id], token_bytes[right_id])
                for left_id, right_id, _ in rules
            ]
        )
        # A window of this length always starts with a token that further input cannot change.
        self.span = 2 * (self.lookahead + int(self._lengths.max()))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.uint32
        )

    def merge_words(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge a batch of complete words, given as byte token ids, and return their tokens and offsets.

        The loop is vectorized across words. Each iteration applies every word's highest-priority rule from left
        to right, and removes words with no applicable rule from the working set.
        """
        symbols, positions, lengths = (
            symbols.copy(),
            np.arange(len(symbols), dtype=np.int32),
            np.diff(offsets),
        )
        tokens = np.full(len(symbols), -1, np.int32)
        lengths = lengths[lengths > 0]
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(symbols):
            bounds = lengths_to_offsets(lengths)
            ranks[bounds[1:] - 1] = NO_MERGE
            min_rank = np.minimum.reduceat(ranks, bounds[:-1])
            min_rank_per_symbol = np.repeat(min_rank, lengths)
            active = min_rank_per_symbol != NO_MERGE
            finished = np.flatnonzero(~active)
            tokens[positions[finished]] = symbols[finished]
            merge_indices = _drop_overlapping_merges(
                np.flatnonzero((ranks == min_rank_per_symbol) & active)
            )
            symbols[merge_indices] = self._merged[ranks[merge_indices]]
            active[merge_indices + 1] = False
            lengths = (lengths - np.diff(np.searchsorted(merge_indices, bounds)))[
                min_rank != NO_MERGE
            ]
            active = np.flatnonzero(active)
            symbols = symbols[active]
            positions = positions[active]
            ranks = ranks[active]
            merge_indices = np.searchsorted(active, merge_indices)
            changed = np.concatenate([merge_indices - 1, merge_indices])
            ranks[changed] = self._ranks(
                symbols[changed], symbols.take(changed + 1, mode="wrap")
            )
        starts = np.flatnonzero(tokens >= 0)
        return tokens[starts], np.searchsorted(starts, offsets)

    def stable_tokens(self, symbols: np.ndarray) -> tuple[np.ndarray, int]:
        """Return a word's leading tokens that further input cannot change, and the number of symbols consumed.

        At most `span` symbols are left unconsumed.
        """
        token_chunks = [np.empty(0, np.int32)]
        consumed = 0
        while len(symbols) - consumed > self.span:
            window = symbols[consumed : consumed + 16 * self.span]
            tokens, _ = self.merge_words(window, np.array([0, len(window)]))
            token_chunks.append(
                tokens[
                    np.cumsum(self._lengths[tokens]) <= len(window) - self.lookahead - 1
                ]
            )
            consumed += int(self._lengths[token_chunks[-1]].sum())
        return np.concatenate(token_chunks), consumed


def _drop_overlapping_merges(merge_indices: np.ndarray) -> np.ndarray:
    """Keep every other match, starting with the first, where a rule matches at adjacent positions (as in `aaa`)."""
    is_adjacent = np.diff(merge_indices, prepend=-2) == 1
    if not is_adjacent.any():
        return merge_indices
    starts = np.flatnonzero(~is_adjacent)
    return merge_indices[
        (
            np.arange(len(merge_indices))
            - starts[offsets_to_row_indices(np.append(starts, len(merge_indices)))]
        )
        % 2
        == 0
    ]


def compute_lookahead_bytes(rules: Sequence[tuple[bytes, bytes]]) -> int:
    """Return an upper bound on the bytes that must follow a token before further input can no longer change it.

    New input changes a word's tokenization from the end. A change propagates left only when a rule merges an
    unaffected token with an affected one, and it moves by the length of the unaffected token. Propagating further
    requires a later rule whose right side starts with that token. The longest such chain of rules gives the bound
    (based on Berglund and van der Merwe, 2023).
    """
    lookahead_by_token: dict[bytes, int] = {}
    for left, right in rules:
        prefix_lookahead = max(
            lookahead_by_token.get(right[:length], 0)
            for length in range(1, len(right) + 1)
        )
        lookahead_by_token[left] = max(
            lookahead_by_token.get(left, 0), prefix_lookahead + len(left)
        )
    return max(lookahead_by_token.values(), default=0)
