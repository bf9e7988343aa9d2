"""Earliest-deadline-first scheduling of weighted sources, split into slot ranges that can be computed in parallel.

For a source with weight w out of a total W, block j has release time floor(jW/w) and deadline ceil((j+1)W/w). Each
slot is assigned to the released block with the earliest deadline, with ties broken by the lowest source index. No
deadline is missed, so after t slots a source has either been allocated floor(tw/W) blocks or is *ahead* by one
(Baruah, Cohen, Plaxton and Varvel, 1996).

The set of sources that are ahead is therefore the only state a range needs from earlier slots. A source can only get
ahead in a *spare* slot, one where no block due within the range is pending. Each range finds its few spare slots
independently. A short sequential pass over them then computes every range's initial state, so the concatenated
ranges match the serial schedule exactly.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence

import numpy as np


class PfairScheduler:
    """Infinite proportionate-fair schedule for sources with positive weights, identified by their index."""

    def __init__(self, weights: Sequence[int]):
        self.weights = weights
        self.frame = sum(weights)

    def release(self, source: int, block: int) -> int:
        return block * self.frame // self.weights[source]

    def deadline(self, source: int, block: int) -> int:
        return -(-(block + 1) * self.frame // self.weights[source])

    def _due_by(self, slot: int) -> list[int]:
        """Return the number of blocks each source must have been allocated before `slot`."""
        return [weight * slot // self.frame for weight in self.weights]

    def spare_slots(self, slots: range) -> list[int]:
        """Return the slots not used by blocks that are both released and due within the range (at most two per source)."""
        release_offsets = (
            self.release(source, block) - slots.start
            for source, due_at_stop in enumerate(self._due_by(slots.stop))
            for block in range(
                -(-self.weights[source] * slots.start // self.frame), due_at_stop
            )
        )
        cumulative_releases = np.cumsum(
            np.bincount(np.fromiter(release_offsets, np.int64), minlength=len(slots))
        )
        cumulative_spare = np.maximum.accumulate(
            np.maximum(np.arange(1, len(slots) + 1) - cumulative_releases, 0)
        )
        return (
            np.flatnonzero(np.diff(cumulative_spare, prepend=0)) + slots.start
        ).tolist()

    def ahead_after(
        self, slots: range, ahead_sources: Collection[int], spare_slots: Sequence[int]
    ) -> set[int]:
        """Return the sources ahead at the end of a range, given those ahead at its start and its spare slots."""
        ahead_at_stop, backlog, candidates = set(), 0, []
        for source, (due_at_start, due_at_stop) in enumerate(
            zip(self._due_by(slots.start), self._due_by(slots.stop))
        ):
            if source in ahead_sources and due_at_start == due_at_stop:
                ahead_at_stop.add(source)
                continue
            backlog += (
                source not in ahead_sources
                and due_at_start < due_at_stop
                and self.release(source, due_at_start) < slots.start
            )
            candidates.append(
                (
                    self.release(source, due_at_stop),
                    self.deadline(source, due_at_stop),
                    source,
                )
            )
        candidates.sort(reverse=True)
        ready_queue: list[tuple[int, int]] = []
        # The backlog of blocks released before this range consumes its first spare slots.
        for slot in spare_slots[backlog:]:
            while candidates and candidates[-1][0] <= slot:
                heapq.heappush(ready_queue, candidates.pop()[1:])
            ahead_at_stop.add(heapq.heappop(ready_queue)[1])
        return ahead_at_stop

    def turns(
        self, slots: range, ahead_sources: Collection[int] = ()
    ) -> Iterator[tuple[int, int]]:
        """Yield the (source, block index) assigned to each slot in the range."""
        ready_queue = []
        releases_by_slot = defaultdict(list)
        for source, due_at_start in enumerate(self._due_by(slots.start)):
            block = due_at_start + (source in ahead_sources)
            releases_by_slot[max(self.release(source, block), slots.start)].append(
                (source, block)
            )
        for slot in slots:
            for source, block in releases_by_slot.pop(slot, ()):
                heapq.heappush(
                    ready_queue, (self.deadline(source, block), source, block)
                )
            _, source, block = heapq.heappop(ready_queue)
            yield source, block
            releases_by_slot[max(self.release(source, block + 1), slot + 1)].append(
                (source, block + 1)
            )
