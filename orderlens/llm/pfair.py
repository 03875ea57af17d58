"""Compute any slot range of a Pfair schedule without simulating the preceding slots.

For a source with weight w, block k (zero-based) is released at slot floor(k/w) and is due before
ceil((k+1)/w). Each slot goes to the released block with the earliest deadline, with ties broken by
the lowest source index.

The *backlog*, the number of pending blocks at a slot, is determined by the release times alone.
Which blocks are pending depends on history only through the backlog's *troughs* (suffix minima):
if the backlog was b at some slot, at most b blocks released before it can still be pending.
Subject to those bounds, the pending blocks are the ones with the latest deadlines.
"""

import heapq
from collections.abc import Iterator, Sequence

import numpy as np

# (slot, backlog) pairs where the backlog is strictly lower than at every later slot seen so far.
Troughs = list[tuple[int, int]]


class PfairSchedule:
    """A Pfair schedule for sources weighted by arbitrarily large integer ``shares``."""

    def __init__(self, shares: Sequence[int]) -> None:
        self.shares, self.period = shares, sum(shares)

    def release(self, source: int, block: int) -> int:
        return block * self.period // self.shares[source]

    def deadline(self, source: int, block: int) -> int:
        return -(-(block + 1) * self.period // self.shares[source])

    def released_before(self, slot: int) -> list[int]:
        """Return the number of blocks released before ``slot`` for each source."""
        return [-(-slot * share // self.period) for share in self.shares]

    def troughs(self, start: int, end: int) -> Troughs:
        """Return the backlog troughs from ``start`` (exclusive) to ``end`` (inclusive)."""
        start_counts = self.released_before(start)
        end_counts = self.released_before(end)
        releases = [
            self.release(source, block) - start
            for source, blocks in enumerate(map(range, start_counts, end_counts))
            for block in blocks
        ]
        arrivals = np.bincount(np.array(releases, np.int64), minlength=end - start)
        backlogs = sum(start_counts) - start + np.cumsum(arrivals - 1)
        suffix_min = np.minimum.accumulate(backlogs[::-1])[::-1]
        indices = np.flatnonzero(np.append(backlogs[:-1] < suffix_min[1:], True))
        return list(
            zip((start + 1 + indices).tolist(), backlogs[indices].tolist(), strict=True)
        )

    def served_before(self, slot: int, troughs: Troughs) -> list[int]:
        """Count the blocks served per source before ``slot``, given all troughs up to that slot."""
        served = self.released_before(slot)
        trough_slots, remaining_backlog = np.array(troughs, np.int64).reshape(-1, 2).T
        deadlines = [
            (self.deadline(source, n - 1), source) for source, n in enumerate(served)
        ]
        for deadline, source in sorted(deadlines, reverse=True):
            after_release = trough_slots > self.release(source, served[source] - 1)
            if deadline > slot and remaining_backlog[after_release].all():
                remaining_backlog[after_release] -= 1
                served[source] -= 1
        return served

    def turns(self, served: Sequence[int], slots: range) -> Iterator[tuple[int, int]]:
        """Yield (source, block) for each slot, resuming from the per-source ``served`` counts."""
        release_queue = [(self.release(*task), *task) for task in enumerate(served)]
        heapq.heapify(release_queue)
        ready_queue = []
        for slot in slots:
            while release_queue and release_queue[0][0] <= slot:
                _, *task = heapq.heappop(release_queue)
                heapq.heappush(ready_queue, (self.deadline(*task), *task))
            _, source, block = heapq.heappop(ready_queue)
            heapq.heappush(
                release_queue, (self.release(source, block + 1), source, block + 1)
            )
            yield source, block


def followed_by(earlier: Troughs, later: Troughs) -> Troughs:
    """Merge the troughs of two consecutive slot ranges."""
    return [trough for trough in earlier if trough[1] < later[0][1]] + later
