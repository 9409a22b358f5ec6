"""Heavy hitter detection in bounded memory (Misra and Gries, 1982), using mergeable summaries.

Summaries are merged by adding their counters and, if over capacity, subtracting the (capacity + 1)th
largest from all of them (Agarwal et al., 2012). Each decrement also applies to ``capacity`` other
keys, so in any merge order no key is undercounted by more than total_count / (capacity + 1).
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from leafledger.llm.batches import mark_run_starts

KEY_BITS = 24

# Each key and its count are packed into one 64-bit integer for sorting.
_COUNT_BITS = 63 - KEY_BITS


class MisraGriesSummary(NamedTuple):
    """Lower bounds on key counts (0 for absent keys), each undercounting by at most ``lost``."""

    keys: np.ndarray
    counts: np.ndarray
    lost: int = 0

    def may_reach(self, threshold: int) -> np.ndarray:
        """Return all keys that occur at least ``threshold`` times, possibly with false positives.

        The error bound ``lost`` must be less than ``threshold``.
        """
        if self.lost >= threshold:
            raise ValueError("The summary had too little capacity for this threshold")
        return self.keys[self.counts + self.lost >= threshold]


def required_capacity(total_count: int, threshold: int) -> int:
    """Return a capacity large enough to retain every key occurring at least ``threshold`` times."""
    return total_count // threshold + 1


def merge(summaries: Iterable[MisraGriesSummary], capacity: int) -> MisraGriesSummary:
    """Merge summaries into at most ``capacity`` counters. Exact counts are zero-error summaries."""
    keys, counts, errors = zip(*summaries)
    packed = np.sort(
        np.concatenate(keys).astype(np.int64) << _COUNT_BITS | np.concatenate(counts)
    )
    starts = np.flatnonzero(mark_run_starts(packed >> _COUNT_BITS))
    keys = packed[starts] >> _COUNT_BITS
    counts = np.add.reduceat(packed & (1 << _COUNT_BITS) - 1, starts)
    cutoff = (
        int(np.partition(counts, -capacity - 1)[-capacity - 1])
        if len(keys) > capacity
        else 0
    )
    return MisraGriesSummary(
        keys[counts > cutoff], counts[counts > cutoff] - cutoff, sum(errors) + cutoff
    )
