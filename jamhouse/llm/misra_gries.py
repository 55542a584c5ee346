"""Mergeable Misra-Gries summaries (Agarwal et al., 2012) of streams of integer keys."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from jamhouse.llm.blocks import batch_by_size


class Summary(NamedTuple):
    """Approximate counts for a subset of keys. Counters never overestimate, and underestimate by at most ``error``.

    A key without a counter therefore occurred at most ``error`` times. Exact counts are a summary with zero error.
    """

    keys: np.ndarray
    counters: np.ndarray
    error: int = 0

    def possibly_frequent(self, threshold: int) -> np.ndarray:
        """Return the keys that may have occurred at least ``threshold`` times, with no false negatives."""
        if self.error >= threshold:
            raise ValueError(
                f"An error of {self.error} may have lost keys that occur {threshold} times."
            )
        return self.keys[self.counters + self.error >= threshold]


def required_capacity(total_count: int, threshold: int) -> int:
    """Return a capacity that retains every key with at least ``threshold`` out of ``total_count`` occurrences."""
    return total_count // threshold + 1


def merge_summaries(summaries: Iterable[Summary], capacity: int) -> Summary:
    """Merge summaries into at most ``capacity`` counters, with error at most the total count over ``capacity + 1``.

    Counters are summed by key, then decremented by the largest counter that does not fit. Input is merged in batches
    of about twice the capacity, so memory usage does not depend on the number of summaries.
    """
    merged = Summary(np.empty(0, np.int64), np.empty(0, np.int64))
    for batch in batch_by_size(
        summaries, lambda summary: len(summary.keys), 2 * capacity
    ):
        all_keys, all_counters, errors = zip(merged, *batch)
        keys = np.concatenate(all_keys)
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        counters = np.add.reduceat(np.concatenate(all_counters)[order], starts)
        decrement = (
            int(np.partition(counters, -capacity - 1)[-capacity - 1])
            if len(counters) > capacity
            else 0
        )
        keep_mask = counters > decrement
        merged = Summary(
            keys[order[starts[keep_mask]]],
            counters[keep_mask] - decrement,
            sum(errors) + decrement,
        )
    return merged
