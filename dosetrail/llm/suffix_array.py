"""A word-level suffix array over one shard of documents, with vectorized binary search."""

import numpy as np

from dosetrail.llm.arrays import run_start_mask


class SuffixArray:
    """A suffix array over ``symbols``. ``order`` holds the start positions of the suffixes in lexicographic order.

    Symbols must be non-negative and end with a unique sentinel, so that no comparison reads past the end.
    """

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = _sort_suffixes(symbols)

    def narrow(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Narrow each range of ``order`` to the suffixes whose symbol at offset ``depth`` equals that range's target.

        The suffixes in each range must share their first ``depth`` symbols.
        """
        low = self._first_at_least(low, high, depth, targets)
        return low, self._first_at_least(low, high, depth, targets + 1)

    def _first_at_least(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_smaller = self.symbols[self.order[middle] + depth] < targets[active]
            low[active[is_smaller]] = middle[is_smaller] + 1
            high[active[~is_smaller]] = middle[~is_smaller]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, starting with as many symbols as fit in one integer.

    Each iteration re-sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    bits_per_symbol = max(int(symbols.max()).bit_length(), 1)
    prefix_length = 63 // bits_per_symbol
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << bits_per_symbol | padded[offset : offset + size]

    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    positions = suffixes = np.arange(size)
    while len(positions):
        sort_indices = np.argsort(keys)
        order[positions] = suffixes = suffixes[sort_indices]
        is_run_start = run_start_mask(keys[sort_indices])
        rank[suffixes] = np.maximum.accumulate(positions * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order
