"""Word-level suffix array for a single shard of texts."""

from typing import NamedTuple

import numpy as np

from tiffin.llm.arrays import run_lengths, run_starts

# Sentinel that terminates each text and never matches. Word ids start at 1.
SEPARATOR = 0


def append_separators(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append a separator to each text, and return the new symbols and offsets."""
    return np.insert(symbols, offsets[1:], SEPARATOR), offsets + np.arange(len(offsets))


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling (Larsson and Sadakane, 2007).

    ``symbols`` must end with a separator. Separators are ranked by position, so comparisons never cross one.
    Each round sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    separator_positions = np.flatnonzero(symbols == SEPARATOR)
    tied = np.flatnonzero(symbols != SEPARATOR)
    rank = np.empty(size, np.int64)
    rank[separator_positions] = np.arange(len(separator_positions))
    sorted_positions = np.arange(len(separator_positions), size)
    keys = symbols[tied]
    depth = 1
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        starts = run_starts(keys[order])
        lengths = run_lengths(starts)
        rank[tied] = np.repeat(sorted_positions[starts], lengths)
        still_tied = np.repeat(lengths > 1, lengths)
        tied = tied[still_tied]
        sorted_positions = sorted_positions[still_tied]
        keys = rank[tied] * size + rank[tied + depth]
        depth *= 2
    suffixes = np.empty(size, np.int64)
    suffixes[rank] = np.arange(size)
    return suffixes


class SuffixMatches(NamedTuple):
    """Results of `SuffixArray.search` for each suffix of a pattern."""

    # Length of the longest match in words, and the suffix array range of its occurrences.
    longest: np.ndarray
    longest_range: np.ndarray
    # Suffix array range of all occurrences of the suffix's window; empty if there are none.
    window_range: np.ndarray


class SuffixArray:
    """Index for finding the suffixes of a pattern in separator-terminated texts."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.suffixes = sort_suffixes(symbols)

    def search(self, pattern: np.ndarray, window_lengths: np.ndarray) -> SuffixMatches:
        """Run a vectorised binary search for all suffixes of ``pattern``, narrowing each range word by word.

        ``pattern`` must be separator-terminated. The window of suffix ``i`` is its first
        ``window_lengths[i]`` words.
        """
        matches = SuffixMatches(
            np.zeros(len(pattern), np.int64), *np.zeros((2, 2, len(pattern)), np.int64)
        )
        active = np.flatnonzero(pattern != SEPARATOR)
        depth = 0
        low = np.zeros(len(active), np.int64)
        high = np.full(len(active), len(self.suffixes))
        while len(active):
            targets = pattern[active + depth]
            low = self._first_at_least(targets, depth, low, high)
            high = self._first_at_least(targets + 1, depth, low, high)
            matched = (low < high) & (targets != SEPARATOR)
            active = active[matched]
            low = low[matched]
            high = high[matched]
            depth = depth + 1
            matches.longest[active] = depth
            matches.longest_range[:, active] = low, high
            at_window_end = window_lengths[active] == depth
            matches.window_range[:, active[at_window_end]] = (
                low[at_window_end],
                high[at_window_end],
            )
        return matches

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return the lower bound in each range: the first suffix whose word at ``depth`` is >= the target.

        All suffixes in a range must share their first ``depth`` words.
        """
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            below_target = self.symbols[self.suffixes[mid] + depth] < targets[active]
            low[active[below_target]] = mid[below_target] + 1
            high[active[~below_target]] = mid[~below_target]
        return low
