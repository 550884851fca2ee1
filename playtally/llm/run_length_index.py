"""A run-length compressed Burrows-Wheeler transform (BWT) index for computing matching statistics of byte strings.

The BWT of repetitive text has few runs of equal symbols. Like the r-index (Gagie, Navarro and Prezza, 2020), this
index samples the suffix array only at run boundaries and retains no text-sized arrays. Within a run, adjacent
suffixes stay adjacent when a symbol is prepended, so their longest common prefix (LCP) grows by one. The adjacent
suffix changes only at a run boundary, where the samples provide the new LCP length.
"""

import numpy as np

from playtally.llm.arrays import lengths_to_offsets, run_starts, sort_with_indices


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be unique."""
    ranks, prefix_length = symbols, 1
    while True:
        keys = ranks * (int(ranks.max()) + 1)
        keys[:-prefix_length] += ranks[prefix_length:]
        keys, order = sort_with_indices(keys)
        sorted_ranks = lengths_to_offsets(keys[1:] != keys[:-1])
        if sorted_ranks[-1] == len(symbols) - 1:
            return order
        ranks = np.empty_like(symbols)
        prefix_length = 2 * prefix_length
        ranks[order] = sorted_ranks


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of the suffixes at each pair of distinct positions."""
    lengths = np.zeros(len(left), np.int64)
    pairs = np.arange(len(left))
    while len(pairs):
        matches = np.flatnonzero(symbols[left] == symbols[right])
        pairs = pairs[matches]
        left = left[matches] + 1
        right = right[matches] + 1
        lengths[pairs] += 1
    return lengths


class RunLengthIndex:
    """An index over a ragged byte array with at least one row. Matches never cross row boundaries."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self._offsets = offsets
        n_strings = len(offsets) - 1
        # Each string ends in a unique sentinel, so the suffix at the end of string i is row i of the BWT.
        symbols = np.insert(
            data.astype(np.int64) + n_strings, offsets[1:], np.arange(n_strings)
        )
        suffixes = suffix_array(symbols)
        bwt = symbols[suffixes - 1]

        self._first_rows = run_starts(bwt)
        self._last_rows = np.append(self._first_rows[1:], len(symbols)) - 1
        first_samples = suffixes[self._first_rows]
        last_samples = suffixes[self._last_rows]

        # LF mapping (one step back in the text) keeps runs contiguous and orders them by symbol.
        _, order = sort_with_indices(bwt[self._first_rows])
        self._shifts = np.empty(self.runs, np.int64)
        self._shifts[order] = (
            lengths_to_offsets((self._last_rows - self._first_rows + 1)[order])[:-1]
            - self._first_rows[order]
        )
        boundary_lcp = _common_prefix_lengths(
            symbols, last_samples[order[:-1]] - 1, first_samples[order[1:]] - 1
        )
        self._match_above, self._match_below = np.zeros((2, self.runs), np.int64)
        self._match_above[order[1:]] = self._match_below[order[:-1]] = boundary_lcp

    @property
    def runs(self) -> int:
        return len(self._first_rows)

    def matching_statistics(self) -> np.ndarray:
        """Return, for each byte, the length of the longest substring starting there that also occurs elsewhere.

        All strings are scanned backwards together in a single vectorized pass.
        """
        lengths = np.diff(self._offsets)
        rows = np.argsort(-lengths)
        ends = self._offsets[1:][rows]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        lcp_above = lcp_below = np.zeros(len(rows), np.int64)
        statistics = np.empty(self._offsets[-1], np.int64)
        for step, n_active in enumerate(active_counts.tolist(), 1):
            rows = rows[:n_active]
            runs = np.searchsorted(self._last_rows, rows)
            lcp_above = np.where(
                rows == self._first_rows[runs],
                self._match_above[runs],
                lcp_above[:n_active] + 1,
            )
            lcp_below = np.where(
                rows == self._last_rows[runs],
                self._match_below[runs],
                lcp_below[:n_active] + 1,
            )
            statistics[ends[:n_active] - step] = np.maximum(lcp_above, lcp_below)
            rows = rows + self._shifts[runs]
        return statistics
