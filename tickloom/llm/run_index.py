"""A run-length Burrows-Wheeler transform (BWT) index over one shard, with suffix array samples at run boundaries.

Matching statistics are streamed from right to left as in Boucher et al. (2021): a match is extended by the
last-to-first (LF) mapping, and on a mismatch it restarts from the better of the two nearest runs of the query symbol.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_bounds,
)

# The alphabet is the end-of-text sentinel, the passage separator, and then the 256 byte values.
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS, _SYMBOLS_PER_KEY = 9, 7
# Queries are split into lanes of this many positions, which are processed in lockstep.
_LANE_LENGTH = 192


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. `symbols` must end with a unique smallest symbol."""
    size = len(symbols)
    padded = np.concatenate([symbols, np.zeros(_SYMBOLS_PER_KEY, symbols.dtype)])
    keys = np.zeros(size, np.int64)
    for shift in range(_SYMBOLS_PER_KEY):
        keys <<= _SYMBOL_BITS
        keys |= padded[shift : shift + size]
    suffix_array = np.arange(size)
    rows = np.arange(size)
    rank = np.empty(size, np.int64)
    prefix_length = _SYMBOLS_PER_KEY
    while len(rows):
        order = np.argsort(keys)
        active_suffixes = suffix_array[rows] = suffix_array[rows][order]
        starts, lengths = run_bounds(keys[order])
        rank[active_suffixes] = np.repeat(rows[starts], lengths)
        is_tied = np.repeat(lengths > 1, lengths)
        rows = rows[is_tied]
        active_suffixes = active_suffixes[is_tied]
        keys = rank[active_suffixes] * size + rank[active_suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


class RunLengthIndex:
    """An index for the longest match length at each query position, capped at `limit`. Matches never cross passages.

    It stores five integers per BWT run, plus the text for computing the longest common prefix (LCP) of two suffixes.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, limit: int):
        symbols = np.insert(
            data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR
        )
        self.size = len(symbols) + 1
        self.limit = limit
        padded = np.concatenate([symbols, np.full(limit + 1, _END, np.uint16)])
        self._prefixes = sliding_window_view(padded, limit)

        suffix_array = build_suffix_array(padded[: self.size])
        bwt = padded[suffix_array - 1]
        starts, lengths = run_bounds(bwt)
        symbol_order = np.argsort(bwt[starts], kind="stable")
        starts = starts[symbol_order]
        self._lengths = lengths[symbol_order]
        # Runs are sorted by symbol and then row, which matches their order in the first column of the BWT matrix.
        self._keys = bwt[starts].astype(np.int64) * self.size + starts
        self._targets = lengths_to_offsets(self._lengths)[:-1]
        self._first_samples, self._last_samples = (
            suffix_array[starts],
            suffix_array[starts + self._lengths - 1],
        )

    @property
    def runs(self) -> int:
        return len(self._keys)

    def matching_statistics(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the length of the longest indexed substring starting at each query byte, capped at `limit`."""
        lane_counts = -(-np.diff(offsets) // _LANE_LENGTH)
        query_indices = lengths_to_parent_indices(lane_counts)
        lane_starts = offsets[query_indices] + _LANE_LENGTH * concat_ranges(
            np.zeros(len(lane_counts), np.int64), lane_counts
        )
        # Each scan starts far enough past the end of its lane for matches within the lane to reach the limit.
        scan_lengths = np.minimum(
            offsets[query_indices + 1] - lane_starts, _LANE_LENGTH + self.limit - 1
        )
        longest_first = np.argsort(-scan_lengths, kind="stable")
        lane_starts = lane_starts[longest_first]
        scan_lengths = scan_lengths[longest_first]

        statistics = np.zeros(len(data), np.min_scalar_type(self.limit))
        rows = np.zeros(len(lane_starts), np.int64)
        match_lengths = np.zeros(len(lane_starts), np.int64)
        text_positions = np.full(len(lane_starts), self.size - 1)
        steps = np.arange(scan_lengths.max(initial=0))[::-1]
        for step, n_active in zip(steps, np.searchsorted(-scan_lengths, -steps)):
            query_positions = lane_starts[:n_active] + step
            symbols = data[query_positions].astype(np.int64) + _FIRST_BYTE
            self._extend(
                symbols,
                rows[:n_active],
                text_positions[:n_active],
                match_lengths[:n_active],
            )
            if step < _LANE_LENGTH:
                statistics[query_positions] = match_lengths[:n_active]
        return statistics

    def _extend(
        self,
        symbols: np.ndarray,
        rows: np.ndarray,
        text_positions: np.ndarray,
        match_lengths: np.ndarray,
    ) -> None:
        """Prepend one symbol to each lane's match, updating its BWT row, text position and length in place."""
        search_keys = symbols * self.size + rows
        run_indices = np.searchsorted(self._keys, search_keys, side="right") - 1
        offsets_in_run = search_keys - self._keys[run_indices]
        mismatches = np.flatnonzero(offsets_in_run >= self._lengths[run_indices])
        if len(mismatches):
            prev_runs = run_indices[mismatches]
            next_runs = np.minimum(prev_runs + 1, self.runs - 1)
            prefixes = self._prefixes[text_positions[mismatches]]
            prev_lcp = self._agreement(
                prefixes, prev_runs, self._last_samples, symbols[mismatches]
            )
            next_lcp = self._agreement(
                prefixes, next_runs, self._first_samples, symbols[mismatches]
            )
            use_prev = prev_lcp >= next_lcp
            run_indices[mismatches] = np.where(use_prev, prev_runs, next_runs)
            offsets_in_run[mismatches] = np.where(
                use_prev, self._lengths[prev_runs] - 1, 0
            )
            text_positions[mismatches] = np.where(
                use_prev, self._last_samples[prev_runs], self._first_samples[next_runs]
            )
            match_lengths[mismatches] = np.minimum(
                match_lengths[mismatches], np.maximum(prev_lcp, next_lcp)
            )
        rows[:] = self._targets[run_indices] + offsets_in_run
        text_positions[:] = (text_positions - 1) % self.size
        np.minimum(match_lengths + 1, self.limit, out=match_lengths)

    def _agreement(
        self,
        prefixes: np.ndarray,
        run_indices: np.ndarray,
        samples: np.ndarray,
        symbols: np.ndarray,
    ) -> np.ndarray:
        """Return the LCP length of each prefix and its run's sampled suffix, or -1 if the run's symbol differs."""
        is_mismatch = np.ones((len(run_indices), self.limit + 1), bool)
        np.not_equal(
            prefixes, self._prefixes[samples[run_indices]], out=is_mismatch[:, :-1]
        )
        return np.where(
            self._keys[run_indices] // self.size == symbols,
            is_mismatch.argmax(axis=1),
            -1,
        )
