"""Suffix arrays, and longest common prefix (LCP) arrays from the Burrows-Wheeler transform (BWT).

Based on Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based
on the Burrows-Wheeler transform", 2013. Texts are arrays of small integers, treated as circular.
"""

import numpy as np

from swipeworks.llm.arrays import concat_ranges, run_starts


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return all suffix start positions, sorted by at least the first `depth` symbols."""
    ranks, sorted_depth = symbols.astype(np.int64), 1
    while True:
        bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = 63 // bits
        keys = ranks.copy()
        for step in range(1, ranks_per_key):
            keys <<= bits
            keys |= np.roll(ranks, -step * sorted_depth)
        order = np.argsort(keys)
        sorted_depth *= ranks_per_key
        if sorted_depth >= depth:
            return order
        keys = keys[order]
        ranks[order] = np.cumsum(np.concatenate([[False], keys[1:] != keys[:-1]]))


def common_prefix_lengths(bwt: np.ndarray, max_length: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at `max_length`.

    Suffixes with a common prefix form an interval. Extending the prefixes of length n backwards by
    one symbol gives the intervals for length n + 1. If such an interval is the first to end at a
    position, its last suffix and the next one share exactly n symbols. Only those intervals are
    extended further, so LCP values are found in ascending order and the search can stop at
    `max_length`.
    """
    size = len(bwt)
    lf, prev_occurrence, next_occurrence = _lf_mapping(bwt)
    lcp = np.full(size + 1, max_length, np.int32)
    lcp[0] = 0
    starts, stops = np.array([0]), np.array([size])
    for length in range(max_length):
        widths = stops - starts
        rows = concat_ranges(starts, widths)
        first_of_symbol = rows[prev_occurrence[rows] < np.repeat(starts, widths)]
        last_of_symbol = rows[next_occurrence[rows] >= np.repeat(stops, widths)]
        # Intervals for one prefix length are disjoint, so sorting pairs each start with its stop.
        starts = np.sort(lf[first_of_symbol])
        stops = np.sort(lf[last_of_symbol]) + 1
        is_new = lcp[stops] == max_length
        starts, stops = starts[is_new], stops[is_new]
        lcp[stops] = length
    return lcp[:size]


def _lf_mapping(bwt: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's last-to-first (LF) mapping and previous and next rows with its symbol."""
    size = len(bwt)
    by_symbol = np.argsort(bwt, kind="stable").astype(np.int32)
    lf, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf[by_symbol] = np.arange(size)
    prev_occurrence[by_symbol] = np.roll(by_symbol, 1)
    next_occurrence[by_symbol] = np.roll(by_symbol, -1)
    symbol_starts = run_starts(bwt[by_symbol])
    prev_occurrence[by_symbol[symbol_starts]] = -1
    next_occurrence[by_symbol[symbol_starts - 1]] = size
    return lf, prev_occurrence, next_occurrence
