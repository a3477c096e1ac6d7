"""Build suffix and longest-common-prefix (LCP) arrays for an integer sequence in linear memory.

The sequence must end with a unique sentinel symbol.
"""

from __future__ import annotations

import numpy as np


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes, using prefix doubling. Each pass sorts only remaining ties."""
    size = len(symbols)
    suffix_array = np.argsort(symbols)
    rank = np.empty(size, np.int64)
    pending = np.arange(size)
    keys = symbols[suffix_array]
    prefix_length = 1
    while True:
        is_group_start = np.r_[True, keys[1:] != keys[:-1]]
        rank[suffix_array[pending]] = np.maximum.accumulate(
            np.where(is_group_start, pending, 0)
        )
        pending = pending[~(is_group_start & np.r_[is_group_start[1:], True])]
        if not pending.size:
            return suffix_array
        tied = suffix_array[pending]
        keys = rank[tied] * size + rank[tied + prefix_length]
        key_order = np.argsort(keys)
        suffix_array[pending], keys, prefix_length = (
            tied[key_order],
            keys[key_order],
            2 * prefix_length,
        )


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix in ``suffix_array`` and its predecessor, or 0 for the first.

    An LCP value is reducible if its suffix pair continues the pair one position to the left, and is then one
    less than that pair's. Only irreducible values are computed directly, which takes O(n log n) comparisons
    in total (Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array", 2009).
    """
    size = len(symbols)
    positions = np.arange(size)
    predecessor = np.empty(size, np.int64)
    predecessor[suffix_array] = np.roll(suffix_array, 1)
    has_common_prefix = (symbols == symbols[predecessor]) & (predecessor != positions)
    is_reducible = np.r_[
        False, has_common_prefix[:-1] & (predecessor[1:] == predecessor[:-1] + 1)
    ]
    lcp, pending, width = (
        np.zeros(size, np.int64),
        np.flatnonzero(has_common_prefix & ~is_reducible),
        2,
    )
    while pending.size:
        offsets = lcp[pending, None] + np.arange(width)
        current, previous = (
            symbols.take(start[:, None] + offsets, mode="clip")
            for start in (pending, predecessor[pending])
        )
        matches = current == previous
        all_match = matches.all(axis=1)
        lcp[pending] += np.where(all_match, width, matches.argmin(axis=1))
        pending = pending[all_match]
        width = min(2 * width, size // max(pending.size, 1))
    return (np.maximum.accumulate(positions + lcp) - positions)[suffix_array]


def find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends, both ascending, of repeated spans that are not contained in a longer one.

    The suffixes of an LCP interval share a right-maximal repeat as their prefix. A suffix's innermost
    interval has the larger of its two adjacent LCP values, which gives the longest repeat starting at that
    position. The repeat is maximal unless the one starting at the previous position extends as far.
    """
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    positions = np.arange(len(symbols))
    ends = np.empty(len(symbols), np.int64)
    ends[suffix_array] = suffix_array + np.maximum(lcp, np.roll(lcp, -1))
    is_maximal = (ends > positions) & (np.diff(ends, prepend=0) > 0)
    return positions[is_maximal], ends[is_maximal]
