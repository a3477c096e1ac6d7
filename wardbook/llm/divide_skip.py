"""T-occurrence search over an inverted index of the sets within a single task.

See Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches" (2008).
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np

# The paper's mu: the cost of a binary search probe relative to a heap operation. Probes run in NumPy and are cheap.
_PROBE_COST = 0.001
_PROBE_BATCH_SIZE = 1 << 14
_MAX_CANDIDATE_BATCH_SIZE = 1024

# Maps the index of a query set to a boolean mask over all sets, marking those to exclude from its search.
Exclusions = Callable[[int], np.ndarray] | None


def merge_skip(
    postings: Sequence[int],
    list_ranges: Iterable[tuple[int, int]],
    threshold: int,
    next_eligible: Callable[[int], int],
) -> Iterator[tuple[int, int]]:
    """Yield ``(id, count)`` in id order for each eligible id that occurs in at least ``threshold`` posting lists.

    Each posting list is a non-empty, ascending range of ``postings``. ``next_eligible`` returns the smallest
    id at or above its argument that the caller still needs.
    """
    heap = [(postings[start], start, stop) for start, stop in list_ranges]
    heapify(heap)
    while len(heap) >= threshold:
        min_id = heap[0][0]
        target, popped = next_eligible(min_id), []
        while heap and heap[0][0] == min_id:
            popped.append(heappop(heap))
        if len(popped) < threshold:
            # With threshold T, no id below the T-th smallest list head can occur in enough lists.
            popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
            target = max(target, heap[0][0])
        elif target == min_id:
            yield min_id, len(popped)
            target = next_eligible(min_id + 1)
        for _, cursor, stop in popped:
            if (cursor := bisect_left(postings, target, cursor, stop)) < stop:
                heappush(heap, (postings[cursor], cursor, stop))


class InvertedIndex:
    """Index over non-empty sets that maps each element to the sorted ids of the sets containing it."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self._count = len(sets)
        self._elements, list_ids = np.unique(np.concatenate(sets), return_inverse=True)
        set_ids = np.repeat(
            np.arange(self._count), [len(elements) for elements in sets]
        )
        # All posting lists share one sorted array, with each entry encoded as list id * set count + set id.
        self._entries = np.sort(list_ids * self._count + set_ids)
        self._postings = (self._entries % self._count).tolist()

    def search(
        self,
        query: np.ndarray,
        among: range,
        required: np.ndarray,
        next_eligible: Callable[[int], int],
    ) -> Iterator[int]:
        """Yield the eligible set ids in ``among`` whose overlap with ``query`` meets their ``required`` minimum.

        Uses DivideSkip: if T is the smallest required overlap, a match must occur in T - L of the query's posting
        lists other than the L longest. The short lists are merged into candidates, which are probed in the long ones.
        """
        list_ids = np.searchsorted(self._elements, query)
        list_bases = (
            list_ids[self._elements.take(list_ids, mode="clip") == query] * self._count
        )
        threshold = int(required[among.start : among.stop].min())
        if len(list_bases) < threshold:
            return
        starts, stops = (
            np.searchsorted(self._entries, list_bases + bound)
            for bound in (among.start, among.stop)
        )
        lengths = stops - starts
        length_order = np.argsort(lengths)[len(lengths) - np.count_nonzero(lengths) :]
        if len(length_order) < threshold:
            return
        n_long = min(
            int(threshold / (_PROBE_COST * math.log2(lengths.max()) + 1)), threshold - 1
        )
        short_lists = length_order[: len(length_order) - n_long]
        long_lists = length_order[len(length_order) - n_long :]
        list_ranges = zip(starts[short_lists].tolist(), stops[short_lists].tolist())
        candidates = merge_skip(
            self._postings, list_ranges, threshold - n_long, next_eligible
        )
        batch_size = 1
        # Start with a small batch, since the first match often makes the remaining candidates ineligible.
        while batch := list(islice(candidates, batch_size)):
            yield from self._confirmed(
                *np.array(batch).T, list_bases[long_lists], required
            )
            batch_size = min(4 * batch_size, _MAX_CANDIDATE_BATCH_SIZE)

    def _confirmed(
        self,
        holders: np.ndarray,
        counts: np.ndarray,
        list_bases: np.ndarray,
        required: np.ndarray,
    ) -> list[int]:
        """Probe the long lists for the set ids in ``holders``, pruning each once it can't reach its required overlap."""
        while True:
            can_match = counts + len(list_bases) >= required[holders]
            holders = holders[can_match]
            counts = counts[can_match]
            if not len(list_bases) or not len(holders):
                return holders.tolist()
            lists_per_batch = _PROBE_BATCH_SIZE // len(holders)
            probe_keys = list_bases[:lists_per_batch, None] + holders
            list_bases = list_bases[lists_per_batch:]
            counts += (
                self._entries.take(
                    np.searchsorted(self._entries, probe_keys), mode="clip"
                )
                == probe_keys
            ).sum(axis=0)


def find_spanning_edges(
    sets: Sequence[np.ndarray],
    groups: np.ndarray,
    asks: np.ndarray,
    is_indexed: np.ndarray,
    percent: int,
    exclusions: Exclusions = None,
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest over ``groups``, as pairs of sets with a Jaccard similarity of at least ``percent``.

    ``sets`` must be sorted by ascending size. Each query set (flagged in ``asks``) is searched against the indexed
    sets before it, skipping those already in its group, so n near-duplicates take O(n) comparisons, not O(n^2).
    """
    groups = groups.copy()

    def is_in_different_group(query_idx: int, candidates: np.ndarray) -> np.ndarray:
        return groups[candidates] != groups[query_idx]

    for query_idx, match_idx in find_all_edges(
        sets, asks, is_indexed, percent, exclusions, is_in_different_group
    ):
        if groups[match_idx] != groups[query_idx]:
            groups[groups == groups[query_idx]] = groups[match_idx]
            yield query_idx, match_idx


def find_all_edges(
    sets: Sequence[np.ndarray],
    asks: np.ndarray,
    is_indexed: np.ndarray,
    percent: int,
    exclusions: Exclusions = None,
    is_eligible: Callable[[int, np.ndarray], np.ndarray] = np.not_equal,
) -> Iterator[tuple[int, int]]:
    """Pair each query set (flagged in ``asks``) with every similar indexed set before it, except for ``exclusions``.

    ``is_eligible`` is re-evaluated during a search, so the edges found so far can prune the remaining candidates.
    """
    indexed_positions = np.flatnonzero(is_indexed)
    sizes = np.array([len(sets[i]) for i in indexed_positions], np.int64)
    get_index, allowed = cache(
        lambda: InvertedIndex([sets[i] for i in indexed_positions])
    ), np.ones(len(indexed_positions), bool)

    def next_eligible(set_id: int) -> int:
        if set_id >= len(indexed_positions) or (
            allowed[set_id] and is_eligible(query_idx, indexed_positions[set_id])
        ):
            return set_id
        return set_id + int(
            np.append(
                allowed[set_id:] & is_eligible(query_idx, indexed_positions[set_id:]),
                True,
            ).argmax()
        )

    for query_idx in np.flatnonzero(asks).tolist():
        size = len(sets[query_idx])
        if exclusions:
            allowed = ~exclusions(query_idx)[indexed_positions]
        min_set_id = int(np.searchsorted(100 * sizes, percent * size))
        if id_range := range(
            next_eligible(min_set_id), np.searchsorted(indexed_positions, query_idx)
        ):
            for set_id in get_index().search(
                sets[query_idx],
                id_range,
                _compute_min_overlaps(size, sizes, percent),
                next_eligible,
            ):
                yield query_idx, int(indexed_positions[set_id])


def _compute_min_overlaps(
    size: int, other_sizes: np.ndarray, percent: int
) -> np.ndarray:
    return -(-percent * (size + other_sizes) // (100 + percent))
