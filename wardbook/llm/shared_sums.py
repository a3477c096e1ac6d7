"""Evaluate many sums of terms together, computing their common subexpressions only once."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np

from wardbook.llm.workers import lengths_to_offsets

# Pair each operand with only this many of similar frequency, which keeps mining linear in the query length.
_NEIGHBOURS = 6
_POSTINGS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class SharingGraph:
    """A directed acyclic graph of sums. The last ``queries`` nodes are outputs; the rest are shared partial sums.

    Each node sums the terms and earlier nodes that its edges reference. Edges are stored as
    (node, operand) rows, sorted by node.
    """

    nodes: int
    queries: int
    term_edges: np.ndarray
    node_edges: np.ndarray

    def evaluate(
        self,
        n_docs: int,
        offsets: np.ndarray,
        doc_indices: np.ndarray,
        values: np.ndarray,
    ) -> np.ndarray:
        """Compute the sum of each query for each document.

        The postings of term t span ``offsets[t]`` to ``offsets[t + 1]`` in ``doc_indices`` (the documents containing
        it) and ``values``. Each node gets one accumulator per document, however many queries use it.
        """
        accumulators = np.zeros((self.nodes, n_docs), np.int64)
        lengths = np.diff(offsets)[self.term_edges[:, 1]]
        batch_boundaries = (
            np.flatnonzero(
                np.diff(lengths_to_offsets(lengths)[:-1] // _POSTINGS_PER_BATCH)
            )
            + 1
        )
        for edges, counts in zip(
            np.split(self.term_edges, batch_boundaries),
            np.split(lengths, batch_boundaries),
        ):
            starts = lengths_to_offsets(counts)
            postings = np.arange(starts[-1]) + np.repeat(
                offsets[edges[:, 1]] - starts[:-1], counts
            )
            flat_indices = (
                np.repeat(edges[:, 0] * n_docs, counts) + doc_indices[postings]
            )
            np.add.at(accumulators.reshape(-1), flat_indices, values[postings])
        for node, operand in self.node_edges.tolist():
            accumulators[node] += accumulators[operand]
        return accumulators[self.nodes - self.queries :]


def mine_sharing_graph(queries: Sequence[Sequence[int]]) -> SharingGraph:
    """Build the sharing graph for queries given as lists of term ids. Every occurrence of a repeated term counts.

    Operand pairs shared by several queries are merged into a new operand, most frequent first, until no pair
    is shared. Repeated merges build up larger sets of terms. Sets that are referenced only once are inlined.
    """
    # An operand is either (term, n), for the n-th occurrence of a term, or a pair id.
    pair_ids: dict[tuple, int] = {}
    sums = [
        [
            (term, n)
            for term, frequency in Counter(query).items()
            for n in range(frequency)
        ]
        for query in queries
    ]
    while True:
        ref_counts = Counter(chain.from_iterable(sums))
        rank = {
            operand: i
            for i, (operand, count) in enumerate(ref_counts.most_common())
            if count > 1
        }
        candidates = [
            list(_iter_nearby_pairs(sorted(rank.keys() & operands, key=rank.get)))
            for operands in sums
        ]
        support = Counter(chain.from_iterable(candidates))
        if max(support.values(), default=0) < 2:
            return _inline_single_use_nodes(list(pair_ids), sums)
        for i, query_pairs in enumerate(candidates):
            unmerged, merged = dict.fromkeys(sums[i]), []
            for pair in sorted(query_pairs, key=support.get, reverse=True):
                if support[pair] > 1 and pair[0] in unmerged and pair[1] in unmerged:
                    del unmerged[pair[0]], unmerged[pair[1]]
                    merged.append(pair_ids.setdefault(pair, len(pair_ids)))
            sums[i] = [*unmerged, *merged]


def _iter_nearby_pairs(operands: list) -> Iterator[tuple]:
    return chain.from_iterable(
        zip(operands, operands[step:]) for step in range(1, _NEIGHBOURS + 1)
    )


def _inline_single_use_nodes(pairs: list[tuple], sums: list[list]) -> SharingGraph:
    ref_counts = Counter(chain(*pairs, *sums))
    pair_to_node = {
        pair: node
        for node, pair in enumerate(
            pair for pair in range(len(pairs)) if ref_counts[pair] > 1
        )
    }
    term_edges, node_edges = [], []
    for node, operands in enumerate([*(pairs[pair] for pair in pair_to_node), *sums]):
        stack = list(operands)
        while stack:
            operand = stack.pop()
            if isinstance(operand, tuple):
                term_edges.append((node, operand[0]))
            elif operand in pair_to_node:
                node_edges.append((node, pair_to_node[operand]))
            else:
                stack += pairs[operand]
    edges = (
        np.array(edge_list, np.int64).reshape(-1, 2)
        for edge_list in (term_edges, node_edges)
    )
    return SharingGraph(len(pair_to_node) + len(sums), len(sums), *edges)
