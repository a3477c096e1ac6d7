"""Find the minimum-cost edits that make turns alternate, by dynamic programming over the rows of one task.

A conversation is well formed if its role initials match ``(s?(ua)+)?``, a four-state automaton. Each row gets
one edit: Keep, Rerole or Delete, the first two optionally preceded by an Insert. The edit codes are prefix-free,
so extending paths preserves their lexicographic order, and ties are broken by position alone.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import cache

START, SYSTEM, USER, ASSISTANT = STATES = range(4)

_ROLE_INITIALS = {SYSTEM: "s", USER: "u", ASSISTANT: "a"}
_NEXT_ROLE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

# Number of turns that must be inserted after the last row, keyed by final state.
CLOSING_INSERTS = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}

# Candidate paths as (state, cost), in lexicographic order of their edit codes.
Frontier = tuple[tuple[int, int], ...]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit; keeping a row is free. ``truncated`` is a penalty for a truncated row that isn't deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "no cost may be negative, and an insertion must cost something"
            )


def _iter_transitions(state: int) -> Iterator[tuple[str, int]]:
    """Yield (edit, next state) in ASCII order. Insert-then-delete is omitted, as delete-then-insert is equivalent."""
    yield "D", state
    yield from ((edit, _NEXT_ROLE[_NEXT_ROLE[state]]) for edit in ("IK", "IR"))
    if state == START:
        yield "K", SYSTEM
    yield from ((edit, _NEXT_ROLE[state]) for edit in ("K", "R"))


# For each state, the (previous state, edit) pairs that lead to it. A backpointer is an index into that list.
_INCOMING_TRANSITIONS = [
    [
        (state, edit)
        for state in STATES
        for edit, target in _iter_transitions(state)
        if target == end
    ]
    for end in STATES
]
_POINTER_BITS = 4


class EditPathSearch:
    """Incremental search for the minimum-cost path from ``entry_state`` to every state over the rows added so far.

    Only ``backpointers`` grows with the input, by two bytes per row.
    """

    def __init__(self, costs: EditCosts, entry_state: int = START):
        self.backpointers = array("H")
        self._costs = costs
        self._paid = 0
        self._frontier = ((entry_state, 0),)

    def add(self, initial: str, is_doomed: bool, is_truncated: bool) -> None:
        """Advance the search by one row. ``is_doomed`` forces the row to be deleted."""
        role_initial = initial if initial in _ROLE_INITIALS.values() else ""
        self._frontier, min_cost, pointers = _advance_frontier(
            self._frontier, role_initial, is_doomed, is_truncated, self._costs
        )
        self._paid += min_cost
        self.backpointers.append(pointers)

    def frontier(self) -> Frontier:
        """Return the paths that can still be part of a minimum-cost repair."""
        return tuple((state, self._paid + cost) for state, cost in self._frontier)


def find_best_final_state(frontier: Frontier, costs: EditCosts) -> int:
    """Return the final state of the minimum-cost path, including the cost of its closing insertions."""
    return min(
        frontier, key=lambda path: path[1] + CLOSING_INSERTS[path[0]] * costs.insert
    )[0]


def trace_back(backpointers: Sequence[int], state: int) -> tuple[list[str], list[int]]:
    """Return each row's edit and resulting state along the path that ends in ``state``."""
    edits, states = [], []
    for pointers in reversed(backpointers):
        states.append(state)
        state, edit = _INCOMING_TRANSITIONS[state][
            (pointers >> _POINTER_BITS * state) % 2**_POINTER_BITS
        ]
        edits.append(edit)
    return edits[::-1], states[::-1]


def find_boundary_states(
    chunks: Iterable[Sequence[Frontier]], costs: EditCosts
) -> bytes:
    """Return the best path's state before each chunk of a conversation and after the last chunk.

    Each chunk is given as its exit frontier for every entry state. Its backpointers are packed into one byte.
    """
    frontier, backpointers = ((START, 0),), bytearray()
    for exit_frontiers in chunks:
        paths = _select_min_cost_paths(
            (end, path_cost + cost, entry)
            for entry, path_cost in frontier
            for end, cost in exit_frontiers[entry]
        )
        frontier = tuple((end, cost) for end, cost, _ in paths)
        backpointers.append(sum(entry << 2 * end for end, _, entry in paths))
    states = bytearray([find_best_final_state(frontier, costs)])
    for packed in reversed(backpointers):
        states.append((packed >> 2 * states[-1]) % 4)
    return bytes(states[::-1])


@cache
def _advance_frontier(
    frontier: Frontier,
    initial: str,
    is_doomed: bool,
    is_truncated: bool,
    costs: EditCosts,
) -> tuple[Frontier, int, int]:
    """Return the frontier after one more row (costs relative to the minimum), that minimum, and the backpointers."""

    def extend_paths() -> Iterator[tuple[int, int, int]]:
        for state, path_cost in frontier:
            for edit, end in _iter_transitions(state):
                if edit == "D":
                    edit_cost = costs.delete
                elif is_doomed or ("K" in edit and initial != _ROLE_INITIALS[end]):
                    continue
                else:
                    edit_cost = (
                        ("I" in edit) * costs.insert
                        + ("R" in edit) * costs.rerole
                        + is_truncated * costs.truncated
                    )
                yield end, path_cost + edit_cost, _INCOMING_TRANSITIONS[end].index(
                    (state, edit)
                )

    paths = _select_min_cost_paths(extend_paths())
    min_cost = min(cost for _, cost, _ in paths)
    # With two insertions, any state can continue like any other, except for keeping a system turn. Paths above
    # this threshold can never be optimal, and pruning them leaves only a few distinct frontiers to cache.
    prune_threshold = min_cost + 2 * costs.insert + costs.delete
    pointers = sum(backpointer << _POINTER_BITS * end for end, _, backpointer in paths)
    return (
        tuple(
            (end, cost - min_cost) for end, cost, _ in paths if cost <= prune_threshold
        ),
        min_cost,
        pointers,
    )


def _select_min_cost_paths(
    paths: Iterable[tuple[int, int, int]],
) -> list[tuple[int, int, int]]:
    """Keep the first minimum-cost (state, cost, backpointer) for each state, preserving input order."""
    best_by_state = {}
    for path in paths:
        if path[0] not in best_by_state or path[1] < best_by_state[path[0]][1]:
            best_by_state.pop(path[0], None)
            best_by_state[path[0]] = path
    return list(best_by_state.values())
