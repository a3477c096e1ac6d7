"""Streaming Viterbi segmentation of text into vocabulary pieces."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

_PIECE = ""


class _Path:
    """The best segmentation up to the boundary ``end``, stored as its last piece and a backpointer."""

    __slots__ = ("end", "score", "piece", "back")

    def __init__(self, end: int, score: float, piece: str, backpointer: _Path | None):
        self.end = end
        self.score = score
        self.piece = piece
        self.back = backpointer


class Segmenter:
    """Find the segmentation with the highest sum of ``score_fn(previous_piece, piece)``, which must be non-positive.

    The previous piece comes from the best path to the boundary, and is empty at the start. An out-of-vocabulary
    character may form its own piece. Ties are broken in favour of the longer last piece.
    """

    def __init__(self, pieces: Iterable[str], score_fn: Callable[[str, str], float]):
        self._gain = score_fn
        self._trie = {}
        self._window = 1
        for piece in pieces:
            node = self._trie
            for character in piece:
                node = node.setdefault(character, {})
            node[_PIECE] = piece
            self._window = max(self._window, len(piece))
        for character, node in self._trie.items():
            node[_PIECE] = character

    def __call__(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield pieces as they become final; the input may be unbounded.

        A path stays active while a piece starting at its end can still be completed, so all active paths
        end within a window of the maximum piece length. Their common prefix is emitted once per window.
        """
        trie, score_fn = self._trie, self._gain
        best_path = _Path(0, 0.0, "", None)
        active: list[tuple[dict, _Path]] = []
        for end, character in enumerate(characters, 1):
            active = [
                (child, path) for node, path in active if (child := node.get(character))
            ]
            active.append((trie.get(character) or {_PIECE: character}, best_path))
            best_score = -math.inf
            for node, path in active:
                if (piece := node.get(_PIECE)) and (
                    score := path.score + score_fn(path.piece, piece)
                ) > best_score:
                    best_score = score
                    best_piece = piece
                    backpointer = path
                    if score == 0:
                        break
            best_path = _Path(end, best_score, best_piece, backpointer)
            if end % self._window == 0:
                yield from _commit(
                    _find_common_ancestor([best_path, *(path for _, path in active)])
                )
        yield from _commit(best_path)


def _find_common_ancestor(paths: list[_Path]) -> _Path:
    """Return the latest boundary that all paths pass through."""
    paths_by_end = {path.end: path for path in paths}
    while len(paths_by_end) > 1:
        parent = paths_by_end.pop(max(paths_by_end)).back
        paths_by_end[parent.end] = parent
    return paths_by_end.popitem()[1]


def _commit(path: _Path) -> list[str]:
    """Return the pieces of ``path`` that haven't been emitted yet, and clear its backpointer to free them."""
    pieces, node = [], path
    while node.back:
        pieces.append(node.piece)
        node = node.back
    path.back = None
    return pieces[::-1]
