"""SentencePiece encoding by Viterbi search, and decoding by lookup table.

A unigram model scores each piece by its log probability. A BPE model has merge ranks instead, but a
segmentation matches the BPE output if and only if every pair of adjacent pieces, re-encoded in
isolation, yields the same pair. Each BPE transition therefore scores either 0 or negative infinity.
In both cases the search reproduces the token ids that the model was trained with.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from wardbook.llm.segments import SegmentEncoder
from wardbook.llm.viterbi import Segmenter
from wardbook.llm.workers import to_list_array, lengths_to_offsets

SPACE_MARK = "▁"

_UNKNOWN_PENALTY = 10
_PAIR_CACHE_SIZE = 1 << 18


class PieceModel:
    """A tokeniser built from a ``.model`` file's bytes. SentencePiece is used only to parse it and normalise text."""

    def __init__(self, content: bytes):
        self._file = processor = SentencePieceProcessor(model_proto=content)
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        self._ids = {
            self._surface(piece_id).decode(): piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        }
        self._scores = {
            piece: processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        self._byte_ids = {
            int(processor.id_to_piece(piece_id)[1:-1], 16): piece_id
            for piece_id in ids
            if processor.is_byte(piece_id)
        }
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        is_bpe = all(score.is_integer() for score in self._scores.values())
        score_fn = (
            lru_cache(_PAIR_CACHE_SIZE)(self._merge_gain)
            if is_bpe
            else self._unigram_gain
        )
        self._segmenter = Segmenter(self._ids, score_fn)
        self._encoder = SegmentEncoder(
            self._certain_boundaries(), lambda segments: map(self.stream, segments)
        )
        self._surfaces = pa.array(
            [self._surface(piece_id) for piece_id in ids], pa.binary()
        )
        self._added_prefix = (
            b" " if processor.normalize("a").startswith(SPACE_MARK) else b""
        )

    def stream(self, normalised: Iterable[str]) -> Iterator[int]:
        """Yield token ids for normalised characters. Unknown characters fall back to byte ids, or the unknown id."""
        for piece in self._segmenter(normalised):
            if piece in self._ids:
                yield self._ids[piece]
            elif self._byte_ids:
                yield from (self._byte_ids[byte] for byte in piece.encode())
            else:
                yield self._file.unk_id()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each non-null text as token ids. Consecutive unknown ids are collapsed into one."""
        space_marker = SPACE_MARK.encode()
        normalised = [
            self._file.normalize(text).replace(space_marker, b" ")
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        ids, offsets = self._encoder(pa.array(normalised, pa.binary()))
        if self._byte_ids:
            return to_list_array(ids, offsets)
        is_unknown = np.append(ids == self._file.unk_id(), False)
        keep_mask = ~(is_unknown & np.roll(is_unknown, 1))
        keep_mask[offsets] = True
        return to_list_array(
            ids[keep_mask[:-1]], lengths_to_offsets(keep_mask)[offsets]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Invalid UTF-8 is replaced with U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._file.unk_id(),
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(
            to_list_array(self._surfaces.take(flat_ids), offsets), b""
        ).to_pylist()
        texts = [
            text.removeprefix(self._added_prefix).decode(errors="replace")
            for text in joined
        ]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    def _unigram_gain(self, _previous: str, piece: str) -> float:
        return self._scores.get(piece, self._unknown_score)

    def _merge_gain(self, previous: str, piece: str) -> float:
        symbols = list(previous + piece)
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            i = scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return (
            0.0
            if symbols == ([previous, piece] if previous else [piece])
            else -math.inf
        )

    def _certain_boundaries(self) -> np.ndarray:
        """Build a byte-pair table of safe split points: boundaries no piece spans, where all paths converge."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for left, right in {pair for piece in self._ids for pair in pairwise(piece)}:
            can_split[left.encode()[-1], right.encode()[0]] = False
        return can_split

    def _surface(self, piece_id: int) -> bytes:
        piece = self._file.id_to_piece(piece_id)
        if self._file.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        if self._file.is_control(piece_id) or self._file.is_unknown(piece_id):
            return self._file.decode([piece_id]).encode()
        return piece.replace(SPACE_MARK, " ").encode()
