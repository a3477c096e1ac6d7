"""Segment-based tokenisation: split text at boundaries no token can span, and encode each distinct segment once."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardbook.llm.workers import lengths_to_offsets

# Segment cache capacity. Uses about 35 MB per Python worker.
REMEMBERED_SEGMENTS = 1_000_000
_MAX_CACHED_SEGMENT_LENGTH = 40
_SEGMENTS_PER_CALL = 1024
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of file ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class SegmentEncoder:
    """Encodes texts with ``encode``, which maps a list of segments to the token ids of each.

    ``can_split[a, b]`` is true if text can be split between the UTF-8 bytes ``a`` and ``b`` without
    changing its token ids. The segment cache only affects performance, not results.
    """

    def __init__(
        self,
        can_split: np.ndarray,
        encode: Callable[[list[str]], Iterable[Iterable[int]]],
    ):
        self._cuts = can_split.ravel()
        self._encode = encode
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], _TOKEN_IDS_TYPE)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offsets into them."""
        segments, segment_offsets = self._segments(texts)
        dictionary_array = segments.dictionary_encode()
        ids = self._ids_of(dictionary_array.dictionary).take(dictionary_array.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[segment_offsets].astype(
            np.int64
        )

    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        text_bytes = texts.cast(pa.binary()).to_pylist()
        content = b"".join(text_bytes)
        offsets = lengths_to_offsets(np.fromiter(map(len, text_bytes), np.int64))
        data = np.frombuffer(content, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [
            None,
            pa.py_buffer(boundaries.astype(np.int32)),
            pa.py_buffer(content),
        ]
        return pa.Array.from_buffers(
            pa.binary(), len(boundaries) - 1, buffers
        ), np.searchsorted(boundaries, offsets)

    def _ids_of(self, distinct_segments: pa.Array) -> pa.ListArray:
        # Build the hash table on the batch's segments, the smaller side, and probe it with the cached ones.
        matches = pc.index_in(self._known, distinct_segments)
        cache_indices = np.full(len(distinct_segments), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        uncached = distinct_segments.filter(pa.array(cache_indices < 0))
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(uncached))
        chunks = (
            uncached[start : start + _SEGMENTS_PER_CALL]
            for start in range(0, len(uncached), _SEGMENTS_PER_CALL)
        )
        all_segments = pa.concat_arrays([self._known, uncached])
        ids = pa.concat_arrays([self._known_ids, *map(self._encode_new, chunks)])
        self._remember(all_segments, ids)
        return ids.take(cache_indices)

    def _encode_new(self, segments: pa.Array) -> pa.ListArray:
        texts = [segment.decode(errors="replace") for segment in segments.to_pylist()]
        return pa.array([list(ids) for ids in self._encode(texts)], _TOKEN_IDS_TYPE)

    def _remember(self, segments: pa.Array, ids: pa.ListArray) -> None:
        # On overflow, evict the newest segments, which tend to be the rarest. Leave 10% of the capacity for new entries.
        cache_size = (
            len(segments)
            if len(segments) <= REMEMBERED_SEGMENTS
            else REMEMBERED_SEGMENTS * 9 // 10
        )
        self._known, self._known_ids = segments[:cache_size], ids[:cache_size]
        is_cacheable = pc.less_equal(
            pc.binary_length(self._known), _MAX_CACHED_SEGMENT_LENGTH
        )
        if is_cacheable.false_count:
            self._known, self._known_ids = self._known.filter(
                is_cacheable
            ), self._known_ids.filter(is_cacheable)
