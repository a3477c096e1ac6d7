"""Token file format that uses directly addressable codes (DACs) for random access to token ids.

Ids are dictionary-encoded as their rank in the file's palette, most frequent first, and each rank is split
into bytes. Level 0 stores the lowest byte of every token, level 1 the next byte of the tokens that need
one, and so on. A continuation bitmap per level marks those tokens, and a directory of its cumulative
popcounts maps a position in one level to the position in the next. See Brisaboa, Ladra and Navarro, "DACs:
Bringing direct access to variable-length codes" (2013).

Layout (little-endian, each section padded to a multiple of eight bytes)::

    magic, number of documents, palette size, length of each of four levels    8 bytes each
    document ids (int64), null mask (uint8), token offsets (int64, number of documents + 1)
    palette (uint32)
    per level: bytes, and if a next level exists, the bitmap and a uint64 count per 512 bits
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

from wardbook.llm.workers import lengths_to_offsets

_MAGIC = b"WBTOKEN1"
_LEVELS = 4
_HEADER = struct.Struct(f"<8sQQ{_LEVELS}Q")
_BLOCK_BYTES = 64
_BLOCK_BITS = 8 * _BLOCK_BYTES


def pack(doc_ids: pa.Array, offsets: np.ndarray, token_ids: np.ndarray) -> bytes:
    """Serialize documents to a token file. Consecutive ``offsets`` delimit each document's ``token_ids``."""
    encoded = pa.array(token_ids).dictionary_encode()
    indices = encoded.indices.to_numpy()
    frequency_order = np.argsort(-np.bincount(indices), kind="stable")
    ranks = np.argsort(frequency_order).astype(np.uint32)[indices]
    sections = [
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        offsets.astype("<i8"),
        encoded.dictionary.to_numpy()[frequency_order].astype("<u4"),
    ]
    level_lengths = []
    for _ in range(_LEVELS):
        level_lengths.append(len(ranks))
        sections.append(ranks.astype(np.uint8))
        has_next_byte = ranks > 0xFF
        ranks = ranks.compress(has_next_byte) >> 8
        if len(ranks):
            bitmap = np.packbits(has_next_byte, bitorder="little")
            sections += [
                bitmap,
                lengths_to_offsets(np.bitwise_count(bitmap))[:-1:_BLOCK_BYTES].astype(
                    "<u8"
                ),
            ]
    header = _HEADER.pack(_MAGIC, len(doc_ids), len(frequency_order), *level_lengths)
    return b"".join(
        [
            header,
            *(section.tobytes() + bytes(-section.nbytes % 8) for section in sections),
        ]
    )


class TokenFile:
    """Random-access reader for an open token file. Reading a token takes at most three short reads per level."""

    def __init__(self, source: pa.NativeFile):
        header = source.read_at(_HEADER.size, 0)
        if len(header) < _HEADER.size or not header.startswith(_MAGIC):
            raise ValueError("not a token file")
        _, self.n_documents, palette_size, *level_lengths = _HEADER.unpack(header)
        self.n_tokens = level_lengths[0]
        self._source = source
        self._parts = {}
        self._end = _HEADER.size
        self._expect("doc_ids", "<i8", self.n_documents)
        self._expect("is_null", "?", self.n_documents)
        self._expect("offsets", "<i8", self.n_documents + 1)
        self._expect("palette", "<u4", palette_size)
        for level, (length, next_length) in enumerate(
            zip(level_lengths, [*level_lengths[1:], 0])
        ):
            self._expect(f"bytes{level}", "u1", length)
            if next_length:
                self._expect(f"bitmap{level}", "u1", -(-length // 8))
                self._expect(f"directory{level}", "<u8", -(-length // _BLOCK_BITS))
        if source.size() != self._end:
            raise ValueError(
                f"the token file has {source.size()} bytes instead of {self._end}"
            )
        self._palette = self._read("palette", 0, palette_size)

    def doc_ids(self) -> pa.Array:
        """Return the document ids in file order."""
        return pa.array(
            self._read("doc_ids", 0, self.n_documents),
            mask=self._read("is_null", 0, self.n_documents),
        )

    def offsets(self) -> np.ndarray:
        """Return each document's starting token offset, followed by the total token count."""
        return self._read("offsets", 0, self.n_documents + 1)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids from ``start`` (inclusive) to ``stop`` (exclusive)."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(f"tokens {start} to {stop} of {self.n_tokens}")
        return self._palette[self._ranks(0, start, stop)]

    def _ranks(self, level: int, start: int, stop: int) -> np.ndarray:
        ranks = self._read(f"bytes{level}", start, stop).astype(np.uint32)
        if f"bitmap{level}" not in self._parts:
            return ranks
        block, bit_offset = divmod(start, _BLOCK_BITS)
        bits = np.unpackbits(
            self._read(f"bitmap{level}", block * _BLOCK_BYTES, -(-stop // 8)),
            bitorder="little",
        )
        continuation_indices = np.flatnonzero(
            bits[bit_offset : bit_offset + len(ranks)].view(bool)
        )
        if len(continuation_indices):
            next_start = int(
                self._read(f"directory{level}", block, block + 1)[0]
            ) + int(bits[:bit_offset].sum())
            ranks[continuation_indices] |= (
                self._ranks(
                    level + 1, next_start, next_start + len(continuation_indices)
                )
                << 8
            )
        return ranks

    def _expect(self, section: str, dtype: str, length: int) -> None:
        self._parts[section] = self._end, np.dtype(dtype)
        self._end += length * np.dtype(dtype).itemsize
        self._end += -self._end % 8

    def _read(self, section: str, start: int, stop: int) -> np.ndarray:
        offset, dtype = self._parts[section]
        return np.frombuffer(
            self._source.read_at(
                (stop - start) * dtype.itemsize, offset + start * dtype.itemsize
            ),
            dtype,
        )
