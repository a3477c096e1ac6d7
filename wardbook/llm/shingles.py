"""Convert texts to sets of hashed word n-grams (shingles)."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from wardbook.llm.workers import split_words

# An odd multiplier with well-mixed bits: 2 ** 64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of ``length`` words.

    ASCII letters are lowercased. A text with fewer words yields one shingle, and a text with no words yields none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]
    shingles = _hash_windows(hashes, length)
    results = []
    for start, stop in pairwise(offsets.tolist()):
        if stop - start < length:
            results.append(_hash_windows(hashes[start:stop], max(stop - start, 1)))
        else:
            doc_shingles = np.sort(shingles[start : stop - length + 1])
            is_duplicate = doc_shingles[1:] == doc_shingles[:-1]
            results.append(
                np.delete(doc_shingles, np.flatnonzero(is_duplicate))
                if is_duplicate.any()
                else doc_shingles
            )
    return results


def _hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    window_hashes = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for offset in range(length):
        window_hashes ^= hashes[offset : offset + len(window_hashes)]
        window_hashes *= _MULTIPLIER
        window_hashes ^= window_hashes >> 32
    return window_hashes.view(np.int64)
