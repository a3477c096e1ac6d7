"""Extract sparse features from whole texts: a bias term, structural statistics, hashed words and hashed metadata."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from wardbook.llm.factorization import SparseRows
from wardbook.llm.workers import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_words,
    to_utf8_buffers,
)

# Byte classes whose relative frequencies in a text are used as statistics.
_BYTE_CLASSES = [
    *map(
        str.encode,
        (
            string.ascii_lowercase,
            string.ascii_uppercase,
            string.digits,
            " ",
            "\n",
            ".!?",
            ",;:",
        ),
    ),
    bytes(set(string.punctuation.encode()) - set(b".!?,;:")),
    bytes(range(0x80, 0x100)),
]
_BYTE_TO_CLASS = np.uint8(
    [
        next(
            (i for i, byte_class in enumerate(_BYTE_CLASSES) if byte in byte_class),
            len(_BYTE_CLASSES),
        )
        for byte in range(256)
    ]
)

# Each statistic in [0, 1] is linearly interpolated between its two nearest knots, with one feature per knot,
# so a model can fit a nonlinear response to it.
_NUM_KNOTS = 16
_NUM_STATISTICS = len(_BYTE_CLASSES) + 8

HASHED_FEATURE_OFFSET = 1 + _NUM_STATISTICS * _NUM_KNOTS


def extract_sparse_features(
    texts: pa.Array, metadata: np.ndarray, n_buckets: int
) -> SparseRows:
    """Return a sparse row per non-null text, with feature indices below ``HASHED_FEATURE_OFFSET + n_buckets``.

    ``metadata`` has a row of hashes for each text. A word's value is the square root of its relative
    frequency, so the words of a long text carry no more total weight than those of a short one.
    """
    n_docs = len(texts)
    words, word_offsets = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    doc_indices = offsets_to_parent_indices(word_offsets)
    n_words = np.diff(word_offsets)
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_to_bucket = (
        np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64) % n_buckets
    ).astype(np.int64)
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    bucket_docs, bucket_ids, bucket_counts = _count_pairs(
        doc_indices, word_to_bucket[word_ids]
    )

    word_statistics = _word_statistics(words, word_ids, doc_indices, n_words)
    statistics = [
        *_byte_class_ratios(texts),
        *word_statistics,
        *_line_statistics(texts, n_words),
    ]
    position = np.clip(np.stack(statistics, axis=1), 0, 1) * (_NUM_KNOTS - 1)
    knot = np.minimum(position.astype(np.int64), _NUM_KNOTS - 2)
    lower_index = 1 + np.arange(_NUM_STATISTICS) * _NUM_KNOTS + knot
    upper_weight = position - knot
    dense_indices = np.hstack(
        [
            np.zeros((n_docs, 1), np.int64),
            lower_index,
            lower_index + 1,
            HASHED_FEATURE_OFFSET + metadata % n_buckets,
        ]
    )
    dense_values = np.hstack(
        [np.ones((n_docs, 1)), 1 - upper_weight, upper_weight, np.ones(metadata.shape)]
    )

    row_indices = np.concatenate(
        [np.repeat(np.arange(n_docs), dense_indices.shape[1]), bucket_docs]
    )
    order = np.argsort(row_indices, kind="stable")
    features = np.concatenate(
        [dense_indices.ravel(), HASHED_FEATURE_OFFSET + bucket_ids]
    )[order]
    values = np.concatenate(
        [dense_values.ravel() / 2, np.sqrt(bucket_counts / n_words[bucket_docs])]
    )[order]
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=n_docs))
    return SparseRows(offsets, features.astype(np.int32), values.astype(np.float32))


def _byte_class_ratios(texts: pa.Array) -> np.ndarray:
    data, offsets = to_utf8_buffers(texts)
    n_classes = len(_BYTE_CLASSES) + 1
    flat_indices = np.repeat(np.arange(len(texts)) * n_classes, np.diff(offsets))
    flat_indices += _BYTE_TO_CLASS[data]
    counts = np.bincount(flat_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )[:, :-1]
    return np.sqrt(_safe_ratio(counts.T, np.diff(offsets)))


def _word_statistics(
    words: pa.Array, word_ids: np.ndarray, doc_indices: np.ndarray, n_words: np.ndarray
) -> list[np.ndarray]:
    """Compute scaled word count, mean word length, distinct word ratio, top word ratio and distinct bigram ratio."""
    n_docs = len(n_words)
    top_word_counts = np.zeros(len(n_words), np.int64)
    distinct_word_docs, _, counts = _count_pairs(doc_indices, word_ids)
    np.maximum.at(top_word_counts, distinct_word_docs, counts)
    same_doc = doc_indices[1:] == doc_indices[:-1]
    distinct_bigram_docs = _count_pairs(
        doc_indices[1:][same_doc],
        (word_ids[1:] * (word_ids.max(initial=0) + 1) + word_ids[:-1])[same_doc],
    )[0]
    word_bytes = np.bincount(doc_indices, pc.binary_length(words).to_numpy(), n_docs)
    return [
        np.log2(1 + n_words) / 15,
        _safe_ratio(word_bytes, n_words) / 15,
        _safe_ratio(np.bincount(distinct_word_docs, minlength=n_docs), n_words),
        np.sqrt(_safe_ratio(top_word_counts, n_words)),
        _safe_ratio(np.bincount(distinct_bigram_docs, minlength=n_docs), n_words - 1),
    ]


def _line_statistics(texts: pa.Array, n_words: np.ndarray) -> list[np.ndarray]:
    """Compute scaled words per line, the distinct line ratio and the ratio of lines with terminal punctuation."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.ascii_rtrim_whitespace(line_lists.values)
    offsets = line_lists.offsets.to_numpy()
    doc_indices = offsets_to_parent_indices(offsets)
    n_lines = np.diff(offsets)
    distinct_line_docs = _count_pairs(
        doc_indices, lines.dictionary_encode().indices.to_numpy().astype(np.int64)
    )[0]
    ends_sentence = sum(
        pc.ends_with(lines, mark).to_numpy(zero_copy_only=False) for mark in ".!?"
    )
    return [
        np.log2(1 + _safe_ratio(n_words, n_lines)) / 10,
        _safe_ratio(np.bincount(distinct_line_docs, minlength=len(texts)), n_lines),
        _safe_ratio(np.bincount(doc_indices, ends_sentence, len(texts)), n_lines),
    ]


def _count_pairs(
    doc_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted, distinct (document index, value) pairs and their counts. Values must be non-negative."""
    stride = values.max(initial=0) + 1
    pairs, counts = np.unique(doc_indices * stride + values, return_counts=True)
    return *np.divmod(pairs, stride), counts


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
