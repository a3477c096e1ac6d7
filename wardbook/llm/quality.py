"""Quality rules that filter out documents that are too short or too repetitive."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from wardbook.llm.corpus import WHITE_SPACE, with_derived_columns
from wardbook.llm.suffix_array import find_maximal_repeats
from wardbook.llm.workers import (
    to_list_array,
    offsets_to_parent_indices,
    split_words,
    sum_by_offsets,
    make_text_udf,
)

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_covered_words",
    "longest_repeat",
)
_METRICS_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in _COUNT_COLUMNS),
        "repeat_spans array<struct<start: long, end: long>>",
    ]
)
_SYMBOL_PATTERN = "[#*$%&|<>]"
_PHRASE_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to be kept. Lengths are in words, and percentages are of the total word count.

    The base rules are ``min_words`` and ``max_phrase_percent``, which limits the percentage of words in
    repeated three-word phrases. The other rules apply to passages (repeats of at least ``passage_words``
    words) and limit the percentage of words they cover and the length of the longest one.
    """

    min_words: int = 50
    max_phrase_percent: int = 50
    passage_words: int = 10
    max_covered_percent: int = 40
    max_repeat_words: int = 200

    def fails_base(self, metrics: Column) -> Column:
        """Return whether a text is too short or has too many repeated phrases."""
        word_count = metrics["n_words"]
        return (word_count < self.min_words) | (
            100 * metrics["n_repeat_words"] > self.max_phrase_percent * word_count
        )

    def keeps(self, metrics: Column) -> Column:
        """Return whether a text passes all rules."""
        return (
            ~self.fails_base(metrics)
            & (
                100 * metrics["n_covered_words"]
                <= self.max_covered_percent * metrics["n_words"]
            )
            & (metrics["longest_repeat"] <= self.max_repeat_words)
        )


def with_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics and the ``base_failed`` and ``kept`` flags to each document, without a shuffle.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words in repeated
    phrases), ``longest_repeat``, ``repeat_spans`` (the union of the repeated passages, as zero-based
    word positions with exclusive ends) and ``n_covered_words`` (their total length). Every occurrence
    of a repeat is counted, including the first and any that overlap.

    A null or empty text has all-zero metrics and is not kept. Each row is evaluated only on its own full
    text, so ids and duplicate rows have no effect. A value exactly at a threshold passes. Empty input
    returns no rows, and existing columns with the same name as an output column are overwritten.
    """

    def build_output_columns(metrics: Column) -> dict[str, Column]:
        fields = {name: metrics[name] for name in (*_COUNT_COLUMNS, "repeat_spans")}
        return {
            **fields,
            "base_failed": rules.fails_base(metrics),
            "kept": rules.keeps(metrics),
        }

    return with_derived_columns(
        docs, _build_metrics_column(docs, rules), build_output_columns
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``with_quality`` marks as ``kept``, unchanged."""
    return docs.where(rules.keeps(_build_metrics_column(docs, rules)))


def _build_metrics_column(docs: DataFrame, rules: QualityRules) -> Column:
    return make_text_udf(
        docs.sparkSession,
        partial(_compute_metrics, passage_words=rules.passage_words),
        _METRICS_SCHEMA,
    )("text")


def _compute_metrics(texts: pa.Array, passage_words: int) -> pa.StructArray:
    words, offsets = split_words(texts)
    text_indices = offsets_to_parent_indices(offsets)
    # Use one suffix array for the whole batch. Each symbol includes its text index, so repeats cannot match across texts.
    symbols = text_indices << 32 | words.dictionary_encode().indices.to_numpy()
    starts, ends = find_maximal_repeats(np.append(symbols, len(texts) << 32))

    def count_covered_words(
        span_starts: np.ndarray, span_ends: np.ndarray
    ) -> np.ndarray:
        return sum_by_offsets(
            span_ends - span_starts, np.searchsorted(span_starts, offsets)
        )

    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_indices[starts], ends - starts)
    passages = _merge_overlapping_spans(starts, ends, passage_words)
    spans = pa.StructArray.from_arrays(
        [bounds - offsets[text_indices[passages[0]]] for bounds in passages],
        ["start", "end"],
    )
    metrics = {
        "n_words": np.diff(offsets),
        "word_chars": sum_by_offsets(pc.utf8_length(words).to_numpy(), offsets),
        "n_symbols": pc.count_substring_regex(texts, _SYMBOL_PATTERN).cast(pa.int64()),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": count_covered_words(
            *_merge_overlapping_spans(starts, ends, _PHRASE_WORDS)
        ),
        "n_covered_words": count_covered_words(*passages),
        "longest_repeat": longest_repeat,
        "repeat_spans": to_list_array(spans, np.searchsorted(passages[0], offsets)),
    }
    return pa.StructArray.from_arrays(list(metrics.values()), list(metrics))


def _merge_overlapping_spans(
    starts: np.ndarray, ends: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Drop spans shorter than ``min_length`` and merge the rest where they overlap. Spans must be in ascending order."""
    meets_min_length = ends - starts >= min_length
    starts = starts[meets_min_length]
    ends = ends[meets_min_length]
    is_group_start = starts >= np.r_[0, ends][:-1]
    return starts[is_group_start], ends[np.roll(is_group_start, -1)]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_word = (
        pc.binary_length(pc.ascii_ltrim(lines.values, WHITE_SPACE)).to_numpy() > 0
    )
    keys = (
        offsets_to_parent_indices(lines.offsets.to_numpy()) << 32
        | lines.values.dictionary_encode().indices.to_numpy()
    )
    keys = np.sort(keys[has_word])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))
