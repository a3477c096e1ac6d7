"""Tests for suffix arrays and quality metrics against brute-force n-gram counting."""

import random
from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    count_rows_by,
    create_corpus_df,
    generate_text,
    split_words,
)
from wardbook.llm.quality import drop_low_quality, with_quality
from wardbook.llm.suffix_array import (
    build_lcp_array,
    find_maximal_repeats,
    build_suffix_array,
)


def find_repeated_ngram_positions(words, length):
    ngrams = [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(length)
    }


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    longest_repeat = 0
    while find_repeated_ngram_positions(words, longest_repeat + 1):
        longest_repeat += 1
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_repeat_words, n_covered_words = (
        len(find_repeated_ngram_positions(words, length)) for length in (3, 10)
    )
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        n_covered_words,
        longest_repeat,
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_and_lcp_arrays_match_naive_sort(tokens):
    sequence = [*tokens, 3]
    suffix_array = build_suffix_array(np.array(sequence))
    suffixes = [sequence[start:] for start in suffix_array]
    assert suffixes == sorted(sequence[start:] for start in range(len(sequence)))
    lcp_lengths = [len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])]
    assert build_lcp_array(np.array(sequence), suffix_array).tolist() == [
        0,
        *lcp_lengths,
    ]
    spans = [range(*span) for span in zip(*find_maximal_repeats(np.array(sequence)))]
    assert {
        pos for span in spans if len(span) >= 4 for pos in span
    } == find_repeated_ngram_positions(tokens, 4)


def test_metrics_match_reference_on_random_and_edge_case_rows(spark):
    rng = random.Random(2)
    fragments = [
        "a ",
        "b ",
        "A\t",
        "é#\n",
        "\n",
        " \n",
        "<|> ",
        generate_text(1, 12) + "\n",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 50))))
        for doc_id in range(200)
    ] + EDGE_CASE_ROWS
    metric_columns = "n_words word_chars n_symbols n_dup_lines n_repeat_words n_covered_words longest_repeat".split()
    quality_df = with_quality(
        create_corpus_df(spark, rows, "result", "n_words", "kept")
    )
    expected = Counter(
        (doc_id, "result", *compute_expected_metrics(text)) for doc_id, text in rows
    )
    assert count_rows_by(quality_df, "doc_id", "result", *metric_columns) == expected


def test_thresholds_are_inclusive(spark):
    def repeat_passage(passage_length, gap_length):
        return f"{generate_text(1, passage_length)} {generate_text(2, gap_length)} {generate_text(1, passage_length)}"

    texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        repeat_passage(20, 60),
        repeat_passage(20, 59),
        repeat_passage(200, 900),
        repeat_passage(201, 900),
    ]
    docs = create_corpus_df(
        spark,
        [
            *enumerate([*texts, repeat_passage(25, 50), repeat_passage(25, 49)]),
            (8, None),
            (9, ""),
        ],
        "kept",
    )
    results = with_quality(docs).orderBy("doc_id").collect()
    assert [row.doc_id for row in results if row.base_failed] == [0, 7, 8, 9]
    assert [row.doc_id for row in results if row.kept] == [1, 2, 4]
    assert results[2].repeat_spans == [(0, 20), (80, 100)]
    assert set(count_rows_by(drop_low_quality(docs), "*")) == {
        (doc_id, texts[doc_id], "kept") for doc_id in (1, 2, 4)
    }


def test_handles_empty_corpus_and_null_text(spark):
    assert not count_rows_by(with_quality(create_corpus_df(spark, [])), "kept")
    assert count_rows_by(
        with_quality(create_corpus_df(spark, [(1, None)])),
        "n_words",
        "repeat_spans",
        "kept",
    ) == {(0, (), False): 1}
