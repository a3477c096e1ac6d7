"""Test benchmark decontamination against a brute-force n-gram search."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    count_rows_by,
    create_corpus_df,
    generate_text,
    uses_python_workers,
)
from wardbook.llm import decontamination
from wardbook.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated_documents,
    with_contamination,
)
from wardbook.operators.sizing import create_small_dataframe

ITEMS = [
    (2, generate_text(1, 30)),
    (10, generate_text(1, 12)),
    (10, generate_text(1, 12)),
    (3, "What is É_2?"),
    (4, "one"),
    (5, None),
    (6, "?!"),
    (None, generate_text(7, 10)),
    (8, generate_text(8, 600)),
]
ROWS = [
    (1, generate_text(1, 9)),
    (2, generate_text(1, 10).replace(" ", ", \n").replace("a", "A")),
    (3, "so... WHAT is É 2; what is é 2"),
    (4, generate_text(7, 10)),
    (
        5,
        f"{generate_text(20, 100)} {generate_text(8, 600)} {generate_text(1, 30)} {generate_text(1, 30)}",
    ),
    (5, generate_text(1, 11)),
    (None, generate_text(1, 11)),
    (None, generate_text(1, 11)),
    *((i, f"{generate_text(i, i)} {generate_text(7, 10)}") for i in range(244, 260)),
    *EDGE_CASE_ROWS,
]


def create_benchmark_df(spark, items=ITEMS):
    return create_small_dataframe(spark, items, "item_id long, text string")


def compute_expected_contamination(text):
    def tokenize(raw_text):
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(raw_text))
        )

    ngram_index = defaultdict(set)
    words = tokenize(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in ITEMS
    ):
        for start in range(max(len(item_words) - 9, 1) if item_words else 0):
            ngram_index[item_words[start : start + 10]].add(item_id)
    for length in set(map(len, ngram_index)):
        for start in range(len(words) - length + 1):
            if words[start : start + length] in ngram_index:
                hit_positions.update(range(start, start + length))
                matched_item_ids |= ngram_index[words[start : start + length]]
    return (
        len(words),
        tuple(sorted(hit_positions)),
        tuple(sorted(map(str, matched_item_ids - {None}))),
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [decontamination.BROADCAST_THRESHOLD_BYTES, 1_000]
)
def test_hits_match_reference_below_and_above_broadcast_threshold(
    spark, broadcast_bytes
):
    docs = create_corpus_df(spark, ROWS, "items", "hash", "words", "finding")
    annotated_df = with_contamination(
        docs,
        create_benchmark_df(spark).withColumn("words", F.lit(1)),
        broadcast_bytes=broadcast_bytes,
    )
    expected = Counter(
        (doc_id, "finding", *compute_expected_contamination(text))
        for doc_id, text in ROWS
    )
    assert (
        count_rows_by(
            annotated_df, "doc_id", "finding", "n_words", "hit_words", "items"
        )
        == expected
    )
    assert not uses_python_workers(annotated_df)


def test_benchmark_far_above_broadcast_threshold_uses_single_probe_scan(
    spark, monkeypatch
):
    read_count = spark.sparkContext.accumulator(0)
    original_words = decontamination._words
    count_reads_udf = F.udf(
        lambda text: read_count.add(int(text == "watched")) or True, "boolean"
    )
    monkeypatch.setattr(
        decontamination,
        "_words",
        lambda: F.when(count_reads_udf("text"), original_words()),
    )
    annotated_df = with_contamination(
        create_corpus_df(spark, [(1, "watched")]),
        create_benchmark_df(spark),
        broadcast_bytes=100,
    )
    assert (
        count_rows_by(annotated_df, "n_words", "hit_words") == {(1, ()): 1}
        and read_count.value == 1
    )


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "_word_hashes",
        lambda words: F.transform(words, lambda _: F.lit(0)),
    )
    clean_df = drop_contaminated_documents(
        create_corpus_df(spark, ROWS, "items"), create_benchmark_df(spark)
    )
    assert count_rows_by(clean_df, "*") == Counter(
        (*row, "items") for row in ROWS if not compute_expected_contamination(row[1])[1]
    )


def test_removes_contaminated_spans_and_preserves_remaining_text(spark):
    rows = [
        (1, "-- So: what is É 2? Nobody knows."),
        (2, "One!"),
        (3, " Clean. "),
        (4, None),
    ]
    clean_df = cut_contaminated_spans(
        create_corpus_df(spark, rows), create_benchmark_df(spark)
    )
    assert set(count_rows_by(clean_df, "*")) == {
        (1, "-- So: Nobody knows."),
        (2, ""),
        (3, " Clean. "),
        (4, None),
    }


def test_empty_tables(spark):
    assert count_rows_by(
        with_contamination(
            create_corpus_df(spark, ROWS[:2]), create_benchmark_df(spark, [])
        ),
        "hit_words",
    ) == {((),): 2}
    assert not count_rows_by(
        with_contamination(create_corpus_df(spark, []), create_benchmark_df(spark)),
        "hit_words",
    )
