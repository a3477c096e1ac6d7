"""Tests for ranked search against brute-force scoring, and for the sharing graph against direct summation."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as some
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    count_rows_by,
    create_corpus_df,
    generate_text,
)
from tests.support import settings
from wardbook.llm import lexical_search
from wardbook.llm.lexical_search import rank_documents
from wardbook.llm.shared_sums import mine_sharing_graph
from wardbook.operators.sizing import create_small_dataframe


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


def compute_expected_rankings(docs, items, top=10, k1=8, b=75):
    doc_term_counts = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    num_docs = len(doc_term_counts)
    total_length = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    queries = defaultdict(list)
    rankings = Counter()
    for item_id, text in set(items):
        queries[item_id] += tokenize(text)

    def compute_bm25(query, counts):
        length_norm = 100 - b + b * counts.total() * num_docs // total_length
        weights = (
            (
                counts[term],
                math.floor(
                    1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
                ),
            )
            for term in query
        )
        return sum(
            idf * (10**9 * tf // (1000 * tf + k1 * length_norm))
            for tf, idf in weights
            if tf
        )

    for item_id, query in queries.items():
        scores = sorted(
            (-compute_bm25(query, counts), doc_id is None, doc_id)
            for doc_id, counts in doc_term_counts
        )[:top]
        rankings.update(
            (item_id, i + 1, doc_id, -neg_score)
            for i, (neg_score, _, doc_id) in enumerate(scores)
            if neg_score
        )
    return rankings


def sample_common_words(seed, count):
    return " ".join(
        random.Random(seed).choices(
            generate_text(0, 40).split(), [1 / rank for rank in range(1, 41)], k=count
        )
    )


def create_items_df(spark, rows, id_type="long"):
    return create_small_dataframe(
        spark, rows, f"item_id {id_type}, text string"
    ).withColumn("term", F.lit("other"))


DOCS = [
    *(
        (i, f"{sample_common_words(i, 5 + i % 50)}, {generate_text(i, 3)}")
        for i in range(200)
    ),
    *((doc_id, "Tied_TEXT tied") for doc_id in [*range(330, 300, -1), None]),
    *EDGE_CASE_ROWS,
]
ITEMS = [
    *((i, sample_common_words(1_000 + i, 12)) for i in range(30)),
    *[
        (40, "tied tied text"),
        (41, None),
        (42, "?!"),
        (43, "unheard-of"),
        (44, "ÉCOLE ß 😀 日本語 x\x00y"),
    ],
    *[
        (45, generate_text(905, 9)),
        (45, generate_text(905, 9)),
        (45, "one"),
        (None, generate_text(907, 5)),
        (46, generate_text(908, 3_000)),
    ],
]


@given(
    some.lists(some.lists(some.integers(0, 11), max_size=25), min_size=1, max_size=12)
)
def test_sharing_graph_matches_direct_sums(queries):
    values = np.random.default_rng(0).integers(0, 3, (12, 5)) * 100 ** np.arange(5)
    terms, doc_indices = np.nonzero(values)
    offsets = np.searchsorted(terms, np.arange(13))
    sums = mine_sharing_graph(queries).evaluate(
        5, offsets, doc_indices, values[terms, doc_indices]
    )
    assert sums.tolist() == [values[query].sum(axis=0).tolist() for query in queries]


def test_shared_term_set_is_summed_once():
    first_terms = list(range(20))
    second_terms = list(range(20, 30))
    queries = [
        [*first_terms, 100],
        [*first_terms, *second_terms, 101],
        [*second_terms, 102],
        [*first_terms, *second_terms, 103],
        [104],
    ]
    graph = mine_sharing_graph(queries)
    assert sorted(graph.term_edges[:, 1].tolist()) == [
        *first_terms,
        *second_terms,
        *range(100, 105),
    ]
    assert (graph.node_edges[:, 1] < graph.node_edges[:, 0]).all()
    assert min(Counter(graph.node_edges[:, 1].tolist()).values()) > 1


def test_rankings_match_brute_force_scoring(spark):
    ranked_df = rank_documents(
        create_corpus_df(spark, DOCS, "score", "terms", "found", "rank"),
        create_items_df(spark, ITEMS),
    )
    assert ranked_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert count_rows_by(ranked_df, "*") == compute_expected_rankings(DOCS, ITEMS)


def test_blocks_share_scans_and_rankings_are_independent_of_block_and_batch_size(
    spark, monkeypatch
):
    items = [(f"item {item_id}", text) for item_id, text in ITEMS[:-1]]
    scans = []
    original_blocks_by_scan = lexical_search._blocks_by_scan

    def blocks_by_scan_spy(*args):
        scans.extend(original_blocks_by_scan(*args))
        return scans

    monkeypatch.setattr(lexical_search, "BLOCKS_PER_SCAN", 3)
    monkeypatch.setattr(lexical_search, "_blocks_by_scan", blocks_by_scan_spy)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "9"}):
        ranked_df = rank_documents(
            create_corpus_df(spark, DOCS),
            create_items_df(spark, items, "string"),
            3,
            12,
            100,
            block_terms=100,
        )
        assert count_rows_by(ranked_df, "*") == compute_expected_rankings(
            DOCS, items, top=3, k1=12, b=100
        )
    assert list(map(len, scans)) == [3, 1]


@pytest.mark.parametrize(
    ("docs", "items"), [([], ITEMS), (DOCS, []), ([(1, None), (2, "...")], ITEMS)]
)
def test_empty_or_tokenless_input_returns_no_rows(spark, docs, items):
    assert (
        rank_documents(
            create_corpus_df(spark, docs), create_items_df(spark, items)
        ).count()
        == 0
    )
