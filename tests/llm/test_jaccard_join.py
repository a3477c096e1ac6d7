"""Tests for T-occurrence search and near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    count_rows_by,
    create_corpus_df,
    generate_text,
    split_words,
)
from wardbook.llm import divide_skip, jaccard_join
from wardbook.llm.divide_skip import merge_skip, find_spanning_edges
from wardbook.llm.jaccard_join import (
    BLOCK_SHINGLES,
    drop_near_duplicates,
    with_duplicate_groups,
    with_neighbor_counts,
)


def find_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels


def find_similar_pairs(sets, percent):
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]


def build_shingle_sets(rows, length):
    tokenized_texts = [tuple(split_words(ascii_lower(text))) for _, text in rows]
    return [
        {words[i : i + length] for i in range(max(len(words) - length + 1, 1))} - {()}
        for words in tokenized_texts
    ]


def compute_expected_groups(rows, length, percent):
    sets = build_shingle_sets(rows, length)
    labels = find_connected_components(len(rows), find_similar_pairs(sets, percent))
    for (doc_id, _), shingles, label in zip(rows, sets, labels):
        member_ids = [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        yield doc_id, len(shingles), min(member_ids, default=None)


def generate_near_duplicates(seed):
    """Generate rows by repeatedly mutating a few base texts, with similarities on both sides of the thresholds."""
    rng = random.Random(seed)
    texts = [
        generate_text(i, size).split()
        for i, size in enumerate((3, 12, 60, 100, 100, 150))
    ]
    while len(texts) < 260:
        words = list(rng.choice(texts[:6] if rng.random() < 0.6 else texts))
        for _ in range(rng.choice((0, 1, 1, 2, 3, 4))):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                ["new", "NEW", "other"], k=rng.randint(0, 2)
            )
        texts.append(
            words + generate_text(len(texts), rng.choice((0, 0, 8, 16))).split()
        )
    return list(zip(rng.sample(range(800), len(texts)), map(" ".join, texts)))


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 20), min_size=1), max_size=8),
    st.integers(1, 5),
    st.integers(1, 3),
)
def test_merge_skip_matches_brute_force_counts(posting_lists, min_count, stride):
    postings = [record_id for ids in posting_lists for record_id in sorted(ids)]
    matches = merge_skip(
        postings,
        pairwise(accumulate(map(len, posting_lists), initial=0)),
        min_count,
        lambda i: i + -i % stride,
    )
    assert list(matches) == [
        (i, n)
        for i, n in sorted(Counter(postings).items())
        if n >= min_count and i % stride == 0
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(-6, 6), min_size=1), max_size=14),
    st.sampled_from([30, 60, 85, 100]),
)
def test_spanning_edges_preserve_connected_components(sets, percent):
    sets, all_mask = sorted(sets, key=len), np.ones(len(sets), bool)
    arrays = [np.array(sorted(shingles)) for shingles in sets]
    edges = [
        edge[::-1]
        for edge in find_spanning_edges(
            arrays, np.arange(len(sets)), all_mask, all_mask, percent
        )
    ]
    labels = find_connected_components(len(sets), find_similar_pairs(sets, percent))
    assert (
        set(edges) <= set(find_similar_pairs(sets, percent))
        and find_connected_components(len(sets), edges) == labels
    )
    assert len(edges) == len(sets) - len(set(labels))


def test_near_duplicates_need_one_comparison_each(monkeypatch):
    candidates = []

    def merge_skip_spy(*args):
        for candidate in merge_skip(*args):
            candidates.append(candidate)
            yield candidate

    monkeypatch.setattr(divide_skip, "merge_skip", merge_skip_spy)
    sets = [np.r_[np.arange(100), 100 + i] for i in range(500)]
    all_mask = np.ones(500, bool)
    assert (
        len(list(find_spanning_edges(sets, np.arange(500), all_mask, all_mask, 85)))
        == len(candidates)
        == 499
    )


def test_pair_is_searched_only_in_lowest_shared_cell():
    rng, search_counts = random.Random(3), Counter()
    cells = [rng.sample(range(12), 5) for _ in range(40)]
    nodes = [
        {
            "node": i,
            "cells": node_cells,
            "indexed_in": node_cells[:3],
            "shingles": [1, 2],
        }
        for i, node_cells in enumerate(cells)
    ]
    for cell in range(12):
        tile = pa.Table.from_pylist(
            [{**node, "cell": cell} for node in nodes[::-1] if cell in node["cells"]]
        )
        order, sets = jaccard_join._sort_sets_by_size(tile)
        ids = tile["node"].to_numpy()[order]
        is_indexed = [cell in cells[node][:3] for node in ids]
        exclusions = jaccard_join._build_lower_cell_exclusions(tile, order)
        edges = divide_skip.find_all_edges(
            sets, np.ones(len(ids), bool), is_indexed, 85, exclusions
        )
        search_counts.update((ids[probe], ids[match], cell) for probe, match in edges)
    shared_cells = {
        (b, a): set(cells[b]) & set(cells[a][:3]) for a, b in combinations(range(40), 2)
    }
    assert search_counts == Counter(
        (*pair, min(common)) for pair, common in shared_cells.items() if common
    )


@pytest.mark.parametrize(
    "length, percent, block_shingles", [(4, 85, BLOCK_SHINGLES), (5, 80, 250)]
)
def test_groups_match_brute_force_with_and_without_cell_splitting(
    spark, length, percent, block_shingles
):
    boundary_rows = [
        (810 + i, generate_text(70, size + length - 1))
        for i, size in enumerate((100, percent, 126))
    ]
    rows = [
        *generate_near_duplicates(length),
        *boundary_rows,
        *EDGE_CASE_ROWS,
        (820, "ONE\n"),
        (821, ""),
        (822, generate_text(907, 60)),
    ]
    rows.append((823, generate_text(908, 29_000)))
    docs = create_corpus_df(spark, rows, "node", "digest", "component_id")
    grouped_df = with_duplicate_groups(docs, length, percent, block_shingles)
    expected = Counter(
        (*row, "node") for row in compute_expected_groups(rows, length, percent)
    )
    assert (
        count_rows_by(grouped_df, "doc_id", "n_shingles", "component_id", "node")
        == expected
    )
    assert (811, percent, 810, "node") in expected and (
        812,
        126,
        812,
        "node",
    ) in expected


@pytest.mark.parametrize(
    "length, percent, block_shingles", [(4, 85, BLOCK_SHINGLES), (5, 80, 1000)]
)
def test_neighbor_counts_match_brute_force_with_and_without_cell_splitting(
    spark, length, percent, block_shingles
):
    rows = [
        *generate_near_duplicates(length),
        *EDGE_CASE_ROWS,
        (820, "ONE\n"),
        (821, ""),
        (822, generate_text(907, 60)),
    ]
    degrees = Counter(
        node
        for edge in find_similar_pairs(build_shingle_sets(rows, length), percent)
        for node in edge
    )
    counts_df = with_neighbor_counts(
        create_corpus_df(spark, rows, "copies", "n_links"),
        length,
        percent,
        block_shingles,
    )
    assert count_rows_by(counts_df, "*") == Counter(
        (*row, "copies", degrees[i]) for i, row in enumerate(rows)
    )


def test_many_short_near_duplicates_form_one_group(spark):
    rows = [(i, f"{generate_text(1, 20)} word{i}") for i in range(1000)]
    assert count_rows_by(
        with_duplicate_groups(create_corpus_df(spark, rows)), "component_id"
    ) == {(0,): 1000}


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    expected_rows = [
        (1, generate_text(1, 100)),
        (3, generate_text(3, 100)),
        (3, generate_text(4, 100)),
        (5, None),
        (6, None),
        (None, generate_text(5, 9)),
    ]
    duplicate_rows = [
        (1, generate_text(1, 100)),
        (2, generate_text(1, 99)),
        (None, generate_text(1, 98)),
        (4, generate_text(4, 100)),
        (None, generate_text(5, 9)),
    ]
    deduplicated_df = drop_near_duplicates(
        create_corpus_df(spark, expected_rows + duplicate_rows, "copies", "n_shingles")
    )
    assert count_rows_by(deduplicated_df, "*") == Counter(
        (*row, "copies", "n_shingles") for row in expected_rows
    )


def test_empty_corpus_returns_no_rows(spark):
    assert not count_rows_by(
        with_duplicate_groups(create_corpus_df(spark, [])), "component_id"
    )
    assert not count_rows_by(
        with_neighbor_counts(create_corpus_df(spark, [])), "n_links"
    )


def test_prefilter_shingles_are_not_left_in_scratch_storage(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "wardbook.sources.scratch.shared_folder", lambda _: str(tmp_path)
    )
    grouped_df = with_duplicate_groups(
        create_corpus_df(
            spark,
            [
                (1, generate_text(1, 100)),
                (2, generate_text(1, 99)),
                (3, generate_text(3, 100)),
            ],
        )
    )
    assert count_rows_by(grouped_df, "component_id") == {(1,): 2, (3,): 1}
    stored_columns = {
        name
        for path in tmp_path.rglob("part-*.parquet")
        for name in pq.read_schema(path).names
    }
    assert "may_link" in stored_columns and "lowest" not in stored_columns
