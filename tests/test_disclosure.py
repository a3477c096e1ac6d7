"""Tests for bounds on suppressed counts, checked by enumerating all tables consistent with the published counts."""

from collections import Counter
from itertools import product

from tests.support import collect_sorted_rows, write_tables
from tests.test_suppression import SCHEMA, make_cells_from_discharges
from wardbook.operators.sizing import create_small_dataframe
from wardbook.plans.suppression import CELL_KEYS
from wardbook.quality.disclosure import hidden_cell_ranges, compute_suppressed_bounds


def make_cells_from_counts(counts):
    return make_cells_from_discharges(
        Counter({(*key, "R1"): count for key, count in counts.items()}).elements()
    )


def ranges(spark, counts, is_suppressed):
    flagged_cells = [
        (*cell, is_suppressed(*cell[:3])) for cell in make_cells_from_counts(counts)
    ]
    cells_df = create_small_dataframe(
        spark, flagged_cells, f"{SCHEMA}, is_hidden boolean"
    )
    return collect_sorted_rows(
        compute_suppressed_bounds(cells_df).select(
            *CELL_KEYS, "lowest", "highest", "is_exposed"
        )
    )


def test_suppressed_2x2_block_bounds_match_brute_force(spark):
    suppressed = {("a", "F"): 3, ("a", "M"): 4, ("b", "F"): 6, ("b", "M"): 2}
    published = {("c", "F"): 20, ("c", "M"): 30}

    def is_suppressed(hospital, _, category):
        return (hospital, category) in suppressed

    def get_published(values):
        return {
            cell
            for cell in make_cells_from_counts(
                published | dict(zip(suppressed, values))
            )
            if not is_suppressed(*cell[:3])
        }

    feasible = [
        values
        for values in product(range(1, 9), repeat=4)
        if get_published(values) == get_published(suppressed.values())
    ]
    expected = [
        (name, "sex", sex, min(counts), max(counts), False)
        for (name, sex), counts in zip(suppressed, zip(*feasible))
    ]
    assert ranges(spark, suppressed | published, is_suppressed) == expected


def test_two_single_discharge_cells_expose_complementary_cells(spark):
    counts = {("a", "F"): 1, ("a", "M"): 1, ("b", "F"): 20, ("b", "M"): 30}
    bounds = ranges(
        spark,
        counts,
        lambda hospital, dimension, _: dimension == "sex" and hospital != "ALL",
    )
    assert bounds == [
        (hospital, "sex", sex, count, count, True)
        for (hospital, sex), count in counts.items()
    ]


def test_counts_have_no_upper_bound_without_published_total(spark):
    bounds = ranges(spark, {("a", "F"): 5, ("a", "M"): 7}, lambda *_: True)
    assert {(row[1], *row[3:]) for row in bounds} == {
        ("sex", 1, None, False),
        ("race", 2, None, False),
        ("total", 2, None, False),
    }


def test_suppressed_counts_in_public_report_are_within_bounds(spark, awkward):
    rows = hidden_cell_ranges(spark, awkward, min_patients=4).collect()
    assert rows and all(row.lowest <= row.discharges <= row.highest for row in rows)


def test_empty_input_returns_no_bounds(spark, tmp_path):
    assert collect_sorted_rows(hidden_cell_ranges(spark, write_tables(tmp_path))) == []
