"""Tests that suppressed cells cannot be recovered by solving the linear system of marginal totals."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    read_csv_folder,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from wardbook.definitions import load_definition
from wardbook.operators.sizing import create_small_dataframe
from wardbook.plans.suppression import suppress_cells, workbook_cell_suppression

SCHEMA = "hospital string, dimension string, category string, discharges bigint, patients bigint"


def make_cells_from_discharges(discharges):
    """Aggregate (hospital, sex, race) discharges into cells, counting each discharge as a distinct patient."""
    counts = defaultdict(int)
    for hospital, sex, race in discharges:
        for category in (("sex", sex), ("race", race), ("total", "ALL")):
            counts[hospital, *category] += 1
            counts["ALL", *category] += 1
    return [(*cell, count, count) for cell, count in counts.items()]


def assert_suppression_safe_and_necessary(rows):
    """Assert that the totals determine no suppressed cell and each complementary cell would reveal a small cell."""
    suppressed = [row for row in rows if row[6]]
    constraints = defaultdict(dict)
    for i, (hospital, dimension, category, *_) in enumerate(suppressed):
        constraints["across", dimension, category][i] = -1 if hospital == "ALL" else 1
        for summed_dimension in (
            {row[1] for row in rows} - {"total"}
            if dimension == "total"
            else [dimension]
        ):
            constraints["within", hospital, summed_dimension][i] = (
                -1 if dimension == "total" else 1
            )
    coefficients = np.array(
        [
            [terms.get(i, 0) for i in range(len(suppressed))]
            for terms in constraints.values()
        ]
    )
    null_space = np.linalg.svd(coefficients)[2][np.linalg.matrix_rank(coefficients) :]
    assert (
        all(row[6] for row in rows if row[5])
        and np.linalg.norm(null_space, axis=0).min() > 1e-6
    )
    directions = null_space / np.linalg.norm(null_space, axis=0)
    is_small = np.array([row[5] for row in suppressed])
    assert (
        np.abs(directions[:, ~is_small].T @ directions[:, is_small]).max(axis=1)
        > 1 - 1e-9
    ).all()


def test_single_small_cell_suppresses_smallest_complementary_rectangle(spark):
    counts = {
        ("a", "F"): 3,
        ("a", "M"): 40,
        ("b", "F"): 20,
        ("b", "M"): 30,
        ("c", "F"): 90,
        ("c", "M"): 80,
    }
    cells = make_cells_from_discharges(
        [(*key, "R1") for key, count in counts.items() for _ in range(count)]
    )
    suppressed_df = (
        suppress_cells(create_small_dataframe(spark, cells, SCHEMA), 11)
        .where("is_hidden")
        .select("hospital", "category")
    )
    assert collect_sorted_rows(suppressed_df) == [
        ("a", "F"),
        ("a", "M"),
        ("b", "F"),
        ("b", "M"),
    ]


def test_two_suppressed_cells_per_total_are_not_assumed_safe(spark):
    # Two rectangles of small cells, connected by a hospital whose two small cells form a bridge in the graph.
    small_races = {"a": "12", "b": "12", "bridge": "23", "c": "34", "d": "34"}
    counts = {
        (hospital, "F", race): 2 if race in small_races[hospital] else 30
        for hospital in small_races
        for race in "1234"
    }
    cells = make_cells_from_discharges(Counter(counts).elements())
    rows = collect_sorted_rows(
        suppress_cells(create_small_dataframe(spark, cells, SCHEMA), 11)
    )
    assert_suppression_safe_and_necessary(rows)
    with pytest.raises(AssertionError):
        assert_suppression_safe_and_necessary([(*row[:6], row[5]) for row in rows])


@pytest.mark.parametrize("hospitals", [1, 6, 60])
def test_suppression_is_safe_minimal_and_order_independent_on_random_input(
    spark, hospitals
):
    rng = random.Random(hospitals)
    discharges = [
        (
            f"site {i}",
            *rng.choices("FMU", [50, 48, 2]),
            *rng.choices("123456", race_weights),
        )
        for i in range(hospitals)
        for race_weights in [[rng.choice([1, 20, 40]) for _ in range(5)] + [0.05]]
        for _ in range(rng.choice([4, 60, 200, 400]) if i else 200)
    ]
    cells = make_cells_from_discharges(discharges)
    rows = collect_sorted_rows(
        suppress_cells(create_small_dataframe(spark, cells, SCHEMA), 11)
    )
    assert_suppression_safe_and_necessary(rows)
    assert hospitals != 6 or rows == collect_sorted_rows(
        suppress_cells(
            create_small_dataframe(spark, cells[::-1], SCHEMA).repartition(3), 11
        )
    )


def test_published_sheet_omits_all_metrics_for_suppressed_cells(
    spark, awkward, tmp_path
):
    rows = collect_sorted_rows(
        workbook_cell_suppression(spark, awkward, str(tmp_path), min_patients=4)
    )
    _, cells = run_sql(load_definition("workbook_demographics"), awkward)
    assert_same_rows([row[:5] for row in rows], [cell[:5] for cell in cells])
    assert all(row[5] == (row[4] < 4) for row in rows)
    assert_suppression_safe_and_necessary(rows)
    header, sheet = read_csv_folder(tmp_path / "workbook" / "demographics_public")
    assert "is_small" not in header and [
        not any(cell[3:7]) for cell in sorted(sheet)
    ] == [row[6] for row in rows]


def test_empty_input_returns_no_cells(spark, tmp_path):
    assert (
        collect_sorted_rows(workbook_cell_suppression(spark, write_tables(tmp_path)))
        == []
    )
