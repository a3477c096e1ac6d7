"""Primary and complementary cell suppression, so that no suppressed count can be derived from the marginal totals.

A suppressed count is protected if some perturbation of suppressed cells alone changes it and preserves every sum.
Within a hospital, an elementary perturbation transfers a discharge between two suppressed categories or, if the
total is suppressed, adds one to the hospital. Across hospitals, perturbations must cancel out or be absorbed by
suppressed cells of ``ALL``.

1. In each hospital, if a dimension has exactly one small cell, also suppress its smallest other cell.
2. Repeatedly set aside any hospital with a perturbation that the others can't cancel. The remaining hospitals
   protect each other. Each removal lowers the rank of the remaining perturbations, so the number set aside is
   bounded by the number of categories, regardless of the number of hospitals.
3. Solve exactly for this subset, ``ALL`` and some candidate partner hospitals. Start with all their cells
   suppressed, and publish each in priority order unless that would determine the count of a small cell.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.operators.sizing import create_small_dataframe
from wardbook.plans.workbook import ALL, TOTAL, build_demographic_cells
from wardbook.sources.delimited import write_csv
from wardbook.sources.extracts import Source, open_extracts
from wardbook.sources.scratch import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
)

log = logging.getLogger(__name__)

CELL_KEYS = ["hospital", "dimension", "category"]
METRIC_COLUMNS = ("discharges", "patients", "mean_los", "total_charge")

_ZERO_TOLERANCE = 1e-9

Category = tuple[str, str]


def suppress_cells(cells: DataFrame, min_patients: int) -> DataFrame:
    """Add ``is_small`` and ``is_hidden`` flags to the output of ``summarize_demographics``.

    No suppressed discharge count can be derived from the published ones, and publishing any complementary cell
    would disclose a small one. The result depends only on the values, not on row order.
    """
    flagged = materialize(
        _with_complementary_suppression(
            cells.withColumn("is_small", F.col("patients") < min_patients)
        )
    )
    categories, partners = _get_categories_and_partner_hospitals(flagged)
    subset, basis = _expand_hospital_subset(flagged, categories, {ALL, *partners})
    in_subset = F.col("hospital").isin(subset)
    suppressed_keys = _select_cells_to_suppress(
        sorted(flagged.where(in_subset).collect(), key=_cell_priority_key),
        categories,
        basis,
    )
    suppressed = create_small_dataframe(
        cells.sparkSession,
        suppressed_keys,
        " string, ".join([*CELL_KEYS, "is_chosen boolean"]),
    )
    is_hidden = F.when(in_subset, F.col("is_chosen").isNotNull()).otherwise(
        F.col("is_hidden")
    )
    return (
        flagged.join(suppressed, CELL_KEYS, "left")
        .withColumn("is_hidden", is_hidden)
        .drop("is_chosen")
    )


def workbook_cell_suppression(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    min_patients: int = 11,
) -> DataFrame:
    """Write the public demographics sheet, and return every cell with its true counts and suppression flags.

    A cell is small if it has fewer than ``min_patients`` patients. The sheet leaves all metrics of suppressed
    cells empty and doesn't reveal which of those cells are small.
    """
    cells = suppress_cells(
        build_demographic_cells(open_extracts(spark, source)), min_patients
    )
    cells, counts = materialize_with_metrics(
        cells, small=F.count_if("is_small"), hidden=F.count_if("is_hidden")
    )
    masked_metrics = (
        F.when(~F.col("is_hidden"), F.col(name)).alias(name) for name in METRIC_COLUMNS
    )
    sheet = cells.select(*CELL_KEYS, *masked_metrics, "is_hidden").orderBy(*CELL_KEYS)
    write_csv(
        sheet, f"{resolve_output_folder(spark, output)}/workbook/demographics_public"
    )
    log.info(
        "hid %d small cells and %d further ones",
        counts["small"],
        counts["hidden"] - counts["small"],
    )
    return cells.select(*CELL_KEYS, "discharges", "patients", "is_small", "is_hidden")


def _with_complementary_suppression(cells: DataFrame) -> DataFrame:
    dimension_window = Window.partitionBy("hospital", "dimension")
    is_smallest_other = (
        F.row_number().over(
            dimension_window.orderBy("is_small", "discharges", "category")
        )
        == 1
    )
    is_complementary = (
        F.count_if("is_small").over(dimension_window) == 1
    ) & is_smallest_other
    return cells.withColumn("is_hidden", F.col("is_small") | is_complementary)


def _get_categories_and_partner_hospitals(
    cells: DataFrame,
) -> tuple[dict[Category, int], set[str]]:
    """Return an index per category, and the hospitals with each category's smallest and largest published cell."""
    published = F.when(
        ~F.col("is_hidden") & (F.col("hospital") != ALL),
        F.struct("discharges", "hospital"),
    )
    extremes = (
        cells.groupBy("dimension", "category")
        .agg(F.min(published)["hospital"], F.max(published)["hospital"])
        .collect()
    )
    category_indices = {
        category: idx
        for idx, category in enumerate(sorted(row[:2] for row in extremes))
    }
    return category_indices, {
        hospital for row in extremes for hospital in row[2:] if hospital is not None
    }


def _build_perturbations(suppressed: DataFrame) -> DataFrame:
    """Return a spanning set of perturbations per hospital, as the categories each ``raises`` and ``lowers``."""
    categories = F.sort_array(F.collect_list(F.struct("dimension", "category"))).alias(
        "categories"
    )
    by_dimension = suppressed.groupBy("hospital", "dimension").agg(categories)
    first = F.col("categories")[0]
    transfers = by_dimension.select(
        "hospital", first.alias("first"), F.explode(F.array_remove("categories", first))
    )
    additions = by_dimension.groupBy("hospital").agg(
        F.sort_array(F.collect_list(first)).alias("raises")
    )
    additions = additions.where(F.array_contains("raises.dimension", TOTAL)).withColumn(
        "lowers", F.slice("raises", 1, 0)
    )
    return additions.union(
        transfers.select("hospital", F.array("col"), F.array("first"))
    )


def _expand_hospital_subset(
    cells: DataFrame, categories: Mapping[Category, int], subset: set[str]
) -> tuple[set[str], np.ndarray]:
    """Add hospitals to ``subset`` until the rest protect each other. Also return a perturbation basis for the rest."""
    perturbations = materialize(_build_perturbations(cells.where("is_hidden")))
    while True:
        sole_hospital = F.when(F.count("*") == 1, F.min("hospital"))
        distinct = (
            perturbations.where(~F.col("hospital").isin(subset))
            .groupBy("raises", "lowers")
            .agg(sole_hospital)
            .collect()
        )
        vectors, hospitals = np.zeros((len(distinct), len(categories))), np.empty(
            len(distinct), object
        )
        for idx, (raises, lowers, hospitals[idx]) in enumerate(
            sorted(distinct, key=lambda row: row[:2])
        ):
            vectors[idx, [categories[category] for category in raises]] = 1
            vectors[idx, [categories[category] for category in lowers]] = -1
        basis = _compute_row_basis(vectors)
        unprotected = {
            hospital
            for hospital in set(hospitals) - {None}
            if len(_compute_row_basis(vectors[hospitals != hospital])) < len(basis)
        }
        if not unprotected:
            return subset, basis
        subset = subset | unprotected


def _cell_priority_key(cell: Row) -> tuple:
    return (
        cell.hospital != ALL,
        cell.dimension != TOTAL,
        -cell.discharges,
        cell.hospital,
        cell.dimension,
        cell.category,
    )


def _select_cells_to_suppress(
    cells: Sequence[Row], categories: Mapping[Category, int], basis: np.ndarray
) -> list[tuple]:
    """Select the cells that must stay suppressed, given the perturbation ``basis`` of all other hospitals."""
    # Each row is a perturbation that an attacker can't rule out, with one column per cell and per basis vector.
    perturbations = np.eye(len(cells) + len(basis))
    for coefficients in _build_sum_constraints(cells, categories, basis):
        _apply_elimination_step(
            perturbations,
            perturbations[:, list(coefficients)] @ list(coefficients.values()),
        )
    small_indices = np.flatnonzero([cell.is_small for cell in cells])
    suppressed_keys = []
    for idx, cell in enumerate(cells):
        if cell.is_small or _determines_any_cell(perturbations, idx, small_indices):
            suppressed_keys.append((*(cell[name] for name in CELL_KEYS), True))
        else:
            _apply_elimination_step(perturbations, perturbations[:, idx].copy())
    return suppressed_keys


def _build_sum_constraints(
    cells: Sequence[Row], categories: Mapping[Category, int], basis: np.ndarray
) -> list[dict[int, float]]:
    """Return the publicly known sum constraints, as coefficients of cell and basis terms that sum to zero."""
    total_indices = {
        cell.hospital: idx for idx, cell in enumerate(cells) if cell.dimension == TOTAL
    }
    within_hospital = defaultdict(dict)
    across_hospitals = {
        category: dict(enumerate(basis[:, col_idx], len(cells)))
        for category, col_idx in categories.items()
    }
    for idx, cell in enumerate(cells):
        across_hospitals[cell.dimension, cell.category][idx] = (
            -1 if cell.hospital == ALL else 1
        )
        if cell.dimension != TOTAL:
            within_hospital[cell.hospital, cell.dimension] |= {
                idx: 1,
                total_indices[cell.hospital]: -1,
            }
    return [*within_hospital.values(), *across_hospitals.values()]


def _apply_elimination_step(matrix: np.ndarray, residuals: np.ndarray) -> None:
    """Apply one Gaussian elimination step in place, restricting the row space to vectors with zero residual."""
    if len(nonzero_rows := np.flatnonzero(np.abs(residuals) > _ZERO_TOLERANCE)):
        pivot = np.abs(residuals).argmax()
        matrix[nonzero_rows] -= np.outer(
            residuals[nonzero_rows] / residuals[pivot], matrix[pivot]
        )


def _determines_any_cell(
    perturbations: np.ndarray, cell: int, targets: np.ndarray
) -> bool:
    """Return whether any of the ``targets`` varies only in proportion to ``cell``, and so is determined by it."""
    pivot = np.abs(perturbations[:, cell]).argmax()
    if abs(perturbations[pivot, cell]) <= _ZERO_TOLERANCE:
        return False
    candidates = targets[np.abs(perturbations[pivot, targets]) > _ZERO_TOLERANCE]
    residuals = perturbations[:, candidates] - np.outer(
        perturbations[:, cell] / perturbations[pivot, cell],
        perturbations[pivot, candidates],
    )
    return bool((np.abs(residuals) <= _ZERO_TOLERANCE).all(axis=0).any())


def _compute_row_basis(vectors: np.ndarray) -> np.ndarray:
    """Return a minimal subset of the rows that spans the row space."""
    reduced, pivot_rows = vectors.copy(), []
    for column in reduced.T:
        if np.abs(column).max(initial=0) > _ZERO_TOLERANCE:
            pivot_rows.append(np.abs(column).argmax())
            _apply_elimination_step(reduced, column.copy())
    return vectors[pivot_rows]
