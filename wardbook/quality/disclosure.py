"""Disclosure risk audit: how tightly an attacker can bound the suppressed counts in the public sheet.

Suppression ensures that the sum constraints alone determine no suppressed count. However, an attacker also knows
that every listed cell has at least one discharge, so two suppressed cells that sum to two are disclosed. This
audit uses bounds propagation: each term of a sum is constrained by the bounds of the other terms, iterating until
convergence. See Buzzigoli and Giusti, "An algorithm to calculate the lower and upper bounds of the elements of an
array given its marginals" (1999).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.operators.windows import total, with_group_measures
from wardbook.plans.suppression import CELL_KEYS, suppress_cells
from wardbook.plans.workbook import ALL, TOTAL, build_demographic_cells
from wardbook.sources.extracts import Source, open_extracts
from wardbook.sources.scratch import materialize_with_metrics


def compute_suppressed_bounds(cells: DataFrame) -> DataFrame:
    """Return the cells hidden by ``suppress_cells``, with inferable ``lowest`` and ``highest`` discharge bounds.

    ``highest`` is null if unbounded, and ``is_exposed`` is true if the bounds are equal. The true count always lies
    within them. Solving several constraints jointly may tighten them further, so a wide range doesn't prove safety.
    """
    published_count = F.when(~F.col("is_hidden"), F.col("discharges"))
    bounds = cells.withColumns(
        {"lowest": F.coalesce(published_count, F.lit(1)), "highest": published_count}
    )
    bounds, metrics = materialize_with_metrics(
        bounds, dimensions=F.collect_set(F.nullif("dimension", F.lit(TOTAL)))
    )
    while True:
        bounds, counts = materialize_with_metrics(
            _tighten_bounds(bounds, metrics["dimensions"]), moved=F.count_if("moved")
        )
        bounds = bounds.drop("moved")
        if not counts["moved"]:
            return bounds.where("is_hidden").withColumn(
                "is_exposed", F.col("lowest").eqNullSafe(F.col("highest"))
            )


def hidden_cell_ranges(
    spark: SparkSession, source: Source, min_patients: int = 11
) -> DataFrame:
    """Return suppressed cell bounds for the ``workbook_cell_suppression`` sheet, for review before publication."""
    bounds = compute_suppressed_bounds(
        suppress_cells(
            build_demographic_cells(open_extracts(spark, source)), min_patients
        )
    )
    return bounds.select(
        *CELL_KEYS, "discharges", "is_small", "lowest", "highest", "is_exposed"
    )


def _cell_equations(dimensions: list[str]) -> Column:
    """Return each ``equation`` that a cell appears in, with ``is_whole`` true where the cell is the marginal total."""
    hospital = F.col("hospital")
    dimension = F.col("dimension")
    null_string = F.lit(None).cast("string")

    def build_term(is_marginal: Column, *equation_key: Column) -> Column:
        return F.struct(
            F.array(*equation_key).alias("equation"), is_marginal.alias("is_whole")
        )

    cell_dimensions = F.when(
        dimension == TOTAL, F.lit(dimensions).cast("array<string>")
    ).otherwise(F.array(dimension))
    within_hospital = F.transform(
        cell_dimensions,
        lambda dim: build_term(dimension == TOTAL, hospital, dim, null_string),
    )
    return F.array_append(
        within_hospital,
        build_term(hospital == ALL, null_string, dimension, F.col("category")),
    )


def _tighten_bounds(bounds: DataFrame, dimensions: list[str]) -> DataFrame:
    """Run one propagation pass over all sum constraints, flagging cells whose bounds changed as ``moved``."""

    def get_signed_bound(bound: str, opposite_bound: str) -> Column:
        return F.when(F.col("is_whole"), -F.col(opposite_bound)).otherwise(F.col(bound))

    def get_implied_bound(bound: str) -> Column:
        others_are_bounded = F.col(f"unbounded_{bound}") == F.col(bound).isNull().cast(
            "long"
        )
        return F.when(
            others_are_bounded, F.zeroifnull(bound) - F.zeroifnull(f"all_{bound}")
        )

    # Negate the marginal total so that the terms of each equation sum to zero.
    terms = bounds.select("*", F.inline(_cell_equations(dimensions)))
    terms = terms.withColumns(
        {
            "least": get_signed_bound("lowest", "highest"),
            "most": get_signed_bound("highest", "lowest"),
        }
    )
    measures = {}
    for bound in ("least", "most"):
        measures |= {
            f"all_{bound}": total(bound),
            f"unbounded_{bound}": total(F.col(bound).isNull().cast("long")),
        }
    implied_bounds = {
        "floor": get_implied_bound("most"),
        "ceiling": get_implied_bound("least"),
    }
    lower_bound = F.greatest("lowest", F.max(get_signed_bound("floor", "ceiling")))
    upper_bound = F.least("highest", F.min(get_signed_bound("ceiling", "floor")))
    has_changed = (lower_bound > F.col("lowest")) | ~upper_bound.eqNullSafe(
        F.col("highest")
    )
    return (
        with_group_measures(terms, ["equation"], measures)
        .withColumns(implied_bounds)
        .groupBy(*bounds.columns)
        .agg(
            F.struct(
                lower_bound.alias("lowest"),
                upper_bound.alias("highest"),
                has_changed.alias("moved"),
            ).alias("narrowed")
        )
        .select(*bounds.drop("lowest", "highest").columns, "narrowed.*")
    )
