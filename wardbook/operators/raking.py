"""Raking (iterative proportional fitting): weights that make a table match known margins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.sources.scratch import materialize_with_metrics

PASSES_PER_MATERIALIZATION = 5

# Weights with a relative change below this have converged to within floating-point precision.
_CONVERGENCE_TOLERANCE = 1e-13


def rake(cells: DataFrame, margins: Sequence[str], max_passes: int) -> DataFrame:
    """Compute the per-row ``weight`` of each cell in up to ``max_passes`` passes over ``margins``, in order.

    ``cells`` has one row per combination of the margin columns, with its row count in ``rows`` and its
    ``target``. Either may be 0, but both must have a positive total for every margin category. Each
    step rescales the weights to match the target totals for every category of one margin. The window
    runs over cells, so its size depends on the number of categories and not on their row counts.
    """
    fitted = cells.withColumn("weight", F.lit(1.0))
    for completed_passes in range(0, max_passes, PASSES_PER_MATERIALIZATION):
        fitted = fitted.withColumn("previous", F.col("weight"))
        for margin in list(margins) * min(
            PASSES_PER_MATERIALIZATION, max_passes - completed_passes
        ):
            margin_window = Window.partitionBy(margin)
            scale = F.sum("target").over(margin_window) / F.sum(
                F.col("rows") * F.col("weight")
            ).over(margin_window)
            fitted = fitted.withColumn("weight", F.col("weight") * scale)
        fitted, metrics = materialize_with_metrics(
            fitted, most=F.max(F.abs(F.try_divide("weight", "previous") - 1))
        )
        if (metrics["most"] or 0) < _CONVERGENCE_TOLERANCE:
            break
    return fitted.select(*margins, "weight")
