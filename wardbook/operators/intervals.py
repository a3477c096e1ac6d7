"""Merge overlapping or nearly adjacent intervals into continuous spells (gaps and islands)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_spells(
    intervals: DataFrame, key: str, start: Column, end: Column, max_gap: int
) -> DataFrame:
    """Add a ``spell`` column that numbers each key's spells from 1. ``start`` and ``end`` are integer columns.

    An interval starts a new spell if it begins more than ``max_gap`` after the latest end of all
    preceding intervals. That running maximum is also added, as ``reach``.

    All intervals for a key are sorted in a single task, so pre-aggregate them until their count is
    bounded by the date range. This is always possible: intervals that start within ``max_gap`` of each
    other belong to the same spell and can be merged beforehand.
    """
    window = Window.partitionBy(key).orderBy(start, end)
    running_max_df = intervals.withColumn(
        "reach", F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    is_new_spell = F.col("reach").isNull() | (start - F.col("reach") > max_gap)
    return running_max_df.withColumn(
        "spell", F.count_if(is_new_spell).over(window).cast("int")
    )
