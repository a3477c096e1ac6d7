"""Consecutive row numbers and running totals over a whole table, without a single-partition window.

Rows are range-partitioned, then sorted and numbered within each partition; only one subtotal per
partition is collected to the driver. Range boundaries come from a sample, so the partitions are
checkpointed: recomputation after executor loss could otherwise move rows between partitions that
were already counted. ``order`` must uniquely identify each row, which also lets a skewed leading
sort key span multiple partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.operators.windows import min_measure, with_group_measures
from wardbook.sources.scratch import checkpoint

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_PARTITION_ROW_MASK = (1 << 33) - 1


def with_row_numbers(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort the rows and add consecutive row numbers, starting at 1, as ``output_col``. Requires one shuffle."""
    ranges = checkpoint(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    offset = _compute_range_offsets(ranges, {output_col: F.lit(1)})[output_col]
    return ranges.withColumn(
        output_col, offset + F.col(output_col).bitwiseAND(_PARTITION_ROW_MASK) + 1
    ).drop("_range")


def with_running_totals(
    df: DataFrame, order: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a running total of each amount, including the current row. Amounts must be non-null integers."""
    ranges = checkpoint(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    offsets = _compute_range_offsets(ranges, amounts)
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: offsets[name] + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return ranges.withColumns(totals).drop("_range")


def with_running_distinct_count(
    df: DataFrame, value_col: str, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a running distinct count of ``value_col``, including the current row, as ``output_col``."""
    sort_key = F.struct(*order)
    flagged = with_group_measures(df, [value_col], {"_first": min_measure(sort_key)})
    flagged = flagged.withColumn("_first", (F.col("_first") == sort_key).cast("int"))
    return with_running_totals(flagged, order, {output_col: F.col("_first")}).drop(
        "_first"
    )


def _compute_range_offsets(
    ranges: DataFrame, amounts: Mapping[str, Column]
) -> dict[str, Column]:
    sums = [F.sum(amount).alias(name) for name, amount in amounts.items()]
    subtotals = {
        row["_range"]: row for row in ranges.groupBy("_range").agg(*sums).collect()
    }

    def build_offset_expr(name: str) -> Column:
        range_totals = (
            subtotals[i][name] if i in subtotals else 0
            for i in range(max(subtotals, default=0))
        )
        return F.expr(
            f"array({', '.join(f'{offset}L' for offset in accumulate(range_totals, initial=0))})[_range]"
        )

    return {name: build_offset_expr(name) for name in amounts}
