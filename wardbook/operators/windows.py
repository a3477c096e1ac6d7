"""Skew-aware window aggregations.

``Window.partitionBy(key)`` sorts all rows of a key in one task. These operators do that only for
non-skewed keys, and compute the same result for hot keys from partial aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardbook.operators.sizing import find_hot_keys
from wardbook.sources.scratch import materialize


@dataclass(frozen=True)
class Measure:
    """An aggregate of ``value`` that can be computed by merging partial aggregates. Nulls are ignored."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> Measure:
    """Return a sum measure, which is null if there are no non-null values."""
    return Measure(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def max_measure(value: Column | str) -> Measure:
    """Return a maximum measure. For a struct that starts with the sort key, it selects the latest row."""
    return Measure(value, F.max, F.greatest)


def min_measure(value: Column | str) -> Measure:
    """Return a minimum measure. For a struct that starts with the sort key, it selects the earliest row."""
    return Measure(value, F.min, F.least)


def with_group_measures(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add ``measures`` aggregated over each row's whole group. ``keys`` are compared with null-safe equality.

    Rows with hot keys are not shuffled: their aggregates, at most ``MAX_HOT_KEYS`` rows, are added
    with a broadcast join. Hot keys are detected in ``key_source`` if given.
    """
    window = Window.partitionBy(*keys)
    window_exprs = {
        name: measure.aggregate(measure.value).over(window)
        for name, measure in measures.items()
    }
    hot_keys = find_hot_keys(df if key_source is None else key_source, keys)
    if hot_keys is None:
        return df.withColumns(window_exprs)
    hot_df = df.where(hot_keys.test()).withColumn("_key", F.struct(*keys))
    hot_measures = hot_df.groupBy("_key").agg(*_build_aggregates(measures))
    hot_df = hot_df.join(F.broadcast(hot_measures), "_key").drop("_key")
    return df.where(~hot_keys.test()).withColumns(window_exprs).unionByName(hot_df)


def with_running_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, Measure],
    *,
    include_current: bool = False,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add ``measures`` aggregated over the preceding rows with the same key, sorted by ``order``.

    Rows with hot keys are range-partitioned evenly, regardless of their value distribution, and each
    range is sorted by its own task. One partial aggregate per key and range then carries the measures
    forward to later ranges. This scans the input several times, so it is materialized first: select
    only the columns you need. Hot keys are detected in ``key_source`` if given.
    """
    frame_end = Window.currentRow if include_current else -1

    def build_window_exprs(window: WindowSpec) -> dict[str, Column]:
        running_window = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {
            name: measure.aggregate(measure.value).over(running_window)
            for name, measure in measures.items()
        }

    window_exprs = build_window_exprs(Window.partitionBy(*keys).orderBy(*order))
    hot_keys = find_hot_keys(df if key_source is None else key_source, keys)
    if hot_keys is None:
        return df.withColumns(window_exprs)

    # Add a tiebreaker so equal rows can span partitions. Materialize to keep tiebreakers and ranges stable.
    materialized = materialize(df.withColumn("_tie", F.monotonically_increasing_id()))
    partitioned = materialized.where(hot_keys.test()).repartitionByRange(
        hot_keys.ranges(), *keys, *order, "_tie"
    )
    hot_df = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
    combine_exprs = {
        name: measure.combine(F.col("_carry")[name], F.col(name))
        for name, measure in measures.items()
    }
    hot_result = (
        hot_df.repartitionById(hot_keys.ranges(), "_range")
        .withColumns(
            build_window_exprs(
                Window.partitionBy("_range", *keys).orderBy(*order, "_tie")
            )
        )
        .withColumn("_key", F.struct(*keys))
        .join(
            F.broadcast(_compute_range_carry(hot_df, keys, measures)),
            ["_key", "_range"],
        )
        .withColumns(combine_exprs)
        .drop("_key", "_range", "_carry")
    )
    return (
        materialized.where(~hot_keys.test())
        .withColumns(window_exprs)
        .unionByName(hot_result)
        .drop("_tie")
    )


def with_as_of_measures(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    day: Column,
    measures: Mapping[str, Measure],
    *,
    looking_ahead: bool = False,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add ``measures`` aggregated over the events with the same key on or before each row's ``day``.

    ``events`` has the ``keys`` and a date column ``event_day``. With ``looking_ahead``, events on or
    after ``day`` are used instead. Rows and events are unioned into one timeline per key, so the cost
    scales with the sum of their counts rather than the product, as it would in a range join. A row
    with a null day or key matches no events.
    """
    sign = -1 if looking_ahead else 1
    event_values = F.struct(
        *(_to_column(measure.value).alias(name) for name, measure in measures.items())
    )
    valid_events = events.where(
        reduce(
            Column.__and__, (F.col(name).isNotNull() for name in (*keys, "event_day"))
        )
    )
    timeline = df.withColumns(
        {"_at": sign * F.unix_date(day), "_is_row": F.lit(True)}
    ).unionByName(
        valid_events.select(
            *keys,
            (sign * F.unix_date("event_day")).alias("_at"),
            F.lit(False).alias("_is_row"),
            event_values.alias("_event"),
        ),
        allowMissingColumns=True,
    )
    event_measures = {
        name: Measure(F.col("_event")[name], measure.aggregate, measure.combine)
        for name, measure in measures.items()
    }
    timeline = with_running_measures(
        timeline, keys, ["_at", "_is_row"], event_measures, key_source=key_source
    )
    return timeline.where("_is_row").drop("_at", "_is_row", "_event")


def _compute_range_carry(
    hot_df: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    # Ranges are sorted by key, so the row count is at most the number of ranges plus the number of hot keys.
    preceding = (
        Window.partitionBy("_key")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = F.struct(
        *(
            measure.aggregate(name).over(preceding).alias(name)
            for name, measure in measures.items()
        )
    )
    partial_aggs = hot_df.groupBy(F.struct(*keys).alias("_key"), "_range").agg(
        *_build_aggregates(measures)
    )
    return partial_aggs.select("_key", "_range", carry.alias("_carry"))


def _build_aggregates(measures: Mapping[str, Measure]) -> list[Column]:
    return [
        measure.aggregate(measure.value).alias(name)
        for name, measure in measures.items()
    ]


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
