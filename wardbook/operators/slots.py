"""Ordered lists per group: the first N entries as rows or arrays, or all entries as a delimited string."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LINES_PER_CHUNK = 65_536


def first_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], slots: int
) -> DataFrame:
    """Return the first ``slots`` rows of each group, with their zero-based position in column ``slot``.

    Spark pushes a limit on ``row_number`` down to every task before the shuffle, so a group of any size
    shuffles at most ``slots`` rows per input partition.
    """
    ranked = df.withColumn(
        "slot", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(F.col("slot") <= slots).withColumn("slot", F.col("slot") - 1)


def collect_slot_arrays(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    slots: int,
    /,
    **entries: Column,
) -> DataFrame:
    """Return one row per group, with the ``entries`` of its first ``slots`` rows collected into arrays.

    This reuses the partitioning and ordering of ``first_n_per_group``, avoiding another shuffle or sort.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    arrays = [
        F.collect_list(entry).over(window).alias(name)
        for name, entry in entries.items()
    ]
    return (
        first_n_per_group(df, keys, order, slots)
        .select(*keys, "slot", *arrays)
        .where("slot = 0")
        .drop("slot")
    )


def concat_ordered_entries(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    entries: Mapping[str, Column],
    separator: str = ";",
) -> DataFrame:
    """Concatenate each group's ``entries`` into delimited strings, sorted by the unique integer ``order_col``.

    Nulls become empty strings, so a group's lists stay aligned. Rows are first sorted and concatenated
    in bounded chunks, so the task that builds the final value only merges the per-chunk strings.
    """
    entry_cols = [
        F.coalesce(entry, F.lit("")).alias(name) for name, entry in entries.items()
    ]
    concat_cols = [
        F.array_join(F.col("_pieces")[name], separator).alias(name) for name in entries
    ]

    def concatenate(
        parts: DataFrame, group_cols: Sequence[str], sort_col: str
    ) -> DataFrame:
        sorted_entries = F.sort_array(F.collect_list(F.struct(sort_col, *entries)))
        return (
            parts.groupBy(*group_cols)
            .agg(sorted_entries.alias("_pieces"))
            .select(*group_cols, *concat_cols)
        )

    chunked = df.select(
        *keys,
        order_col,
        F.expr(f"`{order_col}` div {_LINES_PER_CHUNK}").alias("_chunk"),
        *entry_cols,
    )
    return concatenate(
        concatenate(chunked, [*keys, "_chunk"], order_col), keys, "_chunk"
    )
