"""Array column expressions that run in near-linear time on very long documents."""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` reads it for every element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def prefix_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an array of n integers, in log n passes that each double the stride."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(initial) + 1).cast("int")),
            initial,
            scan_step,
        )

    return bind(values.cast("array<int>"), scan)


def drop_positions(items: Column, positions: Column) -> Column:
    """Remove the elements at the zero-based ``positions`` from ``items``, which must be a non-empty array."""

    def select_remaining(arr: Column) -> Column:
        return F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(arr) - 1), positions),
            lambda i: arr[i],
        )

    return bind(items, select_remaining)


def with_slicer(
    text: Column, func: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call ``func`` with a function that slices ``text`` by zero-based code point offsets ``[start, end)``.

    Spark's substring scans a string from the start, but has random access into fixed-width UTF-32 bytes.
    """

    def slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
        return F.decode(
            F.concat(
                F.lit(BOM_UTF32_BE),
                F.substring(utf32, 4 * start + 1, 4 * (end - start)),
            ),
            "UTF-32",
        )

    return bind(
        F.encode(text, "UTF-32"), lambda utf32: func(partial(slice_utf32, utf32))
    )
