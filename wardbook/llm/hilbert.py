"""Compute the Hilbert curve index of a grid cell as a column expression.

The curve visits the corners of a hypercube in Gray-code order and recurses, reflected and rotated,
into the subcube at each corner. See Hamilton, "Compact Hilbert Indices" (2006).
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DIMENSIONS = 6


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of the cell at ``coordinates``, using ``bits`` bits per dimension."""
    dimensions = len(coordinates)
    if not 1 <= dimensions <= MAX_DIMENSIONS or not 1 <= dimensions * bits <= 63:
        raise ValueError(
            f"a curve has 1 to {MAX_DIMENSIONS} dimensions and 1 to 63 bits in all"
        )
    n_corners = 1 << dimensions
    transitions = F.from_json(
        F.lit(json.dumps(_build_transition_table(dimensions))), "array<int>"
    )

    def apply_transition(acc: Column, level: Column) -> Column:
        corner = reduce(
            Column.__add__,
            (
                F.bit_get(value, level) * (1 << axis)
                for axis, value in enumerate(coordinates)
            ),
        )
        transition = transitions[acc["state"] + corner]
        position = transition % n_corners
        return F.struct(
            (transition - position).alias("state"),
            (acc["index"] * n_corners + position).alias("index"),
        )

    initial_value = F.struct(
        F.lit(0).alias("state"), F.lit(0).cast("long").alias("index")
    )
    return F.aggregate(
        F.sequence(F.lit(bits - 1), F.lit(0)), initial_value, apply_transition
    )["index"]


def _build_transition_table(dimensions: int) -> list[int]:
    """Build a lookup table from (orientation, corner) to the subcube's orientation and position on the curve.

    An orientation consists of the curve's entry corner and exit axis. It is encoded as a multiple of
    the corner count, which leaves the low bits of each table entry for the position.
    """
    n_corners = 1 << dimensions

    def to_gray_code(value: int) -> int:
        return value ^ value >> 1

    def rotate_left(corner: int, shift: int) -> int:
        return (corner << shift | corner >> (dimensions - shift)) % n_corners

    transitions = [0] * (dimensions * n_corners * n_corners)
    for orientation in range(dimensions * n_corners):
        axis, entry = divmod(orientation, n_corners)
        for position in range(n_corners):
            subcube_entry = to_gray_code((position - 1) & ~1) if position else 0
            odd_position = (position - 1) | 1
            subcube_axis = (
                (
                    to_gray_code(odd_position) ^ to_gray_code(odd_position + 1)
                ).bit_length()
                - 1
                if position
                else 0
            )
            next_orientation = (axis + subcube_axis + 1) % dimensions * n_corners + (
                entry ^ rotate_left(subcube_entry, axis + 1)
            )
            transitions[
                orientation * n_corners
                + (entry ^ rotate_left(to_gray_code(position), axis + 1))
            ] = (next_orientation * n_corners + position)
    return transitions
