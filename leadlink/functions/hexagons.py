"""Axial coordinates on a planar hexagonal grid: ``q`` points east and ``r`` 60 degrees counterclockwise from it."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The grid's equal-area projection has its standard parallel at 30 degrees and distorts shapes at other latitudes.
TRUE_SCALE_FACTOR = math.cos(math.radians(30))


def to_axial(x: Column, y: Column) -> tuple[Column, Column]:
    """Convert a Cartesian position, in units of cell centre spacing, to fractional axial coordinates."""
    return x - y / math.sqrt(3), 2 * y / math.sqrt(3)


def nearest_cell(q: Column, r: Column) -> tuple[Column, Column]:
    """Round fractional axial coordinates to the nearest cell using cube rounding.

    Cube coordinates sum to 0, so the one with the largest rounding error is derived from the other two.
    """
    cube_coords = q, r, -q - r
    rounded_q, rounded_r, rounded_s = map(F.rint, cube_coords)
    q_error, r_error, s_error = (F.abs(F.rint(coord) - coord) for coord in cube_coords)
    derive_q = q_error > F.greatest(r_error, s_error)
    return (
        F.when(derive_q, -rounded_r - rounded_s).otherwise(rounded_q).cast("long"),
        F.when(~derive_q & (r_error > s_error), -rounded_q - rounded_s)
        .otherwise(rounded_r)
        .cast("long"),
    )


def disk_offsets(rings: int) -> Column:
    """Return the ``struct<q_step, r_step>`` offsets of all cells within ``rings`` steps, including the origin."""
    offsets = range(-rings, rings + 1)
    q_steps, r_steps = zip(
        *[(q, r) for q in offsets for r in offsets if abs(q + r) <= rings], strict=True
    )
    return F.arrays_zip(F.lit(list(q_steps)), F.lit(list(r_steps))).cast(
        "array<struct<q_step: int, r_step: int>>"
    )
