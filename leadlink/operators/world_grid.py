"""Compute cell ids for H3, the open global hexagonal grid, with native Spark expressions.

A point is projected onto the nearest face of an icosahedron and snapped to that face's grid. Each
coarser resolution merges seven cells into one parent and yields one index digit, up to the base cell.
"""

from __future__ import annotations

import math
from functools import cache
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlink.functions import geo, hexagons, icosahedron
from leadlink.functions.columns import sum_of, with_computed
from leadlink.functions.geo import Point
from leadlink.operators.skew import lookup
from leadlink.session import materialize

MAX_RESOLUTION = 15

# Odd-resolution grids are rotated anticlockwise by this angle.
_ODD_RESOLUTION_ROTATION = math.asin(math.sqrt(3 / 28))
# Child digits at odd resolutions, indexed by remainder modulo 7.
_ODD_RESOLUTION_DIGITS = [0, 4, 2, 6, 1, 5, 3]
# Bit offsets in a cell id. The base cell is followed by three bits per digit; unused digits are all ones.
_CELL_MODE_BIT = 59
_RESOLUTION_BIT = 52
_BASE_CELL_BIT = 45

_FACE_CELL_KEY = ["_face", "_q", "_r"]


def with_world_cell(
    rows: DataFrame,
    point: Point,
    resolution: int,
    rings: int,
    *,
    cell: str,
    neighbours: str,
) -> DataFrame:
    """Add the point's H3 cell id as ``cell`` and the sorted ids of other cells within ``rings`` as ``neighbours``.

    Both are null for an invalid point. Ids are computed once per distinct cell, not per row.
    """
    if not 0 <= resolution <= MAX_RESOLUTION:
        raise ValueError(f"resolutions run from 0 to {MAX_RESOLUTION}")
    # Neighbours are computed in the plane of the cell's own face, which is only valid close to that face.
    if not 0 <= rings <= (2 if resolution >= 2 else 0):
        raise ValueError(
            "there can be up to two rings of neighbours, from resolution 2 on"
        )
    projected = materialize(_with_face_cell(rows, point, resolution), "placed")
    disk_cells = (
        projected.select(*_FACE_CELL_KEY)
        .dropna()
        .distinct()
        .select("*", F.inline(hexagons.disk_offsets(rings)))
    )
    centre_id = F.max(
        F.when((F.col("q_step") == 0) & (F.col("r_step") == 0), F.col("id"))
    )
    cell_ids = (
        _with_cell_id(
            disk_cells.withColumns(
                {"q": F.expr("_q + q_step"), "r": F.expr("_r + r_step")}
            ),
            resolution,
        )
        .groupBy(*_FACE_CELL_KEY)
        .agg(
            centre_id.alias(cell),
            F.sort_array(F.array_remove(F.collect_set("id"), centre_id)).alias(
                neighbours
            ),
        )
    )
    return lookup(projected, cell_ids, _FACE_CELL_KEY).drop(*_FACE_CELL_KEY)


def _with_face_cell(rows: DataFrame, point: Point, resolution: int) -> DataFrame:
    """Add the nearest icosahedron face and the axial coordinates of the point's cell on that face."""
    faces = icosahedron.faces()

    def project_onto(vectors: list, face_index: Column) -> Column:
        """Return the dot product of the point and ``vectors[face_index]``, given one vector per face."""
        components = F.get(F.lit([vector.tolist() for vector in vectors]), face_index)
        return sum_of(F.col("_xyz")[axis] * components[axis] for axis in range(3))

    def score_face(face_index: Column) -> Column:
        return F.struct(
            project_onto([face.centre for face in faces], face_index).alias("height"),
            face_index.alias("face"),
        )

    nearest_face = F.array_max(
        F.transform(F.sequence(F.lit(0), F.lit(len(faces) - 1)), score_face)
    )
    cos = math.cos(_ODD_RESOLUTION_ROTATION * (resolution % 2))
    sin = math.sin(_ODD_RESOLUTION_ROTATION * (resolution % 2))
    scale = (
        math.sqrt(7) ** resolution / icosahedron.BASE_SPACING / F.col("_nearest.height")
    )
    x = scale * project_onto(
        [cos * face.x_axis + sin * face.y_axis for face in faces], F.col("_face")
    )
    y = scale * project_onto(
        [cos * face.y_axis - sin * face.x_axis for face in faces], F.col("_face")
    )
    cartesian_rows = rows.withColumn(
        "_xyz", F.array(*geo.to_cartesian_km(point).values())
    )
    return (
        with_computed(
            cartesian_rows, {"_nearest": F.when(geo.is_valid(point), nearest_face)}
        )
        .withColumn("_face", F.col("_nearest.face"))
        .withColumns(dict(zip(("_q", "_r"), hexagons.to_axial(x, y), strict=True)))
        .withColumns(
            dict(
                zip(
                    ("_q", "_r"),
                    hexagons.nearest_cell(F.col("_q"), F.col("_r")),
                    strict=True,
                )
            )
        )
        .drop("_xyz", "_nearest")
    )


def _with_cell_id(cells: DataFrame, resolution: int) -> DataFrame:
    """Add the H3 ``id`` of the cell at axial coordinates ``q``, ``r`` on face ``_face``."""
    q, r = F.col("q"), F.col("r")
    levels = range(resolution, 0, -1)
    for level in levels:
        # Dividing by a lattice vector of length sqrt(7) gives the parent; the remainder identifies the child.
        if level % 2:
            scaled_parent, digit = (2 * q - r, q + 3 * r), F.get(
                F.lit(_ODD_RESOLUTION_DIGITS), F.pmod(q + 3 * r, 7)
            )
        else:
            scaled_parent, digit = (3 * q + r, 2 * r - q), F.pmod(4 * q + 6 * r, 7)
        parent_coords = {
            axis: F.rint(value / 7).cast("long")
            for axis, value in zip("qr", scaled_parent, strict=True)
        }
        cells = cells.withColumns(
            {**parent_coords, f"digit_{level}": digit.cast("long")}
        )

    digits = [F.col(f"digit_{level}") for level in reversed(levels)]
    first_digit = F.coalesce(*[F.when(digit > 0, digit) for digit in digits], F.lit(1))
    unused_digits_mask = (1 << 3 * (MAX_RESOLUTION - resolution)) - 1
    bit_fields = [
        F.lit(1 << _CELL_MODE_BIT | resolution << _RESOLUTION_BIT | unused_digits_mask),
        F.shiftleft("base_cell", _BASE_CELL_BIT),
        *[
            F.shiftleft(digit * F.col("turn") % 7, _BASE_CELL_BIT - 3 * position)
            for position, digit in enumerate(digits, 1)
        ],
    ]
    base_cells = F.broadcast(
        cells.sparkSession.createDataFrame(_build_base_cell_table())
    )
    keyed_cells = with_computed(
        cells, {"base_q": q, "base_r": r, "first_digit": first_digit}
    )
    return keyed_cells.join(
        base_cells, ["_face", "base_q", "base_r", "first_digit"]
    ).withColumn("id", F.translate(F.hex(sum_of(bit_fields)), "ABCDEF", "abcdef"))


@cache
def _build_base_cell_table() -> pa.Table:
    """Build the 3,000-row lookup of base cells near each face. Multiplying digits by ``turn`` mod 7 rotates them."""
    rows = []
    for (face_index, face), q, r in product(
        enumerate(icosahedron.faces()), range(-2, 3), range(-2, 3)
    ):
        base_cell, digit_mapping = icosahedron.base_cell(face, q, r)
        base_row = {
            "_face": face_index,
            "base_q": q,
            "base_r": r,
            "base_cell": base_cell,
        }
        rows += [
            base_row | {"first_digit": old, "turn": new * pow(old, -1, 7)}
            for old, new in digit_mapping.items()
        ]
    return pa.Table.from_pylist(rows)
