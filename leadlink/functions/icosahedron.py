"""Icosahedron faces and the 122 base cells of the H3 global hexagonal grid, derived from its geometry.

Each face is a triangle with vertices I, J and K in counterclockwise order. It has a local hexagonal grid
whose ``q`` axis runs from the face centre to vertex I in two steps. Base cells are the points of these grids,
numbered from north to south; the twelve on vertices are pentagons.
"""

from __future__ import annotations

import math
from functools import cache
from typing import NamedTuple

import numpy as np

# H3's orientation in radians: the centre of the first face and the azimuth from there to its vertex I.
_FIRST_FACE_LAT = 0.803582649718989942
_FIRST_FACE_LNG = 1.248397419617396099
_FIRST_FACE_BEARING = 5.619958268523939882
# Distance between adjacent base cells on a face plane tangent to the unit sphere.
BASE_SPACING = (3 - math.sqrt(5)) / 2

_INTERIOR_OFFSETS = ((0, 0), (1, 0), (-1, 1), (0, -1))
_IJ, _JK, _KI = (0, 1), (-1, 0), (1, -1)
_I, _J, _K = (2, 0), (-2, 2), (0, -2)
_CORNERS = (_I, _J, _K)

# Index digits of a cell's six outer children, counterclockwise from the q axis. Pentagons have no digit 1.
HEXAGON_DIGITS = (4, 6, 2, 3, 1, 5)
_PENTAGON_DIGITS_FROM_HOME_FACE = (3, 5, 4, 6, 2)


class Face(NamedTuple):
    """An icosahedron face: its centre and axis unit vectors, and the base cells whose digits use these axes."""

    centre: np.ndarray
    x_axis: np.ndarray
    y_axis: np.ndarray
    home_to: tuple[tuple[int, int], ...]

    def direction(self, q: int, r: int) -> np.ndarray:
        return _normalize_vector(
            self.centre
            + BASE_SPACING
            * ((q + r / 2) * self.x_axis + r * math.sqrt(3) / 2 * self.y_axis)
        )


def _normalize_vector(vector: np.ndarray) -> np.ndarray:
    return vector / np.linalg.norm(vector)


def _rotate(vector: np.ndarray, axis: np.ndarray, turns: float) -> np.ndarray:
    parallel = axis * (axis @ vector)
    return (
        parallel
        + (vector - parallel) * math.cos(turns * math.tau)
        + np.cross(axis, vector) * math.sin(turns * math.tau)
    )


def _rotation_between(start: np.ndarray, end: np.ndarray, axis: np.ndarray) -> float:
    return (
        math.atan2(
            axis @ np.cross(start, end), start @ end - (axis @ start) * (axis @ end)
        )
        / math.tau
    )


def _face(
    vertex_i: np.ndarray, other_vertices_sum: np.ndarray, *home_to: tuple[int, int]
) -> Face:
    centre = _normalize_vector(vertex_i + other_vertices_sum)
    x_axis = _normalize_vector(vertex_i - centre * (centre @ vertex_i))
    return Face(centre, x_axis, np.cross(centre, x_axis), _INTERIOR_OFFSETS + home_to)


@cache
def faces() -> list[Face]:
    """Return the 20 faces as five sectors, each with one top face, two middle faces and one bottom face."""
    lat, lng = _FIRST_FACE_LAT, _FIRST_FACE_LNG
    centre = np.array(
        [math.cos(lat) * math.cos(lng), math.cos(lat) * math.sin(lng), math.sin(lat)]
    )
    x_axis = _rotate(
        _normalize_vector(np.array([0, 0, 1]) - centre * centre[2]),
        centre,
        -_FIRST_FACE_BEARING / math.tau,
    )
    first_face = Face(centre, x_axis, np.cross(centre, x_axis), ())
    top = first_face.direction(*_I)
    all_faces = []
    for sector in range(5):
        upper, next_upper = (
            _rotate(first_face.direction(*_J), top, (sector + step) / 5)
            for step in (0, 1)
        )
        lower, next_lower = (
            -_rotate(vertex, top, 3 / 5) for vertex in (upper, next_upper)
        )
        all_faces += [
            _face(top, upper + next_upper, _IJ, _JK, *([_I] if sector == 0 else [])),
            _face(lower, upper + next_upper, _KI, _I),
            _face(next_upper, lower + next_lower, _IJ, _I),
            _face(-top, -upper - next_upper, _JK, _KI, *([_I] if sector == 2 else [])),
        ]
    return all_faces


@cache
def _build_base_cells() -> tuple[np.ndarray, list[Face]]:
    """Return the centres and home faces of all base cells, ordered by base cell number."""
    cells = [
        (face.direction(*coords), face) for face in faces() for coords in face.home_to
    ]
    cells.sort(key=lambda cell: -cell[0][2])
    return np.array([centre for centre, _ in cells]), [
        home_face for _, home_face in cells
    ]


def base_cell(face: Face, q: int, r: int) -> tuple[int, dict[int, int]]:
    """Return the base cell number at ``(q, r)`` on a face, and a mapping from local digits to home-face digits."""
    centres, home_faces = _build_base_cells()
    cell_number = int(np.argmax(centres @ face.direction(q, r)))
    home_face = home_faces[cell_number]
    if (q, r) in _CORNERS:
        face_offset = round(
            5 * _rotation_between(home_face.centre, face.centre, centres[cell_number])
        )
        inward_index = 3 + 2 * _CORNERS.index((q, r))
        return cell_number, {
            HEXAGON_DIGITS[(inward_index + step) % 6]: _PENTAGON_DIGITS_FROM_HOME_FACE[
                (face_offset + step) % 5
            ]
            for step in range(-2, 4)
        }
    # Adjacent faces unfold along their shared edge, so their axis angles relative to that edge are comparable.
    edge = face.x_axis if home_face is face else np.cross(home_face.centre, face.centre)
    face_angle, home_angle = (
        _rotation_between(edge, f.x_axis, f.centre) for f in (face, home_face)
    )
    num_rotations = round(6 * (face_angle - home_angle))
    return cell_number, {
        digit: HEXAGON_DIGITS[(i + num_rotations) % 6]
        for i, digit in enumerate(HEXAGON_DIGITS)
    }
