"""Distance functions and a spatial search grid on a spherical Earth. Points are (latitude, longitude) in degrees."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlink.functions.columns import is_true

EARTH_RADIUS_KM = 6371.0

# Larger cells replicate fewer rows across cell boundaries but require more distance checks.
_RADII_PER_CELL = 3
# Pad cells slightly so that floating-point error cannot drop a pair exactly at the search radius.
_CELL_MARGIN = 1.001


class Point(NamedTuple):
    lat: Column
    lng: Column

    @classmethod
    def of(cls, lat: str, lng: str) -> Point:
        return cls(F.col(lat), F.col(lng))

    @classmethod
    def prefixed(cls, prefix: str = "") -> Point:
        """Create a point from the columns ``<prefix>lat`` and ``<prefix>lng``."""
        return cls.of(f"{prefix}lat", f"{prefix}lng")


def is_valid(point: Point) -> Column:
    """Check that both coordinates are in range. Null and NaN are invalid."""
    return is_true((F.abs(point.lat) <= 90) & (F.abs(point.lng) <= 180))


def is_valid_distance(km: Column) -> Column:
    """Check that a reported distance is finite and non-negative."""
    return (km >= 0) & (km < math.inf)


def haversine_km(a: Point, b: Point, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Return the great-circle distance, or null if any coordinate is null."""
    half_chord_squared = F.pow(F.sin(F.radians(b.lat - a.lat) / 2), 2) + (
        F.cos(F.radians(a.lat))
        * F.cos(F.radians(b.lat))
        * F.pow(F.sin(F.radians(b.lng - a.lng) / 2), 2)
    )
    # For antipodal points, floating-point error can push the sine above 1, where asin returns NaN.
    return (
        2 * radius_km * F.nanvl(F.asin(F.sqrt(half_chord_squared)), F.lit(math.pi / 2))
    )


def safe_haversine_km(a: Point, b: Point) -> Column:
    """Return ``haversine_km`` for unvalidated coordinates, or null if either point is invalid."""
    return F.when(is_valid(a) & is_valid(b), haversine_km(a, b))


def to_cartesian_km(point: Point) -> dict[str, Column]:
    """Convert to 3D Cartesian coordinates, where Euclidean distance preserves great-circle distance ordering."""
    lat = F.radians(point.lat)
    lng = F.radians(point.lng)
    xy_radius = EARTH_RADIUS_KM * F.cos(lat)
    return {
        "x": xy_radius * F.cos(lng),
        "y": xy_radius * F.sin(lng),
        "z": EARTH_RADIUS_KM * F.sin(lat),
    }


class SearchGrid:
    """Spatial grid of latitude bands, each split into columns so that cells are several search radii wide.

    A search circle therefore overlaps at most two bands and at most two columns per band.
    Columns wrap at the antimeridian, and bands have fewer columns towards the poles.
    """

    def __init__(
        self, radius_km: Column, radii_per_cell: int = _RADII_PER_CELL
    ) -> None:
        if radii_per_cell <= 2:
            raise ValueError("a cell must be wider than a search circle")
        self._angle = radius_km * (_CELL_MARGIN / EARTH_RADIUS_KM)
        self._width = radii_per_cell

    def band(self, lat: Column, radii_north: float = 0) -> Column:
        return F.floor((F.radians(lat) / self._angle + radii_north) / self._width)

    def column_count(self, band: Column) -> Column:
        """Return the number of columns in a band. A band within the search radius of a pole has only one."""
        poleward_edge = (F.abs(band + 0.5) + 0.5) * self._width * self._angle
        max_lng_delta = F.asin(F.sin(self._angle) / F.cos(poleward_edge))
        max_columns = F.floor(2 * math.pi / self._width / max_lng_delta)
        return F.greatest(
            F.when(poleward_edge + self._angle < math.pi / 2, max_columns), F.lit(1)
        )

    def column(
        self, lng: Column, column_count: Column, radii_east: float = 0
    ) -> Column:
        return F.pmod(
            F.floor(lng / 360 * column_count + radii_east / self._width), column_count
        )
