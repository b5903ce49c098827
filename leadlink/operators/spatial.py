"""Spatial joins on exact great-circle distance."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlink.functions import geo
from leadlink.functions.columns import sum_of
from leadlink.functions.geo import Point, SearchGrid
from leadlink.operators.skew import broadcast_join_if_small, salted_join

_ROUNDING_TOLERANCE_KM = 1e-6


def radius_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    radius_km: Column | float,
    *,
    point: str = "",
    condition: Column | None = None,
) -> DataFrame:
    """Join rows that match on the ``on`` columns and are at most ``radius_km`` apart, returning each pair once.

    Each side needs a ``<side>_row_id`` and coordinates in ``<side>_<point>lat`` and
    ``<side>_<point>lng``, which must be valid or null. The radius may depend on the ``on`` columns.
    Each left row is assigned to its grid cell, and each right row is replicated to every cell within
    the radius (fewer than three on average). Dense cells are salted across multiple tasks.

    ``condition`` is evaluated inside the join, after a Euclidean distance prefilter that needs no
    trigonometry and before the exact haversine check.
    """
    radius = F.lit(radius_km)
    grid = SearchGrid(radius)
    left_point = Point.prefixed(f"left_{point}")
    right_point = Point.prefixed(f"right_{point}")
    pairs = salted_join(
        _with_grid_cell(_with_position(left, left_point, "left"), left_point, grid),
        _explode_neighbour_cells(
            _with_position(right, right_point, "right"), right_point, grid
        ),
        [*on, "_band", "_column"],
        left_id="left_row_id",
        right_id="right_row_id",
    )
    deltas = [F.col(f"_left_{axis}") - F.col(f"_right_{axis}") for axis in "xyz"]
    padded_radius = radius + _ROUNDING_TOLERANCE_KM
    predicate = (
        sum_of(delta * delta for delta in deltas) <= padded_radius * padded_radius
    )
    if condition is not None:
        predicate &= condition
    predicate &= geo.haversine_km(left_point, right_point) <= radius
    position_columns = [
        f"_{side}_{axis}" for side in ("left", "right") for axis in "xyz"
    ]
    return pairs.filter(predicate).drop("_band", "_column", *position_columns)


def prefilter_by_grid_cells(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    radius_km: Column | float,
    *,
    point: str = "",
) -> DataFrame:
    """Keep the left rows that have a candidate in ``radius_join``. ``right`` should come from a stored table.

    This is a semi join, so it generates no pairs. If that table is small, it also avoids shuffling ``left``.
    """
    grid = SearchGrid(F.lit(radius_km))
    join_keys = [*on, "_band", "_column"]
    right_cells = _explode_neighbour_cells(
        right, Point.prefixed(f"right_{point}"), grid
    ).select(*join_keys)
    left_with_cell = _with_grid_cell(left, Point.prefixed(f"left_{point}"), grid)
    return broadcast_join_if_small(
        left_with_cell, right_cells, join_keys, "left_semi"
    ).drop("_band", "_column")


def _with_position(df: DataFrame, point: Point, side: str) -> DataFrame:
    coordinates = [
        value.alias(f"_{side}_{axis}")
        for axis, value in geo.to_cartesian_km(point).items()
    ]
    return df.filter(point.lat.isNotNull() & point.lng.isNotNull()).select(
        "*", *coordinates
    )


def _with_grid_cell(df: DataFrame, point: Point, grid: SearchGrid) -> DataFrame:
    with_band = df.withColumn("_band", grid.band(point.lat))
    return with_band.withColumn(
        "_column", grid.column(point.lng, grid.column_count(F.col("_band")))
    )


def _explode_neighbour_cells(
    df: DataFrame, point: Point, grid: SearchGrid
) -> DataFrame:
    def explode_both_directions(get_cell_index: Callable[[int], Column]) -> Column:
        return F.explode(
            F.array_distinct(F.array(get_cell_index(-1), get_cell_index(1)))
        )

    return (
        df.withColumn("_band", explode_both_directions(partial(grid.band, point.lat)))
        .withColumn("_columns", grid.column_count(F.col("_band")))
        .withColumn(
            "_column",
            explode_both_directions(partial(grid.column, point.lng, F.col("_columns"))),
        )
        .drop("_columns")
    )
