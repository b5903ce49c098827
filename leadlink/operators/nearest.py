"""Exact k-nearest-neighbour search with no distance limit, using a hierarchical spatial index.

No fixed radius suits both dense and sparse areas, so records are indexed in nested cubes.
At each level, cubes that cannot contain one of a lead's nearest records are pruned,
which leaves only a few records to compare with each lead.
"""

from __future__ import annotations

import math
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlink.functions import geo
from leadlink.functions.columns import sum_of
from leadlink.functions.geo import Point
from leadlink.operators import pairs
from leadlink.operators.ranking import top_per_group
from leadlink.operators.skew import lookup
from leadlink.session import materialize, materialize_with_metrics, get_parallelism

# Traversal stops at the first level where no cube contains more than this many records.
MAX_LEAF_RECORDS = 64

# Positions are integers in units of 2^-20 km within a root cube of 2^14 km. Each level splits a cube into
# eight along each axis, so a cube's coordinates are the leading bits of the positions inside it.
_POSITION_BITS = 34
_BITS_PER_KM = 20
_BITS_PER_LEVEL = 3
_MAX_DEPTH = _POSITION_BITS // _BITS_PER_LEVEL
# Quantizing positions changes a distance by less than this many units.
_POSITION_ERROR = 4

_AXES = ("x", "y", "z")
_CUBE_KEY = ["global_entity_id", *[f"cube_{axis}" for axis in _AXES]]
_QUERY_POINT_KEY = ["global_entity_id", "left_lat", "left_lng"]


def find_nearest_records(
    left: DataFrame, right: DataFrame, k: int, leaf_records: int = MAX_LEAF_RECORDS
) -> DataFrame:
    """Pair each left row that has coordinates with the ``k`` nearest right rows in its market.

    Adds ``distance_km`` and ``near_rank``, breaking ties by ``right_row_id``. Each distinct lead location is
    queried once, and at most ``k`` records per location are needed. ``left`` is scanned twice.
    """
    if k < 1:
        raise ValueError("at least one neighbour must be asked for")
    geocoded = right.filter(F.isnotnull("right_lat"))
    records = top_per_group(
        geocoded,
        ["global_entity_id", "right_lat", "right_lng"],
        ["right_row_id"],
        k,
        "at_spot",
    )
    records = materialize(
        records.drop("at_spot").withColumns(_quantize_position("right_")), "records"
    )
    max_overflow_level = F.max(
        F.when(F.col("n_records") > max(leaf_records, k), F.col("level"))
    )
    cubes, overflow_depth = materialize_with_metrics(
        _build_octree(records), "cubes", max_overflow_level
    )
    depth = min((overflow_depth or 0) + 1, _MAX_DEPTH)

    query_points = (
        left.select(*_QUERY_POINT_KEY)
        .dropna()
        .distinct()
        .withColumn("spot_id", F.monotonically_increasing_id())
    )
    # Materialize to keep the ids stable. Each point is compared with many cubes, so repartition to use all cores.
    query_points = _with_initial_search_radius(
        materialize(query_points, "spots"), cubes, depth, k
    )
    query_points = query_points.repartition(
        get_parallelism(left.sparkSession), "spot_id"
    )
    frontier = query_points.withColumns(_quantize_position("left_")).withColumns(
        _cube_coordinates(F.lit(0))
    )
    for level in range(1, depth + 1):
        frontier = _expand_frontier(frontier, cubes.filter(F.col("level") == level), k)

    leaves = records.withColumns(_cube_coordinates(F.lit(depth))).drop(*_AXES)
    candidates = lookup(frontier, leaves, _CUBE_KEY, "inner").withColumn(
        "distance_km", pairs.distance_km()
    )
    nearest = top_per_group(
        candidates, ["spot_id"], ["distance_km", "right_row_id"], k, "near_rank"
    )
    return lookup(
        left, nearest.drop("spot_id", *_AXES, *_CUBE_KEY[1:]), _QUERY_POINT_KEY, "inner"
    )


def _quantize_position(prefix: str) -> dict[str, Column]:
    position_km = geo.to_cartesian_km(Point.prefixed(prefix))
    return {
        axis: F.floor(position_km[axis] * 2**_BITS_PER_KM) + 2 ** (_POSITION_BITS - 1)
        for axis in _AXES
    }


def _cube_coordinates(level: Column, prefix: str = "cube") -> dict[str, Column]:
    dropped_bits = _POSITION_BITS - _BITS_PER_LEVEL * level
    return {
        f"{prefix}_{axis}": F.call_function("shiftright", F.col(axis), dropped_bits)
        for axis in _AXES
    }


def _build_octree(records: DataFrame) -> DataFrame:
    """Return each non-empty cube (``child``) at every level, with its parent, record count and bounding box."""
    child_coords = _cube_coordinates(F.col("level"), "child")
    bounds = [
        agg_func(axis).alias(f"{agg_func.__name__}_{axis}")
        for axis in _AXES
        for agg_func in (F.min, F.max)
    ]
    return (
        records.withColumn("level", F.explode(F.sequence(F.lit(1), F.lit(_MAX_DEPTH))))
        .withColumns(_cube_coordinates(F.col("level") - 1) | child_coords)
        .groupBy("level", *_CUBE_KEY, *child_coords)
        .agg(F.count("*").alias("n_records"), *bounds)
    )


@cache
def _distances_to_box() -> dict[str, Column]:
    """Return lower and upper bounds on the Euclidean distance from a query point to any record in a cube."""
    gaps = [
        (F.col(f"min_{axis}") - F.col(axis), F.col(axis) - F.col(f"max_{axis}"))
        for axis in _AXES
    ]
    return {
        "at_least": F.sqrt(
            sum_of(F.pow(F.greatest(*gap, F.lit(0)), 2) for gap in gaps)
        ),
        "at_most": F.sqrt(sum_of(F.pow(F.least(*gap), 2) for gap in gaps)),
    }


def _with_initial_search_radius(
    query_points: DataFrame, cubes: DataFrame, depth: int, k: int
) -> DataFrame:
    """Add ``certain_within``, a radius containing at least ``k`` records, based on the point's enclosing cubes.

    Cubes outside this radius are then pruned inside each traversal join, before they are sorted or shuffled.
    """
    child_coords = _cube_coordinates(F.col("level"), "child")
    eligible_cubes = cubes.filter((F.col("level") <= depth) & (F.col("n_records") >= k))
    point_levels = query_points.withColumn(
        "level", F.explode(F.sequence(F.lit(1), F.lit(depth)))
    )
    indexed_points = point_levels.withColumns(_quantize_position("left_")).withColumns(
        child_coords
    )
    enclosing_cubes = lookup(
        indexed_points, eligible_cubes, ["global_entity_id", "level", *child_coords]
    )
    radius = F.coalesce(F.min(_distances_to_box()["at_most"]), F.lit(math.inf))
    return enclosing_cubes.groupBy(*query_points.columns).agg(
        radius.alias("certain_within")
    )


def _expand_frontier(frontier: DataFrame, cubes: DataFrame, k: int) -> DataFrame:
    """Replace each query point's cubes with the child cubes that may contain one of its ``k`` nearest records."""
    # The k closest cubes contain at least k records, and so may a single cube. Prune cubes beyond either bound.
    by_max_distance = Window.partitionBy("spot_id").orderBy("at_most")
    point_window = by_max_distance.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    k_cubes_bound = F.nth_value("at_most", k).over(point_window)
    single_cube_bound = F.min(F.when(F.col("n_records") >= k, F.col("at_most"))).over(
        point_window
    )
    is_within_radius = F.col("at_least") <= F.col("certain_within") + _POSITION_ERROR
    return (
        lookup(frontier, cubes, _CUBE_KEY, "inner")
        .withColumns(_distances_to_box())
        .filter(is_within_radius)
        .withColumn(
            "certain_within",
            F.least("certain_within", k_cubes_bound, single_cube_bound),
        )
        .filter(is_within_radius)
        .selectExpr(
            *_QUERY_POINT_KEY,
            "spot_id",
            "certain_within",
            *_AXES,
            *[f"child_{axis} AS cube_{axis}" for axis in _AXES],
        )
    )
