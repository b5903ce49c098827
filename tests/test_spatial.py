from __future__ import annotations

import math
import random

import pytest

from leadlink.functions import geo
from leadlink.functions.geo import Point
from leadlink.operators.nearest import find_nearest_records
from leadlink.operators.spatial import radius_join
from leadlink.session import configured
from tests import brute_force
from tests.helpers import assert_same_rows, create_df
from tests.test_streaming import collect_stage_metrics

CENTRES = [(0, 0), (45, 180), (-70, -180), (90, 0), (-90, 0), (89.5, 77), (-33, 18)]


def random_points(seed: int, points_per_centre: int, spread_km: float) -> list[tuple]:
    """Generate (market, id, lat, lng) rows around CENTRES, covering the equator, the antimeridian and both poles."""
    rng = random.Random(seed)
    spread_deg = spread_km / 111
    points = [(float(lat), float(lng)) for lat, lng in CENTRES]
    for centre_lat, centre_lng in CENTRES * points_per_centre:
        lat = rng.uniform(
            max(centre_lat - spread_deg, -90), min(centre_lat + spread_deg, 90)
        )
        lng = centre_lng + rng.uniform(-spread_deg, spread_deg) / math.cos(
            math.radians(lat)
        )
        points.append((lat, (lng + 180) % 360 - 180))
    return [(rng.choice("AAAB"), f"{i:04}", *point) for i, point in enumerate(points)]


def half(spark, side: str, rows: list[tuple]):
    return create_df(
        spark,
        rows,
        f"global_entity_id string, {side}_row_id string, {side}_lat double, {side}_lng double",
    )


def test_haversine_handles_antimeridian_antipodes_and_invalid_coordinates(spark):
    km_per_degree = math.pi * 6371 / 180
    cases = {
        (10.0, 20.0, 10.0, 20.0): 0.0,
        (0.0, 179.5, 0.0, -179.5): km_per_degree,
        (0.0, 0.0, 0.0, 180.0): 180 * km_per_degree,
        (90.0, 0.0, -90.0, 33.0): 180 * km_per_degree,
        (90.1, 0.0, 0.0, 0.0): None,
        (math.nan, 0.0, 0.0, 0.0): None,
        (0.0, 0.0, 0.0, None): None,
    }
    points_df = create_df(
        spark, cases, "a_lat double, a_lng double, b_lat double, b_lng double"
    )
    distances_df = points_df.select(
        "*", geo.safe_haversine_km(Point.prefixed("a_"), Point.prefixed("b_"))
    )
    assert_same_rows(distances_df, [(*case, km) for case, km in cases.items()])


@pytest.mark.parametrize("radius_km", [0.05, 2.0, 40.0, 3000.0, 15_000.0])
def test_radius_join_returns_each_pair_within_radius_once(spark, radius_km):
    left_rows = random_points(1, 25, 2 * radius_km)
    right_rows = random_points(2, 25, 2 * radius_km)
    expected = [
        (a[1], b[1])
        for a in left_rows
        for b in right_rows
        if a[0] == b[0] and brute_force.km(*a[2:], *b[2:]) <= radius_km
    ]
    null_points = [("A", "x", None, None)]
    joined_df = radius_join(
        half(spark, "left", left_rows + null_points),
        half(spark, "right", right_rows + null_points),
        ["global_entity_id"],
        radius_km,
    )
    assert_same_rows(joined_df.select("left_row_id", "right_row_id"), expected)


def test_nearest_records_are_exact_at_any_distance_and_density(spark):
    duplicate_points = [("A", f"same{i}", 10.0, 10.0) for i in range(50)]
    dense_points = [
        ("A", f"near{row[1]}", *row[2:])
        for row in random_points(5, 10, 0.01)[len(CENTRES) :]
    ]
    right_rows = [
        *random_points(3, 30, 20),
        *duplicate_points,
        *dense_points,
        ("C", "only", 5.0, 5.0),
        ("A", "nowhere", None, None),
    ]
    distant_points = [
        ("A", f"far{row[1]}", *row[2:]) for row in random_points(6, 5, 6000)
    ]
    left_rows = [
        *random_points(4, 10, 30),
        *distant_points,
        ("A", "on", 10.0, 10.0),
        ("C", "across", -5.0, -170.0),
        ("D", "alone", 1.0, 1.0),
    ]
    expected = []
    for market, lead_id, *point in left_rows:
        neighbours = sorted(
            (brute_force.km(*point, *row[2:]), row[1])
            for row in right_rows
            if row[0] == market and row[2] is not None
        )
        expected += [
            (lead_id, rank, record_id, km)
            for rank, (km, record_id) in enumerate(neighbours[:3], 1)
        ]
    nearest_df = find_nearest_records(
        half(spark, "left", left_rows),
        half(spark, "right", right_rows),
        3,
        leaf_records=4,
    )
    assert_same_rows(
        nearest_df.select("left_row_id", "near_rank", "right_row_id", "distance_km"),
        expected,
    )


def test_distant_records_do_not_inflate_shuffle_for_leads_with_nearby_records(spark):
    left_rows = [("A", str(i), 10 + i / 1e6, 10.0) for i in range(1000)]
    nearby_points = [("A", f"close{i}", 10 + i / 1e3, 10.0) for i in range(3)]
    distant_points = [
        ("A", f"{lat},{lng}", lat + 0.5, lng + 0.5)
        for lat in range(20)
        for lng in range(20)
    ]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        nearest_df = find_nearest_records(
            half(spark, "left", left_rows),
            half(spark, "right", nearby_points + distant_points),
            3,
        )
        shuffle_record_count = sum(
            stage.shuffleWriteRecords()
            for stage in collect_stage_metrics(spark, nearest_df.collect)
        )
    assert {row.right_row_id for row in nearest_df.collect()} == {
        row[1] for row in nearby_points
    }
    assert shuffle_record_count < 30 * len(left_rows)
