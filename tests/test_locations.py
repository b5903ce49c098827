from __future__ import annotations

import math
import random
from collections import defaultdict
from statistics import fmean

import pytest

from leadlink.operators import trilateration
from leadlink.plans import sql_fragments as sql
from leadlink.plans.locations import estimate_locations, relocated_pair_distances
from leadlink.plans.locations_sql import LATEST_SNAPSHOT
from leadlink.plans.training_sql import LATEST_LABELS
from tests import brute_force
from tests.helpers import assert_same_rows, connect_duckdb, create_df

SIGHTINGS_SCHEMA = (
    "rival_rest_id string, latitude double, longitude double, distance double"
)
TRUE_POINTS = {
    "plain": (48.1, 11.5),
    "date line": (-17.0, 179.999),
    "north": (70.0, 25.0),
}


def rmse(observations: list[tuple], lat: float, lng: float) -> float:
    return math.sqrt(
        fmean(
            (brute_force.km(obs_lat, obs_lng, lat, lng) - distance) ** 2
            for obs_lat, obs_lng, distance in observations
        )
    )


def exact_sightings(name: str, count: int) -> list[tuple]:
    rng, (lat, lng) = random.Random(name), TRUE_POINTS[name]
    anchor_points = [
        (
            lat + rng.uniform(-0.03, 0.03),
            (lng + rng.uniform(-0.03, 0.03) + 180) % 360 - 180,
        )
        for _ in range(count)
    ]
    return [(name, *point, brute_force.km(*point, lat, lng)) for point in anchor_points]


@pytest.mark.parametrize("held", [1000, 20], ids=["all held", "one hot id"])
def test_exact_distances_recover_true_location(spark, held):
    sightings = (
        exact_sightings("plain", 200)
        + exact_sightings("date line", 12)
        + exact_sightings("north", 12)
    )
    estimates = trilateration.estimate_locations(
        create_df(spark, sightings, SIGHTINGS_SCHEMA), held
    ).collect()
    assert len(estimates) == len(TRUE_POINTS)
    for estimate in estimates:
        assert estimate.converged
        assert (
            brute_force.km(
                estimate.est_lat, estimate.est_lng, *TRUE_POINTS[estimate.rival_rest_id]
            )
            < 0.001
        )


def test_hot_key_with_noisy_distances_is_fitted_on_all_observations(spark):
    rng = random.Random(5)
    noisy_rows = [
        (*row[:3], abs(row[3] + rng.gauss(0, 0.5)))
        for row in exact_sightings("plain", 3000)
    ]
    sightings_df = create_df(spark, noisy_rows, SIGHTINGS_SCHEMA)
    baseline_fit, hot_key_fit = (
        trilateration.estimate_locations(sightings_df, max_obs).first()
        for max_obs in (3000, 50)
    )
    assert (
        hot_key_fit.converged
        and brute_force.km(
            baseline_fit.est_lat,
            baseline_fit.est_lng,
            hot_key_fit.est_lat,
            hot_key_fit.est_lng,
        )
        < 0.001
    )


def test_underdetermined_estimates_still_fit_observations(spark):
    sightings = [
        ("one", 5.0, 5.0, 2.0),
        ("here", 5.0, 5.0, 0.0),
        ("two", 0.0, 0.0, 3.0),
        ("two", 0.0, 0.02, 3.0),
    ]
    estimates = trilateration.estimate_locations(
        create_df(spark, sightings, SIGHTINGS_SCHEMA)
    ).collect()
    assert [estimate.rmse_km < 0.001 for estimate in estimates] == [True] * 3


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_estimates_are_local_minima(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    valid_sightings_sql = f"""SELECT rival_rest_id, latitude, longitude, distance FROM ({LATEST_SNAPSHOT})
        WHERE {sql.is_valid("latitude", "longitude")} AND isfinite(distance) AND distance >= 0"""
    observations_by_id = defaultdict(list)
    for rival_rest_id, *observed in (
        connect_duckdb(data_dir).sql(valid_sightings_sql).fetchall()
    ):
        observations_by_id[rival_rest_id].append(observed)

    estimates = estimate_locations(spark, data_dir).collect()
    assert sorted(estimate.rival_rest_id for estimate in estimates) == sorted(
        observations_by_id
    )
    for estimate in estimates:
        observed, lat, lng = (
            observations_by_id[estimate.rival_rest_id],
            estimate.est_lat,
            estimate.est_lng,
        )
        centroid = fmean(row[0] for row in observed), fmean(row[1] for row in observed)
        assert (
            estimate.n_obs,
            estimate.start_lat,
            estimate.start_lng,
        ) == pytest.approx((len(observed), *centroid))
        assert abs(lat) <= 90 and abs(lng) <= 180
        assert estimate.rmse_km == pytest.approx(
            rmse(observed, lat, lng), rel=1e-6, abs=1e-6
        )
        assert estimate.rmse_km <= rmse(observed, *centroid) + 0.001
        lat_step = math.degrees(0.01 / 6371)
        lng_step = lat_step / math.cos(math.radians(lat))
        neighbours = [
            (lat + lat_step, lng),
            (lat - lat_step, lng),
            (lat, lng + lng_step),
            (lat, lng - lng_step),
        ]
        assert not estimate.converged or all(
            rmse(observed, *point) >= estimate.rmse_km - 0.001 for point in neighbours
        )
    converged_flags = [
        estimate.converged for estimate in estimates if estimate.n_obs >= 3
    ]
    assert converged_flags.count(False) <= math.ceil(0.05 * len(converged_flags))


def test_labelled_pair_distances_use_original_and_estimated_locations(
    spark, awkward_dir, duck
):
    estimates = estimate_locations(spark, awkward_dir).toArrow()
    expected = duck.from_arrow(estimates).query(
        "estimates",
        f"""SELECT pair_id, match_label, n_obs, est_lat, est_lng, {sql.km_between("left_", "right_")},
            {sql.km_between("est_", "right_")}
        FROM ({LATEST_LABELS}) JOIN estimates ON rival_rest_id = {sql.id_field("left_row_id", 4)} AND n_obs >= 3""",
    )
    assert_same_rows(
        relocated_pair_distances(spark, awkward_dir), expected, tolerance=1e-6
    )
