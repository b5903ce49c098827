"""Trilaterate restaurant locations from the distances reported at several customer locations.

Each estimate minimises the squared residuals between the reported and great-circle distances,
using a trust-region Newton method. A step needs only six sums over the observations.

In each pass, a task holds a bounded sample of each restaurant's observations in memory, for
thousands of restaurants at a time. Spark aggregates the six sums of the remaining (overflow)
observations across tasks, and the solver uses them as a quadratic approximation. Passes repeat
until the estimate stays at the point where those sums were evaluated, so the result reflects all
observations. Restaurants without overflow need only one pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlink.functions import geo
from leadlink.functions.geo import EARTH_RADIUS_KM, Point
from leadlink.operators.skew import lookup
from leadlink.session import materialize, materialize_with_metrics, release_materialized

MAX_IN_MEMORY_OBSERVATIONS = 10_000
MAX_STEPS = 200

_SETTLED_KM, _SETTLED_PASS_KM = 1e-5, 1e-3
_MAX_STEP_KM = 5000.0
# Convergence requires that no _PROBE_KM step in a cardinal direction lowers the RMSE by more than _PROBE_GAIN_KM.
_PROBE_KM, _PROBE_GAIN_KM = 0.01, 0.0005

_ID_COLUMN = "rival_rest_id"
_OBSERVATION_COLUMNS = ["latitude", "longitude", "distance", "copies"]
_SUM_COLUMNS = [
    "cost",
    "slope_north",
    "slope_east",
    "curve_north",
    "curve_mixed",
    "curve_east",
]
_REST_SUMS, _ANCHOR_SUMS = (
    [f"{prefix}_{name}" for name in _SUM_COLUMNS] for prefix in ("rest", "anchor")
)
_BEST = ["est_lat", "est_lng"]
_TRIAL = ["trial_lat", "trial_lng"]
_ANCHOR = ["anchor_lat", "anchor_lng"]


def estimate_locations(
    raw_observations: DataFrame,
    max_in_memory: int = MAX_IN_MEMORY_OBSERVATIONS,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Estimate the location of each restaurant with valid observations, starting from their mean location.

    A task holds at most roughly ``max_in_memory`` observations per restaurant. ``max_steps`` limits both the
    steps per pass and the number of passes; an estimate still changing at that limit has not converged.
    """
    customer_location = Point.of("latitude", "longitude")
    weight = F.col("copies")
    valid_rows = raw_observations.where(
        F.isnotnull(_ID_COLUMN)
        & geo.is_valid(customer_location)
        & geo.is_valid_distance(F.col("distance"))
    )
    observations = materialize(
        valid_rows.groupBy(_ID_COLUMN, *_OBSERVATION_COLUMNS[:3]).agg(
            F.count("*").alias("copies")
        ),
        "observations",
    )
    initial_estimates = observations.groupBy(_ID_COLUMN).agg(
        F.sum(weight).alias("n_obs"),
        F.count("*").alias("n_distinct"),
        (F.sum(customer_location.lat * weight) / F.sum(weight)).alias("start_lat"),
        (F.sum(customer_location.lng * weight) / F.sum(weight)).alias("start_lng"),
    )
    active = _initial_state(initial_estimates)
    results = []
    to_release = []
    for _ in range(max_steps):
        next_state = _run_solver_pass(observations, active, max_in_memory, max_steps)
        state, n_active, n_rows = materialize_with_metrics(
            next_state, "estimates", F.count_if("is_moving"), F.count("*")
        )
        release_materialized(*to_release)
        # If no estimate finished, only the next pass reads this state, so it can be released afterwards.
        active = state.where("is_moving")
        to_release = [state] if n_active and n_active == n_rows else []
        if not to_release:
            results.append(state.where("NOT is_moving"))
        if not n_active:
            break
    else:
        results.append(active.withColumn("step_km", F.lit(math.inf)))
    return _with_fit_diagnostics(observations, reduce(DataFrame.unionByName, results))


def _initial_state(initial_estimates: DataFrame) -> DataFrame:
    return initial_estimates.withColumns(
        {
            **dict(
                zip(
                    _BEST + _ANCHOR,
                    [F.col("start_lat"), F.col("start_lng")] * 2,
                    strict=True,
                )
            ),
            **dict.fromkeys([*_ANCHOR_SUMS, "step_km"], F.lit(0.0)),
            "total_cost": F.lit(math.inf),
            "trust_km": F.lit(_MAX_STEP_KM),
            "is_moving": F.lit(True),
        }
    )


def _run_solver_pass(
    observations: DataFrame, state: DataFrame, max_in_memory: int, max_steps: int
) -> DataFrame:
    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            terms = _terms(
                batch[_OBSERVATION_COLUMNS].to_numpy(float), batch[_BEST].to_numpy()
            )
            yield pd.DataFrame(terms, columns=_REST_SUMS).groupby(
                batch[_ID_COLUMN]
            ).sum().reset_index()

    def solve_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            _solve(batch, max_steps).drop(columns=["observed", *_REST_SUMS])
            for batch in batches
        )

    joined = lookup(observations, state, [_ID_COLUMN], "inner")
    is_sampled = (
        F.pmod(F.xxhash64(*_OBSERVATION_COLUMNS), F.col("n_distinct")) < max_in_memory
    )
    sampled_values = F.flatten(
        F.sort_array(F.collect_list(F.when(is_sampled, F.array(*_OBSERVATION_COLUMNS))))
    )
    overflow_sums = (
        joined.where(~is_sampled)
        .select(_ID_COLUMN, *_OBSERVATION_COLUMNS, *_BEST)
        .mapInPandas(
            compute_partial_sums,
            ", ".join(
                [f"{_ID_COLUMN} string", *[f"{name} double" for name in _REST_SUMS]]
            ),
        )
        .groupBy(_ID_COLUMN)
        .agg(*[F.sum(name).alias(name) for name in _REST_SUMS])
    )
    samples = joined.groupBy(*state.columns).agg(sampled_values.alias("observed"))
    return samples.join(overflow_sums, _ID_COLUMN, "left").mapInPandas(
        solve_batches, state.schema
    )


def _solve(batch: pd.DataFrame, max_steps: int) -> pd.DataFrame:
    """Accept or reject the previous pass by its exact cost, then minimise from the best point so far (the anchor)."""
    group_idx = np.repeat(
        np.arange(len(batch)), batch["observed"].map(len) // len(_OBSERVATION_COLUMNS)
    )
    observations = np.concatenate(batch["observed"].to_list()).reshape(
        -1, len(_OBSERVATION_COLUMNS)
    )
    has_overflow = batch[_REST_SUMS[0]].notna().to_numpy()
    overflow_sums = batch[_REST_SUMS].astype(float).fillna(0).to_numpy()
    estimate = batch[_BEST].to_numpy()
    anchor = batch[_ANCHOR].to_numpy()
    cost = (
        _sum_cost_terms(observations, group_idx, estimate)[:, 0] + overflow_sums[:, 0]
    )
    moved_km = np.hypot(*_offset_km(anchor, estimate))
    improved = cost < batch["total_cost"].to_numpy()
    batch["total_cost"] = np.minimum(cost, batch["total_cost"])
    batch["trust_km"] = np.where(
        improved, np.clip(2 * moved_km, batch["trust_km"], _MAX_STEP_KM), moved_km / 4
    )
    batch[_ANCHOR] = anchor = np.where(improved[:, None], estimate, anchor)
    batch[_ANCHOR_SUMS] = overflow_sums = np.where(
        improved[:, None], overflow_sums, batch[_ANCHOR_SUMS]
    )
    trust_km = np.where(has_overflow, batch["trust_km"], np.inf)

    active = pd.DataFrame(np.hstack([anchor, anchor]), columns=_BEST + _TRIAL)
    active = active.assign(
        **dict.fromkeys(_SUM_COLUMNS, 0.0)
        | {"cost": np.inf, "reach_km": 1.0, "step_km": 1.0}
    )
    results = np.empty((len(batch), 3))
    for _ in range(max_steps):
        active_idx = active.index.to_numpy()
        trial = active[_TRIAL].to_numpy()
        approx_sums = _quadratic_approximation(
            overflow_sums[active_idx],
            *_offset_km(anchor[active_idx], trial),
            trust_km[active_idx],
        )
        active = _trust_region_step(
            active, _sum_cost_terms(observations, group_idx, trial) + approx_sums
        )
        results[active_idx] = active[[*_BEST, "step_km"]]
        is_active = results[active_idx, 2] >= _SETTLED_KM
        observations = observations[is_active[group_idx]]
        group_idx = (np.cumsum(is_active) - 1)[group_idx[is_active[group_idx]]]
        active = active[is_active]
        if active.empty:
            break
    batch[[*_BEST, "step_km"]] = results
    return batch.assign(
        is_moving=has_overflow
        & (np.hypot(*_offset_km(anchor, results)) >= _SETTLED_PASS_KM)
    )


def _sum_cost_terms(
    observations: np.ndarray, group_idx: np.ndarray, points: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [
            np.bincount(group_idx, term, len(points))
            for term in _terms(observations, points[group_idx]).T
        ]
    )


def _quadratic_approximation(
    sums: np.ndarray, north: np.ndarray, east: np.ndarray, trust_km: np.ndarray
) -> np.ndarray:
    """Extrapolate ``sums`` to the given offset. The cost is infinite outside the trust radius."""
    cost, grad_north, grad_east, hess_north, hess_mixed, hess_east = sums.T
    new_grad_north = grad_north + hess_north * north + hess_mixed * east
    new_grad_east = grad_east + hess_mixed * north + hess_east * east
    cost = (
        cost
        + (grad_north + new_grad_north) * north
        + (grad_east + new_grad_east) * east
    )
    return np.column_stack(
        [
            np.where(np.hypot(north, east) > trust_km, np.inf, cost),
            new_grad_north,
            new_grad_east,
            sums[:, 3:],
        ]
    )


def _with_fit_diagnostics(observations: DataFrame, estimates: DataFrame) -> DataFrame:
    """Compute each estimate's RMSE and check convergence against four nearby probe points."""
    estimate = Point.prefixed("est_")
    customer_location = Point.of("latitude", "longitude")
    probe_deg = math.degrees(_PROBE_KM / EARTH_RADIUS_KM)
    offsets = F.arrays_zip(
        F.lit([0.0, probe_deg, -probe_deg, 0.0, 0.0]),
        F.lit([0.0, 0.0, 0.0, probe_deg, -probe_deg]),
    )
    probe = Point(
        estimate.lat + F.col("north"),
        estimate.lng + F.col("east") / F.cos(F.radians(estimate.lat)),
    )
    squared_residuals = F.col("copies") * F.pow(
        geo.haversine_km(customer_location, probe) - F.col("distance"), 2
    )
    output_columns = [_ID_COLUMN, "n_obs", "start_lat", "start_lng", *_BEST]
    rmse_km = F.max(
        F.when((F.col("north") == 0) & (F.col("east") == 0), F.col("probe_rmse_km"))
    )
    is_local_minimum = rmse_km - F.min("probe_rmse_km") <= _PROBE_GAIN_KM
    return (
        lookup(
            observations,
            estimates.select(*output_columns, "step_km"),
            [_ID_COLUMN],
            "inner",
        )
        .select("*", F.inline(offsets).alias("north", "east"))
        .groupBy(*output_columns, "step_km", "north", "east")
        .agg(F.sqrt(F.sum(squared_residuals) / F.col("n_obs")).alias("probe_rmse_km"))
        .groupBy(*output_columns)
        .agg(
            rmse_km.alias("rmse_km"),
            (is_local_minimum & (F.max("step_km") < _SETTLED_KM)).alias("converged"),
        )
    )


def _local_unit_vectors(
    origins: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each target's geocentric unit vector in its origin's local north-east-up frame."""
    lat = np.radians(origins[:, 0])
    target_lat = np.radians(targets[:, 0])
    delta_lng = np.radians(targets[:, 1] - origins[:, 1])
    north = np.cos(lat) * np.sin(target_lat) - np.sin(lat) * np.cos(
        target_lat
    ) * np.cos(delta_lng)
    up = np.sin(lat) * np.sin(target_lat) + np.cos(lat) * np.cos(target_lat) * np.cos(
        delta_lng
    )
    return north, np.cos(target_lat) * np.sin(delta_lng), up


def _offset_km(
    origins: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the north and east offsets from each origin to its target. Inverse of ``_destination_points``."""
    north, east, up = _local_unit_vectors(origins, targets)
    distance_km = EARTH_RADIUS_KM * np.arctan2(np.hypot(north, east), up)
    bearing = np.arctan2(east, north)
    return distance_km * np.cos(bearing), distance_km * np.sin(bearing)


def _terms(observations: np.ndarray, trial: np.ndarray) -> np.ndarray:
    """Return each observation's ``_SUM_COLUMNS`` terms at its trial point: cost, half gradient and half Hessian."""
    north, east, up = _local_unit_vectors(trial, observations)
    horizontal_norm = np.hypot(north, east)
    residual = EARTH_RADIUS_KM * np.arctan2(horizontal_norm, up) - observations[:, 2]
    # The bearing is undefined when the trial point coincides with an observation, so default to north.
    is_coincident = horizontal_norm < 1e-12
    horizontal_norm = np.where(is_coincident, np.inf, horizontal_norm)
    north = np.where(is_coincident, 1.0, north / horizontal_norm)
    east = east / horizontal_norm
    tangential = residual * up / (EARTH_RADIUS_KM * horizontal_norm)
    hessian = (
        north**2 + tangential * east**2,
        (1 - tangential) * north * east,
        east**2 + tangential * north**2,
    )
    return (
        np.column_stack([residual**2, -residual * north, -residual * east, *hessian])
        * observations[:, 3:]
    )


def _trust_region_step(state: pd.DataFrame, trial_sums: np.ndarray) -> pd.DataFrame:
    """Accept trial points that lowered the cost, update each trust radius and compute the next trial points."""
    improved = trial_sums[:, 0] < state["cost"].to_numpy()
    best = np.where(improved[:, None], state[_TRIAL], state[_BEST])
    sums = np.where(improved[:, None], trial_sums, state[_SUM_COLUMNS])
    radius = np.where(
        improved,
        np.clip(2 * state["step_km"], state["reach_km"], _MAX_STEP_KM),
        state["step_km"] / 4,
    )

    # Along each Hessian eigenvector, take the Newton step, or descend to the trust-region boundary if
    # that is closer. The latter also escapes saddle points, such as a start between two observations.
    eigenvalues, eigenvectors = np.linalg.eigh(sums[:, [3, 4, 4, 5]].reshape(-1, 2, 2))
    gradient = np.einsum("ni,nik->nk", sums[:, 1:3], eigenvectors)
    use_newton = eigenvalues * radius[:, None] > np.abs(gradient)
    step = np.where(
        use_newton,
        -gradient / np.where(use_newton, eigenvalues, 1.0),
        -np.copysign(radius[:, None], gradient),
    )
    north, east = np.einsum("nik,nk->in", eigenvectors, step)

    updated = np.column_stack(
        [
            best,
            sums,
            *_destination_points(best, north, east),
            radius,
            np.hypot(north, east),
        ]
    )
    return state.assign(
        **dict(
            zip(
                [*_BEST, *_SUM_COLUMNS, *_TRIAL, "reach_km", "step_km"],
                updated.T,
                strict=True,
            )
        )
    )


def _destination_points(
    points: np.ndarray, north_km: np.ndarray, east_km: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the great-circle destinations for the given offsets, handling the poles and the antimeridian."""
    lat = np.radians(points[:, 0])
    angle = np.hypot(north_km, east_km) / EARTH_RADIUS_KM
    bearing = np.arctan2(east_km, north_km)
    up = np.cos(angle)
    north = np.sin(angle) * np.cos(bearing)
    east = np.sin(angle) * np.sin(bearing)
    equatorial = up * np.cos(lat) - north * np.sin(lat)
    polar = up * np.sin(lat) + north * np.cos(lat)
    lng = points[:, 1] + np.degrees(np.arctan2(east, equatorial))
    return (
        np.degrees(np.arctan2(polar, np.hypot(equatorial, east))),
        (lng + 180) % 360 - 180,
    )
