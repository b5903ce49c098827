"""Candidate generation: select the pairs of leads and CRM records to score.

Each pair is assigned to one of three stages, depending on which sides have coordinates:

* ``geo_geo``: both have coordinates. They must be nearby, or share a phone number within the city radius.
* ``geo_non``: only the lead has coordinates. Their cities must be within the city radius.
* ``non_all``: the lead has no coordinates. Their cities must be within the city radius.

Every stage also requires a matching phone number or similar names.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlink.functions import similarity
from leadlink.functions.columns import (
    any_of,
    first_matching_case,
    is_true,
    with_computed,
)
from leadlink.operators import pairs
from leadlink.operators.pairs import NAME_COMPARISONS, NAME_VARIANT_BASES
from leadlink.operators.preprocess import prepare_columns
from leadlink.operators.spatial import prefilter_by_grid_cells, radius_join
from leadlink.settings import (
    DEFAULT_RULES,
    LEFT,
    RIGHT,
    SIDES,
    CandidateRules,
    validate_allowed_values,
)

GEO_GEO, GEO_NON, NON_ALL = STAGES = ("geo_geo", "geo_non", "non_all")


class _BlockingRule(NamedTuple):
    """A blocking rule (route). The ``*_has_point`` flags select rows with or without coordinates; None allows both."""

    stage: str
    left_has_point: bool
    right_has_point: bool | None
    by_city: bool = True
    by_phone: bool = False


_BLOCKING_RULES = (
    _BlockingRule(GEO_GEO, left_has_point=True, right_has_point=True, by_city=False),
    _BlockingRule(GEO_GEO, left_has_point=True, right_has_point=True, by_phone=True),
    _BlockingRule(GEO_NON, left_has_point=True, right_has_point=False),
    _BlockingRule(NON_ALL, left_has_point=False, right_has_point=None),
)
_BLOCKING_KEY = ("global_entity_id", "route", "route_phone")


def get_stage(left_has_point: Column, right_has_point: Column) -> Column:
    return first_matching_case(
        {NON_ALL: ~left_has_point, GEO_NON: ~right_has_point}, otherwise=GEO_GEO
    )


def find_candidates(
    left: DataFrame,
    right: DataFrame,
    stages: Sequence[str] = STAGES,
    rules: CandidateRules = DEFAULT_RULES,
    condition: Column | None = None,
) -> DataFrame:
    """Return candidate pairs from two sides (see ``pairs.as_side``) with distance, scores and ``candidate_source``.

    All stages share one radius join, with each row exploded once per applicable blocking rule.
    A pair can match only one rule, so the result needs no deduplication. Names are compared in
    the join condition, where a score bound short-circuits most comparisons without false negatives.
    ``condition`` is an additional join predicate. Both inputs should be read from stored tables.
    """
    validate_allowed_values("candidate stage", stages, STAGES)
    routes = tuple(route for route in _BLOCKING_RULES if route.stage in stages)
    # The phone rule excludes nearby pairs because the proximity rule already covers them.
    match_condition = F.when(
        F.col("route_phone") == "", _name_or_phone_matches(rules)
    ).otherwise(pairs.distance_km() > rules.near_km)
    candidates = radius_join(
        _explode_by_blocking_rule(left, LEFT, routes),
        _explode_by_blocking_rule(right, RIGHT, routes),
        _BLOCKING_KEY,
        _blocking_radius_km(routes, rules),
        point="route_",
        condition=match_condition if condition is None else condition & match_condition,
    )
    return pairs.with_similarities(
        candidates.withColumn("candidate_source", _pair_stage()), profiled=True
    )


def filter_by_stages(prepared: DataFrame, stages: Sequence[str]) -> DataFrame:
    """Keep prepared rows of either side that are eligible for ``stages``, so Spark skips name preprocessing for the rest."""
    routes = [route for route in _BLOCKING_RULES if route.stage in stages]
    return prepared.filter(
        any_of(
            (F.col("side") == side) & _matches_any_blocking_rule(routes, side, "lat")
            for side in SIDES
        )
    )


def prefilter_leads(
    leads: DataFrame, records: DataFrame, rules: CandidateRules = DEFAULT_RULES
) -> DataFrame:
    """Keep the left input rows that may have a candidate in a small, stored set of right input rows.

    The filter has no false negatives. It prepares only coordinates and phone numbers, so dropped
    leads incur no name preprocessing.
    """

    def build_blocking_rows(df: DataFrame, side: str) -> DataFrame:
        prefixed_columns = [
            f"{name} AS {side}_{name}"
            for name in ("phone_number", "lat", "lng", "city_lat", "city_lng")
        ]
        side_df = df.selectExpr(
            "global_entity_id",
            "struct(*) AS delivered",
            "array('') AS stop_words",
            *prefixed_columns,
        )
        return prepare_columns(side_df, f"{side}_").select(
            "global_entity_id",
            "delivered",
            _inline_blocking_entries(side, _BLOCKING_RULES),
        )

    left = build_blocking_rows(leads, LEFT)
    right = build_blocking_rows(records, RIGHT)
    nearby_leads = prefilter_by_grid_cells(
        left,
        right,
        _BLOCKING_KEY,
        _blocking_radius_km(_BLOCKING_RULES, rules),
        point="route_",
    )
    return nearby_leads.select("delivered.*").dropDuplicates(["row_id"])


def evaluate_candidate_rules(
    known_pairs: DataFrame, rules: CandidateRules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate whether ``find_candidates`` would generate each of the given pairs.

    Adds ``haversine``, the token-set scores, the stage as ``candidate_source``, the rule results
    ``is_near`` and ``is_alike``, and ``is_candidate``, which is true when both hold.
    """
    distance_km = pairs.distance_km()
    within_city_radius = pairs.distance_km("city_") <= rules.city_km
    is_near = (distance_km <= rules.near_km) | (
        within_city_radius & (distance_km.isNull() | pairs.same_phone())
    )
    scores = [
        pairs.name_score(score_name, profiled=False) for score_name in NAME_COMPARISONS
    ]
    is_similar = pairs.same_phone() | any_of(
        score >= rules.name_threshold for score in scores
    )
    evaluated = with_computed(
        known_pairs, {"is_near": is_true(is_near), "is_alike": is_true(is_similar)}
    )
    candidate_columns = {
        "candidate_source": _pair_stage(),
        "is_candidate": F.col("is_near") & F.col("is_alike"),
    }
    return pairs.with_similarities(
        evaluated.withColumns(candidate_columns), profiled=False
    )


def _blocking_radius_km(
    routes: tuple[_BlockingRule, ...], rules: CandidateRules
) -> Column:
    return F.get(
        F.lit(
            [
                float(rules.city_km if route.by_city else rules.near_km)
                for route in routes
            ]
        ),
        "route",
    )


def _pair_stage() -> Column:
    return get_stage(F.isnotnull("left_lat"), F.isnotnull("right_lat"))


@cache
def _name_or_phone_matches(rules: CandidateRules) -> Column:
    """Build the phone-or-name match predicate, skipping name variants that equal their base on both sides."""
    conditions = [pairs.same_phone()]
    for left_name, right_name in NAME_COMPARISONS.values():
        profiles = pairs.profile(LEFT, left_name), pairs.profile(RIGHT, right_name)
        is_similar = similarity.meets_threshold(*profiles, rules.name_threshold)
        if right_name in NAME_VARIANT_BASES:
            is_similar = (
                pairs.variant_differs(LEFT, left_name)
                | pairs.variant_differs(RIGHT, right_name)
            ) & is_similar
        conditions.append(is_similar)
    return any_of(conditions)


def _matches_any_blocking_rule(
    routes: Sequence[_BlockingRule], side: str, lat_column: str
) -> Column:
    has_point_flags = {
        route.left_has_point if side == LEFT else route.right_has_point
        for route in routes
    }
    return (
        F.isnotnull(lat_column) == (True in has_point_flags)
        if has_point_flags in ({True}, {False})
        else F.lit(True)
    )


def _explode_by_blocking_rule(
    side_df: DataFrame, side: str, routes: tuple[_BlockingRule, ...]
) -> DataFrame:
    """Return one row per record and applicable blocking rule, with that rule's coordinates and phone key."""
    profiled = pairs.with_name_profiles(
        side_df.filter(_matches_any_blocking_rule(routes, side, f"{side}_lat")), side
    )
    exploded = profiled.select("*", _inline_blocking_entries(side, routes))
    return exploded.filter(F.isnotnull("route_phone"))


@cache
def _inline_blocking_entries(side: str, routes: tuple[_BlockingRule, ...]) -> Column:
    entries = []
    for route_index, route in enumerate(routes):
        point_prefix = f"{side}_city_" if route.by_city else f"{side}_"
        has_point = route.left_has_point if side == LEFT else route.right_has_point
        entry = F.struct(
            F.lit(route_index).alias("route"),
            (F.col(f"{side}_phone_number") if route.by_phone else F.lit("")).alias(
                "route_phone"
            ),
            F.col(f"{point_prefix}lat").alias(f"{side}_route_lat"),
            F.col(f"{point_prefix}lng").alias(f"{side}_route_lng"),
        )
        entries.append(
            entry
            if has_point is None
            else F.when(F.isnotnull(f"{side}_lat") == has_point, entry)
        )
    return F.inline(F.array(*entries))
