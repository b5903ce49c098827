"""Blocking rules that generate candidate pairs by location, phone or registration number, regardless of name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlink.functions import text
from leadlink.operators import pairs
from leadlink.operators.pairs import PAIR_KEY
from leadlink.operators.skew import lookup, salted_join
from leadlink.operators.spatial import radius_join
from leadlink.session import materialize
from leadlink.settings import LEFT, RIGHT


def find_neighbour_pairs(
    left: DataFrame, right: DataFrame, radius_km: float
) -> DataFrame:
    """Return all pairs in the same market whose own coordinates are at most ``radius_km`` apart."""
    nearby_pairs = radius_join(left, right, ["global_entity_id"], radius_km)
    return nearby_pairs.select(*PAIR_KEY, pairs.distance_km().alias("distance_km"))


def phone_pairs(left: DataFrame, right: DataFrame, city_radius_km: float) -> DataFrame:
    """Return pairs that share a phone number within a city area, with the number of matches for each side."""
    left, right = (
        df.withColumnRenamed(f"{side}_phone_number", "phone_number").filter(
            F.isnotnull("phone_number")
        )
        for side, df in ((LEFT, left), (RIGHT, right))
    )
    nearby_pairs = radius_join(
        left, right, ["global_entity_id", "phone_number"], city_radius_km, point="city_"
    )
    matches = materialize(
        nearby_pairs.select(
            *PAIR_KEY, "phone_number", pairs.distance_km().alias("haversine")
        ),
        "phone_pairs",
    )
    with_counts = matches
    for id_col, count_col in (("left_row_id", "n_rights"), ("right_row_id", "n_lefts")):
        with_counts = lookup(
            with_counts,
            matches.groupBy(id_col).agg(F.count("*").alias(count_col)),
            [id_col],
        )
    return with_counts.select(*matches.columns, "n_rights", "n_lefts")


def find_registration_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row per same-market pair that shares registration numbers, with their count in ``n_shared``."""
    left, right = (
        df.filter(F.isnotnull(f"{side}_registration_number"))
        .withColumn(
            f"{side}_numbers",
            text.parse_registration_numbers(f"{side}_registration_number"),
        )
        .withColumn("number", F.explode(f"{side}_numbers"))
        for side, df in ((LEFT, left), (RIGHT, right))
    )
    shared_numbers = F.array_intersect("left_numbers", "right_numbers")
    return (
        salted_join(
            left,
            right,
            ["global_entity_id", "number"],
            left_id="left_row_id",
            right_id="right_row_id",
        )
        .filter(F.col("number") == F.array_min(shared_numbers))
        .withColumn("n_shared", F.size(shared_numbers))
    )
