"""Validate claims from field staff that an unmatched lead corresponds to an existing CRM record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlink.functions import geo
from leadlink.functions.columns import first_matching_case, is_true
from leadlink.functions.geo import Point
from leadlink.operators.listings import get_current_versions
from leadlink.operators.ranking import summarize_with_quantiles
from leadlink.operators.skew import lookup

# Distance bands with their inclusive upper limits in km.
DISTANCE_BANDS = {"up_to_100m": 0.1, "up_to_1km": 1.0, "up_to_50km": 50.0}
_OVERFLOW_BAND = "over_50km"

_LISTING_COLUMNS = (
    "global_entity_id",
    "lead_source",
    "restaurant_name",
    "restaurant_area",
    "restaurant_address",
    "restaurant_post_code",
    "restaurant_lat",
    "restaurant_long",
    "restaurant_city",
)


def compute_claim_distances(claims: DataFrame, listings: DataFrame) -> DataFrame:
    """Join each claim to all current listings with the claimed ID and compute the distance to each.

    Claims without a matching listing are retained. ``claim_source`` is the claim's ``lead_source``.
    """
    claim_rows = claims.select(
        "line_id",
        "grid",
        "vendor_name",
        "latitude",
        "longitude",
        F.col("lead_source").alias("claim_source"),
    )
    claimed_listings = lookup(
        listings,
        claim_rows.select(F.col("grid").alias("lead_id")).distinct(),
        ["lead_id"],
        "left_semi",
    )
    current_listings = get_current_versions(claimed_listings).select(
        F.col("lead_id").alias("grid"), "listing_id", *_LISTING_COLUMNS
    )
    distance = geo.safe_haversine_km(
        Point.of("latitude", "longitude"), Point.of("restaurant_lat", "restaurant_long")
    )
    return lookup(claim_rows, current_listings, ["grid"]).select(
        "line_id",
        "listing_id",
        *claim_rows.columns[1:],
        *_LISTING_COLUMNS,
        distance.alias("haversine_distance"),
    )


def summarize_distance_bands(distances: DataFrame) -> DataFrame:
    """Group claims by source and minimum-distance band, with claim and grid counts and median and max distance."""
    per_claim = distances.groupBy(
        "line_id", "grid", F.col("claim_source").alias("lead_source")
    ).agg(
        F.min("haversine_distance").alias("km"),
        F.count("listing_id").alias("n_listings"),
    )
    band_conditions = {
        "no_grid": F.isnull("grid"),
        "grid_not_found": F.col("n_listings") == 0,
        "no_distance": F.isnull("km"),
        **{band: F.col("km") <= limit for band, limit in DISTANCE_BANDS.items()},
    }
    return summarize_with_quantiles(
        per_claim.withColumn(
            "band", first_matching_case(band_conditions, otherwise=_OVERFLOW_BAND)
        ),
        ["lead_source", "band"],
        "km",
        {"median_km": 0.5},
        [
            F.count("*").alias("n_lines"),
            F.count_distinct("grid").alias("n_grids"),
            F.max("km").alias("max_km"),
        ],
    ).select("lead_source", "band", "n_lines", "n_grids", "median_km", "max_km")


def get_published_for_claims(claims: DataFrame, published: DataFrame) -> DataFrame:
    """Return published rows matching a claim's market, source and grid, flagged ``claimed`` if ``lead_id`` also matches."""
    join_keys = ["global_entity_id", "lead_source", "sf_grid_id"]
    claim_keys = (
        claims.withColumnRenamed("grid", "sf_grid_id")
        .select(*join_keys, "lead_id")
        .distinct()
    )
    matched = lookup(
        published, claim_keys.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    flagged = lookup(
        matched, claim_keys.withColumn("claimed", F.lit(True)), [*join_keys, "lead_id"]
    )
    return flagged.select(
        *published.columns, is_true(F.col("claimed")).alias("claimed")
    )
