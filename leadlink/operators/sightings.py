"""Daily snapshots of a competitor's app: the restaurants listed at each location and their distances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlink.functions import geo, row_ids
from leadlink.functions.columns import is_true
from leadlink.functions.geo import Point
from leadlink.operators.ranking import first_per_group
from leadlink.operators.skew import lookup

# Trilateration needs at least this many distances to identify a unique point.
MIN_OBSERVATIONS = 3


def get_latest_snapshot(sightings: DataFrame) -> DataFrame:
    """Return the latest snapshot, flattened. Its date is collected first so the scan can prune other dates."""
    latest_date = sightings.agg(F.max("ingestion_date")).first()[0]
    return sightings.filter(F.col("ingestion_date") == F.lit(latest_date)).select(
        "location_id",
        "rival_rest_id",
        "latitude",
        "longitude",
        "rival_name",
        "is_closed",
        "place.*",
        "ingestion_date",
    )


def filter_labelled_sightings(sightings: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep sightings of restaurants that appear as the lead in a labelled pair."""
    lead_ids = labels.select(
        row_ids.field("left_row_id", "lead_id").alias("rival_rest_id")
    ).distinct()
    return lookup(sightings, lead_ids, ["rival_rest_id"], "left_semi").select(
        *sightings.columns
    )


def aggregate_daily_presence(sightings: DataFrame, cohort: Column) -> DataFrame:
    """Aggregate sightings per restaurant and ``day``, plus a rollup row with a null day. Supports streaming input.

    Duplicate sightings do not affect the result. Visits are deduplicated per location before they are counted,
    which spreads a restaurant with many locations across all tasks. Each row keeps its first ``cohort``.
    """
    distance = F.col("place.distance")
    visit_key = ["rival_rest_id", "ingestion_date", "location_id"]
    valid_sightings = sightings.filter(F.isnotnull("rival_rest_id"))
    visits = (
        valid_sightings.select(*visit_key)
        .dropDuplicates()
        .withColumn("is_visit", F.lit(True))
    )
    return (
        valid_sightings.unionByName(visits, allowMissingColumns=True)
        .withColumn("day", F.explode(F.array("ingestion_date", F.lit(None))))
        .withColumn("cohort", cohort)
        .groupBy("rival_rest_id", "day")
        .agg(
            F.min("ingestion_date").alias("first_seen"),
            F.size(F.collect_set("ingestion_date")).cast("long").alias("n_days"),
            F.count("is_visit").alias("n_locations"),
            F.min(F.when(geo.is_valid_distance(distance), distance)).alias(
                "nearest_km"
            ),
            F.bool_or(is_true(~F.col("is_closed"))).alias("seen_open"),
            F.first("cohort").alias("cohort"),
        )
    )


def summarize_presence(updates: DataFrame, previous_summary: DataFrame) -> DataFrame:
    """Summarize when each restaurant was seen, with its latest day's location count, nearest distance and open status.

    ``updates`` holds changed rows from ``aggregate_daily_presence``. If a restaurant's latest day is not
    among them, that day's metrics come from ``previous_summary``.
    """
    daily_metrics = ["n_locations", "nearest_km", "seen_open"]
    daily_updates = updates.filter(F.isnotnull("day")).selectExpr(
        "rival_rest_id", "day AS last_seen", "true AS is_new", *daily_metrics
    )
    combined = daily_updates.union(
        previous_summary.selectExpr(
            "rival_rest_id", "last_seen", "false", *daily_metrics
        )
    )
    latest = first_per_group(
        combined, ["rival_rest_id"], [F.desc("last_seen"), F.desc("is_new")]
    ).drop("is_new")
    return (
        updates.filter(F.isnull("day"))
        .drop("day", *daily_metrics)
        .join(latest, "rival_rest_id")
    )


def compare_location_distances(labels: DataFrame, estimates: DataFrame) -> DataFrame:
    """Compute each labelled pair's distance to the CRM record from the lead's reported and estimated coordinates."""
    leads = labels.withColumn("rival_rest_id", row_ids.field("left_row_id", "lead_id"))
    crm_point = Point.prefixed("right_")
    return lookup(
        leads,
        estimates.filter(F.col("n_obs") >= MIN_OBSERVATIONS),
        ["rival_rest_id"],
        "inner",
    ).select(
        "pair_id",
        "match_label",
        "n_obs",
        "est_lat",
        "est_lng",
        geo.safe_haversine_km(Point.prefixed("left_"), crm_point).alias("delivered_km"),
        geo.safe_haversine_km(Point.prefixed("est_"), crm_point).alias("estimated_km"),
    )
