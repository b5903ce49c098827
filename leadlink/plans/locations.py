"""Geospatial jobs: business location estimation and grid density."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlink.functions.geo import Point
from leadlink.operators import hex_grid, sightings, trilateration
from leadlink.operators.ranking import first_per_group
from leadlink.operators.world_grid import with_world_cell
from leadlink.plans.steps import PipelineSteps


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest daily snapshot of ``rival_sightings`` for the restaurants in labelled pairs."""
    steps = PipelineSteps(spark, data_dir)
    snapshot = sightings.get_latest_snapshot(steps.table("rival_sightings"))
    return sightings.filter_labelled_sightings(snapshot, steps.table("labelled_pairs"))


def estimate_locations(
    spark: SparkSession, data_dir: str, *, max_steps: int = trilateration.MAX_STEPS
) -> DataFrame:
    """Locate each restaurant in ``latest_snapshot`` by trilateration from the distances shown to customers.

    Estimates still changing after ``max_steps`` iterations are flagged as not converged.
    """
    return trilateration.estimate_locations(
        latest_snapshot(spark, data_dir), max_steps=max_steps
    )


def relocated_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether estimated locations are closer to the labelled CRM records than the source locations are."""
    return sightings.compare_location_distances(
        PipelineSteps(spark, data_dir).labels(), estimate_locations(spark, data_dir)
    )


def hex_cell_counts(spark: SparkSession, data_dir: str, *, rings: int = 2) -> DataFrame:
    """Count leads and nearby CRM records per hexagonal cell to show where candidate generation is expensive."""
    return hex_grid.compute_cell_density(
        PipelineSteps(spark, data_dir).current_listings(), rings=rings
    )


def global_hex_index(
    spark: SparkSession,
    data_dir: str,
    *,
    resolution: int = 8,
    city_resolution: int = 5,
    rings: int = 2,
) -> DataFrame:
    """Add H3 cells and their neighbours for each listing's restaurant and city coordinates, for downstream systems.

    A missing city coordinate falls back to the restaurant's, as it does in the matching inputs.
    """
    restaurant_cols = ("restaurant_lat", "restaurant_long")
    city_cols = ("city_lat", "city_long")
    points = (
        PipelineSteps(spark, data_dir)
        .table("listings")
        .select("listing_id", *restaurant_cols, *city_cols)
    )
    indexed = first_per_group(
        points,
        ["listing_id", *restaurant_cols],
        [F.asc_nulls_last(name) for name in city_cols],
    )
    indexed = indexed.withColumns(
        {
            name: F.coalesce(name, fallback)
            for name, fallback in zip(city_cols, restaurant_cols, strict=True)
        }
    )
    for coordinate_cols, h3_resolution in (
        (restaurant_cols, resolution),
        (city_cols, city_resolution),
    ):
        output_cols = {
            "cell": f"cell_{h3_resolution}",
            "neighbours": f"neighbours_{h3_resolution}",
        }
        indexed = with_world_cell(
            indexed, Point.of(*coordinate_cols), h3_resolution, rings, **output_cols
        )
    return indexed
