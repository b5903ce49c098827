"""Density of leads and CRM records on a planar, equal-area hexagonal grid."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlink.functions import geo, hexagons
from leadlink.functions.geo import EARTH_RADIUS_KM, Point
from leadlink.settings import CRM_SOURCE

EDGE_KM = {"street": 0.53, "city": 9.85}


def with_hex_cell(df: DataFrame, point: Point, edge_km: Column | float) -> DataFrame:
    """Add the axial coordinates ``cell_q`` and ``cell_r`` of the cell whose centre is nearest to ``point``."""
    x = EARTH_RADIUS_KM * hexagons.TRUE_SCALE_FACTOR * F.radians(point.lng)
    y = EARTH_RADIUS_KM * F.sin(F.radians(point.lat)) / hexagons.TRUE_SCALE_FACTOR
    q, r = hexagons.to_axial(x / (math.sqrt(3) * edge_km), y / (math.sqrt(3) * edge_km))
    cell_q, cell_r = hexagons.nearest_cell(F.col("cell_q"), F.col("cell_r"))
    return df.withColumns({"cell_q": q, "cell_r": r}).withColumns(
        {"cell_q": cell_q, "cell_r": cell_r}
    )


def compute_cell_density(
    leads: DataFrame, edge_km: Mapping[str, float] = EDGE_KM, rings: int = 2
) -> DataFrame:
    """Count leads and CRM records per grid level, country and non-empty cell, plus CRM records within ``rings`` cells."""
    point = Point.of("restaurant_lat", "restaurant_long")
    levels = F.map_from_arrays(F.lit(list(edge_km)), F.lit(list(edge_km.values())))
    points_by_level = leads.filter(geo.is_valid(point)).select(
        "*", F.explode(levels).alias("grid_level", "edge_km")
    )
    is_crm = F.col("lead_source") == CRM_SOURCE
    cell_key = ["grid_level", "country_iso", "cell_q", "cell_r"]
    counts = (
        with_hex_cell(points_by_level, point, F.col("edge_km"))
        .groupBy(*cell_key)
        .agg(F.count_if(~is_crm).alias("n_leads"), F.count_if(is_crm).alias("n_crm"))
    )
    # Explode each cell's counts to its neighbours to avoid a self-join.
    is_centre_cell = (F.col("q_step") == 0) & (F.col("r_step") == 0)
    return (
        counts.select("*", F.inline(hexagons.disk_offsets(rings)))
        .filter(is_centre_cell | (F.col("n_crm") > 0))
        .withColumns(
            {
                "cell_q": F.col("cell_q") + F.col("q_step"),
                "cell_r": F.col("cell_r") + F.col("r_step"),
            }
        )
        .groupBy(*cell_key)
        .agg(
            F.sum(F.when(is_centre_cell, F.col("n_leads"))).alias("n_leads"),
            F.sum(F.when(is_centre_cell, F.col("n_crm"))).alias("n_crm"),
            F.sum("n_crm").alias("n_crm_around"),
        )
        .filter(F.isnotnull("n_leads"))
    )
