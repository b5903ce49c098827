"""DuckDB SQL equivalents of the location jobs."""

from __future__ import annotations

from leadlink.plans import sql_fragments as sql
from leadlink.plans.inputs_sql import CURRENT_VERSIONS
from leadlink.plans.sql_fragments import with_ctes

LATEST_SNAPSHOT = f"""
    SELECT location_id, rival_rest_id, latitude, longitude, rival_name, is_closed,
        place.neighborhood_name AS neighborhood_name, place.distance AS distance, ingestion_date
    FROM rival_sightings
    WHERE ingestion_date = (SELECT max(ingestion_date) FROM rival_sightings)
        AND rival_rest_id IN (SELECT {sql.id_field("left_row_id", 4)} FROM labelled_pairs)"""

HEX_CELL_COUNTS = with_ctes(
    """
    SELECT c.*, sum(n.n_crm)::BIGINT AS n_crm_around
    FROM cells c JOIN cells n ON c.grid_level = n.grid_level AND c.country_iso = n.country_iso
    WHERE greatest(abs(c.cell_q - n.cell_q), abs(c.cell_r - n.cell_r),
        abs(c.cell_q + c.cell_r - n.cell_q - n.cell_r)) <= 2
    GROUP BY ALL""",
    projected=f"""
        SELECT listing_id, country_iso, lead_source, unnest(['street', 'city']) AS grid_level,
            unnest([0.53e0, 9.85e0]) AS edge, 6371 * cos(radians(30)) * radians(restaurant_long) AS x,
            6371 * sin(radians(restaurant_lat)) / cos(radians(30)) AS y
        FROM ({CURRENT_VERSIONS}) WHERE {sql.is_valid("restaurant_lat", "restaurant_long")}""",
    centres="""
        SELECT *, floor(x / edge / sqrt(3) - cell_r / 2)::BIGINT + unnest([0, 1]) AS cell_q
        FROM (SELECT *, floor(y / edge / 1.5)::BIGINT + unnest([0, 1]) AS cell_r FROM projected)""",
    cells="""
        SELECT grid_level, country_iso, cell_q, cell_r, count(*) FILTER (lead_source != 'crm') AS n_leads,
            count(*) FILTER (lead_source = 'crm') AS n_crm
        FROM (FROM centres QUALIFY 1 = row_number() OVER (PARTITION BY listing_id, grid_level
            ORDER BY pow(x - edge * sqrt(3) * (cell_q + cell_r / 2), 2) + pow(y - 1.5 * edge * cell_r, 2)))
        GROUP BY ALL""",
)
