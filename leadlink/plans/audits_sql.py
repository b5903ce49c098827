"""DuckDB reference queries for the audit jobs."""

from __future__ import annotations

from leadlink.plans import sql_fragments as sql
from leadlink.plans.inputs_sql import CURRENT_VERSIONS
from leadlink.plans.sql_fragments import with_ctes

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*),'


def _parse_coordinate(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '-?[0-9]+([.][0-9]+)?') THEN try_cast({field} AS DOUBLE) END"


AUDIT_SHEET_INGEST = with_ctes(
    f"""
    SELECT line_id, line_status, f[1] AS global_entity_id, f[3] AS lead_source, f[5] AS vendor_name, f[7] AS city,
        f[8] AS address, {_parse_coordinate("f[9]")} AS latitude, {_parse_coordinate("f[10]")} AS longitude, f[11] AS phone,
        f[13] AS lead_id, f[15] AS outcome, f[17] AS grid
    FROM classified""",
    split_lines=f"""
        SELECT *, list_transform(regexp_extract_all(csv_line || ',', '{_CSV_FIELD_PATTERN}', 1), lambda raw:
            nullif(nullif(CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END, ''), 'null'))
            AS fields
        FROM audit_lines""",
    classified=f"""
        SELECT line_id, CASE WHEN coalesce(csv_line, '') = '' THEN 'blank'
                WHEN NOT regexp_full_match(csv_line || ',', '(?:{_CSV_FIELD_PATTERN}){{17}}') THEN 'malformed'
                WHEN fields[17] = 'GRID' THEN 'header' ELSE 'ok' END AS line_status,
            CASE WHEN line_status = 'ok' THEN fields END AS f
        FROM split_lines""",
)
VALID_LINES = f"SELECT * FROM ({AUDIT_SHEET_INGEST}) WHERE line_status = 'ok'"

DISTANCE_AUDIT = f"""
    SELECT line_id, listing_id, grid, vendor_name, latitude, longitude, l.global_entity_id, l.lead_source,
        restaurant_name, restaurant_area, restaurant_address, restaurant_post_code, restaurant_lat, restaurant_long,
        restaurant_city, {sql.km("latitude", "longitude", "restaurant_lat", "restaurant_long")} AS haversine_distance
    FROM ({VALID_LINES}) c LEFT JOIN ({CURRENT_VERSIONS}) l ON l.lead_id = c.grid"""

DISTANCE_AUDIT_SUMMARY = with_ctes(
    """
    SELECT lead_source,
        CASE WHEN grid IS NULL THEN 'no_grid' WHEN n_listings = 0 THEN 'grid_not_found'
            WHEN km IS NULL THEN 'no_distance' WHEN km <= 0.1 THEN 'up_to_100m' WHEN km <= 1 THEN 'up_to_1km'
            WHEN km <= 50 THEN 'up_to_50km' ELSE 'over_50km' END AS band,
        count(*) AS n_lines, count(DISTINCT grid) AS n_grids, median(km) AS median_km, max(km) AS max_km
    FROM claims JOIN closest USING (line_id) GROUP BY ALL""",
    claims=VALID_LINES,
    closest=f"""SELECT line_id, min(haversine_distance) AS km, count(listing_id) AS n_listings
        FROM ({DISTANCE_AUDIT}) GROUP BY ALL""",
)

PUBLISHED_LOOKUP = with_ctes(
    """
    SELECT p.*, coalesce(list_contains(c.lead_ids, p.lead_id), false) AS claimed
    FROM published_matches p JOIN claims c USING (global_entity_id, lead_source, sf_grid_id)""",
    claims=f"""SELECT global_entity_id, lead_source, grid AS sf_grid_id, list(lead_id) AS lead_ids
        FROM ({VALID_LINES}) GROUP BY ALL""",
)
