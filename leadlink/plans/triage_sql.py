"""DuckDB reference query for the triage report."""

from __future__ import annotations

from leadlink.plans import sql_fragments as sql
from leadlink.plans.inputs_sql import DISTINCT_MARKETS, SCREENED
from leadlink.plans.sql_fragments import with_ctes

SQL_TRIAGE_EXCLUDED_RECORDS = with_ctes(
    f"""
    SELECT * FROM (
        SELECT left_row_id, right_row_id, lead_source, sf_grid_id,
            {sql.token_set("left_name", "right_name")} AS name_score, distance_km
        FROM near)
    WHERE name_score >= 0.5""",
    projected=f"""
        SELECT *, {sql.without_stop_words(sql.normalize("name"))} AS name_stop,
            6371 * cos(radians(30)) * radians(lng) / 0.53e0 AS x,
            6371 * sin(radians(lat)) / cos(radians(30)) / 0.53e0 AS y
        FROM ({SCREENED}) JOIN ({DISTINCT_MARKETS}) USING (global_entity_id)
        WHERE {sql.is_valid("lat", "lng")} AND (side = 'left') = (outcome = 'kept')""",
    placed="""
        SELECT * FROM (
            SELECT *, floor(x / sqrt(3) - r / 2)::BIGINT + unnest([0, 1]) AS q
            FROM (SELECT *, floor(y / 1.5)::BIGINT + unnest([0, 1]) AS r FROM projected))
        QUALIFY 1 = row_number() OVER (
            PARTITION BY side, row_id ORDER BY pow(x - sqrt(3) * (q + r / 2), 2) + pow(y - 1.5 * r, 2))""",
    near=f"""
        SELECT a.row_id AS left_row_id, b.row_id AS right_row_id, a.lead_source, b.lead_id AS sf_grid_id,
            a.name_stop AS left_name, b.name_stop AS right_name, {sql.km_between("a.", "b.")} AS distance_km
        FROM placed a JOIN placed b USING (global_entity_id)
        WHERE a.side = 'left' AND b.side = 'right'
            AND greatest(abs(a.q - b.q), abs(a.r - b.r), abs(a.q + a.r - b.q - b.r)) <= 2""",
)
