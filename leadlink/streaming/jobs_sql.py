"""DuckDB reference queries for the expected output of each streaming job after all input is processed."""

from __future__ import annotations

from leadlink.plans import sql_fragments as sql
from leadlink.plans.audits_sql import AUDIT_SHEET_INGEST
from leadlink.plans.crm_index_sql import INSTANT_MATCH
from leadlink.plans.inputs_sql import CURRENT_VERSIONS
from leadlink.plans.publishing_sql import IS_USABLE, MATCH_PROB, POSTPROCESS_WORKING

STREAM_LISTING_UPSERT = f"""
    SELECT country_iso, lead_provider, lead_source, lead_id, listing_id, restaurant_name, phone_number,
        restaurant_lat, restaurant_long
    FROM ({CURRENT_VERSIONS}) WHERE isdeleted IS NOT TRUE"""

STREAM_INSTANT_MATCH = f"""
    SELECT line_id, line_status, coalesce(n_compared, 0) AS n_compared, right_row_id, match_prob, predicted_label
    FROM ({AUDIT_SHEET_INGEST}) LEFT JOIN ({INSTANT_MATCH}) USING (line_id)"""

STREAM_BEST_MATCH = f"""
    SELECT left_row_id, right_row_id, coalesce(sf_status, 'no_match') AS sf_status, confidence, n_pairs
    FROM (SELECT left_row_id, count(DISTINCT right_row_id) AS n_pairs FROM pair_scores
        WHERE {IS_USABLE} AND {sql.is_well_formed("left_row_id")} AND {sql.is_well_formed("right_row_id")} GROUP BY ALL)
    LEFT JOIN (FROM ({POSTPROCESS_WORKING}) WHERE lead_rank = 1) USING (left_row_id)"""

STREAM_SCORE_MONITOR = f"""
    SELECT scored_at::DATE AS score_day, model_version, model_type, count(*) AS n_scores,
        count(*) FILTER (NOT {IS_USABLE}) AS n_unusable,
        count(*) FILTER ({IS_USABLE} AND predicted_label = 1) AS n_accepted,
        avg({MATCH_PROB}) FILTER ({IS_USABLE}) AS mean_match_prob
    FROM (SELECT DISTINCT * FROM pair_scores) GROUP BY ALL"""

STREAM_RIVAL_PRESENCE = """
    SELECT rival_rest_id, min(ingestion_date) AS first_seen, max(ingestion_date) AS last_seen,
        count(DISTINCT ingestion_date) AS n_days, count(DISTINCT location_id) FILTER (is_last) AS n_locations,
        min(place.distance) FILTER (is_last AND isfinite(place.distance) AND place.distance >= 0) AS nearest_km,
        count(*) FILTER (is_last AND NOT is_closed) > 0 AS seen_open
    FROM (SELECT *, ingestion_date = max(ingestion_date) OVER (PARTITION BY rival_rest_id) AS is_last
        FROM rival_sightings WHERE rival_rest_id IS NOT NULL)
    GROUP BY rival_rest_id"""
