"""DuckDB SQL equivalents of the input jobs."""

from __future__ import annotations

from leadlink.plans import sql_fragments as sql
from leadlink.plans.sql_fragments import with_ctes

CURRENT_VERSIONS = """
    SELECT *, count(DISTINCT listing_id) OVER same_lead AS n_versions FROM listings
    WHERE country_iso || lead_provider || lead_source || lead_id IS NOT NULL
    WINDOW same_lead AS (PARTITION BY country_iso, lead_provider, lead_source, lead_id)
    QUALIFY row_number() OVER (same_lead ORDER BY last_updated DESC NULLS LAST, listing_id DESC) = 1"""

CURRENT_LISTINGS = f"""
    SELECT country_iso, lead_provider, lead_source, lead_id, listing_id, restaurant_name, report_date, isdeleted,
        n_versions
    FROM ({CURRENT_VERSIONS})"""

DISTINCT_MARKETS = "SELECT DISTINCT * FROM markets"

SCREENED = with_ctes(
    f"""
    SELECT side, l.lead_provider, l.lead_source, l.lead_id, last_updated,
        CASE WHEN is_dark_kitchen THEN 'dark_kitchen'
            WHEN isdeleted THEN 'deleted'
            WHEN NOT is_correct_lat_long THEN 'bad_coordinates'
            WHEN l.lead_id IN (SELECT lead_id FROM rejected_leads) THEN 'rejected'
            WHEN revenue_model__c NOT LIKE '%Ordering Platform%' THEN 'revenue_model'
            WHEN coalesce(a.record_type, p.record_type) LIKE '%Corporate%' THEN 'corporate'
            WHEN coalesce(a.special_characteristics__c, p.special_characteristics__c) LIKE '%0/0 Partner%'
                THEN 'partner'
            WHEN NOT regexp_full_match(
                branch_type, 'Branch - (Main|Virtual Restaurant|Kitchen Restaurant|Virtual Shop)') THEN 'branch_type'
            WHEN restaurant_lat + restaurant_long IS NULL
                AND (restaurant_address IS NULL OR l.city_lat + city_long IS NULL) THEN 'no_location'
            ELSE 'kept' END AS outcome,
        {sql.encode_row_id("m.global_entity_id", "l.lead_provider", "l.lead_source", "l.lead_id")} AS row_id,
        m.global_entity_id, country_iso, restaurant_name AS name, translated_account_name__c AS name_local,
        legal_name__c AS name_legal,
        CASE WHEN prefer_ascii_name AND length(restaurant_name_ascii) > 2 THEN restaurant_name_ascii
            ELSE restaurant_name_translated END AS name_translated,
        restaurant_address AS street, restaurant_address_translated AS street_translated, phone_number,
        restaurant_lat AS lat, restaurant_long AS lng, coalesce(l.city_lat, restaurant_lat) AS city_lat,
        coalesce(city_long, restaurant_long) AS city_lng, sf_vendor_id AS vendor_id, lead_uuid, report_date,
        registration_number
    FROM leads l
    JOIN feeds m ON m.country_code = l.country_iso AND list_contains(m.sources, l.lead_source)
    LEFT JOIN accounts a ON a.global_entity_id = m.global_entity_id AND a.grid__c = l.lead_id
    LEFT JOIN prospects p ON p.global_entity_id = m.global_entity_id AND p.grid__c = l.lead_id""",
    leads=CURRENT_VERSIONS,
    feeds="""SELECT *, 'left' AS side, lead_sources AS sources FROM markets
        UNION SELECT *, 'right', ['crm'] FROM markets""",
    accounts="SELECT DISTINCT * FROM crm_accounts LEFT JOIN record_types USING (recordtypeid)",
    prospects="SELECT DISTINCT * FROM crm_leads LEFT JOIN record_types USING (recordtypeid)",
)
KEPT_LISTINGS = f"SELECT * FROM ({SCREENED}) WHERE outcome = 'kept'"

_INPUT_QUERY = f"SELECT * EXCLUDE (side, lead_provider, lead_source, lead_id, last_updated, outcome) FROM ({KEPT_LISTINGS}) k"
BUILD_LEFT_INPUT = f"{_INPUT_QUERY} WHERE side = 'left'"
BUILD_RIGHT_INPUT = f"{_INPUT_QUERY} WHERE side = 'right'"
BUILD_LEFT_INPUT_DELTA = f"""{BUILD_LEFT_INPUT} AND EXISTS (
    SELECT 1 FROM published_matches p
    WHERE p.lead_provider = k.lead_provider AND p.lead_source = k.lead_source AND p.lead_id = k.lead_id
        AND p.sf_grid_id IS NULL)"""
BUILD_RIGHT_INPUT_DELTA = (
    f"{BUILD_RIGHT_INPUT} AND last_updated::DATE >= DATE '2024-09-29'"
)

INPUT_FUNNEL = f"SELECT global_entity_id, side, outcome, count(*) AS n_leads FROM ({SCREENED}) GROUP BY ALL"


def prepared(input_sql: str) -> str:
    """Build a query that preprocesses the rows of ``input_sql``, which must include a ``side`` column."""
    return with_ctes(
        f"""
        SELECT side, row_id, global_entity_id, country_iso, name, name_local, name_legal, name_stop,
            {sql.phonetic("name_stop")} AS name_stop_phonetic,
            {sql.romanize_hangul("name_folded")} AS name_local_transliterated, street, street_stop,
            {sql.phonetic("street_stop")} AS street_stop_phonetic, phone_number, lat, lng, city_lat, city_lng,
            registration_number
        FROM stopped""",
        given=f"""
            SELECT * FROM ({input_sql}) UNION ALL BY NAME
            SELECT '' AS country_iso, '' AS name_local, '' AS name_legal, '' AS name_translated,
                '' AS street_translated, 0e0 AS city_lat, 0e0 AS city_lng, '' AS registration_number WHERE false""",
        cleaned=f"""
            SELECT side, row_id, global_entity_id, country_iso, registration_number,
                coalesce({sql.normalize("g.name_translated")}, {sql.normalize("g.name")}) AS name,
                coalesce({sql.normalize("g.name_local")}, {sql.normalize("g.name")}) AS name_local,
                {sql.normalize("g.name_legal")} AS name_legal,
                coalesce({sql.normalize("g.street_translated")}, {sql.normalize("g.street")}) AS street,
                {sql.extract_digits("g.phone_number")} AS phone_number,
                CASE WHEN {sql.is_valid("g.lat", "g.lng")} THEN g.lat END AS lat,
                CASE WHEN {sql.is_valid("g.lat", "g.lng")} THEN g.lng END AS lng,
                CASE WHEN {sql.is_valid("g.city_lat", "g.city_lng")} THEN g.city_lat END AS city_lat,
                CASE WHEN {sql.is_valid("g.city_lat", "g.city_lng")} THEN g.city_lng END AS city_lng
            FROM given g""",
        stopped=f"""
            SELECT *, {sql.without_stop_words("name")} AS name_stop, {sql.without_stop_words("street")} AS street_stop,
                {sql.fold_accents("name_local")} AS name_folded
            FROM cleaned LEFT JOIN ({DISTINCT_MARKETS}) USING (global_entity_id)""",
    )


PREPROCESS_SIDES = prepared(KEPT_LISTINGS)
