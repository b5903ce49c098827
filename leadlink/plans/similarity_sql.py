"""DuckDB reference queries for the pair similarity jobs."""

from __future__ import annotations

from leadlink.plans import sql_fragments as sql

_NAME_COLUMNS = ("left_name", "right_name")

TOKEN_SET_SIMILARITY = f"""
    SELECT pair_id, {sql.token_set(*_NAME_COLUMNS)} AS name_score,
        {sql.token_set("left_name", "right_name_legal")} AS legal_score,
        {sql.token_set("left_street", "right_street")} AS street_score
    FROM labelled_pairs"""

JARO_WINKLER_SCORES = f"""
    SELECT pair_id, {sql.jaro_winkler(*_NAME_COLUMNS)} AS jaro_winkler,
        {sql.jaro_winkler(*[sql.joined(f"list_reverse({sql.words(col_name)})") for col_name in _NAME_COLUMNS])}
            AS jaro_winkler_reversed
    FROM labelled_pairs"""

EDIT_DISTANCES = f"""
    SELECT pair_id, edit_distance, edit_distance / greatest(length(left_name), length(right_name), 1) AS norm_distance,
        1 - norm_distance AS norm_similarity
    FROM (SELECT *, {sql.levenshtein(*_NAME_COLUMNS)}::INT AS edit_distance FROM labelled_pairs)"""

REGISTRATION_OVERLAP = f"""
    SELECT *, n_shared > 0 AS has_overlap FROM (
        SELECT pair_id, {sql.count_shared_registrations("left_registration_number", "right_registration_number")} AS n_shared
        FROM labelled_pairs)"""

PAIR_DISTANCES = f"""
    SELECT pair_id, {sql.km_between("left_", "right_")} AS distance_km,
        CASE WHEN NOT {sql.is_valid("left_lat", "left_lng")} THEN 'non_all'
            WHEN NOT {sql.is_valid("right_lat", "right_lng")} THEN 'geo_non' ELSE 'geo_geo' END AS stage
    FROM labelled_pairs"""
