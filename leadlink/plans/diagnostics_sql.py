"""DuckDB SQL equivalents of the diagnostic jobs."""

from __future__ import annotations

from leadlink.plans import sql_fragments as sql
from leadlink.plans.audits_sql import VALID_LINES
from leadlink.plans.candidates_sql import CANDIDATES_UNION, pair_scores_sql
from leadlink.plans.inputs_sql import DISTINCT_MARKETS, PREPROCESS_SIDES
from leadlink.plans.publishing_sql import CURRENT_SCORES, POSTPROCESS_WORKING
from leadlink.plans.sql_fragments import with_ctes
from leadlink.plans.training_sql import CURRENT_LABELS

LOST_REASONS = with_ctes(
    f"""
    SELECT left_row_id, right_row_id, country_iso, {sql.id_field("right_row_id", 4)} AS pub_grid,
        CASE WHEN score_id IS NULL THEN 'candgen_error' WHEN predicted_label = 0 THEN 'model_error'
            WHEN n > 1 THEN 'postprocess_error' ELSE 'matched' END AS reason,
        coalesce(n, 0) AS n_accepted, match_prob
    FROM judged LEFT JOIN scores USING (left_row_id, right_row_id) LEFT JOIN accepted USING (left_row_id)
    WHERE match_label = 1 AND labelled_on >= DATE '2024-01-01'""",
    judged=CURRENT_LABELS,
    scores=CURRENT_SCORES,
    accepted="SELECT left_row_id, count(*) AS n FROM scores WHERE predicted_label = 1 GROUP BY ALL",
)

LOST_REASON_COUNTS = f"""
    SELECT country_iso, reason, count(*) AS n_pairs, count(pub_grid) AS n_pub_grid, count(DISTINCT pub_grid) AS n_grids,
        count(*) / sum(count(*)) OVER (PARTITION BY country_iso) AS pair_share
    FROM ({LOST_REASONS}) GROUP BY country_iso, reason"""

SIDE_LOOKUP = with_ctes(
    """
    SELECT side, row_id, n_lost_pairs, global_entity_id IS NOT NULL AS in_input, name, name_stop, street_stop,
        phone_number, lat, lng, city_lat, city_lng
    FROM lost LEFT JOIN sides USING (side, row_id)""",
    lost=f"""
        SELECT *, count(*) AS n_lost_pairs FROM (
            SELECT unnest(['left', 'right']) AS side, unnest([left_row_id, right_row_id]) AS row_id
            FROM ({LOST_REASONS}) WHERE reason = 'candgen_error')
        GROUP BY ALL""",
    sides=PREPROCESS_SIDES,
)

TRACE_PAIRS = with_ctes(
    f"""
    SELECT left_row_id, right_row_id, {sql.id_field("left_row_id", 3)} AS lead_source,
        {sql.id_field("left_row_id", 4)} AS lead_id, {sql.id_field("right_row_id", 4)} AS sf_grid_id, predicted_label,
        prob AS predicted_prob, model_name, left_name, right_name, left_street, right_street, left_name_stop,
        right_name_stop, left_street_stop, right_street_stop, haversine, tokenset_name_stop, tokenset_street_stop,
        {sql.jaro_winkler("left_name", "right_name")} AS jaro_winkler_name,
        row_number() OVER (PARTITION BY right_row_id
            ORDER BY predicted_label DESC NULLS LAST, prob DESC NULLS LAST, left_row_id)::INT AS trace_rank
    FROM pairs LEFT JOIN scores USING (left_row_id, right_row_id) WHERE sf_grid_id IN (SELECT grid FROM claims)""",
    pairs=CANDIDATES_UNION,
    scores=CURRENT_SCORES,
    claims=VALID_LINES,
)

POSTPROCESS_AUDIT = with_ctes(
    """
    SELECT c.left_row_id, c.right_row_id, a.sf_status, a.sf_grid_id, a.lead_source, a.lead_id, a.confidence,
        a.match_priority, left_name, right_name, left_street, right_street, haversine, tokenset_name_stop,
        tokenset_street_stop, w.sf_grid_id AS winner_grid,
        CASE WHEN a.lead_rank = 1 THEN 'won' WHEN w.match_priority < a.match_priority THEN 'lost_on_priority'
            WHEN w.confidence > a.confidence THEN 'lost_on_confidence' ELSE 'lost_on_tie' END AS verdict
    FROM pairs c JOIN ranked a USING (left_row_id, right_row_id)
    JOIN ranked w ON w.left_row_id = c.left_row_id AND w.lead_rank = 1""",
    pairs=CANDIDATES_UNION,
    ranked=POSTPROCESS_WORKING,
)

BLOCKING_RECALL = with_ctes(
    f"""
    SELECT global_entity_id, count(left_row_id) AS n_true,
        count(*) FILTER (candidate_source = 'geo_geo') AS n_geo_geo,
        count(*) FILTER (candidate_source = 'geo_non') AS n_geo_non,
        count(*) FILTER (candidate_source = 'non_all') AS n_non_all,
        n_true - count(candidate_source) AS n_missed, count(candidate_source) / nullif(n_true, 0) AS recall,
        (SELECT count(*) FROM pairs p WHERE {sql.id_field("p.left_row_id", 1)} = m.global_entity_id) AS n_candidates
    FROM ({DISTINCT_MARKETS}) m LEFT JOIN truth USING (global_entity_id)
    LEFT JOIN pairs USING (left_row_id, right_row_id) GROUP BY m.global_entity_id""",
    pairs=CANDIDATES_UNION,
    sides=PREPROCESS_SIDES,
    truth=f"""
        SELECT l.global_entity_id, left_row_id, right_row_id FROM ({CURRENT_LABELS})
        JOIN sides l ON l.side = 'left' AND l.row_id = left_row_id
        JOIN sides r ON r.side = 'right' AND r.row_id = right_row_id AND r.global_entity_id = l.global_entity_id
        WHERE match_label = 1""",
)

CANDIDATE_MISSES = with_ctes(
    """
    SELECT left_row_id, right_row_id,
        CASE WHEN left_lat IS NULL THEN 'non_all' WHEN right_lat IS NULL THEN 'geo_non' ELSE 'geo_geo' END AS stage,
        CASE WHEN haversine IS NULL AND city_km IS NULL THEN 'no_location'
            WHEN best_name_score >= 0.5 OR left_phone_number = right_phone_number THEN 'too_far'
            WHEN coalesce(haversine <= 2, city_km <= 40) THEN 'names_differ'
            ELSE 'too_far_and_names_differ' END AS cause,
        haversine, city_km, best_name_score, left_name, right_name
    FROM measured""",
    records=PREPROCESS_SIDES,
    missed=f"""SELECT left_row_id, right_row_id
        FROM ({CURRENT_LABELS}) ANTI JOIN ({CANDIDATES_UNION}) USING (left_row_id, right_row_id)
        WHERE match_label = 1""",
    scored=pair_scores_sql("FROM records", "(l.row_id, r.row_id) IN (FROM missed)"),
    measured=f"""
        SELECT s.*, {sql.km_between("l.city_", "r.city_")} AS city_km, greatest(tokenset_name, tokenset_name_stop,
            tokenset_name_local, tokenset_name_local_transliterated, tokenset_name_legal) AS best_name_score
        FROM scored s JOIN records l ON l.side = 'left' AND l.row_id = left_row_id
        JOIN records r ON r.side = 'right' AND r.row_id = right_row_id""",
)

ROW_ID_PARSE = f"""
    SELECT *, {sql.encode_row_id("global_entity_id", "lead_provider", "lead_source", "lead_id")} AS repacked FROM (
        SELECT row_id, {sql.is_well_formed("row_id")} AS well_formed, {sql.id_fields("row_id")}
        FROM (SELECT left_row_id AS row_id FROM pair_scores UNION SELECT right_row_id FROM pair_scores))"""
