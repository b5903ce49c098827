"""DuckDB reference query for the unmatched lead review."""

from __future__ import annotations

from leadlink.plans.candidates_sql import CANDIDATES_UNION
from leadlink.plans.prediction_sql import (
    features,
    linear_scores_query,
    predictions_query,
)
from leadlink.plans.publishing_sql import answers
from leadlink.plans.sql_fragments import with_ctes

UNMATCHED_LEAD_REVIEW = with_ctes(
    """
    SELECT row_id, global_entity_id, lead_source, n_candidates, n_scored,
        CASE WHEN n_candidates = 0 THEN 'no_candidate' WHEN n_scored = 0 THEN 'not_scored' ELSE 'refused' END AS reason,
        right_row_id, left_name, right_name,
        haversine, tokenset_name_stop, tokenset_street_stop, jaro_winkler_name, prob
    FROM (
        SELECT *, count(right_row_id) OVER same_lead AS n_candidates, count(prob) OVER same_lead AS n_scored,
            min(prob) OVER same_lead AS lowest
        FROM answered LEFT JOIN evidence ON left_row_id = row_id
        WHERE sf_status = 'no_match' WINDOW same_lead AS (PARTITION BY row_id))
    WHERE n_scored = 0 OR prob <= lowest + 1e-9
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY right_row_id) = 1""",
    found=CANDIDATES_UNION,
    measured=features("FROM found"),
    predicted=predictions_query(linear_scores_query("FROM measured")),
    answered=answers("FROM predicted"),
    evidence="""
        SELECT measured.*, left_name, right_name, prob
        FROM measured JOIN found USING (left_row_id, right_row_id)
        LEFT JOIN predicted USING (left_row_id, right_row_id)""",
)
