"""DuckDB SQL equivalents of the CRM index jobs."""

from __future__ import annotations

from leadlink.plans.audits_sql import VALID_LINES
from leadlink.plans.candidates_sql import POINT_KM, pair_scores_sql
from leadlink.plans.inputs_sql import DISTINCT_MARKETS, PREPROCESS_SIDES, prepared
from leadlink.plans.prediction_sql import (
    GEOCODED_CRM_RECORDS,
    features,
    linear_scores_query,
)
from leadlink.plans.sql_fragments import with_ctes

_REQUESTS = prepared(f"""
    SELECT 'left' AS side, line_id::VARCHAR AS row_id, global_entity_id, country_code AS country_iso,
        vendor_name AS name, address AS street, phone AS phone_number, latitude AS lat, longitude AS lng
    FROM claims JOIN ({DISTINCT_MARKETS}) USING (global_entity_id)""")

INSTANT_MATCH = with_ctes(
    """
    SELECT line_id, count(right_row_id) OVER request AS n_compared, right_row_id, match_prob,
        (match_prob >= threshold)::INT AS predicted_label
    FROM claims LEFT JOIN scored ON left_row_id = line_id::VARCHAR
    WINDOW request AS (PARTITION BY line_id)
    QUALIFY row_number() OVER (request ORDER BY match_prob DESC, right_row_id) = 1""",
    claims=VALID_LINES,
    scored=linear_scores_query(
        features(
            pair_scores_sql(
                f"FROM ({_REQUESTS}) UNION ALL {GEOCODED_CRM_RECORDS}",
                f"{POINT_KM} <= 2",
            )
        )
    ),
)

_ALL_RECORDS = f"SELECT * FROM ({PREPROCESS_SIDES}) WHERE side = 'right'"

CRM_INDEX_REFRESH = with_ctes(
    """
    SELECT row_id, global_entity_id,
        CASE WHEN early.side IS NULL THEN 'added' WHEN late.side IS NULL THEN 'removed'
            WHEN early IS DISTINCT FROM late THEN 'changed' ELSE 'same' END AS change_kind,
        late.name, late.phone_number, late.lat, late.lng, coalesce(n_answers, 0) AS n_answers
    FROM early FULL JOIN late USING (row_id, global_entity_id) LEFT JOIN answered USING (row_id)""",
    first_loads="SELECT * FROM listings WHERE report_date < DATE '2024-09-01'",
    early=with_ctes(_ALL_RECORDS, listings="FROM first_loads"),
    late=_ALL_RECORDS,
    answered=f"SELECT right_row_id AS row_id, count(*) AS n_answers FROM ({INSTANT_MATCH}) GROUP BY ALL",
)
