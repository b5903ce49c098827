"""DuckDB reference queries for the full and delta runs."""

from __future__ import annotations

from leadlink.plans.candidates_sql import candidates
from leadlink.plans.inputs_sql import (
    BUILD_LEFT_INPUT_DELTA,
    BUILD_RIGHT_INPUT_DELTA,
    prepared,
)
from leadlink.plans.prediction_sql import (
    BUILD_FEATURES,
    features,
    linear_scores_query,
    predictions_query,
)
from leadlink.plans.publishing_sql import LEAD_KEY_COLUMNS, answers, working
from leadlink.plans.sql_fragments import with_ctes

MATCH_RUN_FULL = with_ctes(
    """
    SELECT *, (SELECT count(*) FROM pairs WHERE left_row_id = row_id) AS n_candidates,
        (SELECT count(*) FROM predicted WHERE left_row_id = row_id AND predicted_label = 1) AS n_accepted
    FROM answered""",
    pairs=BUILD_FEATURES,
    predicted=predictions_query(linear_scores_query("FROM pairs")),
    answered=answers("FROM predicted"),
)

_DELTA_SIDES = prepared(f"""
    SELECT 'left' AS side, * FROM ({BUILD_LEFT_INPUT_DELTA})
    UNION ALL SELECT 'right', * FROM ({BUILD_RIGHT_INPUT_DELTA})""")

MATCH_RUN_DELTA = with_ctes(
    f"""
    SELECT *, false AS refreshed FROM published_matches ANTI JOIN winners USING ({LEAD_KEY_COLUMNS})
    UNION ALL SELECT {LEAD_KEY_COLUMNS}, sf_grid_id, DATE '2024-09-30', true FROM winners""",
    predicted=predictions_query(
        linear_scores_query(features(candidates(_DELTA_SIDES)))
    ),
    winners=f"SELECT * FROM ({working('FROM predicted')}) WHERE lead_rank = 1",
)
