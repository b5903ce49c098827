"""DuckDB reference query for the model rollout and rollback job."""

from __future__ import annotations

from leadlink.plans.prediction_sql import PREDICT_BOOSTED, PREDICT_MATCHES
from leadlink.plans.publishing_sql import LEAD_KEY_COLUMNS, answers
from leadlink.plans.sql_fragments import with_ctes


def _publish_query(base_table: str, updates_table: str) -> str:
    return f"""
        SELECT * FROM {base_table} ANTI JOIN {updates_table} USING (global_entity_id, lead_source)
        UNION ALL SELECT {LEAD_KEY_COLUMNS}, sf_grid_id, DATE '2024-09-30' FROM {updates_table}"""


MODEL_ROLLOUT_ROLLBACK = with_ctes(
    """
    SELECT 'initial' AS table_role, * FROM published_matches
    UNION ALL SELECT 'v4', * FROM v4
    UNION ALL SELECT 'v5', * FROM v5
    UNION ALL SELECT 'live', * FROM v4 SEMI JOIN losers USING (global_entity_id)
    UNION ALL SELECT 'live', * FROM v5 ANTI JOIN losers USING (global_entity_id)""",
    by_weights=answers(PREDICT_MATCHES),
    by_trees=answers(PREDICT_BOOSTED),
    v4=_publish_query("published_matches", "by_weights"),
    v5=_publish_query("v4", "by_trees"),
    losers="""
        SELECT global_entity_id FROM v4 GROUP BY global_entity_id
        HAVING 9 * count(sf_grid_id)
            > 10 * (SELECT count(sf_grid_id) FROM v5 WHERE v5.global_entity_id = v4.global_entity_id)""",
)
