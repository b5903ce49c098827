"""DuckDB reference queries for the publishing jobs."""

from __future__ import annotations

from leadlink.plans import sql_fragments as sql
from leadlink.plans.inputs_sql import KEPT_LISTINGS
from leadlink.plans.sql_fragments import with_ctes

LEAD_KEY_COLUMNS = "global_entity_id, lead_provider, lead_source, lead_id"
IS_USABLE = "coalesce(predicted_label IN (0, 1) AND prob BETWEEN 0 AND 1 AND NOT isnan(prob), false)"
MATCH_PROB = "CASE predicted_label WHEN 1 THEN prob ELSE 1 - prob END"


def latest_scores(
    predicate: str = "true", per: str = "left_row_id, right_row_id"
) -> str:
    return f"""
        SELECT left_row_id, right_row_id, score_id, model_name, model_version, model_type, predicted_label, prob,
            {MATCH_PROB} AS match_prob
        FROM pair_scores WHERE {IS_USABLE} AND {predicate}
        QUALIFY row_number() OVER (PARTITION BY {per} ORDER BY scored_at DESC, score_id DESC) = 1"""


def working(scores_query: str) -> str:
    crm_lookup_template = "SELECT 1 FROM {} c WHERE c.global_entity_id = p.global_entity_id AND c.grid__c = p.sf_grid_id"
    return with_ctes(
        f"""
        SELECT left_row_id, right_row_id, {LEAD_KEY_COLUMNS}, sf_grid_id,
            ['active_account', 'other_account', 'crm_lead', 'unknown'][match_priority] AS sf_status,
            match_priority, prob AS confidence,
            row_number() OVER (PARTITION BY left_row_id ORDER BY match_priority, prob DESC, right_row_id)::INT
                AS lead_rank
        FROM prioritized""",
        accepted=f"""
            SELECT left_row_id, right_row_id, prob, {sql.id_fields("left_row_id")},
                {sql.id_field("right_row_id", 4)} AS sf_grid_id
            FROM ({scores_query})
            WHERE predicted_label = 1
                AND {sql.is_well_formed("left_row_id")} AND {sql.is_well_formed("right_row_id")}""",
        prioritized=f"""
            SELECT *, CASE WHEN EXISTS ({crm_lookup_template.format("crm_accounts")} AND account_status__c = 'Active') THEN 1
                WHEN EXISTS ({crm_lookup_template.format("crm_accounts")}) THEN 2
                WHEN EXISTS ({crm_lookup_template.format("crm_leads")}) THEN 3 ELSE 4 END AS match_priority
            FROM accepted p""",
    )


def answers(scores_query: str) -> str:
    return f"""
        SELECT row_id, k.global_entity_id, k.lead_provider, k.lead_source, k.lead_id, sf_grid_id,
            coalesce(sf_status, 'no_match') AS sf_status, match_priority, confidence
        FROM ({KEPT_LISTINGS}) k LEFT JOIN ({working(scores_query)}) w ON w.left_row_id = k.row_id AND lead_rank = 1
        WHERE side = 'left'"""


CURRENT_SCORES = latest_scores()
POSTPROCESS_WORKING = working(CURRENT_SCORES)
POSTPROCESS_MATCHES = f"{answers(CURRENT_SCORES)} AND k.lead_source != 'shop_atlas'"

POSTPROCESS_SHOPS = f"""
    SELECT * FROM (
        SELECT *, false AS appended FROM published_matches
        UNION ALL SELECT {LEAD_KEY_COLUMNS}, sf_grid_id, DATE '2024-09-30', true FROM ({answers(CURRENT_SCORES)}))
    WHERE lead_source = 'shop_atlas'"""

PUBLISH_WITH_BACKUP = with_ctes(
    f"""
    SELECT 'backup' AS table_role, * FROM published_matches
    UNION ALL SELECT 'live', * FROM published_matches ANTI JOIN fresh USING (global_entity_id, lead_source)
    UNION ALL SELECT 'live', {LEAD_KEY_COLUMNS}, sf_grid_id, DATE '2024-09-30' FROM fresh""",
    fresh=POSTPROCESS_MATCHES,
)

BEST_LEAD_PER_ACCOUNT = f"""
    SELECT global_entity_id, sf_grid_id, lead_source, left_row_id, confidence, sf_status, lead_rank = 1 AS is_mutual,
        count(DISTINCT left_row_id) OVER same_record AS n_leads
    FROM ({POSTPROCESS_WORKING})
    WINDOW same_record AS (PARTITION BY global_entity_id, sf_grid_id, lead_source)
    QUALIFY row_number() OVER (same_record ORDER BY confidence DESC, left_row_id, right_row_id) = 1"""

MATCH_CONFLICTS = f"""
    SELECT left_row_id, count(*) AS n_accepted, list(right_row_id ORDER BY prob DESC, right_row_id) AS right_row_ids,
        max(prob) AS top_prob, list(prob ORDER BY prob DESC)[2] AS second_prob
    FROM ({CURRENT_SCORES}) WHERE predicted_label = 1 GROUP BY left_row_id HAVING count(*) > 1"""

MATCH_CONFLICT_PAIRS = f"""
    SELECT left_row_id, count(*) OVER own AS n_accepted,
        (row_number() OVER (own ORDER BY prob DESC, right_row_id))::INTEGER AS conflict_rank,
        right_row_id, prob, max(prob) OVER own - prob AS behind_top
    FROM ({CURRENT_SCORES}) WHERE predicted_label = 1
    WINDOW own AS (PARTITION BY left_row_id) QUALIFY n_accepted > 1"""

MATCH_CHANGES = with_ctes(
    f"""
    SELECT {LEAD_KEY_COLUMNS}, o.sf_grid_id AS old_grid, n.sf_grid_id AS new_grid,
        CASE WHEN o.published_on IS NULL THEN 'added' WHEN n.row_id IS NULL THEN 'removed'
            WHEN old_grid IS NOT DISTINCT FROM new_grid THEN 'same' WHEN old_grid IS NULL THEN 'gained'
            WHEN new_grid IS NULL THEN 'lost' ELSE 'moved' END AS change_kind
    FROM earlier o FULL JOIN fresh n USING ({LEAD_KEY_COLUMNS})""",
    earlier=f"""
        SELECT * FROM published_matches WHERE lead_provider || lead_id IS NOT NULL AND lead_source != 'shop_atlas'
        QUALIFY row_number() OVER (PARTITION BY {LEAD_KEY_COLUMNS} ORDER BY published_on DESC, sf_grid_id NULLS LAST) = 1""",
    fresh=POSTPROCESS_MATCHES,
)

MATCH_COUNTS = """
    SELECT global_entity_id, lead_source, count(lead_id) AS n_lead_rows, count(sf_grid_id) AS n_grid_rows,
        count(DISTINCT lead_id) AS n_leads, count(DISTINCT lead_id) FILTER (sf_grid_id IS NOT NULL) AS n_matched_leads,
        count(DISTINCT sf_grid_id) AS n_grids, n_matched_leads / nullif(n_leads, 0) AS match_rate
    FROM published_matches GROUP BY global_entity_id, lead_source"""

WORKING_COUNTS = f"""
    SELECT global_entity_id, lead_source, count(*) AS n_pairs, count(*) FILTER (lead_rank = 1) AS n_leads,
        count(DISTINCT sf_grid_id) AS n_grids, count(*) FILTER (match_priority = 1) AS n_active
    FROM ({POSTPROCESS_WORKING}) GROUP BY ALL"""
