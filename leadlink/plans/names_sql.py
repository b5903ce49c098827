"""DuckDB SQL equivalents of the name-only jobs."""

from __future__ import annotations

from leadlink.plans import sql_fragments as sql
from leadlink.plans.inputs_sql import (
    BUILD_LEFT_INPUT,
    CURRENT_VERSIONS,
    DISTINCT_MARKETS,
    PREPROCESS_SIDES,
)
from leadlink.plans.publishing_sql import LEAD_KEY_COLUMNS
from leadlink.plans.sql_fragments import with_ctes

_SHARED_TOKEN_PAIRS = f"""
    SELECT row_id, t.*, {sql.token_set("l.name_stop", "t.name_stop")} AS score
    FROM leads l JOIN targets t ON l.global_entity_id = t.global_entity_id
    WHERE list_has_any(string_split(l.name_stop, ' '), string_split(t.name_stop, ' '))"""

BRAND_MATCH = with_ctes(
    """
    SELECT row_id, first(grid ORDER BY score DESC, grid) AS brand_grid, max(score) AS score,
        count(DISTINCT grid) AS n_brands
    FROM scored WHERE score >= 0.8 GROUP BY row_id""",
    leads=f"""SELECT row_id, global_entity_id, {sql.without_stop_words(sql.normalize("name"))} AS name_stop
        FROM ({BUILD_LEFT_INPUT}) JOIN ({DISTINCT_MARKETS}) USING (global_entity_id)""",
    targets=f"""
        SELECT lead_id AS grid, a.global_entity_id,
            {sql.without_stop_words(sql.normalize("restaurant_name"))} AS name_stop
        FROM ({CURRENT_VERSIONS}) JOIN crm_accounts a ON grid__c = lead_id
        JOIN markets m ON m.global_entity_id = a.global_entity_id
        WHERE lead_source = 'crm' AND isdeleted IS NOT TRUE AND branch_type = 'Brand'""",
    scored=_SHARED_TOKEN_PAIRS,
)

CHAIN_MATCH = with_ctes(
    """
    SELECT row_id, name_stop AS chain_name, n_branches, score FROM scored WHERE score >= 0.8
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY score DESC, n_branches DESC, name_stop) = 1""",
    sides=f"SELECT * EXCLUDE (global_entity_id), {sql.id_fields('row_id')} FROM ({PREPROCESS_SIDES})",
    leads=f"""SELECT * FROM sides ANTI JOIN (FROM published_matches WHERE sf_grid_id IS NOT NULL) USING ({LEAD_KEY_COLUMNS})
        WHERE side = 'left'""",
    targets="""SELECT global_entity_id, name_stop, count(*) AS n_branches
        FROM sides WHERE side = 'right' GROUP BY ALL HAVING count(*) >= 3""",
    scored=_SHARED_TOKEN_PAIRS,
)

# Exact set of similar pairs: the ground truth for the approximate search.
EXACT_NAME_NEIGHBOURS = with_ctes(
    """
    SELECT l.global_entity_id, l.name_stop AS left_name, r.name_stop AS right_name,
        count(*) / (any_value(l.n_grams + r.n_grams) - count(*)) AS jaccard
    FROM sized l JOIN sized r USING (global_entity_id, gram)
    WHERE l.side = 'left' AND r.side = 'right' AND l.name_stop != r.name_stop
    GROUP BY ALL HAVING jaccard >= 0.6""",
    grams=f"""
        SELECT DISTINCT side, global_entity_id, name_stop,
            substr(name_stop, unnest(range(1, length(name_stop) - 1)), 3) AS gram
        FROM ({PREPROCESS_SIDES})""",
    sized="SELECT *, count(*) OVER (PARTITION BY side, global_entity_id, name_stop) AS n_grams FROM grams",
)

_LEAD_NAME_TOKENS = f"""
    SELECT country_iso, list_distinct(string_split({sql.normalize("restaurant_name")}, ' ')) AS tokens
    FROM ({CURRENT_VERSIONS}) WHERE tokens IS NOT NULL"""

NAME_VECTOR_SIMILARITY = with_ctes(
    """
    SELECT pair_id, sum(l * r) / nullif(sqrt(sum(l * l)) * sqrt(sum(r * r)), 0) AS cosine,
        count(*) FILTER (l > 0 AND r > 0)::INT AS n_shared
    FROM labelled_pairs LEFT JOIN vectors USING (pair_id) GROUP BY pair_id""",
    named=_LEAD_NAME_TOKENS,
    frequencies="SELECT token, count(*) AS df FROM (SELECT unnest(tokens) AS token FROM named) GROUP BY token",
    occurrences=f"""
        SELECT pair_id, unnest(string_split({sql.normalize("left_name")}, ' ')) AS token, 1 AS l, 0 AS r
        FROM labelled_pairs UNION ALL
        SELECT pair_id, unnest(string_split({sql.normalize("right_name")}, ' ')), 0, 1 FROM labelled_pairs""",
    vectors="""
        SELECT pair_id, token, sum(l * weight) AS l, sum(r * weight) AS r FROM (
            SELECT *, ln((1 + (SELECT count(*) FROM named)) / (1 + coalesce(df, 0))) + 1 AS weight
            FROM occurrences LEFT JOIN frequencies USING (token))
        GROUP BY ALL""",
)

STOP_WORD_MINING = with_ctes(
    """
    SELECT country_iso, token,
        row_number() OVER (PARTITION BY country_iso ORDER BY n_leads DESC, token)::INT AS token_rank, n_leads,
        n_leads / (SELECT count(*) FROM named n WHERE n.country_iso = c.country_iso) AS lead_share,
        EXISTS (FROM markets WHERE country_code = c.country_iso AND list_contains(stop_words, c.token))
            AS already_listed
    FROM counted c QUALIFY token_rank <= 30""",
    named=_LEAD_NAME_TOKENS,
    counted="SELECT *, count(*) AS n_leads FROM (SELECT country_iso, unnest(tokens) AS token FROM named) GROUP BY ALL",
)
