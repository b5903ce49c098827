"""DuckDB reference queries for the training data jobs."""

from __future__ import annotations

from leadlink.operators.features import FEATURES
from leadlink.plans import sql_fragments as sql
from leadlink.plans.candidates_sql import pair_scores_sql
from leadlink.plans.inputs_sql import prepared
from leadlink.plans.prediction_sql import features
from leadlink.plans.sql_fragments import with_ctes

TRAINING_SET_UNION = """
    SELECT pair_id, string_split(string_split(source_table, '.')[-1], '_')[1] AS origin, country_iso, model_version,
        left_row_id, right_row_id, match_label, labelled_on
    FROM labelled_pairs
    WHERE country_iso IN (SELECT string_split(global_entity_id, '_')[-1] FROM markets)
        AND (origin != 'legacy' OR model_version = '4')"""

LATEST_LABELS = """
    SELECT *, count(*) OVER same_pair AS n_labels, count(DISTINCT match_label) OVER same_pair = 2 AS disputed
    FROM labelled_pairs WHERE match_label IN (0, 1)
    WINDOW same_pair AS (PARTITION BY left_row_id, right_row_id)
    QUALIFY row_number() OVER (same_pair ORDER BY labelled_on DESC NULLS LAST, pair_id DESC) = 1"""

CURRENT_LABELS = f"""
    SELECT left_row_id, right_row_id, pair_id, country_iso, match_label, labelled_on, n_labels, disputed
    FROM ({LATEST_LABELS})"""


def _input_select_list(side: str) -> str:
    columns = [
        f"{side}_{name} AS {name}"
        for name in ("name", "street", "phone_number", "lat", "lng")
    ]
    return f"""'{side}' AS side, pair_id AS row_id, coalesce({sql.id_field("left_row_id", 1)}, '|') AS global_entity_id,
        {", ".join(columns)}, {side}_registration_number AS registration_number"""


_LABELLED_SIDES = prepared(
    f"""
    SELECT {_input_select_list("left")} FROM judged UNION ALL BY NAME
    SELECT {_input_select_list("right")}, right_name_local AS name_local, right_name_legal AS name_legal FROM judged"""
)

TRAINING_FEATURES = with_ctes(
    f"""SELECT pair_id, match_label, labelled_on, model_type, {", ".join(FEATURES)}
    FROM judged JOIN computed c ON c.left_row_id = pair_id""",
    judged=LATEST_LABELS,
    computed=features(pair_scores_sql(_LABELLED_SIDES, "l.row_id = r.row_id")),
)

DESCRIBE_FEATURES = f"""
    SELECT model_type, feature, count(x) AS n_values, count(*) - count(x) AS n_null, avg(x) AS mean_value,
        stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
        quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM (SELECT model_type, unnest({list(FEATURES)}) AS feature, unnest([{", ".join(FEATURES)}]) AS x
        FROM ({TRAINING_FEATURES}))
    GROUP BY ALL"""
