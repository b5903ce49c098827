"""DuckDB SQL equivalents of the evaluation and catalogue jobs."""

from __future__ import annotations

from leadlink.plans import sql_fragments as sql
from leadlink.plans.prediction_sql import PREDICT_BOOSTED, PREDICT_MATCHES
from leadlink.plans.publishing_sql import CURRENT_SCORES, MATCH_PROB, latest_scores
from leadlink.plans.sql_fragments import with_ctes
from leadlink.plans.training_sql import CURRENT_LABELS

_MODEL_KEY = "model_name, model_version, model_type"
_LATEST_ENTRIES = f"""
    SELECT * FROM model_catalogue WHERE model_name || model_version || model_type IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {_MODEL_KEY} ORDER BY entry_id DESC) = 1"""


def _confusion_matrix_sql(
    scores_sql: str, group_by: str, predicted_positive: str
) -> str:
    return f"""
        SELECT {group_by}, count(*) FILTER ({predicted_positive} AND match_label = 1) AS tp,
            count(*) FILTER ({predicted_positive} AND match_label = 0) AS fp,
            count(*) FILTER (NOT {predicted_positive} AND match_label = 1) AS fn,
            count(*) FILTER (NOT {predicted_positive} AND match_label = 0) AS tn,
            tp / nullif(tp + fp, 0) AS precision_score, tp / nullif(tp + fn, 0) AS recall_score,
            2 * tp / nullif(2 * tp + fp + fn, 0) AS f1_score, 5 * tp / nullif(5 * tp + 4 * fp + fn, 0) AS f0_5_score
        FROM ({scores_sql}) JOIN ({CURRENT_LABELS}) USING (left_row_id, right_row_id) GROUP BY {group_by}"""


def _threshold_sweep_sql(scores_sql: str, group_by: str) -> str:
    scores_with_thresholds = (
        f"SELECT *, unnest(range(5, 100, 5))::INT AS threshold_pct FROM ({scores_sql})"
    )
    return _confusion_matrix_sql(
        scores_with_thresholds,
        f"{group_by}, threshold_pct",
        "match_prob >= threshold_pct / 100 - 1e-9",
    )


def _version_diff_sql(old_scores_sql: str, new_scores_sql: str) -> str:
    return f"""
        SELECT n.model_name, n.model_type, count(*) AS n_pairs,
            count(*) FILTER (o.predicted_label < n.predicted_label) AS n_gained,
            count(*) FILTER (o.predicted_label > n.predicted_label) AS n_lost,
            avg(abs(n.match_prob - o.match_prob)) AS mean_abs_change,
            max(abs(n.match_prob - o.match_prob)) AS max_abs_change
        FROM ({old_scores_sql}) o JOIN ({new_scores_sql}) n USING (left_row_id, right_row_id) GROUP BY ALL"""


_SCORES_PER_MODEL = latest_scores(per=f"left_row_id, right_row_id, {_MODEL_KEY}")
_OLD_SCORES = latest_scores("model_version = '4'")
_NEW_SCORES = latest_scores("model_version = '5'")

CLASSIFICATION_METRICS = f"""
    SELECT {_MODEL_KEY},
        unnest(['n_pairs', 'positive_share', 'precision', 'recall', 'fnr', 'fpr', 'f1_score', 'f0_5_score']) AS metric,
        unnest([tp + fp + fn + tn, (tp + fn) / (tp + fp + fn + tn), precision_score, recall_score,
            fn / nullif(tp + fn, 0), fp / nullif(fp + tn, 0), f1_score, f0_5_score]) AS metric_value
    FROM ({_confusion_matrix_sql(_SCORES_PER_MODEL, _MODEL_KEY, "predicted_label = 1")})"""

THRESHOLD_SWEEP = _threshold_sweep_sql(CURRENT_SCORES, "model_type")

MODEL_VERSION_DIFF = _version_diff_sql(_OLD_SCORES, _NEW_SCORES)
MODEL_UPGRADE_EFFECT = _version_diff_sql(
    *[
        f"SELECT *, {MATCH_PROB} AS match_prob FROM ({scores})"
        for scores in (PREDICT_MATCHES, PREDICT_BOOSTED)
    ]
)

CATALOGUE_REGISTER = f"""
    SELECT model_type, model_name, model_version, features, threshold, date_modified, false AS is_new
    FROM model_catalogue UNION ALL
    SELECT model_type, model_name, '6', features, threshold_pct / 100, DATE '2024-09-30', true
    FROM ({_threshold_sweep_sql(_OLD_SCORES, "model_name, model_type")}) JOIN ({_LATEST_ENTRIES}) USING (model_name, model_type)
    WHERE model_version = '4'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY model_name, model_type ORDER BY coalesce(f1_score, 0) DESC, threshold_pct)"""

CATALOGUE_FEATURES = with_ctes(
    """
    SELECT entry_id, feature_no::INT AS feature_no, model_name || '_' || model_version AS model_key, model_type,
        feature, len(listed)::INT AS n_features, threshold,
        try_cast((try_cast(model_json AS JSON) -> ('/weights/' || feature))::VARCHAR AS DOUBLE) AS weight
    FROM (SELECT *, unnest(listed) AS feature, generate_subscripts(listed, 1) AS feature_no FROM entries)""",
    bare=f"SELECT *, translate(features, '[]'',', '') AS bare_list FROM ({_LATEST_ENTRIES})",
    entries=f"SELECT *, {sql.words('bare_list')} AS listed FROM bare",
)
