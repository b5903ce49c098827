"""DuckDB reference queries for the prediction jobs."""

from __future__ import annotations

from leadlink.operators.features import FEATURES
from leadlink.plans import sql_fragments as sql
from leadlink.plans.candidates_sql import CANDIDATES_UNION, candidates
from leadlink.plans.inputs_sql import PREPROCESS_SIDES
from leadlink.plans.publishing_sql import latest_scores
from leadlink.plans.sql_fragments import with_ctes


def features(pairs_query: str) -> str:
    return f"""
        SELECT left_row_id, right_row_id, country_iso,
            CASE WHEN haversine IS NULL THEN 'non-geo' ELSE 'geo' END AS model_type, haversine, tokenset_name_stop,
            tokenset_street_stop, tokenset_name_local, tokenset_name_local_transliterated, tokenset_name_legal,
            {sql.jaro_winkler("left_name", "right_name")} AS jaro_winkler_name,
            ((left_phone_number = right_phone_number) IS TRUE)::INT AS same_phone,
            least({sql.count_shared_registrations("left_registration_number", "right_registration_number")}, 1)
                AS same_registration
        FROM ({pairs_query})"""


def _models_query(model_version: str) -> str:
    return f"""
        SELECT *, try_cast(model ->> 'intercept' AS DOUBLE) AS intercept FROM (
            SELECT *, model_name AS country_iso, try_cast(model_json AS JSON) AS model
            FROM model_catalogue WHERE model_version = '{model_version}'
            QUALIFY row_number() OVER (PARTITION BY model_name, model_type ORDER BY entry_id DESC) = 1)
        WHERE threshold IS NOT NULL AND json_type(model, 'intercept') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"""


def linear_scores_query(features_query: str) -> str:
    terms = [
        f"coalesce(try_cast(model ->> '$.weights.{name}' AS DOUBLE) * {name}, 0)"
        for name in FEATURES
    ]
    return with_ctes(
        f"""SELECT left_row_id, right_row_id, model_name, model_type, haversine, threshold,
            1 / (1 + exp(-(intercept + {" + ".join(terms)}))) AS match_prob
        FROM features JOIN models USING (country_iso, model_type)""",
        features=features_query,
        models=_models_query("4"),
    )


def predictions_query(scores_query: str) -> str:
    return f"""
        SELECT left_row_id, right_row_id, model_name, model_type, (match_prob >= threshold)::INT AS predicted_label,
            CASE WHEN match_prob >= threshold THEN match_prob ELSE 1 - match_prob END AS prob
        FROM ({scores_query})"""


BUILD_FEATURES = features(CANDIDATES_UNION)
PREDICT_MATCHES = predictions_query(linear_scores_query(BUILD_FEATURES))

_SPLIT_FEATURE_VALUE = (
    f"CASE n.feature {' '.join(f'WHEN {name!r} THEN {name}' for name in FEATURES)} END"
)
PREDICT_BOOSTED = predictions_query(
    with_ctes(
        f"""
        WITH RECURSIVE walk AS (
            SELECT f.*, entry_id, tree, 0 AS place
            FROM features f JOIN models USING (country_iso, model_type) JOIN nodes USING (entry_id) WHERE place = 0
            UNION ALL
            SELECT w.* REPLACE (CASE WHEN {_SPLIT_FEATURE_VALUE} IS NULL THEN if_missing
                WHEN {_SPLIT_FEATURE_VALUE} < split THEN if_below ELSE otherwise END AS place)
            FROM walk w JOIN nodes n ON (w.entry_id, w.tree, w.place) = (n.entry_id, n.tree, n.place)
            WHERE leaf IS NULL)
        SELECT left_row_id, right_row_id, model_name, models.model_type, threshold,
            1 / (1 + exp(-(any_value(intercept) + sum(leaf)))) AS match_prob
        FROM walk JOIN nodes USING (entry_id, tree, place) JOIN models USING (entry_id) GROUP BY ALL""",
        features=BUILD_FEATURES,
        models=_models_query("5"),
        trees="""SELECT entry_id, generate_subscripts(trees, 1) AS tree, json_extract(unnest(trees), '$[*]') AS members
            FROM (SELECT entry_id, json_extract(model, '$.trees[*]') AS trees FROM models)""",
        nodes="""
            SELECT entry_id, tree, place::INT AS place, (node ->> 'leaf')::DOUBLE AS leaf,
                node ->> 'feature' AS feature, (node ->> 'split')::DOUBLE AS split, (node ->> 'yes')::INT AS if_below,
                (node ->> 'no')::INT AS otherwise, (node ->> 'missing')::INT AS if_missing
            FROM (SELECT entry_id, tree, generate_subscripts(members, 1) - 1 AS place, unnest(members) AS node
                FROM trees)""",
    )
)

PREDICTION_CACHE_REFRESH = with_ctes(
    f"""
    SELECT left_row_id, right_row_id, predicted_label, prob, true AS from_cache
    FROM cached SEMI JOIN pairs USING (left_row_id, right_row_id)
    UNION ALL
    SELECT left_row_id, right_row_id, predicted_label, prob, false
    FROM ({predictions_query(linear_scores_query("FROM pairs"))}) ANTI JOIN cached USING (left_row_id, right_row_id)""",
    pairs=BUILD_FEATURES,
    cached=latest_scores("model_version = '4'"),
)

GEOCODED_CRM_RECORDS = (
    f"SELECT * FROM ({PREPROCESS_SIDES}) WHERE side = 'right' AND lat IS NOT NULL"
)
CRM_DUPLICATES = with_ctes(
    """SELECT left_row_id AS first_row_id, right_row_id AS second_row_id, haversine, match_prob
    FROM scored WHERE left_row_id < right_row_id AND match_prob >= threshold""",
    records=GEOCODED_CRM_RECORDS,
    scored=linear_scores_query(
        features(
            candidates(
                "FROM records UNION ALL SELECT * REPLACE ('left' AS side) FROM records"
            )
        )
    ),
)
