"""DuckDB reference queries for the candidate generation jobs."""

from __future__ import annotations

from leadlink.plans import sql_fragments as sql
from leadlink.plans.inputs_sql import BUILD_LEFT_INPUT_DELTA, PREPROCESS_SIDES
from leadlink.plans.sql_fragments import with_ctes

_SIDE_COLUMNS = """row_id name name_local name_legal name_stop name_stop_phonetic name_local_transliterated street
    street_stop street_stop_phonetic phone_number lat lng registration_number""".split()
_SAME_MARKET_JOIN = """sides l JOIN sides r
    ON l.side = 'left' AND r.side = 'right' AND l.global_entity_id = r.global_entity_id"""

POINT_KM = sql.km_between("l.", "r.")
_CITY_KM = sql.km_between("l.city_", "r.city_")


def pair_scores_sql(sides_sql: str, predicate: str) -> str:
    """Build a query scoring same-market pairs from ``sides_sql`` (left ``l``, right ``r``) that satisfy ``predicate``."""
    left_columns = [
        f"l.{name} AS left_{name}" for name in _SIDE_COLUMNS if name != "name_legal"
    ]
    right_columns = [f"r.{name} AS right_{name}" for name in _SIDE_COLUMNS]
    scores = [
        f"{sql.token_set(f'left_{name}', f'right_{name}')} AS tokenset_{name}"
        for name in (
            "name",
            "name_stop",
            "street_stop",
            "name_local",
            "name_local_transliterated",
        )
    ]
    return with_ctes(
        f"""SELECT *, {", ".join(scores)}, {sql.token_set("left_name", "right_name_legal")} AS tokenset_name_legal
        FROM near_pairs""",
        sides=sides_sql,
        near_pairs=f"""SELECT l.country_iso, {", ".join(left_columns + right_columns)}, {POINT_KM} AS haversine
            FROM {_SAME_MARKET_JOIN} WHERE {predicate}""",
    )


def candidates(sides_sql: str) -> str:
    blocking_rule = f"{POINT_KM} <= 2 OR ({_CITY_KM} <= 40 AND (l.lat + r.lat IS NULL OR l.phone_number = r.phone_number))"
    return with_ctes(
        """
        SELECT * EXCLUDE (tokenset_name),
            CASE WHEN left_lat IS NULL THEN 'non_all' WHEN right_lat IS NULL THEN 'geo_non' ELSE 'geo_geo' END
                AS candidate_source
        FROM scored
        WHERE left_phone_number = right_phone_number OR 0.5 <= greatest(tokenset_name, tokenset_name_stop,
            tokenset_name_local, tokenset_name_local_transliterated, tokenset_name_legal)""",
        scored=pair_scores_sql(sides_sql, blocking_rule),
    )


CANDIDATES_UNION = candidates(PREPROCESS_SIDES)

_STAGE_QUERY = f"""
    SELECT left_row_id, right_row_id, country_iso, haversine, tokenset_name_stop, tokenset_name_local,
        tokenset_name_local_transliterated, tokenset_name_legal
    FROM ({CANDIDATES_UNION})"""
CANDIDATES_GEO_GEO = f"{_STAGE_QUERY} WHERE candidate_source = 'geo_geo'"
CANDIDATES_GEO_NON = f"{_STAGE_QUERY} WHERE candidate_source = 'geo_non'"
CANDIDATES_NON_ALL = f"{_STAGE_QUERY} WHERE candidate_source = 'non_all'"

PAIR_SAMPLE = f"""
    SELECT left_row_id, right_row_id, {sql.id_field("left_row_id", 1)} AS global_entity_id,
        md5(left_row_id || '|' || right_row_id) AS sample_key,
        row_number() OVER (PARTITION BY global_entity_id ORDER BY sample_key, left_row_id, right_row_id)::INT
            AS sample_rank,
        left_name, right_name, haversine
    FROM ({CANDIDATES_UNION}) QUALIFY sample_rank <= 5000"""

GRID_NEIGHBOUR_PAIRS = with_ctes(
    f"""SELECT l.row_id AS left_row_id, r.row_id AS right_row_id, {POINT_KM} AS distance_km
    FROM {_SAME_MARKET_JOIN} WHERE distance_km <= 2""",
    sides=PREPROCESS_SIDES,
)

PHONE_CITY_PAIRS = with_ctes(
    f"""
    SELECT l.row_id AS left_row_id, r.row_id AS right_row_id, l.phone_number, {POINT_KM} AS haversine,
        count(*) OVER (PARTITION BY l.row_id) AS n_rights, count(*) OVER (PARTITION BY r.row_id) AS n_lefts
    FROM {_SAME_MARKET_JOIN} WHERE l.phone_number = r.phone_number AND {_CITY_KM} <= 40""",
    sides=PREPROCESS_SIDES,
)

REGISTRATION_PAIRS = with_ctes(
    """SELECT left_row_id, right_row_id, n_shared, candidate_source IS NOT NULL AS is_candidate
    FROM sharing LEFT JOIN candidates USING (left_row_id, right_row_id)""",
    sides=f"SELECT *, unnest({sql.parse_registration_numbers('registration_number')}) AS number FROM ({PREPROCESS_SIDES})",
    sharing=f"""SELECT l.row_id AS left_row_id, r.row_id AS right_row_id, count(*)::INT AS n_shared
        FROM {_SAME_MARKET_JOIN} WHERE l.number = r.number GROUP BY ALL""",
    candidates=CANDIDATES_UNION,
)

NEAREST_ACCOUNTS = with_ctes(
    f"""SELECT left_row_id, near_rank, right_row_id, distance_km,
        {sql.token_set("left_name", "right_name")} AS tokenset_name_stop
    FROM closest""",
    sides=f"""SELECT * FROM ({PREPROCESS_SIDES})
        WHERE lat IS NOT NULL AND (side = 'right' OR row_id IN (SELECT row_id FROM ({BUILD_LEFT_INPUT_DELTA})))""",
    closest=f"""
        SELECT l.row_id AS left_row_id, r.row_id AS right_row_id, {POINT_KM} AS distance_km,
            l.name_stop AS left_name, r.name_stop AS right_name,
            row_number() OVER (PARTITION BY l.row_id ORDER BY distance_km, r.row_id)::INT AS near_rank
        FROM {_SAME_MARKET_JOIN} QUALIFY near_rank <= 3""",
)
