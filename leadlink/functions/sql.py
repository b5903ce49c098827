"""Spark SQL functions for the matcher's row ids, text cleaning, similarity scores and geometry.

These are SQL UDFs, so Spark inlines them like any other expression and no Python code runs. Each one
returns the same values as the corresponding column function.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from leadlink.functions.geo import EARTH_RADIUS_KM
from leadlink.functions.hexagons import TRUE_SCALE_FACTOR
from leadlink.functions.row_ids import ID_FIELDS

_ID_FUNCTIONS = {
    f"pack_row_id({', '.join(f'{name} STRING' for name in ID_FIELDS)})": " || '|' || ".join(
        f"replace(replace({name}, '%', '%25'), '|', '%7C')" for name in ID_FIELDS
    ),
    **{
        f"{name}_of(row_id STRING)": f"""
            CASE WHEN regexp_count(row_id, '[|]') = {len(ID_FIELDS) - 1}
            THEN replace(replace(split_part(row_id, '|', {position}), '%7C', '|'), '%25', '%') END"""
        for position, name in enumerate(ID_FIELDS, 1)
    },
}

_TEXT_FUNCTIONS = {
    "normalize_text(text STRING)": r"nullif(trim(regexp_replace(lower(text), r'[^\p{L}\p{M}\p{N}]+', ' ')), '')",
    "without_stop_words(text STRING, stop_words ARRAY<STRING>)": """
        nullif(array_join(filter(split(text, ' '), word -> array_contains(stop_words, word) IS NOT TRUE), ' '), '')""",
    "clean_name(name STRING, address STRING)": r"""
        transform(array(regexp_extract_all(address, r'[\p{L}\p{N}_]+', 0)), unwanted -> trim(regexp_replace(
            array_join(filter(
                regexp_extract_all(name, r'[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+', 0),
                piece -> array_contains(unwanted, piece) IS NOT TRUE), ''),
            r'\p{IsWhite_Space}+', ' ')))[0]""",
    # transform() over a single-element array acts as a let binding, so the value is evaluated only once.
    "token_set_score(one STRING, other STRING)": r"""
        transform(
            array(transform(array(one, other), text ->
                sort_array(array_distinct(regexp_extract_all(text, r'\P{IsWhite_Space}+', 0))))),
            tokens -> transform(
                array(named_struct(
                    'lengths', transform(tokens, own -> length(array_join(own, ' '))),
                    'rests', zip_with(tokens, reverse(tokens), (own, theirs) ->
                        array_join(array_except(own, theirs), ' '))
                )),
                pair -> CASE
                    WHEN one IS NULL OR other IS NULL THEN NULL
                    WHEN array_min(pair.lengths) = 0 THEN 0D
                    WHEN array_contains(pair.rests, '') THEN 1D
                    ELSE 1 - least(
                        (array_min(pair.lengths) - greatest(pair.lengths[0] - length(pair.rests[0]) - 1, 0))
                            / array_min(pair.lengths),
                        levenshtein(pair.rests[0], pair.rests[1]) / array_max(pair.lengths))
                END)[0])[0]""",
}

_CELL_TYPE = "STRUCT<q: BIGINT, r: BIGINT>"
_GEO_FUNCTIONS = {
    "is_valid_point(lat DOUBLE, lng DOUBLE)": "coalesce(abs(lat) <= 90 AND abs(lng) <= 180, false)",
    "haversine_km(lat1 DOUBLE, lng1 DOUBLE, lat2 DOUBLE, lng2 DOUBLE)": f"""
        {2 * EARTH_RADIUS_KM}D * nanvl(asin(sqrt(
            pow(sin(radians(lat2 - lat1) / 2), 2)
            + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lng2 - lng1) / 2), 2))), pi() / 2)""",
    "nearest_hex_cell(q DOUBLE, r DOUBLE)": f"""
        CAST(CASE
            WHEN abs(rint(q) - q) > greatest(abs(rint(r) - r), abs(rint(q + r) - (q + r)))
                THEN named_struct('q', rint(q + r) - rint(r), 'r', rint(r))
            WHEN abs(rint(r) - r) > abs(rint(q + r) - (q + r))
                THEN named_struct('q', rint(q), 'r', rint(q + r) - rint(q))
            WHEN q + r IS NOT NULL THEN named_struct('q', rint(q), 'r', rint(r))
        END AS {_CELL_TYPE})""",
    "hex_cell_of_position(x DOUBLE, y DOUBLE)": "nearest_hex_cell(x - y / sqrt(3), 2 * y / sqrt(3))",
    "hex_cell(lat DOUBLE, lng DOUBLE, edge_km DOUBLE)": f"""
        hex_cell_of_position(
            {EARTH_RADIUS_KM * TRUE_SCALE_FACTOR!r}D * radians(if(abs(lng) <= 180, lng, NULL)) / (sqrt(3) * edge_km),
            {EARTH_RADIUS_KM}D * sin(radians(if(abs(lat) <= 90, lat, NULL))) / {TRUE_SCALE_FACTOR!r}D / (sqrt(3) * edge_km)
        )""",
    f"hex_disk(centre {_CELL_TYPE}, rings INT) RETURNS TABLE (cell {_CELL_TYPE})": """
        SELECT explode(if(centre IS NULL OR rings < 0, NULL, flatten(transform(sequence(-rings, rings), q_step ->
            transform(sequence(greatest(-rings, -rings - q_step), least(rings, rings - q_step)), r_step ->
                named_struct('q', centre.q + q_step, 'r', centre.r + r_step))))))""",
}


def register_sql_functions(spark: SparkSession) -> None:
    """Register the following temporary SQL functions in the session.

    * ``pack_row_id(market, provider, source, lead_id)``, and one accessor per field, e.g. ``lead_id_of(row_id)``
    * ``normalize_text(text)``, ``without_stop_words(text, stop_words)`` and ``clean_name(name, address)``
    * ``token_set_score(one, other)``
    * ``is_valid_point(lat, lng)`` and ``haversine_km(lat1, lng1, lat2, lng2)``
    * ``hex_cell(lat, lng, edge_km)``, which returns null for an invalid point
    * the table-valued function ``hex_disk(cell, rings)``, which returns one ``cell`` per row
    """
    for signature, body in (_ID_FUNCTIONS | _TEXT_FUNCTIONS | _GEO_FUNCTIONS).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
