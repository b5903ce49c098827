"""Preprocess input rows for comparison. Shared by pipeline runs, ad-hoc requests and training."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlink.functions import geo, text
from leadlink.functions.geo import Point
from leadlink.functions.transliteration import transliterate
from leadlink.operators.markets import with_stop_words

PREPARED_COLUMNS = (
    "name",
    "name_local",
    "name_legal",
    "name_stop",
    "name_stop_phonetic",
    "name_local_transliterated",
    "street",
    "street_stop",
    "street_stop_phonetic",
    "phone_number",
    "lat",
    "lng",
    "city_lat",
    "city_lng",
    "registration_number",
)


def prepare_sides(inputs: DataFrame, market_settings: DataFrame) -> DataFrame:
    """Convert input rows from either side to the processed table schema."""
    prepared = prepare_columns(with_stop_words(inputs, market_settings))
    return prepared.select(
        "side", "row_id", "global_entity_id", "country_iso", *PREPARED_COLUMNS
    )


def prepare_columns(df: DataFrame, prefix: str = "") -> DataFrame:
    """Transform the input columns that start with ``prefix`` into ``PREPARED_COLUMNS`` with that prefix.

    ``df`` must include each row's market ``stop_words``. Missing input columns are treated as null.
    """
    for step in _build_preprocessing_steps(prefix, frozenset(df.columns)):
        df = df.withColumns(step)
    return df


@cache
def _build_preprocessing_steps(
    prefix: str, present: frozenset[str]
) -> list[dict[str, Column]]:
    """Return the column expressions for four preprocessing steps, each depending on the previous one."""

    def col_or_null(name: str, data_type: str = "string") -> Column:
        return (
            F.col(prefix + name)
            if prefix + name in present
            else F.lit(None).cast(data_type)
        )

    def prefixed_col(name: str) -> Column:
        return F.col(prefix + name)

    def nullify_invalid_point(lat: str, lng: str) -> dict[str, Column]:
        point = Point(col_or_null(lat, "double"), col_or_null(lng, "double"))
        is_valid = geo.is_valid(point)
        return {lat: F.when(is_valid, point.lat), lng: F.when(is_valid, point.lng)}

    text_columns = (
        "name",
        "name_local",
        "name_legal",
        "name_translated",
        "street",
        "street_translated",
    )
    cleaned = {
        **{name: text.normalize(col_or_null(name)) for name in text_columns},
        **nullify_invalid_point("lat", "lng"),
        **nullify_invalid_point("city_lat", "city_lng"),
        "phone_number": text.phone_digits(col_or_null("phone_number")),
        "registration_number": col_or_null("registration_number"),
    }
    fallbacks = {
        "name": F.coalesce(prefixed_col("name_translated"), prefixed_col("name")),
        "name_local": F.coalesce(prefixed_col("name_local"), prefixed_col("name")),
        "street": F.coalesce(prefixed_col("street_translated"), prefixed_col("street")),
    }
    variants = {
        "name_stop": text.without_stop_words(prefixed_col("name"), "stop_words"),
        "street_stop": text.without_stop_words(prefixed_col("street"), "stop_words"),
        "name_local_transliterated": transliterate(prefixed_col("name_local")),
    }
    phonetic_codes = {
        f"{name}_phonetic": text.phonetic(prefixed_col(name))
        for name in ("name_stop", "street_stop")
    }
    return [
        {prefix + name: column for name, column in step.items()}
        for step in (cleaned, fallbacks, variants, phonetic_codes)
    ]
