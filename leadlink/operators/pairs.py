"""Build and compare record pairs: a prepared lead in ``left_*`` columns and a prepared CRM record in ``right_*``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlink.functions import geo, similarity
from leadlink.functions.columns import all_of
from leadlink.functions.geo import Point
from leadlink.operators.preprocess import PREPARED_COLUMNS
from leadlink.operators.skew import lookup
from leadlink.session import materialize
from leadlink.settings import LEFT, RIGHT, SIDES

PAIR_KEY = ("left_row_id", "right_row_id")

# Maps each token-set score to the left and right columns it compares.
NAME_COMPARISONS = {
    "tokenset_name": ("name", "name"),
    "tokenset_name_stop": ("name_stop", "name_stop"),
    "tokenset_name_local": ("name_local", "name_local"),
    "tokenset_name_local_transliterated": (
        "name_local_transliterated",
        "name_local_transliterated",
    ),
    "tokenset_name_legal": ("name", "name_legal"),
}
# Maps each name variant to the base column it usually equals, so that column's results can be reused.
NAME_VARIANT_BASES = {
    "name_stop": "name",
    "name_local": "name",
    "name_local_transliterated": "name_local",
}
# The score that most often has the same two inputs as the other scores.
_BASE_SCORE = "tokenset_name_local"

# The prepared columns used by candidate rules and features. The others are for human review.
COMPARED_COLUMNS = tuple(
    name
    for name in PREPARED_COLUMNS
    if name != "street" and not name.endswith("_phonetic")
)


def as_side(prepared: DataFrame, side: str) -> DataFrame:
    """Prefix the prepared columns with ``side``. The market and the lead's country stay unprefixed."""
    shared_columns = (
        ["global_entity_id", "country_iso"] if side == LEFT else ["global_entity_id"]
    )
    side_columns = [
        name for name in prepared.columns if name in ("row_id", *PREPARED_COLUMNS)
    ]
    return prepared.selectExpr(
        *shared_columns, *[f"{name} AS {side}_{name}" for name in side_columns]
    )


def split_sides(prepared: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a processed table into left and right DataFrames with side-prefixed columns."""
    left, right = (
        as_side(prepared.filter(F.col("side") == side), side) for side in (LEFT, RIGHT)
    )
    return left, right


def materialize_sides(
    prepared: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Materialize the ids and the given ``columns`` for repeated scans, then apply ``split_sides``."""
    projected = prepared.selectExpr(
        "side", "row_id", "global_entity_id", "country_iso", *columns
    )
    return split_sides(materialize(projected, "processed"))


def filter_paired_rows(df: DataFrame, id_pairs: DataFrame) -> DataFrame:
    """Keep the rows whose ``row_id`` appears on either side of any pair."""
    paired_ids = id_pairs.select(
        F.explode(F.array(*PAIR_KEY)).alias("row_id")
    ).distinct()
    return df.join(paired_ids, "row_id", "left_semi")


def join_sides(id_pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Join both sides to the id pairs, keeping pairs whose rows both exist and are in the same market."""
    with_left = lookup(id_pairs, left, ["left_row_id"], "inner")
    return lookup(with_left, right, ["right_row_id", "global_entity_id"], "inner")


def profile_columns(side: str, name: str) -> dict[str, str]:
    """Map each token profile field to its flattened column name."""
    return {
        field: f"{side}_{name}_profile_{field}" for field in similarity.PROFILE_FIELDS
    }


def profile(side: str, name: str) -> similarity.Profile:
    """Return the token profile that ``with_name_profiles`` or ``with_street_profile`` added for a column."""
    return {
        field: F.col(column) for field, column in profile_columns(side, name).items()
    }


def _flatten_profiles(df: DataFrame, side: str, names: Sequence[str]) -> DataFrame:
    """Flatten the profile structs into top-level columns, which joins read much faster than struct fields."""
    fields = [
        f"{side}_{name}_profile.{field} AS {column}"
        for name in names
        for field, column in profile_columns(side, name).items()
    ]
    return df.selectExpr("*", *fields).drop(
        *[f"{side}_{name}_profile" for name in names]
    )


def variant_differs(side: str, variant: str) -> Column:
    """Return the flag set by ``with_name_profiles`` when a name variant differs from its base column."""
    return F.col(f"{side}_{variant}_differs")


@cache
def _build_token_profile(column: str) -> Column:
    return similarity.token_profile(column)


def with_name_profiles(df: DataFrame, side: str) -> DataFrame:
    """Add a token profile for each of the side's name columns."""
    base_names = ["name"] if side == LEFT else ["name", "name_legal"]
    df = df.withColumns(
        {
            f"{side}_{name}_profile": _build_token_profile(f"{side}_{name}")
            for name in base_names
        }
    )
    for variant, base in NAME_VARIANT_BASES.items():
        equals_base = F.col(f"{side}_{variant}").eqNullSafe(F.col(f"{side}_{base}"))
        variant_profile = F.when(
            equals_base, F.col(f"{side}_{base}_profile")
        ).otherwise(_build_token_profile(f"{side}_{variant}"))
        df = df.withColumns(
            {
                f"{side}_{variant}_profile": variant_profile,
                f"{side}_{variant}_differs": ~equals_base,
            }
        )
    return _flatten_profiles(df, side, [*base_names, *NAME_VARIANT_BASES])


def with_street_profile(df: DataFrame, side: str) -> DataFrame:
    """Add the token profile of the side's ``street_stop``."""
    profiled = df.withColumn(
        f"{side}_street_stop_profile", _build_token_profile(f"{side}_street_stop")
    )
    return _flatten_profiles(profiled, side, ["street_stop"])


def with_similarities(
    pairs: DataFrame, *, profiled: bool, streets_profiled: bool = False
) -> DataFrame:
    """Add ``haversine`` and all token-set scores, optionally using precomputed name and street profiles."""
    scores = {
        score: _reuse_or_compute_score(score, profiled)
        for score in NAME_COMPARISONS
        if score != _BASE_SCORE
    }
    other_columns = {
        **scores,
        "tokenset_street_stop": street_score(profiled=streets_profiled),
        "haversine": distance_km(),
    }
    return pairs.withColumn(
        _BASE_SCORE, name_score(_BASE_SCORE, profiled=profiled)
    ).withColumns(other_columns)


@cache
def _reuse_or_compute_score(score: str, profiled: bool) -> Column:
    """Reuse ``_BASE_SCORE`` when it compared the same two strings; otherwise compute ``name_score``."""

    def get_text(side: str, name: str) -> Column:
        return profile(side, name)["text"] if profiled else F.col(f"{side}_{name}")

    comparisons = zip(
        SIDES, NAME_COMPARISONS[score], NAME_COMPARISONS[_BASE_SCORE], strict=True
    )
    has_same_inputs = all_of(
        get_text(side, name) == get_text(side, base_name)
        for side, name, base_name in comparisons
    )
    return F.when(has_same_inputs, F.col(_BASE_SCORE)).otherwise(
        name_score(score, profiled=profiled)
    )


@cache
def name_score(score: str, *, profiled: bool) -> Column:
    """Compute a score from ``NAME_COMPARISONS``. Profiles only pay off when a record appears in many pairs."""
    left_name, right_name = NAME_COMPARISONS[score]
    if profiled:
        return similarity.profile_score(
            profile(LEFT, left_name), profile(RIGHT, right_name)
        )
    return similarity.token_set_score(f"left_{left_name}", f"right_{right_name}")


@cache
def street_score(*, profiled: bool = False) -> Column:
    if profiled:
        return similarity.profile_score(
            profile(LEFT, "street_stop"), profile(RIGHT, "street_stop")
        )
    return similarity.normalized_token_set_score(
        "left_street_stop", "right_street_stop"
    )


@cache
def distance_km(point: str = "") -> Column:
    """Return the haversine distance between the two records, or between their cities if ``point="city_"``."""
    return geo.haversine_km(
        Point.prefixed(f"left_{point}"), Point.prefixed(f"right_{point}")
    )


def same_phone() -> Column:
    """Return whether the phone numbers are equal, or null if either is missing."""
    return F.col("left_phone_number") == F.col("right_phone_number")
