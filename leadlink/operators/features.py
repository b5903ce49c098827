"""Feature engineering for the match models, shared by training and prediction."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlink.functions import fuzzy, row_ids, text
from leadlink.functions.columns import is_true
from leadlink.operators import pairs
from leadlink.operators.markets import with_stop_words
from leadlink.operators.preprocess import prepare_columns
from leadlink.settings import GEO, NON_GEO, SIDES, validate_allowed_values

FEATURES = (
    "haversine",
    "tokenset_name_stop",
    "tokenset_street_stop",
    "tokenset_name_local",
    "tokenset_name_local_transliterated",
    "tokenset_name_legal",
    "jaro_winkler_name",
    "same_phone",
    "same_registration",
)
NAME_FEATURES = tuple(name for name in FEATURES if "name" in name)
FEATURES_BY_MODEL_TYPE = {
    GEO: FEATURES,
    NON_GEO: tuple(name for name in FEATURES if name != "haversine"),
}
# Candidate columns required by ``build_feature_rows``.
FEATURE_INPUTS = (
    *pairs.PAIR_KEY,
    "country_iso",
    *(name for name in FEATURES if name == "haversine" or name.startswith("tokenset")),
    *(
        f"{side}_{name}"
        for side in SIDES
        for name in ("name", "phone_number", "registration_number")
    ),
)


def with_features(candidates: DataFrame) -> DataFrame:
    """Add the remaining features to pairs that already have distance and token-set scores.

    Name similarity is computed per row, which is cheaper than a shuffle to deduplicate name pairs.
    """
    enriched = candidates.withColumns(_builtin_feature_columns())
    return enriched.withColumn(
        "jaro_winkler_name", fuzzy.jaro_winkler("left_name", "right_name")
    )


@cache
def _builtin_feature_columns() -> dict[str, Column]:
    shared_registration_count = text.count_shared_registrations(
        "left_registration_number", "right_registration_number"
    )
    return {
        "model_type": F.when(F.isnull("haversine"), NON_GEO).otherwise(GEO),
        "same_phone": is_true(pairs.same_phone()).cast("int"),
        "same_registration": (shared_registration_count > 0).cast("int"),
    }


def build_feature_rows(candidates: DataFrame) -> DataFrame:
    """Compute features for stored candidates and project them to the features table schema."""
    return with_features(candidates).select(
        *pairs.PAIR_KEY, "country_iso", "model_type", *FEATURES
    )


def select_features(features: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Select the pair key and the requested features, in the given order."""
    validate_allowed_values("feature", feature_names, FEATURES)
    return features.select(*pairs.PAIR_KEY, *feature_names)


def with_labelled_features(labels: DataFrame, market_settings: DataFrame) -> DataFrame:
    """Add prepared columns and features to labelled pairs, using the raw values stored with each label."""
    labels_with_market = labels.withColumn(
        "global_entity_id", row_ids.field("left_row_id", "global_entity_id")
    )
    prepared = prepare_columns(
        prepare_columns(with_stop_words(labels_with_market, market_settings), "left_"),
        "right_",
    )
    return with_features(pairs.with_similarities(prepared, profiled=False))


def labelled_features(labels: DataFrame, market_settings: DataFrame) -> DataFrame:
    """Return the label and features of each labelled pair, without the raw and prepared columns."""
    features = with_labelled_features(labels, market_settings)
    return features.select(
        "pair_id", "left_row_id", "match_label", "labelled_on", "model_type", *FEATURES
    )
