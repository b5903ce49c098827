"""Registry of named plug-in pair features that training and scoring can use alongside the built-in ones."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlink.functions import fuzzy, similarity, text
from leadlink.operators.features import FEATURES, with_features
from leadlink.operators.pairs import PAIR_KEY
from leadlink.operators.text_scores import Measure, text_score
from leadlink.operators.vocabulary import with_name_cosine
from leadlink.settings import validate_allowed_values

# The only feature that depends on a table (the saved token weights).
COSINE_NAME = "cosine_name"

ColumnTransform = Callable[[Column], Column]

_FEATURE_REGISTRY: dict[str, tuple[Measure, str, str, ColumnTransform | None]] = {}


def register_feature(
    name: str,
    measure: Measure,
    left: str,
    right: str,
    transform: ColumnTransform | None = None,
) -> None:
    """Register a feature that applies ``measure`` to two candidate columns, after an optional ``transform`` of each.

    The registration is visible to all jobs in this process. To persist a feature, put it in a model bundle.
    """
    if not name.isidentifier() or name in (*FEATURES, *get_plugin_names()):
        raise ValueError(f"{name!r} is no free feature name")
    _FEATURE_REGISTRY[name] = measure, left, right, transform


def get_plugin_names() -> tuple[str, ...]:
    return COSINE_NAME, *_FEATURE_REGISTRY


def with_plugins(
    pairs: DataFrame,
    feature_names: Sequence[str],
    load_token_weights: Callable[[], DataFrame],
    source: DataFrame | None = None,
) -> DataFrame:
    """Add the requested features that are not built in. Token weights are loaded only if needed.

    Only the cosine feature shuffles the pairs. It also rescans them, or ``source`` if given as a cheaper input.
    """
    validate_allowed_values("feature", feature_names, (*FEATURES, *get_plugin_names()))
    temp_columns, scores = {}, {}
    for name in filter(_FEATURE_REGISTRY.get, dict.fromkeys(feature_names)):
        measure, left, right, transform = _FEATURE_REGISTRY[name]
        values = [
            transform(F.col(column)) if transform else F.col(column)
            for column in (left, right)
        ]
        if measure in fuzzy.PERFECT_SCORES:
            temp_names = f"_{name}_first", f"_{name}_second"
            temp_columns.update(zip(temp_names, values, strict=True))
            scores[name] = text_score(measure, *map(F.col, temp_names))
        else:
            scores[name] = F.when(
                F.isnotnull(left) & F.isnotnull(right), measure(*values).cast("double")
            )
    scored = pairs.withColumns(temp_columns).withColumns(scores).drop(*temp_columns)
    if COSINE_NAME not in feature_names:
        return scored
    return with_name_cosine(
        scored,
        load_token_weights(),
        COSINE_NAME,
        source=pairs if source is None else source,
    )


def build_feature_table(
    candidates: DataFrame,
    feature_names: Sequence[str],
    load_token_weights: Callable[[], DataFrame],
) -> DataFrame:
    """Build the features table from stored candidates, appending the requested plug-in features."""
    features = with_plugins(
        with_features(candidates), feature_names, load_token_weights, candidates
    )
    return features.select(
        *PAIR_KEY,
        "country_iso",
        "model_type",
        *dict.fromkeys([*FEATURES, *feature_names]),
    )


register_feature(
    "tokenset_name_phonetic",
    similarity.token_set_score,
    "left_name_stop_phonetic",
    "right_name_stop_phonetic",
)
register_feature(
    "tokenset_street_phonetic",
    similarity.token_set_score,
    "left_street_stop_phonetic",
    "right_street_stop_phonetic",
)
register_feature(
    "jaro_winkler_name_reversed",
    fuzzy.jaro_winkler,
    "left_name",
    "right_name",
    text.reverse_words,
)
register_feature(
    "weighted_ratio_name",
    fuzzy.weighted_ratio,
    "left_name",
    "right_name",
    text.normalize,
)
