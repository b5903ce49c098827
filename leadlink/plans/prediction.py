"""Jobs that compute features and apply the stored models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlink.operators import pairs, scoring
from leadlink.operators.businesses import duplicate_pairs
from leadlink.operators.candidates import find_candidates
from leadlink.operators.features import (
    FEATURE_INPUTS,
    FEATURES,
    build_feature_rows,
    select_features,
)
from leadlink.operators.markets import NameFilter
from leadlink.operators.pairs import PAIR_KEY
from leadlink.operators.plugins import build_feature_table, get_plugin_names
from leadlink.operators.preprocess import PREPARED_COLUMNS
from leadlink.operators.skew import lookup
from leadlink.plans.steps import PipelineSteps
from leadlink.session import materialize, materialize_with_metrics
from leadlink.settings import (
    BOOSTED_MODEL_VERSION,
    LINEAR_MODEL_VERSION,
    RIGHT,
    validate_allowed_values,
)
from leadlink.sources import outputs, sheets


def build_features(
    spark: SparkSession,
    data_dir: str,
    *,
    features: NameFilter = None,
    markets: NameFilter = None,
    lead_sources: NameFilter = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the ``features`` table for all candidate pairs.

    If ``features`` is given, return only the ids and the requested features, in that order.
    """
    validate_allowed_values("feature", features or (), FEATURES)
    candidates_df = PipelineSteps(
        spark, data_dir, markets, lead_sources
    ).stored_candidates()
    features_df = (
        outputs.FEATURES.at(spark, output_dir)
        .overwrite(build_feature_rows(candidates_df))
        .read()
    )
    return features_df if features is None else select_features(features_df, features)


def plugin_features(
    spark: SparkSession,
    data_dir: str,
    *,
    features: NameFilter = None,
    candidates_table: str | None = None,
    weights_in: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the ``features`` table with plugin features added, and return the ids and requested features.

    ``features`` defaults to all registered plugins. ``candidates_table`` is a stored table to read instead of
    generating candidates. ``weights_in`` is the directory of the saved token weights and defaults to ``output_dir``.
    """
    steps = PipelineSteps(spark, data_dir)
    feature_names = get_plugin_names() if features is None else features
    validate_allowed_values("feature", feature_names, (*FEATURES, *get_plugin_names()))
    candidates_df = (
        outputs.CANDIDATES.stored(spark, candidates_table).read()
        if candidates_table
        else _build_wide_candidates(steps)
    )
    features_df = build_feature_table(
        candidates_df,
        feature_names,
        lambda: steps.token_weights(weights_in or output_dir),
    )
    return (
        outputs.FEATURES.with_features(feature_names)
        .at(spark, output_dir)
        .overwrite(features_df)
        .read()
        .select(*PAIR_KEY, *feature_names)
    )


def _build_wide_candidates(steps: PipelineSteps) -> DataFrame:
    candidates_df = find_candidates(*steps.halves(PREPARED_COLUMNS))
    return materialize(
        candidates_df.select(*outputs.CANDIDATES.columns()), "candidates"
    )


def predict_matches(
    spark: SparkSession,
    data_dir: str,
    *,
    model_version: str = LINEAR_MODEL_VERSION,
    model_name: str | None = None,
    thresholds: Mapping[str, float] | None = None,
    trained_in: str | None = None,
    features_table: str | None = None,
    markets: NameFilter = None,
    lead_sources: NameFilter = None,
    append: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Score every candidate with its country's geo or non-geo model and write the ``matched`` table.

    ``thresholds`` overrides the stored threshold per model type, and ``model_name`` applies the models
    with that name to all countries. ``trained_in`` is the output directory of a training job whose
    models are used instead of the catalogue. ``features_table`` is a stored table to score in full,
    skipping candidate generation. With ``append``, existing rows are kept and only new pairs are inserted.
    """
    steps = PipelineSteps(spark, data_dir, markets, lead_sources)
    steps.require_models(model_version, trained_in)
    models = steps.models(model_version, trained_in, thresholds)
    plugins = steps.plugins_of(model_version, trained_in)
    if features_table:
        features_df = (
            outputs.FEATURES.with_features(plugins).stored(spark, features_table).read()
        )
    else:
        candidates_df = (
            _build_wide_candidates(steps) if plugins else steps.stored_candidates()
        )
        features_df = build_feature_table(
            candidates_df, plugins, lambda: steps.token_weights(trained_in)
        )
    predictions_df = scoring.predict(features_df, models, model_name)
    table = outputs.MATCHED.at(spark, output_dir)
    return (
        table.append_missing(predictions_df)
        if append
        else table.overwrite(predictions_df)
    ).read()


def predict_boosted(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Score every candidate with the stored boosted trees. Accepts the same options as ``predict_matches``."""
    return predict_matches(
        spark, data_dir, model_version=BOOSTED_MODEL_VERSION, **options
    )


def predict_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    path: str,
    model_version: str = LINEAR_MODEL_VERSION,
) -> DataFrame:
    """Score candidates from a CSV file with the stored models. The file must follow the candidates table schema."""
    steps = PipelineSteps(spark, data_dir)
    candidates_df = sheets.read_csv(spark, path, outputs.STAGE_CANDIDATES.schema)
    steps.require_models(model_version)
    return scoring.predict(
        build_feature_rows(candidates_df), steps.models(model_version)
    )


def prediction_cache_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    model_version: str = LINEAR_MODEL_VERSION,
    markets: NameFilter = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each candidate's prediction, scoring and caching only the cache misses.

    The model version's latest valid scores from the scoring log are upserted into its cache first.
    """
    steps = PipelineSteps(spark, data_dir, markets)
    steps.require_models(model_version)
    cache = (
        outputs.PREDICTION_CACHE.named(f"prediction_cache_v{model_version}")
        .at(spark, output_dir)
        .recover()
    )
    logged_scores_df = steps.scores(model_version).select(*cache.columns)
    updates_df, n_updates = materialize_with_metrics(
        logged_scores_df.join(cache.read(), cache.columns, "left_anti"),
        "news",
        F.count("*"),
    )
    if n_updates:
        cache.upsert(updates_df)
    joined_df = materialize(
        lookup(steps.candidates().select(*FEATURE_INPUTS), cache.read(), PAIR_KEY),
        "known",
    )
    cache_hits_df = joined_df.filter(F.isnotnull("predicted_label")).select(
        *cache.columns
    )
    features_df = build_feature_rows(
        joined_df.filter(F.isnull("predicted_label")).select(*FEATURE_INPUTS)
    )
    new_predictions_df = materialize(
        scoring.predict(features_df, steps.models(model_version)).select(
            *cache.columns
        ),
        "fresh",
    )
    cache.append(new_predictions_df)
    return cache_hits_df.withColumn("from_cache", F.lit(True)).unionByName(
        new_predictions_df.withColumn("from_cache", F.lit(False))
    )


def crm_duplicates(
    spark: SparkSession,
    data_dir: str,
    *,
    model_version: str = LINEAR_MODEL_VERSION,
    markets: NameFilter = None,
) -> DataFrame:
    """Match the CRM against itself to find duplicate businesses. The smaller id is the left side of each pair."""
    steps = PipelineSteps(spark, data_dir, markets)
    steps.require_models(model_version)
    duplicates_df = duplicate_pairs(
        materialize(steps.prepared(RIGHT), "processed"), steps.models(model_version)
    )
    return duplicates_df.selectExpr(
        "left_row_id AS first_row_id",
        "right_row_id AS second_row_id",
        "haversine",
        "match_prob",
    )
