"""Cross-validated hyperparameter tuning for boosted trees. Feature rows must have a ``fold`` column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlink.operators import evaluation, scoring
from leadlink.operators.features import FEATURES_BY_MODEL_TYPE
from leadlink.operators.training import (
    FittedModel,
    TreeSetting,
    catalogue_entries,
    fit_boosted,
)
from leadlink.session import run_concurrently
from leadlink.settings import MODEL_TYPES

THRESHOLD = 0.5


def predict_out_of_fold(
    feature_rows: DataFrame, param_grid: Sequence[TreeSetting], n_folds: int
) -> DataFrame:
    """Score each row under each ``setting``, using a model fitted on the other folds.

    Boosting adds trees sequentially, so settings that differ only in tree count share one fit.
    """
    spark = feature_rows.sparkSession
    settings = sorted(set(param_grid))
    largest_settings = {
        (setting.depth, setting.learning_rate): setting for setting in settings
    }

    def fit_trial(trial: tuple[str, TreeSetting, int]) -> list[FittedModel]:
        model_type, fitted_setting, fold = trial
        ensemble = _fit(
            feature_rows.filter(F.col("fold") != fold), "", model_type, fitted_setting
        )
        trees = ensemble.model.get("trees", [])
        return [
            ensemble._replace(
                model_name=f"{setting}/{fold}",
                model=ensemble.model | {"trees": trees[: setting.trees]},
            )
            for setting in settings
            if largest_settings[setting.depth, setting.learning_rate] == fitted_setting
        ]

    fitted_models = list(
        chain(
            *run_concurrently(
                spark,
                fit_trial,
                product(MODEL_TYPES, largest_settings.values(), range(n_folds)),
            )
        )
    )
    models = scoring.load_models(
        catalogue_entries(spark, fitted_models, "trial"), "trial"
    )
    trial_rows = feature_rows.withColumn(
        "setting", F.explode(F.lit(list(map(str, settings))))
    )
    scored = scoring.with_match_prob(
        trial_rows, models, F.concat_ws("/", "setting", "fold")
    )
    return scored.select(
        "pair_id",
        "model_type",
        "setting",
        "fold",
        "match_label",
        "match_prob",
        "predicted_label",
    )


def compare_settings(predictions: DataFrame) -> DataFrame:
    """Return the ``f1_score`` per model type and setting, flagging each model type's best setting as ``kept``."""
    rank_window = Window.partitionBy("model_type").orderBy(
        F.desc_nulls_last("f1_score"), "setting"
    )
    return (
        evaluation.metric_rows(predictions, ["model_type", "setting"])
        .filter(F.col("metric") == "f1_score")
        .select("model_type", "setting", F.col("metric_value").alias("f1_score"))
        .withColumn("kept", F.row_number().over(rank_window) == 1)
    )


def refit(
    feature_rows: DataFrame,
    param_grid: Sequence[TreeSetting],
    best_settings: Mapping[str, str],
    model_name: str,
) -> list[FittedModel]:
    """Refit each model type on all its rows, using its setting from ``best_settings``."""
    settings_by_name = {str(setting): setting for setting in param_grid}

    def fit_model(model_type: str) -> FittedModel:
        return _fit(
            feature_rows,
            model_name,
            model_type,
            settings_by_name[best_settings[model_type]],
        )

    return run_concurrently(feature_rows.sparkSession, fit_model, sorted(best_settings))


def _fit(
    feature_rows: DataFrame, model_name: str, model_type: str, setting: TreeSetting
) -> FittedModel:
    features = FEATURES_BY_MODEL_TYPE[model_type]
    model = fit_boosted(
        feature_rows.filter(F.col("model_type") == model_type), features, setting
    )
    return FittedModel(model_name, model_type, features, THRESHOLD, model)
