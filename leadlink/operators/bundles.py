"""Package a model version as one ``pyspark.ml`` pipeline: name vectoriser, feature definitions and classifiers.

The pipeline takes pairs with their ids, ``country_iso``, ``model_type``, the built-in features and each
side's ``RAW_COLUMNS``, and adds the remaining features and ``match_prob``. A user-defined feature is a SQL
expression over these columns and may call the functions in ``functions.sql``. Because expressions are stored
as text, a saved pipeline can score in any process without redefining or refitting anything.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlink.functions.sql import register_sql_functions
from leadlink.operators import scoring, training
from leadlink.operators.features import FEATURES
from leadlink.operators.pairs import PAIR_KEY
from leadlink.operators.plugins import COSINE_NAME
from leadlink.operators.vocabulary import compute_name_cosine, fit_token_weights
from leadlink.session import materialize, run_concurrently
from leadlink.settings import ALL_COUNTRIES, MODEL_TYPES, SIDES

RAW_COLUMNS = ("name", "street", "phone_number", "lat", "lng", "registration_number")
PIPELINE_INPUTS = (
    *(*PAIR_KEY, "country_iso", "model_type", *FEATURES),
    *(f"{side}_{name}" for side in SIDES for name in RAW_COLUMNS),
)


class NameCosine(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``cosine_name`` using per-country token weights. The weights stay in a DataFrame, so their size is unbounded."""

    def __init__(self, weights: DataFrame | None = None) -> None:
        super().__init__()
        self.weights = weights

    def _transform(self, pairs: DataFrame) -> DataFrame:
        name_pairs = pairs.select(
            F.struct(*PAIR_KEY).alias("pair_id"),
            "country_iso",
            "left_name",
            "right_name",
        )
        similarities = compute_name_cosine(name_pairs, self.weights, "country_iso")
        return pairs.join(
            similarities.select("pair_id.*", F.col("cosine").alias(COSINE_NAME)),
            list(PAIR_KEY),
        )

    def write(self) -> DefaultParamsWriter:
        return _NameCosineWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _NameCosineReader(cls)


class _NameCosineWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.weights.write.parquet(f"{path}/weights")


class _NameCosineReader(DefaultParamsReader):
    def load(self, path: str) -> NameCosine:
        stage = super().load(path)
        stage.weights = self.sparkSession.read.parquet(f"{path}/weights")
        return stage


class SqlFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds a column of type double for each named SQL expression."""

    definitions = Param(
        Params._dummy(),
        "definitions",
        "pairs of a feature's name and its SQL expression",
    )

    def __init__(self, definitions: Mapping[str, str] | None = None) -> None:
        super().__init__()
        self._set(definitions=list((definitions or {}).items()))

    def _transform(self, pairs: DataFrame) -> DataFrame:
        register_sql_functions(pairs.sparkSession)
        return pairs.withColumns(
            {
                name: F.expr(sql).cast("double")
                for name, sql in self.getOrDefault("definitions")
            }
        )


class MatchClassifiers(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``match_prob`` and ``predicted_label`` using the classifier for each pair's ``model_type``."""

    models = Param(
        Params._dummy(),
        "models",
        "per model type its ordered features, threshold and terms, as JSON",
    )

    def __init__(self, fitted_models: Sequence[training.FittedModel] = ()) -> None:
        super().__init__()
        self._set(models=json.dumps(fitted_models))

    @property
    def fitted(self) -> list[training.FittedModel]:
        return [
            training.FittedModel(*model)
            for model in json.loads(self.getOrDefault("models"))
        ]

    def _transform(self, pairs: DataFrame) -> DataFrame:
        entries = training.catalogue_entries(pairs.sparkSession, self.fitted, "bundled")
        extra_features = [
            name for name in self.fitted[0].features if name not in FEATURES
        ]
        models = scoring.load_models(entries, "bundled", plugins=extra_features)
        return scoring.with_match_prob(pairs, models, ALL_COUNTRIES).drop("model_name")


def fit_bundle(
    labelled_pairs: DataFrame,
    leads: DataFrame,
    user_features: Mapping[str, str],
    thresholds: Mapping[str, float],
) -> PipelineModel:
    """Fit per-country token weights on current ``leads``, then a logistic model per type on ``labelled_pairs``.

    ``labelled_pairs`` should be materialized. A model type that is missing either label gets a constant model.
    """
    reserved_names = {*labelled_pairs.columns, COSINE_NAME, *scoring.ADDED_COLUMNS}
    for name in user_features:
        if (
            not (name.isascii() and name.isidentifier())
            or name.lower() in reserved_names
        ):
            raise ValueError(f"{name!r} is no free feature name")
    stages = [
        NameCosine(materialize(fit_token_weights(leads, "country_iso"), "weights")),
        SqlFeatures(user_features),
    ]
    features = [*FEATURES, COSINE_NAME, *user_features]
    training_df = (
        PipelineModel(stages)
        .transform(labelled_pairs)
        .select("model_type", "match_label", *features)
    )
    training_df = materialize(training_df, "examples")

    def fit_classifier(model_type: str) -> training.FittedModel:
        model = training.fit_linear(
            training_df.filter(F.col("model_type") == model_type), features
        )
        return training.FittedModel(
            ALL_COUNTRIES, model_type, features, thresholds[model_type], model
        )

    return PipelineModel(
        [
            *stages,
            MatchClassifiers(
                run_concurrently(
                    labelled_pairs.sparkSession, fit_classifier, MODEL_TYPES
                )
            ),
        ]
    )


def get_bundle_features(bundle: PipelineModel) -> list[str]:
    """Return the ordered feature names used by the bundle's classifiers."""
    return list(bundle.stages[-1].fitted[0].features)
