"""The model catalogue: an append-only table where the latest entry for each model is the active one."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlink.functions import text
from leadlink.functions.columns import let
from leadlink.operators.ranking import first_per_group

MODEL_KEY = ("model_name", "model_version", "model_type")
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_DOCUMENT_SCHEMA = """map<string, array<struct<
    entry_id: bigint, model_type: string, threshold: double,
    features: array<struct<name: string, weight: double>>>>>"""


def get_latest_entries(catalogue: DataFrame) -> DataFrame:
    """Return the latest entry per model name, version and type, dropping entries with null keys."""
    return first_per_group(
        catalogue.dropna(subset=list(MODEL_KEY)), MODEL_KEY, [F.desc("entry_id")]
    )


def valid_json_or_null(column_name: str) -> Column:
    """Return the column's string if it is exactly one JSON value, otherwise null.

    Spark's parser stops after the first value, so a sentinel is appended to detect trailing content.
    """
    sentinel = F.md5(column_name)
    parsed = F.from_json(
        F.concat(F.lit("["), column_name, F.lit(',"'), sentinel, F.lit('"]')),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )
    return F.when(F.get(parsed, 1) == sentinel, F.col(column_name))


def parse_feature_names(column: Column | str) -> Column:
    """Parse a string such as ``['a', 'b']`` into an array of feature names."""
    return text.words(F.translate(column, "[]',", ""))


def describe_models(catalogue: DataFrame) -> DataFrame:
    """Return the active models, keyed by ``<name>_<version>``, with their features and stored weights."""
    features = let(
        F.from_json(
            valid_json_or_null("model_json"),
            "weights map<string, variant>",
            STRICT_JSON_OPTIONS,
        )["weights"],
        lambda weights: F.transform(
            parse_feature_names("features"),
            lambda name: F.struct(
                name.alias("name"),
                _parse_json_number(F.try_element_at(weights, name)).alias("weight"),
            ),
        ),
    )
    model_key = F.concat_ws("_", "model_name", "model_version").alias("model_key")
    return get_latest_entries(catalogue).select(
        model_key, "entry_id", "model_type", "threshold", features.alias("features")
    )


def _parse_json_number(value: Column) -> Column:
    """Cast a JSON number to double. Strings and booleans return null even if they are castable."""
    return F.when(
        F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )


def list_features(models: DataFrame) -> DataFrame:
    """Explode ``describe_models`` output into one row per feature, numbered in the model's feature order."""
    return models.select(
        "*", F.posexplode("features").alias("position", "listed")
    ).select(
        "entry_id",
        (F.col("position") + 1).alias("feature_no"),
        "model_key",
        "model_type",
        F.col("listed.name").alias("feature"),
        F.size("features").alias("n_features"),
        "threshold",
        "listed.weight",
    )


def export_models_json(models: DataFrame, path: str) -> None:
    """Write ``describe_models`` output to a new directory as one JSON object mapping each key to its models."""
    (
        models.groupBy("model_key")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("entry_id", "model_type", "threshold", "features")
                )
            ).alias("models")
        )
        .agg(
            F.to_json(
                F.map_from_entries(
                    F.sort_array(F.collect_list(F.struct("model_key", "models")))
                )
            )
        )
        .write.text(path)
    )


def load_exported_models(spark: SparkSession, path: str, model_key: str) -> DataFrame:
    """Load the model descriptions for ``model_key`` from a JSON export."""
    models = F.try_element_at(F.from_json("value", _DOCUMENT_SCHEMA), F.lit(model_key))
    return spark.read.text(path).select(
        F.lit(model_key).alias("model_key"), F.inline(models)
    )


def build_retuned_entries(
    catalogue: DataFrame,
    thresholds: DataFrame,
    from_version: str,
    new_version: str,
    registered_on: date,
) -> DataFrame:
    """Build entries for ``new_version`` using the features of ``from_version`` and a new threshold per model."""
    return (
        get_latest_entries(catalogue.filter(F.col("model_version") == from_version))
        .select("model_name", "model_type", "features")
        .join(thresholds, ["model_name", "model_type"])
        .withColumns(
            {"model_version": F.lit(new_version), "date_modified": F.lit(registered_on)}
        )
    )
