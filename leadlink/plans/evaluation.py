"""Jobs that evaluate the logged models and maintain the model catalogue."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadlink.operators import catalogue, evaluation, score_log, scoring
from leadlink.operators.catalogue import MODEL_KEY
from leadlink.operators.features import build_feature_rows
from leadlink.operators.markets import NameFilter
from leadlink.plans.steps import PipelineSteps
from leadlink.session import materialize, create_scratch_dir
from leadlink.settings import (
    BOOSTED_MODEL_VERSION,
    DEFAULT_RUN_DATE,
    LINEAR_MODEL_VERSION,
)
from leadlink.sources import files, outputs


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each logged model against the human labels, returning one row per model and metric."""
    steps = PipelineSteps(spark, data_dir)
    model_scores = score_log.latest_scores(steps.table("pair_scores"), per=MODEL_KEY)
    return evaluation.metric_rows(
        evaluation.with_labels(model_scores, steps.labels()), MODEL_KEY
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the geo and non-geo models across a range of decision thresholds."""
    steps = PipelineSteps(spark, data_dir)
    return evaluation.sweep_thresholds(
        evaluation.with_labels(steps.scores(), steps.labels()), ["model_type"]
    )


def model_version_diff(
    spark: SparkSession,
    data_dir: str,
    *,
    old_version: str = LINEAR_MODEL_VERSION,
    new_version: str = BOOSTED_MODEL_VERSION,
) -> DataFrame:
    """Compare two model versions on the logged pairs that both have scored."""
    steps = PipelineSteps(spark, data_dir)
    return evaluation.compare_scores(
        steps.scores(old_version), steps.scores(new_version)
    )


def model_upgrade_effect(
    spark: SparkSession,
    data_dir: str,
    *,
    old_version: str = LINEAR_MODEL_VERSION,
    new_version: str = BOOSTED_MODEL_VERSION,
    markets: NameFilter = None,
) -> DataFrame:
    """Score all current candidates with two stored model versions to measure the impact of an upgrade."""
    steps = PipelineSteps(spark, data_dir, markets)
    for version in (old_version, new_version):
        steps.require_models(version)
    features = materialize(build_feature_rows(steps.stored_candidates()), "features")
    old_scores, new_scores = (
        scoring.with_match_prob(features, steps.models(version))
        for version in (old_version, new_version)
    )
    return evaluation.compare_scores(old_scores, new_scores)


def approx_score_quantiles(
    spark: SparkSession, data_dir: str, *, accuracy: int = 1000
) -> DataFrame:
    """Compute approximate quantiles of each model's match probabilities over the full scoring log."""
    return evaluation.score_distribution(
        PipelineSteps(spark, data_dir).table("pair_scores"), accuracy
    )


def catalogue_register(
    spark: SparkSession,
    data_dir: str,
    *,
    from_version: str = LINEAR_MODEL_VERSION,
    new_version: str = "6",
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Register each ``from_version`` model as ``new_version``, with the threshold that maximizes F1 on the labels.

    Entries are appended to ``registered_models``, which is initialized from the catalogue. The append is
    idempotent per new version and run date. Returns the full table, with these entries flagged by ``is_new``.
    """
    steps = PipelineSteps(spark, data_dir)
    entries = steps.table("model_catalogue")
    table = outputs.REGISTERED_MODELS.at(spark, output_dir)
    if not table.exists():
        table.create(entries.select(*table.columns))
    labelled_scores = evaluation.with_labels(steps.scores(from_version), steps.labels())
    thresholds = evaluation.best_thresholds(
        labelled_scores, ["model_name", "model_type"]
    )
    run_name = f"v{new_version}-{run_date:%Y%m%d}"
    table.append(
        catalogue.build_retuned_entries(
            entries, thresholds, from_version, new_version, run_date
        ),
        label=run_name,
    )
    return table.read_flagging(run_name, "is_new")


def catalogue_features(
    spark: SparkSession,
    data_dir: str,
    *,
    model_key: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the active models as JSON to a new subdirectory of ``catalogue_document`` and list their features.

    If ``model_key`` is given, only the models under that key in the exported document are listed.
    """
    path = files.next_export_path(
        spark, f"{output_dir or create_scratch_dir(spark)}/catalogue_document"
    )
    models = catalogue.describe_models(
        PipelineSteps(spark, data_dir).table("model_catalogue")
    )
    catalogue.export_models_json(models, path)
    return catalogue.list_features(
        models
        if model_key is None
        else catalogue.load_exported_models(spark, path, model_key)
    )
