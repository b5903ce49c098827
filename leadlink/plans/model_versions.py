"""Jobs that save self-contained model versions and score with them.

Each version is stored in ``<output_dir>/model_versions/<version>`` and is immutable once complete.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlink.operators import bundles, pairs
from leadlink.operators.features import FEATURES
from leadlink.operators.markets import NameFilter, matches_filter
from leadlink.operators.pairs import PAIR_KEY
from leadlink.plans.runs import finished_run
from leadlink.plans.steps import PipelineSteps
from leadlink.plans.training import DEFAULT_THRESHOLDS
from leadlink.session import materialize, run_concurrently, create_scratch_dir
from leadlink.sources import files

DEFAULT_CUTOFFS = {"7": "2024-01-01", "8": "2024-07-01"}
# Token-set similarity of two names after removing each record's street tokens from its name.
DEFAULT_USER_FEATURES = {
    "tokenset_name_clean": """token_set_score(
        normalize_text(clean_name(left_name, left_street)), normalize_text(clean_name(right_name, right_street)))"""
}


def save_model_version(
    spark: SparkSession,
    data_dir: str,
    *,
    model_version: str,
    cutoff: date,
    output_dir: str,
    user_features: Mapping[str, str] | None = None,
) -> DataFrame:
    """Train a version on listings loaded and labels assigned before ``cutoff``, save it, and list its features.

    ``user_features`` maps feature names to SQL expressions (see ``operators.bundles``). Raises
    ``FileExistsError`` if a complete copy of the version already exists.
    """
    if _find_complete_model_path(spark, output_dir, model_version):
        raise FileExistsError(f"model version {model_version!r} is saved already")
    steps = PipelineSteps(spark, data_dir)
    _train_and_save_version(
        steps,
        _build_labelled_pairs(steps),
        model_version,
        cutoff,
        user_features or {},
        output_dir,
    )
    features = bundles.get_bundle_features(
        load_model_version(spark, output_dir, model_version)
    )
    return spark.createDataFrame(
        list(enumerate(features, 1)), "position int, feature string"
    )


def load_model_version(
    spark: SparkSession, saved_in: str, model_version: str
) -> PipelineModel:
    """Load a saved version's pipeline, raising ``ValueError`` if the version is missing or incomplete."""
    if not (folder := _find_complete_model_path(spark, saved_in, model_version)):
        raise ValueError(f"unknown or incomplete model version: {model_version!r}")
    return PipelineModel.load(f"{folder}/pipeline")


def predict_with_version(
    spark: SparkSession,
    data_dir: str,
    *,
    model_version: str,
    saved_in: str,
    countries: NameFilter = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Score the candidates in ``countries`` with a saved version, returning all its features and predictions.

    Candidates are read from the completed run in ``run_dir``, or from a new run if none is given.
    """
    bundle = load_model_version(spark, saved_in, model_version)
    run = finished_run(PipelineSteps(spark, data_dir), run_dir, None)
    features, inputs = (
        run.read(stage).filter(matches_filter("country_iso", countries))
        for stage in ("features", "input")
    )
    candidates = pairs.join_sides(
        features.drop("country_iso"), *pairs.split_sides(inputs)
    )
    predictions = bundle.transform(
        materialize(candidates.select(*bundles.PIPELINE_INPUTS), "candidates")
    )
    output_cols = (
        *PAIR_KEY,
        "country_iso",
        "model_type",
        *bundles.get_bundle_features(bundle),
    )
    return predictions.select(*output_cols, "match_prob", "predicted_label")


def versioned_model_bundles(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Mapping[str, str] = DEFAULT_CUTOFFS,
    user_features: Mapping[str, str] = DEFAULT_USER_FEATURES,
    output_dir: str | None = None,
) -> DataFrame:
    """Save a model version for each cutoff date, then reload each version and score every labelled pair with it.

    Versions already saved in ``output_dir`` are reused without retraining.
    """
    steps, output_dir = PipelineSteps(
        spark, data_dir
    ), output_dir or create_scratch_dir(spark)
    labelled_pairs = _build_labelled_pairs(steps)

    def score_with_version(version: str) -> DataFrame:
        if not _find_complete_model_path(spark, output_dir, version):
            _train_and_save_version(
                steps,
                labelled_pairs,
                version,
                date.fromisoformat(cutoffs[version]),
                user_features,
                output_dir,
            )
        bundle = load_model_version(spark, output_dir, version)
        extra_features = [
            name for name in bundles.get_bundle_features(bundle) if name not in FEATURES
        ]
        output_cols = (
            "pair_id",
            "model_type",
            "match_label",
            *extra_features,
            "match_prob",
        )
        return bundle.transform(labelled_pairs).select(
            F.lit(version).alias("model_version"), *output_cols
        )

    version_scores = run_concurrently(spark, score_with_version, cutoffs)
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), version_scores
    )


def _build_labelled_pairs(steps: PipelineSteps) -> DataFrame:
    features = steps.labelled_features().select("pair_id", "model_type", *FEATURES)
    labelled_pairs = steps.table("labelled_pairs").join(features, "pair_id")
    return materialize(
        labelled_pairs.select(
            "pair_id", "match_label", "labelled_on", *bundles.PIPELINE_INPUTS
        ),
        "judged",
    )


def _train_and_save_version(
    steps: PipelineSteps,
    judged: DataFrame,
    version: str,
    cutoff: date,
    user_features: Mapping[str, str],
    output_dir: str,
) -> None:
    """Train and save a version in a new directory per attempt, writing ``_SIZE`` last as the completion marker."""
    leads = steps.current_listings(loaded_before=cutoff)
    training_pairs = judged.filter(
        F.isnull("labelled_on") | (F.col("labelled_on") < cutoff)
    )
    bundle = bundles.fit_bundle(
        training_pairs, leads, user_features, DEFAULT_THRESHOLDS
    )
    folder = files.next_export_path(steps.spark, _version_dir(output_dir, version))
    bundle.save(f"{folder}/pipeline")
    files.write_bytes(
        steps.spark, f"{folder}/_SIZE", _encode_pipeline_size(steps.spark, folder)
    )


def _find_complete_model_path(
    spark: SparkSession, output_dir: str, version: str
) -> str | None:
    version_dir = _version_dir(output_dir, version)
    for folder in (
        f"{version_dir}/{name}" for name in files.list_names(spark, version_dir)
    ):
        expected_size = files.read_bytes(spark, f"{folder}/_SIZE")
        if files.exists(
            spark, f"{folder}/pipeline"
        ) and expected_size == _encode_pipeline_size(spark, folder):
            return folder
    return None


def _encode_pipeline_size(spark: SparkSession, folder: str) -> bytes:
    return str(files.size_of(spark, f"{folder}/pipeline")).encode()


def _version_dir(output_dir: str, version: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", version):
        raise ValueError(
            f"a version's name may hold only letters, digits, '_', '.' and '-', unlike {version!r}"
        )
    return f"{output_dir}/model_versions/{version}"
