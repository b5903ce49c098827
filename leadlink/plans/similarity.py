"""Jobs that score labelled pairs to show how well each similarity measure separates matches from non-matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlink.functions import fuzzy, geo, similarity, text
from leadlink.functions.geo import Point
from leadlink.functions.transliteration import transliterate
from leadlink.operators import evaluation
from leadlink.operators.candidates import get_stage
from leadlink.operators.text_scores import with_text_scores
from leadlink.plans.steps import PipelineSteps
from leadlink.session import materialize, repartition_small_scan
from leadlink.sources.warehouse import read_input

_NAMES = ("left_name", "right_name")
_RATIOS = {
    "plain_ratio": fuzzy.ratio,
    "token_sort_ratio": fuzzy.token_sort_ratio,
    "token_set_ratio": fuzzy.token_set_ratio,
}


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "labelled_pairs")


def _score_normalized_names(
    spark: SparkSession, data_dir: str, measures: dict
) -> DataFrame:
    scored_df = with_text_scores(
        _pairs(spark, data_dir), *map(text.normalize, _NAMES), measures
    )
    return scored_df.select("pair_id", *measures)


def token_set_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score names, legal names and streets with the token-set similarity used in candidate generation."""
    return repartition_small_scan(_pairs(spark, data_dir)).select(
        "pair_id",
        similarity.token_set_score(*_NAMES).alias("name_score"),
        similarity.token_set_score("left_name", "right_name_legal").alias(
            "legal_score"
        ),
        similarity.token_set_score("left_street", "right_street").alias("street_score"),
    )


def fuzzy_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the plain, token-sort and token-set ratios (0 to 100) of normalised names."""
    return _score_normalized_names(spark, data_dir, _RATIOS)


def weighted_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted ratio of normalised names, a combined score that is robust to large length differences."""
    return _score_normalized_names(
        spark, data_dir, {"weighted_score": fuzzy.weighted_ratio}
    )


def jaro_winkler_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Jaro-Winkler name similarity in original and reversed word order, since it favours common prefixes."""
    pairs_df = scored_df = _pairs(spark, data_dir)
    transforms = {"jaro_winkler": F.col, "jaro_winkler_reversed": text.reverse_words}
    for score_col, transform in transforms.items():
        scored_df = with_text_scores(
            scored_df,
            *map(transform, _NAMES),
            {score_col: fuzzy.jaro_winkler},
            pairs_df,
        )
    return scored_df.select("pair_id", *transforms)


def edit_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Levenshtein distance between raw names, both absolute and normalised by the longer length."""
    return (
        repartition_small_scan(_pairs(spark, data_dir))
        .withColumn("edit_distance", F.levenshtein(*_NAMES))
        .withColumn(
            "norm_distance",
            similarity.normalized_distance(F.col("edit_distance"), *_NAMES),
        )
        .select(
            "pair_id",
            "edit_distance",
            "norm_distance",
            (1 - F.col("norm_distance")).alias("norm_similarity"),
        )
    )


def name_measure_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of each name similarity measure, with and without transliteration."""
    labels_df = PipelineSteps(spark, data_dir).labels()
    names_df = labels_df.select(
        "match_label",
        *[text.normalize(col_name).alias(col_name) for col_name in _NAMES],
    )
    spelling_variants = [
        F.struct(
            F.lit(spelling).alias("spelling"),
            *[transform(F.col(col_name)).alias(col_name) for col_name in _NAMES],
        )
        for spelling, transform in {
            "as_written": lambda col: col,
            "transliterated": transliterate,
        }.items()
    ]
    left, right = map(F.col, _NAMES)
    score_exprs = {
        "edit_similarity": 1
        - similarity.normalized_distance(F.levenshtein(left, right), left, right),
        "token_set_score": similarity.token_set_score(left, right),
    }
    fuzzy_scorers = {
        "jaro_winkler": fuzzy.jaro_winkler,
        **_RATIOS,
        "weighted_ratio": fuzzy.weighted_ratio,
    }
    variants_df = materialize(
        names_df.select("match_label", F.inline(F.array(*spelling_variants))), "names"
    )
    measures = [*score_exprs, *fuzzy_scorers]
    # Round so that mathematically equal scores tie despite floating-point error.
    scored_df = (
        with_text_scores(variants_df, left, right, fuzzy_scorers)
        .withColumns(score_exprs)
        .withColumns({measure: F.round(measure, 9) for measure in measures})
        .unpivot(["match_label", "spelling"], measures, "measure", "score")
    )
    return evaluation.area_under_roc(scored_df, ["measure", "spelling"], "score")


def registration_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the company registration numbers shared by both records of each pair."""
    shared_count = text.count_shared_registrations(
        "left_registration_number", "right_registration_number"
    )
    counts_df = _pairs(spark, data_dir).select(
        "pair_id", shared_count.alias("n_shared")
    )
    return counts_df.withColumn("has_overlap", F.col("n_shared") > 0)


def pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's haversine distance and the candidate generation stage that would handle it."""
    left = Point.prefixed("left_")
    right = Point.prefixed("right_")
    return _pairs(spark, data_dir).select(
        "pair_id",
        geo.safe_haversine_km(left, right).alias("distance_km"),
        get_stage(geo.is_valid(left), geo.is_valid(right)).alias("stage"),
    )
