"""Incrementally select each lead's best pair from the latest score per pair, without rescanning the score history.

A built-in aggregation keeps one state store entry per pair for its latest score, plus one entry per lead for
its cohort. Pairs updated in a micro-batch are written to their lead's cohort partition, so the other pairs of
those leads can be read without scanning the remaining cohorts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlink.operators import postprocess, score_log
from leadlink.operators.pairs import PAIR_KEY
from leadlink.operators.skew import lookup


def track_latest_scores(
    score_stream: DataFrame, priorities: DataFrame, cohort: Column
) -> DataFrame:
    """Track the latest score per pair, plus each lead's first ``cohort`` in a row with a null ``right_row_id``.

    Only valid scores with well-formed IDs are included. Rejected pairs have a null ``match_priority``.
    """
    priority = F.when(score_log.is_accepted(), F.col("match_priority")).alias(
        "match_priority"
    )
    state_updates = postprocess.with_priority(
        score_stream.filter(score_log.is_valid_score()), priorities
    ).select(
        "left_row_id",
        F.explode(F.array("right_row_id", F.lit(None))).alias("right_row_id"),
        F.struct("scored_at", "score_id", priority, "prob").alias("score"),
        cohort.alias("cohort"),
    )
    latest_scores = state_updates.groupBy(*PAIR_KEY).agg(
        F.max("score").alias("score"), F.first("cohort").alias("cohort")
    )
    return latest_scores.select(
        *PAIR_KEY, "score.match_priority", "score.prob", "cohort"
    )


def split_leads_and_pairs(changes_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a materialized micro-batch from ``track_latest_scores`` into leads and pairs, both with the lead's cohort."""
    leads = changes_df.filter(F.isnull("right_row_id")).select("left_row_id", "cohort")
    return leads, lookup(
        changes_df.filter(F.isnotnull("right_row_id")).drop("cohort"),
        leads,
        ["left_row_id"],
        "inner",
    )


def select_best_pairs(pairs: DataFrame) -> DataFrame:
    """Return each lead's best pair and pair count from the latest scores, with status ``no_match`` if no pair qualifies."""
    sort_key = F.struct(
        "match_priority", (-F.col("prob")).alias("doubt"), "right_row_id"
    )
    best_pair = F.min(F.when(F.isnotnull("match_priority"), sort_key))
    leads = pairs.groupBy("left_row_id", "cohort").agg(
        best_pair.alias("best"), F.count("*").alias("n_pairs")
    )
    return leads.select(
        "left_row_id",
        "best.right_row_id",
        F.coalesce(
            postprocess.priority_to_status(F.col("best.match_priority")),
            F.lit(postprocess.NO_MATCH),
        ).alias("sf_status"),
        (-F.col("best.doubt")).alias("confidence"),
        "n_pairs",
        "cohort",
    )
