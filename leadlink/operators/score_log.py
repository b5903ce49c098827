"""Transformations of the scoring service's log, where ``prob`` is the probability of the predicted label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlink.functions.columns import is_true
from leadlink.operators.pairs import PAIR_KEY
from leadlink.operators.ranking import first_per_group, rank_within
from leadlink.operators.skew import lookup
from leadlink.session import materialize

_DAY_KEY = ("score_day", "model_version", "model_type")


def is_valid_score() -> Column:
    return F.col("predicted_label").isin(0, 1) & F.col("prob").between(0, 1)


def is_accepted() -> Column:
    return F.col("predicted_label") == 1


def match_prob() -> Column:
    """Return the probability of a match, regardless of the predicted label."""
    return F.when(is_accepted(), F.col("prob")).otherwise(1 - F.col("prob"))


def latest_scores(log: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest valid score for each pair and combination of ``per`` columns, with ``match_prob``."""
    latest = first_per_group(
        log.filter(is_valid_score()),
        [*PAIR_KEY, *per],
        [F.desc("scored_at"), F.desc("score_id")],
    )
    return latest.withColumn("match_prob", match_prob())


def deduplicate_scores(log: DataFrame) -> DataFrame:
    """Deduplicate an update-mode stream, emitting each score with its day and model in its first micro-batch only.

    ``match_prob`` is null for invalid scores. Unlike ``dropDuplicates``, an aggregation combines duplicates
    before the shuffle, so each task sends only one row per score to the state store.
    """
    is_valid = is_true(is_valid_score())
    scores = log.withColumns(
        {
            "score_day": F.to_date("scored_at"),
            "is_accepted": is_valid & is_accepted(),
            "match_prob": F.when(is_valid, match_prob()),
            # In a streaming query this is the batch timestamp, which stays the same when the batch is replayed.
            "arrival": F.current_timestamp(),
        }
    )
    grouped = scores.groupBy("score_id", *_DAY_KEY, "is_accepted", "match_prob")
    return (
        grouped.agg((F.min("arrival") == F.max("arrival")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def update_daily_stats(
    daily_stats: DataFrame, scores: DataFrame, batch_id: int
) -> DataFrame:
    """Return the daily rows to upsert for a micro-batch from ``deduplicate_scores``.

    Each row holds the total, invalid and accepted score counts and the mean match probability. It also
    records its ``last_batch``, which keeps the update idempotent when a batch is replayed after a restart.
    """
    batch_stats = scores.groupBy(F.struct(*_DAY_KEY).alias("day")).agg(
        F.count("*").alias("n_scores"),
        F.count_if(F.isnull("match_prob")).alias("n_unusable"),
        F.count_if("is_accepted").alias("n_accepted"),
        F.sum("match_prob").alias("prob_sum"),
    )
    previous_stats = daily_stats.select(
        F.struct(*_DAY_KEY).alias("day"), F.struct("*").alias("earlier")
    )
    counts = {
        name: F.col(name) + F.zeroifnull(f"earlier.{name}")
        for name in ("n_scores", "n_unusable", "n_accepted")
    }
    previous_sum = F.col("earlier.mean_match_prob") * (
        F.col("earlier.n_scores") - F.col("earlier.n_unusable")
    )
    mean = F.try_divide(
        F.zeroifnull("prob_sum") + F.zeroifnull(previous_sum),
        counts["n_scores"] - counts["n_unusable"],
    )
    return (
        batch_stats.join(previous_stats, "day", "left")
        .filter(~F.col("earlier.last_batch").eqNullSafe(batch_id))
        .withColumns(
            {
                **counts,
                "mean_match_prob": mean,
                "last_batch": F.lit(batch_id).cast("long"),
            }
        )
        .select("day.*", *counts, "mean_match_prob", "last_batch")
    )


def count_accepted_per_lead(scores: DataFrame) -> DataFrame:
    """Return ``n_accepted`` for each lead with at least one accepted pair."""
    return (
        scores.filter(is_accepted())
        .groupBy("left_row_id")
        .agg(F.count("*").alias("n_accepted"))
    )


def find_conflicts(scores: DataFrame) -> DataFrame:
    """Find leads with multiple accepted pairs and list their CRM records by descending probability."""
    candidate = F.struct((-F.col("prob")).alias("doubt"), "right_row_id", "prob")
    return (
        scores.filter(is_accepted())
        .groupBy("left_row_id")
        .agg(
            F.count("*").alias("n_accepted"),
            F.sort_array(F.collect_list(candidate)).alias("choices"),
        )
        .filter(F.col("n_accepted") > 1)
        .select(
            "left_row_id",
            "n_accepted",
            F.col("choices.right_row_id").alias("right_row_ids"),
            F.get("choices.prob", 0).alias("top_prob"),
            F.get("choices.prob", 1).alias("second_prob"),
        )
    )


def rank_conflicts(scores: DataFrame) -> DataFrame:
    """Return the pairs listed by ``find_conflicts`` as one row each, so no task has to hold all of a lead's pairs.

    ``conflict_rank`` starts at 1, with ties broken by ``right_row_id``. ``behind_top`` is the
    probability gap to the lead's top-ranked pair.
    """
    accepted = materialize(
        scores.filter(is_accepted()).select(*PAIR_KEY, "prob"), "accepted"
    )
    lead_stats = accepted.groupBy("left_row_id").agg(
        F.count("*").alias("n_accepted"), F.max("prob").alias("top_prob")
    )
    conflicts = lookup(
        accepted, lead_stats.filter(F.col("n_accepted") > 1), ["left_row_id"], "inner"
    )
    ranked = rank_within(
        conflicts, ["left_row_id"], [F.desc("prob"), "right_row_id"], "conflict_rank"
    )
    prob_gap = (F.col("top_prob") - F.col("prob")).alias("behind_top")
    return ranked.select(
        "left_row_id", "n_accepted", "conflict_rank", "right_row_id", "prob", prob_gap
    )
