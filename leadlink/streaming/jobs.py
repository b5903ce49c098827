"""Streaming jobs. Each processes all available data in an input table and returns its updated output table.

Late data must not be dropped, so there are no watermarks. Each micro-batch reads state only for
its own keys, and results are independent of arrival order and batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlink.operators import listings, score_log, sightings
from leadlink.operators.listings import LEAD_KEY
from leadlink.plans.crm_index import build_matcher, build_temp_index
from leadlink.plans.steps import PipelineSteps
from leadlink.session import materialize
from leadlink.settings import LINEAR_MODEL_VERSION
from leadlink.sources import outputs, sheets
from leadlink.streaming import best_pairs
from leadlink.streaming.runner import DEFAULT_BATCHES, StreamJob


def stream_listing_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_BATCHES,
    state_partitions: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply upserts and deletes from the listing feed to ``live_leads``.

    Deleted leads stay in state as tombstones, so a late-arriving older version cannot restore them. Rows
    with an incomplete key are written to ``quarantined_feed``.
    """
    with StreamJob(spark, "listing_upsert", output_dir, state_partitions) as job:
        leads_table = job.table(outputs.LIVE_LEADS)
        quarantine_table = job.table(outputs.QUARANTINED_FEED)

        def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with job.stored(batch_df) as changes_df:
                leads_table.upsert(
                    changes_df.filter("isdeleted IS NOT TRUE").select(
                        *leads_table.columns
                    ),
                    changes_df.filter("isdeleted"),
                )

        listing_stream = job.read(data_dir, "listings", batches)
        latest_version = listings.latest_version_agg(
            "isdeleted",
            "restaurant_name",
            "phone_number",
            "restaurant_lat",
            "restaurant_long",
        )
        leads = listing_stream.filter(listings.has_lead_key()).withColumn(
            "cohort", job.cohort(*LEAD_KEY)
        )
        versions = leads.groupBy(*LEAD_KEY).agg(
            latest_version.alias("version"), F.first("cohort").alias("cohort")
        )
        job.start(
            "leads", versions.select(*LEAD_KEY, "version.*", "cohort"), upsert_batch
        )
        job.start(
            "quarantine",
            listing_stream.filter(~listings.has_lead_key()),
            lambda invalid_df, batch_id: quarantine_table.append(
                invalid_df, label=f"batch-{batch_id}"
            ),
        )
    return leads_table.read().drop("cohort")


def stream_instant_match(
    spark: SparkSession,
    data_dir: str,
    *,
    index_in: str | None = None,
    model_version: str = LINEAR_MODEL_VERSION,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Match incoming sheet lines against the CRM and append the results to ``answers``. Malformed lines get an empty result.

    ``index_in`` is the output directory of ``build_crm_index``. If omitted, a temporary index is built for this call.
    """
    steps = PipelineSteps(spark, data_dir)
    steps.require_models(model_version)
    match_lines = build_matcher(
        steps, model_version, index_in or build_temp_index(steps)
    )
    with StreamJob(spark, "instant_match", output_dir) as job:
        answers_table = job.table(outputs.ANSWERS)

        def match_batch(batch_df: DataFrame, batch_id: int) -> None:
            with job.stored(batch_df) as lines:
                answers_table.append(
                    match_lines(lines).select(*answers_table.columns),
                    label=f"batch-{batch_id}",
                )

        job.start(
            "answers",
            sheets.parse_lines(job.read(data_dir, "audit_lines", batches)),
            match_batch,
        )
    return answers_table.read()


def stream_best_match(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_BATCHES,
    state_partitions: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain each lead's best match in ``best_matches``, falling back to the next best if a newer score rejects it."""
    priorities = materialize(PipelineSteps(spark, data_dir).priorities(), "priorities")
    with StreamJob(spark, "best_match", output_dir, state_partitions) as job:
        scores_table = job.table(outputs.LATEST_SCORES)
        matches_table = job.table(outputs.BEST_MATCHES)

        def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with job.stored(batch_df) as changes_df:
                leads, pairs = best_pairs.split_leads_and_pairs(changes_df)
                cohorts = [
                    row.cohort for row in leads.select("cohort").distinct().collect()
                ]
                best_matches = best_pairs.select_best_pairs(
                    scores_table.upsert(pairs).read(cohorts)
                )
                matches_table.upsert(
                    best_matches.join(leads, leads.columns, "left_semi")
                )

        score_stream = job.read(data_dir, "pair_scores", batches)
        job.start(
            "leads",
            best_pairs.track_latest_scores(
                score_stream, priorities, job.cohort("left_row_id")
            ),
            upsert_batch,
        )
    return matches_table.read().drop("cohort")


def stream_score_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_BATCHES,
    state_partitions: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Monitor the scoring service by aggregating deduplicated scores per day and model into ``daily_scores``."""
    with StreamJob(spark, "score_monitor", output_dir, state_partitions) as job:
        stats_table = job.table(outputs.DAILY_SCORES)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            stats_table.upsert(
                score_log.update_daily_stats(stats_table.read(), batch_df, batch_id)
            )

        job.start(
            "scores",
            score_log.deduplicate_scores(job.read(data_dir, "pair_scores", batches)),
            upsert_batch,
        )
    return stats_table.read().drop("last_batch")


def stream_rival_presence(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_BATCHES,
    state_partitions: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Track each rival restaurant's first and last seen dates, and its coverage on the latest date, in ``rival_presence``."""
    with StreamJob(spark, "rival_presence", output_dir, state_partitions) as job:
        presence_table = job.table(outputs.RIVAL_PRESENCE)

        def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with job.stored(batch_df) as changes_df:
                cohorts = (
                    changes_df.filter("day IS NULL")
                    .select("cohort")
                    .distinct()
                    .collect()
                )
                presence_table.upsert(
                    sightings.summarize_presence(
                        changes_df, presence_table.read(row.cohort for row in cohorts)
                    )
                )

        daily_presence = sightings.aggregate_daily_presence(
            job.read(data_dir, "rival_sightings", batches), job.cohort("rival_rest_id")
        )
        job.start("days", daily_presence, upsert_batch)
    return presence_table.read().drop("cohort")
