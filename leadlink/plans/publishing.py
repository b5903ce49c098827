"""Jobs that turn logged scores into final match results and publish them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlink.operators import inputs, overrides, postprocess, score_log
from leadlink.operators.assignment import assign_one_to_one
from leadlink.operators.catalogue import MODEL_KEY
from leadlink.operators.clusters import link_clusters
from leadlink.operators.markets import NameFilter, matches_filter
from leadlink.operators.pairs import PAIR_KEY
from leadlink.plans.steps import PipelineSteps
from leadlink.session import materialize
from leadlink.settings import DEFAULT_RUN_DATE, LEFT, SHOP_SOURCE
from leadlink.sources import catalog, outputs
from leadlink.sources.tables import Table


def get_published_table(steps: PipelineSteps, output_dir: str | None) -> Table:
    """Return the ``published`` table, initialising it from the ``published_matches`` input if it does not exist."""
    table = outputs.PUBLISHED.at(steps.spark, output_dir).recover()
    return table if table.exists() else table.create(steps.table("published_matches"))


def publish(live_table: Table, matches_df: DataFrame, run_date: date) -> Table:
    """Replace all rows for each market and source present in ``matches_df``."""
    return live_table.upsert(
        postprocess.to_published_rows(matches_df, run_date),
        by=("global_entity_id", "lead_source"),
    )


def _is_shop() -> Column:
    return F.col("lead_source") == SHOP_SOURCE


def _in_scope(steps: PipelineSteps) -> Column:
    return matches_filter("global_entity_id", steps.markets) & matches_filter(
        "lead_source", steps.lead_sources
    )


def _build_restaurant_matches(steps: PipelineSteps) -> DataFrame:
    return postprocess.build_lead_matches(
        inputs.build_input_rows(steps.screened(LEFT).filter(~_is_shop())),
        steps.accepted(),
    )


def _read_run_matches(steps: PipelineSteps, output_dir: str | None) -> DataFrame:
    table = outputs.RUN_MATCHES.at(steps.spark, output_dir)
    if not table.exists():
        raise FileNotFoundError(f"no full run has written {table.path}")
    return table.read(steps.markets).filter(_in_scope(steps) & ~_is_shop())


def current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's latest valid score from the scoring log, with its match probability."""
    scores_df = PipelineSteps(spark, data_dir).scores()
    return scores_df.select(
        *PAIR_KEY, "score_id", *MODEL_KEY, "predicted_label", "prob", "match_prob"
    )


def postprocess_working(
    spark: SparkSession,
    data_dir: str,
    *,
    markets: NameFilter = None,
    lead_sources: NameFilter = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Rank each lead's accepted pairs, active accounts first.

    Replaces the rows for the selected markets and sources in ``working``.
    """
    steps = PipelineSteps(spark, data_dir, markets, lead_sources)
    ranked_df = postprocess.rank_pairs(steps.accepted().filter(_in_scope(steps)))
    table = outputs.WORKING.at(spark, output_dir)
    return table.upsert(
        ranked_df, clear=table.read(markets).filter(_in_scope(steps))
    ).read()


def postprocess_matches(
    spark: SparkSession,
    data_dir: str,
    *,
    markets: NameFilter = None,
    lead_sources: NameFilter = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute the final match result for each restaurant lead.

    Replaces the rows for the selected markets and sources in ``lead_matches``.
    """
    steps = PipelineSteps(spark, data_dir, markets, lead_sources)
    return (
        outputs.LEAD_MATCHES.at(spark, output_dir)
        .upsert(_build_restaurant_matches(steps), clear=steps.feeds(LEFT))
        .read()
    )


def postprocess_shops(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Append each shop lead's match result to the ``shop_matches`` history, once per run date.

    The history is initialised from the shop source's published rows; ``appended`` flags this run's rows.
    """
    steps = PipelineSteps(spark, data_dir, lead_sources=[SHOP_SOURCE])
    history_table = outputs.SHOP_MATCHES.at(spark, output_dir)
    if not history_table.exists():
        history_table.create(steps.table("published_matches").filter(_is_shop()))
    run_name = f"shops-{run_date:%Y%m%d}"
    if not history_table.has_label(run_name):
        ranked_df = postprocess.rank_pairs(steps.accepted().filter(_is_shop()))
        working_table = outputs.SHOP_WORKING.at(spark, output_dir).overwrite(ranked_df)
        matches_df = postprocess.build_lead_matches(
            steps.inputs(LEFT), working_table.read()
        )
        history_table.append(
            postprocess.to_published_rows(matches_df, run_date), label=run_name
        )
    return history_table.read_flagging(run_name, "appended")


def publish_with_backup(
    spark: SparkSession,
    data_dir: str,
    *,
    markets: NameFilter = None,
    lead_sources: NameFilter = None,
    from_run: bool = False,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Back up ``published``, then replace its rows for the markets and sources that have new match results.

    Results are derived from the scoring log or, with ``from_run``, read from the ``run_matches`` table
    written by full runs. Shop leads are unchanged. A retry with the same date and scope keeps the first
    backup. Returns the union of both tables, distinguished by ``table_role``.
    """
    steps = PipelineSteps(spark, data_dir, markets, lead_sources)
    matches_df = (
        _read_run_matches(steps, output_dir)
        if from_run
        else _build_restaurant_matches(steps)
    )
    live_table = get_published_table(steps, output_dir)
    run_name = f"publish-{run_date:%Y%m%d}-{steps.digest(from_run)}"
    backup_table = live_table.copy_to(
        outputs.PUBLISHED_BACKUP.at(spark, output_dir), run_name
    )
    publish(live_table, matches_df, run_date)
    return (
        backup_table.read()
        .select(F.lit("backup").alias("table_role"), "*")
        .union(live_table.read().select(F.lit("live"), "*"))
    )


def apply_manual_overrides(
    spark: SparkSession,
    data_dir: str,
    *,
    markets: NameFilter = None,
    lead_sources: NameFilter = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Override the model's results with manual matches from field staff.

    Replaces the rows for the selected markets and sources in ``final_matches``. Each lead uses its latest
    override that references a CRM record in its market. Overrides that reference any other grid id or an
    unknown lead are written to ``quarantined_overrides`` with the rejection reason.
    """
    steps = PipelineSteps(spark, data_dir, markets, lead_sources)
    matches_df = materialize(_build_restaurant_matches(steps), "answers")
    received_dates_df = steps.table("audit_lines").select("line_id", "received_on")
    audit_lines_df = (
        steps.claims()
        .filter(_in_scope(steps))
        .drop("received_on")
        .join(received_dates_df, "line_id")
    )
    validated_df = materialize(
        overrides.validate_overrides(audit_lines_df, steps.priorities(), matches_df),
        "overrides",
    )
    quarantine_table = outputs.QUARANTINED_OVERRIDES.at(spark, output_dir)
    invalid_df = validated_df.filter(F.isnotnull("reason")).select(
        *quarantine_table.columns
    )
    quarantine_table.upsert(
        invalid_df, clear=quarantine_table.read().filter(_in_scope(steps))
    )
    final_table = outputs.FINAL_MATCHES.at(spark, output_dir)
    return (
        final_table.upsert(
            overrides.apply_overrides(matches_df, validated_df), clear=steps.feeds(LEFT)
        )
        .read()
        .drop(*final_table.spec.key)
    )


def result_table(spark: SparkSession, data_dir: str, *, name: str) -> DataFrame:
    """Read a result table. Here ``data_dir`` is the output directory of the job that wrote it."""
    return spark.table(
        catalog.table_name(catalog.register_tables(spark, data_dir), name)
    ).drop(catalog.PARTITION_COLUMN)


def best_lead_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-matching lead from each source for each CRM record."""
    return postprocess.get_best_leads(
        materialize(PipelineSteps(spark, data_dir).accepted(), "accepted")
    )


def match_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the leads for which the model accepted more than one CRM record.

    Each lead's records are collected into a single array. Use ``match_conflict_pairs`` if it could be too large.
    """
    return score_log.find_conflicts(PipelineSteps(spark, data_dir).scores())


def match_conflict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the accepted pairs of every lead that has more than one.

    Returns one row per pair, so it scales to any number of pairs per lead.
    """
    return score_log.rank_conflicts(PipelineSteps(spark, data_dir).scores())


def match_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each restaurant lead's new match result with the published one."""
    steps = PipelineSteps(spark, data_dir)
    return postprocess.changes(
        steps.table("published_matches").filter(~_is_shop()),
        _build_restaurant_matches(steps),
    )


def match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leads and matches in the published table per market and source."""
    return postprocess.count_matches(
        PipelineSteps(spark, data_dir).table("published_matches")
    )


def working_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted pairs and their distinct leads and CRM records per market and source.

    If a source has far more pairs than leads, its matches are determined by postprocessing rather than the model.
    """
    return postprocess.count_accepted(PipelineSteps(spark, data_dir).accepted())


def match_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the leads and CRM records connected by accepted pairs to reveal incorrectly merged businesses."""
    return link_clusters(
        PipelineSteps(spark, data_dir).scores().filter(score_log.is_accepted())
    )


def one_to_one_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve conflicting matches to at most one CRM record per lead and one lead from each source per record."""
    accepted_df = (
        PipelineSteps(spark, data_dir)
        .accepted()
        .select(*PAIR_KEY, "lead_source", "match_priority", "confidence")
    )
    return assign_one_to_one(postprocess.rank_pairs(accepted_df))
