"""Jobs that select and preprocess the left and right inputs of a matching run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlink.functions import row_ids
from leadlink.operators import listings
from leadlink.operators.markets import NameFilter
from leadlink.plans.steps import PipelineSteps
from leadlink.session import run_concurrently
from leadlink.settings import (
    CRM_SOURCE,
    DEFAULT_LOOKBACK_DAYS,
    DEFAULT_RUN_DATE,
    LEFT,
    RIGHT,
    SIDES,
    validate_allowed_values,
)
from leadlink.sources import outputs


def current_listings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the listing feed, keeping the latest version of each lead and CRM record.

    Rows with an incomplete key cannot be linked to a lead and are written to ``quarantined_listings``.
    """
    raw_listings = PipelineSteps(spark, data_dir).table("listings")
    outputs.QUARANTINED_LISTINGS.at(spark, output_dir).overwrite(
        raw_listings.filter(~listings.has_lead_key())
    )
    return listings.summarize_versions(raw_listings)


def build_input(
    spark: SparkSession,
    data_dir: str,
    *,
    side: str,
    markets: NameFilter = None,
    lead_sources: NameFilter = None,
    right_source: str = CRM_SOURCE,
    delta: bool = False,
    run_date: date = DEFAULT_RUN_DATE,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Create the input table for one side, ``<side>_input`` or ``<side>_input_delta``, failing if it exists.

    With ``delta``, keep only the leads published as unmatched, or the CRM records changed in the lookback window.
    """
    validate_allowed_values("side", [side], SIDES)
    steps = PipelineSteps(spark, data_dir, markets, lead_sources, right_source)
    if delta:
        input_df = (
            steps.unmatched_leads()
            if side == LEFT
            else steps.changed_records(run_date, lookback_days)
        )
    else:
        input_df = steps.inputs(side)
    table = outputs.INPUT.named(f"{side}_input_delta" if delta else f"{side}_input").at(
        spark, output_dir
    )
    return table.create(input_df.drop("side")).read()


def build_left_input(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Select the external leads to match in each market. See ``build_input`` for options."""
    return build_input(spark, data_dir, side=LEFT, **options)


def build_right_input(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Select the CRM records that leads may be matched to. See ``build_input`` for options."""
    return build_input(spark, data_dir, side=RIGHT, **options)


def build_left_input_delta(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Select the leads that earlier runs left unmatched. See ``build_input`` for options."""
    return build_input(spark, data_dir, side=LEFT, delta=True, **options)


def build_right_input_delta(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Select the CRM records changed within the lookback window. See ``build_input`` for options."""
    return build_input(spark, data_dir, side=RIGHT, delta=True, **options)


def input_funnel(
    spark: SparkSession, data_dir: str, *, markets: NameFilter = None
) -> DataFrame:
    """Count the listings dropped by each input filter, and those kept, per market and side."""
    filter_outcomes = PipelineSteps(spark, data_dir, markets).screened(*SIDES)
    return filter_outcomes.groupBy("global_entity_id", "side", "outcome").agg(
        F.count("*").alias("n_leads")
    )


def preprocess_sides(
    spark: SparkSession,
    data_dir: str,
    *,
    markets: NameFilter = None,
    lead_sources: NameFilter = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Normalize names, streets, phone numbers and coordinates, writing ``left_processed`` and ``right_processed``."""
    steps = PipelineSteps(spark, data_dir, markets, lead_sources)

    def write_processed(side: str) -> DataFrame:
        table = outputs.PROCESSED.named(f"{side}_processed").at(spark, output_dir)
        return table.overwrite(steps.prepared(side)).read()

    left, right = run_concurrently(spark, write_processed, SIDES)
    return left.unionByName(right)


def shard_assignment(
    spark: SparkSession, data_dir: str, *, shards: int = 3, shard: int | None = None
) -> DataFrame:
    """Deterministically assign leads to ``shards`` balanced shards, returning only ``shard`` if given."""
    shard_filter = (
        F.lit(True) if shard is None else row_ids.in_shard("row_id", shard, shards)
    )
    leads = PipelineSteps(spark, data_dir).inputs(LEFT).filter(shard_filter)
    return leads.select(
        "row_id", "global_entity_id", row_ids.get_shard("row_id", shards).alias("shard")
    )
