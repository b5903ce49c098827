"""Jobs that report on source data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlink.operators import profiling
from leadlink.plans.steps import PipelineSteps


def profile_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column completeness of the raw listings per source."""
    return profiling.compute_completeness(
        PipelineSteps(spark, data_dir).table("listings"), "lead_source"
    )


def shared_phone_numbers(
    spark: SparkSession, data_dir: str, *, min_names: int = 5
) -> DataFrame:
    """Find hotlines and placeholder numbers shared by many businesses, which cause spurious phone matches."""
    return profiling.find_shared_phones(
        PipelineSteps(spark, data_dir).current_listings(), min_names
    )


def approx_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct lead and phone number counts for each source, per month and overall."""
    return profiling.estimate_source_coverage(
        PipelineSteps(spark, data_dir).table("listings")
    )


def evidence_url_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the evidence URLs that staff entered for rejected leads into one row per lead and URL."""
    return profiling.extract_evidence_links(
        PipelineSteps(spark, data_dir).table("rejected_leads")
    )
