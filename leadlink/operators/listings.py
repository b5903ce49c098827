"""Deduplicate and summarize the raw listing feed, which contains every ingested version of each lead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlink.functions.columns import all_of
from leadlink.operators.ranking import first_per_group

LEAD_KEY = ("country_iso", "lead_provider", "lead_source", "lead_id")


def has_lead_key() -> Column:
    return all_of(F.col(name).isNotNull() for name in LEAD_KEY)


def get_current_versions(listings: DataFrame) -> DataFrame:
    """Return the latest version of each lead by source update time, breaking ties by the latest load."""
    newest_first = [F.desc_nulls_last("last_updated"), F.desc("listing_id")]
    return first_per_group(listings.filter(has_lead_key()), LEAD_KEY, newest_first)


def latest_version_agg(*columns: str) -> Column:
    """Build the aggregate form of ``get_current_versions``: a struct of ``last_updated``, ``listing_id`` and ``columns``."""
    return F.max(F.struct("last_updated", "listing_id", *columns))


def summarize_versions(listings: DataFrame) -> DataFrame:
    """Return a summary of each lead's current version and its number of distinct versions."""
    summary_columns = ("restaurant_name", "report_date", "isdeleted")
    return (
        listings.filter(has_lead_key())
        .select(*LEAD_KEY, "last_updated", "listing_id", *summary_columns)
        .distinct()
        .groupBy(*LEAD_KEY)
        .agg(
            latest_version_agg(*summary_columns).alias("version"),
            F.count("*").alias("n_versions"),
        )
        .select(*LEAD_KEY, "version.*", "n_versions")
        .drop("last_updated")
    )


def deduplicate_versions(listings: DataFrame, *columns: str) -> DataFrame:
    """Select ``listing_id`` and ``columns`` for every version, dropping exact duplicates."""
    return listings.select("listing_id", *columns).distinct()
