"""Filter and transform the leads (left side) and CRM records (right side) for a matching run."""

from __future__ import annotations

from datetime import date, timedelta
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlink.functions import row_ids
from leadlink.functions.columns import first_matching_case
from leadlink.operators.listings import get_current_versions
from leadlink.operators.skew import broadcast_join_if_small

KEPT = "kept"

# CRM branch types that represent a single physical business.
MATCHABLE_BRANCH_TYPES = (
    "Branch - Main",
    "Branch - Virtual Restaurant",
    "Branch - Kitchen Restaurant",
    "Branch - Virtual Shop",
)
# Stripping non-ASCII characters from a non-Latin name often leaves only a meaningless fragment.
_MIN_ASCII_NAME_LENGTH = 3


def screen_listings(
    listings: DataFrame,
    market_sources: DataFrame,
    crm_accounts: DataFrame,
    crm_leads: DataFrame,
    record_types: DataFrame,
    rejected_leads: DataFrame,
) -> DataFrame:
    """Join each current listing to its markets and sides, and evaluate the exclusion rules for each row.

    ``outcome`` is the name of the first matching exclusion rule, or ``KEPT``. All three lookups use
    ``lead_id`` as their only join key, so together they shuffle the listings at most once.
    """
    source_keys = ["country_iso", "lead_source"]
    relevant_listings = broadcast_join_if_small(
        listings.drop("global_entity_id"),
        market_sources.select(*source_keys),
        source_keys,
        "left_semi",
    )
    account_columns = (
        "branch_type",
        "revenue_model__c",
        "translated_account_name__c",
        "legal_name__c",
    )
    rejected = rejected_leads.select(
        "lead_id", F.lit(True).alias("is_rejected")
    ).distinct()

    def null_unless_same_market(struct_name: str) -> Column:
        return F.when(
            F.col(f"{struct_name}.global_entity_id") == F.col("global_entity_id"),
            F.col(struct_name),
        )

    enriched = (
        get_current_versions(relevant_listings)
        .join(
            _summarize_crm_records(
                crm_accounts, record_types, "account", *account_columns
            ),
            "lead_id",
            "left",
        )
        .join(
            _summarize_crm_records(crm_leads, record_types, "prospect"),
            "lead_id",
            "left",
        )
        .join(rejected, "lead_id", "left")
    )
    return (
        broadcast_join_if_small(enriched, market_sources, source_keys, "inner")
        .withColumns(
            {
                "account": null_unless_same_market("account"),
                "prospect": null_unless_same_market("prospect"),
            }
        )
        .withColumn("outcome", _screening_outcome())
    )


def _summarize_crm_records(
    records: DataFrame, record_types: DataFrame, struct_name: str, *columns: str
) -> DataFrame:
    """Build a deduplicated lookup by grid ID, with the fields used by the exclusion rules in ``struct_name``."""
    columns = (
        "global_entity_id",
        "record_type",
        "special_characteristics__c",
        *columns,
    )
    return (
        broadcast_join_if_small(records, record_types, ["recordtypeid"])
        .select(F.col("grid__c").alias("lead_id"), *columns)
        .distinct()
        .select("lead_id", F.struct(*columns).alias(struct_name))
    )


@cache
def _screening_outcome() -> Column:
    """Return the first matching exclusion rule, or ``KEPT``. Rules that evaluate to null on missing data do not match."""

    def coalesce_crm_field(column: str) -> Column:
        return F.coalesce(f"account.{column}", f"prospect.{column}")

    has_point = F.isnotnull("restaurant_lat") & F.isnotnull("restaurant_long")
    has_city_address = (
        F.isnotnull("restaurant_address")
        & F.isnotnull("city_lat")
        & F.isnotnull("city_long")
    )
    exclusions = {
        "dark_kitchen": F.col("is_dark_kitchen"),
        "deleted": F.col("isdeleted"),
        "bad_coordinates": ~F.col("is_correct_lat_long"),
        "rejected": F.col("is_rejected"),
        "revenue_model": ~F.col("account.revenue_model__c").contains(
            "Ordering Platform"
        ),
        "corporate": coalesce_crm_field("record_type").contains("Corporate"),
        "partner": coalesce_crm_field("special_characteristics__c").contains(
            "0/0 Partner"
        ),
        "branch_type": ~F.col("account.branch_type").isin(*MATCHABLE_BRANCH_TYPES),
        "no_location": ~(has_point | has_city_address),
    }
    return first_matching_case(exclusions, otherwise=KEPT)


def filter_unmatched(screened: DataFrame, published_matches: DataFrame) -> DataFrame:
    """Keep the leads that any previous run published as unmatched, in any market."""
    origin = F.struct("lead_provider", "lead_source")
    # Join on ``lead_id`` only, to reuse the partitioning of the upstream lookups.
    unmatched = published_matches.filter(F.isnull("sf_grid_id")).groupBy("lead_id")
    joined = screened.join(
        unmatched.agg(F.collect_set(origin).alias("origins")), "lead_id"
    )
    return joined.filter(F.array_contains("origins", origin)).drop("origins")


def filter_recently_changed(
    listings: DataFrame, run_date: date, lookback_days: int
) -> DataFrame:
    """Keep the versions updated at the source on or after the first day (UTC) of the lookback window.

    If any version of a lead passes, its current version does too. The filter can therefore be
    applied to the raw feed, where it is pushed down to the scan.
    """
    if lookback_days < 0:
        raise ValueError("the lookback cannot be negative")
    start_date = run_date - timedelta(days=lookback_days)
    return listings.filter(
        F.col("last_updated") >= F.lit(start_date.isoformat()).cast("timestamp_ntz")
    )


def build_input_rows(screened: DataFrame) -> DataFrame:
    """Project the rows that passed screening to the input table schema, plus ``side``."""
    use_ascii_name = F.col("prefer_ascii_name") & (
        F.length("restaurant_name_ascii") >= _MIN_ASCII_NAME_LENGTH
    )
    name_translated = F.when(use_ascii_name, F.col("restaurant_name_ascii")).otherwise(
        F.col("restaurant_name_translated")
    )
    return screened.filter(F.col("outcome") == KEPT).select(
        "side",
        row_ids.pack(*row_ids.ID_FIELDS).alias("row_id"),
        "global_entity_id",
        "country_iso",
        F.col("restaurant_name").alias("name"),
        F.col("account.translated_account_name__c").alias("name_local"),
        F.col("account.legal_name__c").alias("name_legal"),
        name_translated.alias("name_translated"),
        F.col("restaurant_address").alias("street"),
        F.col("restaurant_address_translated").alias("street_translated"),
        "phone_number",
        F.col("restaurant_lat").alias("lat"),
        F.col("restaurant_long").alias("lng"),
        F.coalesce("city_lat", "restaurant_lat").alias("city_lat"),
        F.coalesce("city_long", "restaurant_long").alias("city_lng"),
        F.col("sf_vendor_id").alias("vendor_id"),
        "lead_uuid",
        "report_date",
        "registration_number",
    )
