"""Resolve accepted pairs to one result per lead. CRM record status takes precedence over model confidence."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlink.functions import row_ids
from leadlink.functions.columns import first_matching_case
from leadlink.functions.row_ids import ID_FIELDS
from leadlink.operators import score_log
from leadlink.operators.pairs import PAIR_KEY
from leadlink.operators.ranking import first_per_group, rank_within_small_groups
from leadlink.operators.skew import lookup

# CRM record statuses from highest to lowest priority. ``match_priority`` is the 1-based position in this tuple.
ACTIVE_ACCOUNT, OTHER_ACCOUNT, CRM_LEAD, UNKNOWN = STATUSES = (
    "active_account",
    "other_account",
    "crm_lead",
    "unknown",
)
NO_MATCH = "no_match"

_MATCH_COLUMNS = ("sf_grid_id", "sf_status", "match_priority", "confidence")


def _status_to_priority(status: str) -> Column:
    return F.lit(STATUSES.index(status) + 1)


def preference_order() -> list[Column]:
    """Return the sort order for accepted pairs, best first. Row ids break all ties."""
    return [
        F.asc("match_priority"),
        F.desc("confidence"),
        F.asc("left_row_id"),
        F.asc("right_row_id"),
    ]


def get_crm_priorities(crm_accounts: DataFrame, crm_leads: DataFrame) -> DataFrame:
    """Return the ``match_priority`` of each grid in each market. A converted prospect takes its account's priority."""
    account_priority = F.when(
        F.col("account_status__c") == "Active", _status_to_priority(ACTIVE_ACCOUNT)
    ).otherwise(_status_to_priority(OTHER_ACCOUNT))
    accounts = crm_accounts.select(
        "global_entity_id", "grid__c", account_priority.alias("match_priority")
    )
    prospects = crm_leads.select(
        "global_entity_id",
        "grid__c",
        _status_to_priority(CRM_LEAD).alias("match_priority"),
    )
    return (
        accounts.unionByName(prospects)
        .groupBy("global_entity_id", F.col("grid__c").alias("sf_grid_id"))
        .agg(F.min("match_priority").alias("match_priority"))
    )


def has_well_formed_ids() -> Column:
    return row_ids.is_well_formed("left_row_id") & row_ids.is_well_formed(
        "right_row_id"
    )


def get_accepted_pairs(scores: DataFrame, priorities: DataFrame) -> DataFrame:
    """Return the unranked working table rows: accepted pairs with the lead's ids and the CRM record's status."""
    accepted = scores.filter(score_log.is_accepted()).select(
        *PAIR_KEY, F.col("prob").alias("confidence")
    )
    enriched = with_priority(accepted, priorities).withColumn(
        "sf_status", priority_to_status(F.col("match_priority"))
    )
    return enriched.select(*PAIR_KEY, *ID_FIELDS, *_MATCH_COLUMNS)


def with_priority(pairs: DataFrame, priorities: DataFrame) -> DataFrame:
    """Keep the pairs with well-formed ids and add the lead's id fields, ``sf_grid_id`` and ``match_priority``."""
    grid = row_ids.field("right_row_id", "lead_id").alias("sf_grid_id")
    unpacked = pairs.filter(has_well_formed_ids()).select(
        "*", *row_ids.unpack_fields("left_row_id"), grid
    )
    joined = lookup(unpacked, priorities, ["global_entity_id", "sf_grid_id"])
    return joined.withColumn(
        "match_priority", F.coalesce("match_priority", _status_to_priority(UNKNOWN))
    )


def priority_to_status(priority: Column) -> Column:
    """Map a priority to its status. Null stays null; ``element_at`` on a literal array would return the last item."""
    return F.get(F.lit(list(STATUSES)), priority - 1)


def rank_pairs(accepted: DataFrame) -> DataFrame:
    """Build the working table by ranking each lead's accepted pairs by preference in ``lead_rank``."""
    return rank_within_small_groups(
        accepted, ["left_row_id"], preference_order(), "lead_rank"
    )


def get_best_pairs(accepted: DataFrame) -> DataFrame:
    """Return each lead's best pair. This is much cheaper than ranking all pairs."""
    return first_per_group(accepted, ["left_row_id"], preference_order())


def build_lead_matches(leads: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return one row per lead (``row_id``) with its best CRM match, or with the status ``no_match``."""
    best_pairs = get_best_pairs(accepted).select(
        F.col("left_row_id").alias("row_id"), *_MATCH_COLUMNS
    )
    matches = (
        leads.select("row_id")
        .join(best_pairs, "row_id", "left")
        .fillna({"sf_status": NO_MATCH})
    )
    return matches.select("row_id", *row_ids.unpack_fields("row_id"), *_MATCH_COLUMNS)


def build_listing_matches(leads: DataFrame, scores: DataFrame) -> DataFrame:
    """Return one row per lead with its most probable accepted listing on another platform, ignoring status."""
    best_pairs = first_per_group(
        scores.filter(score_log.is_accepted()),
        ["left_row_id"],
        [F.desc("prob"), "right_row_id"],
    )
    return (
        leads.select("row_id")
        .join(best_pairs, F.col("row_id") == F.col("left_row_id"), "left")
        .select(
            "row_id",
            *[
                row_ids.field("row_id", name).alias(name)
                for name in ("global_entity_id", "lead_source")
            ],
            "right_row_id",
            row_ids.field("right_row_id", "lead_id").alias("right_lead_id"),
            F.col("prob").alias("confidence"),
        )
    )


def with_pair_counts(
    matches: DataFrame, candidates: DataFrame, scores: DataFrame
) -> DataFrame:
    """Add each lead's candidate count and the number of candidates the model accepted."""
    candidate_counts = candidates.groupBy("left_row_id").agg(
        F.count("*").alias("n_candidates")
    )
    counts = candidate_counts.join(
        score_log.count_accepted_per_lead(scores), "left_row_id", "left"
    )
    joined = matches.join(
        counts.withColumnRenamed("left_row_id", "row_id"), "row_id", "left"
    )
    return joined.fillna(0, ["n_candidates", "n_accepted"])


def to_published_rows(matches: DataFrame, published_on: date) -> DataFrame:
    return matches.select(
        *ID_FIELDS, "sf_grid_id", F.lit(published_on).alias("published_on")
    )


def get_best_leads(accepted: DataFrame) -> DataFrame:
    """Return the highest-confidence lead per CRM record and source, and whether the pair is a mutual best match.

    ``accepted`` is scanned twice. Both aggregations use map-side partial aggregation, so a skewed
    record that matches a large share of all leads costs no more than any other.
    """
    group_keys = ["global_entity_id", "sf_grid_id", "lead_source"]
    ranking_struct = F.struct(
        (-F.col("confidence")).alias("doubt"), *PAIR_KEY, "confidence", "sf_status"
    )
    best_leads = (
        accepted.groupBy(*group_keys)
        .agg(
            F.min(ranking_struct).alias("best"),
            F.count_distinct("left_row_id").alias("n_leads"),
        )
        .select(*group_keys, "best.*", "n_leads")
    )
    best_records = get_best_pairs(accepted).select(
        "left_row_id", F.col("right_row_id").alias("preferred")
    )
    is_mutual = (F.col("right_row_id") == F.col("preferred")).alias("is_mutual")
    return lookup(best_leads, best_records, ["left_row_id"]).select(
        *group_keys, "left_row_id", "confidence", "sf_status", is_mutual, "n_leads"
    )


def changes(published: DataFrame, matches: DataFrame) -> DataFrame:
    """Compare each lead's latest published grid with its new match result."""
    latest_first = [F.desc("published_on"), F.asc_nulls_last("sf_grid_id")]
    latest = first_per_group(
        published.dropna(subset=list(ID_FIELDS)), ID_FIELDS, latest_first
    )
    old, new = (
        df.select(
            *ID_FIELDS,
            F.col("sf_grid_id").alias(f"{version}_grid"),
            F.lit(True).alias(f"is_{version}"),
        )
        for version, df in (("old", latest), ("new", matches))
    )
    cases = {"added": F.isnull("is_old"), "removed": F.isnull("is_new")}
    kind = first_matching_case(cases, otherwise=change_kind("old_grid", "new_grid"))
    return old.join(new, list(ID_FIELDS), "full").select(
        *ID_FIELDS, "old_grid", "new_grid", kind.alias("change_kind")
    )


def change_kind(old_grid: str, new_grid: str) -> Column:
    cases = {
        "same": F.equal_null(old_grid, new_grid),
        "gained": F.isnull(old_grid),
        "lost": F.isnull(new_grid),
    }
    return first_matching_case(cases, otherwise="moved")


def count_accepted(accepted: DataFrame) -> DataFrame:
    """Count pairs, leads, grids and active-account pairs per market and source in the working table."""
    return accepted.groupBy("global_entity_id", "lead_source").agg(
        F.count("*").alias("n_pairs"),
        F.count_distinct("left_row_id").alias("n_leads"),
        F.count_distinct("sf_grid_id").alias("n_grids"),
        F.count_if(F.col("sf_status") == ACTIVE_ACCOUNT).alias("n_active"),
    )


def count_matches(matches: DataFrame) -> DataFrame:
    """Count rows, leads, matched leads and grids per market and source in a published table."""
    return (
        matches.groupBy("global_entity_id", "lead_source")
        .agg(
            F.count("lead_id").alias("n_lead_rows"),
            F.count("sf_grid_id").alias("n_grid_rows"),
            F.count_distinct("lead_id").alias("n_leads"),
            F.count_distinct(F.when(F.isnotnull("sf_grid_id"), F.col("lead_id"))).alias(
                "n_matched_leads"
            ),
            F.count_distinct("sf_grid_id").alias("n_grids"),
        )
        .withColumn("match_rate", F.try_divide("n_matched_leads", "n_leads"))
    )


def find_regressed_markets(
    before: DataFrame, after: DataFrame, max_drop_percent: int
) -> DataFrame:
    """Return markets whose matched row count fell by more than ``max_drop_percent`` between two published tables."""
    old, new = (
        df.groupBy("global_entity_id").agg(F.count("sf_grid_id").alias(version))
        for version, df in (("old", before), ("new", after))
    )
    counts = old.join(new, "global_entity_id", "left").fillna(0, ["new"])
    return counts.filter(
        100 * F.col("new") < (100 - max_drop_percent) * F.col("old")
    ).select("global_entity_id")
