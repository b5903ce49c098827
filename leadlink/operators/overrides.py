"""Manual lead-to-CRM-record overrides from field staff, which take precedence over the model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlink.functions.columns import first_matching_case
from leadlink.operators.postprocess import STATUSES
from leadlink.operators.ranking import first_per_group
from leadlink.operators.skew import lookup

# Staff identify a lead without its provider, so the join key omits it.
_OVERRIDE_KEY = ["global_entity_id", "lead_source", "lead_id"]


def validate_overrides(
    lines: DataFrame, priorities: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return the lines that specify a grid, with that grid's priority and a rejection ``reason`` (null if valid)."""
    overrides = lines.filter(F.isnotnull("grid")).select(
        "line_id", "received_on", *_OVERRIDE_KEY, "grid"
    )
    prioritized = lookup(
        overrides,
        priorities.withColumnRenamed("sf_grid_id", "grid"),
        ["global_entity_id", "grid"],
    )
    known_leads = matches.select(
        *_OVERRIDE_KEY, F.lit(True).alias("names_lead")
    ).distinct()
    reason = first_matching_case(
        {
            "unknown_grid": F.isnull("match_priority"),
            "unknown_lead": F.isnull("names_lead"),
        }
    )
    return (
        lookup(prioritized, known_leads, _OVERRIDE_KEY)
        .withColumn("reason", reason)
        .drop("names_lead")
    )


def apply_overrides(matches: DataFrame, validated_overrides: DataFrame) -> DataFrame:
    """Apply each lead's latest valid override to its match, keeping the model's result in ``model_grid``."""
    latest = first_per_group(
        validated_overrides.filter(F.isnull("reason")),
        _OVERRIDE_KEY,
        [F.desc("received_on"), F.desc("line_id")],
    )
    status = F.element_at(F.lit(list(STATUSES)), F.col("match_priority")).alias(
        "grid_status"
    )
    return lookup(
        matches, latest.select(*_OVERRIDE_KEY, "line_id", "grid", status), _OVERRIDE_KEY
    ).select(
        "global_entity_id",
        "lead_source",
        "row_id",
        F.col("sf_grid_id").alias("model_grid"),
        F.coalesce("grid", "sf_grid_id").alias("sf_grid_id"),
        F.coalesce("grid_status", "sf_status").alias("sf_status"),
        F.when(F.isnull("line_id"), F.col("confidence")).alias("confidence"),
        "line_id",
    )
