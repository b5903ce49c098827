"""Data quality reports: completeness, summary statistics, coverage and high-frequency values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from leadlink.functions import text
from leadlink.operators.ranking import summarize_with_quantiles
from leadlink.operators.skew import lookup
from leadlink.session import materialize
from leadlink.settings import CRM_SOURCE

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
ALL_MONTHS = "all"

# HyperLogLog sketches with 2^14 buckets have a standard error of about 0.8%.
_SKETCH_BITS = 14


def compute_completeness(df: DataFrame, group_col: str) -> DataFrame:
    """Count the non-null and blank values in each column, grouped by ``group_col``."""
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count(field.name).alias("n_filled"),
            (
                F.count_if(text.is_blank(F.col(field.name)))
                if isinstance(field.dataType, StringType)
                else F.lit(0)
            ).alias("n_blank"),
        )
        for field in df.schema
    ]
    return (
        df.groupBy(group_col)
        .agg(F.array(*column_stats).alias("reports"))
        .select(group_col, F.inline("reports"))
        .withColumn("filled_share", F.col("n_filled") / F.col("n_rows"))
    )


def get_numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def column_definitions(df: DataFrame) -> str:
    """Return the schema as a DDL column list for ``CREATE TABLE``."""
    return ", ".join(f"{name} {data_type.upper()}" for name, data_type in df.dtypes)


def describe(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Compute exact summary statistics per group and numeric column, with the column name in ``feature``."""
    unpivoted = df.select(
        group_col, *[F.col(name).cast("double") for name in columns]
    ).unpivot(group_col, None, "feature", "value")
    aggregates = [
        F.count("value").alias("n_values"),
        F.count_if(F.isnull("value")).alias("n_null"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ]
    return summarize_with_quantiles(
        unpivoted, [group_col, "feature"], "value", QUARTILES, aggregates
    ).select(
        group_col,
        "feature",
        "n_values",
        "n_null",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def estimate_source_coverage(listings: DataFrame) -> DataFrame:
    """Estimate the distinct leads and phone numbers per source, both monthly and across all months.

    HyperLogLog sketches are built per month and then merged to get the totals.
    """
    metric_columns = {"approx_leads": "lead_id", "approx_phones": "phone_number"}
    # Hash the values first because the sketch ignores empty strings.
    sketches = [
        F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), _SKETCH_BITS
        ).alias(name)
        for name, column in metric_columns.items()
    ]
    periods = F.array(F.date_format("month", "yyyy-MM"), F.lit(ALL_MONTHS))
    return (
        listings.groupBy("lead_source", F.trunc("report_date", "month").alias("month"))
        .agg(F.count("*").alias("n_rows"), *sketches)
        .withColumn("report_month", F.explode(periods))
        .groupBy("lead_source", "report_month")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in metric_columns
            ],
        )
    )


def find_shared_phones(leads: DataFrame, min_names: int) -> DataFrame:
    """Find phone numbers shared by at least ``min_names`` distinct business names."""
    cleaned = leads.filter(F.col("phone_number").rlike("[0-9]")).select(
        text.phone_digits("phone_number").alias("phone_digits"),
        text.normalize("restaurant_name").alias("name"),
        "country_iso",
        "lead_source",
    )
    cleaned = materialize(cleaned, "phones")
    # Nearly all numbers belong to a single business, so filter those out before the more expensive aggregations.
    name_counts = cleaned.groupBy("phone_digits").agg(
        F.count_distinct("name").alias("n_names")
    )
    return (
        lookup(
            cleaned,
            name_counts.filter(F.col("n_names") >= min_names),
            ["phone_digits"],
            "inner",
        )
        .groupBy("phone_digits", "n_names")
        .agg(
            F.count("*").alias("n_leads"),
            F.count_if(F.col("lead_source") == CRM_SOURCE).alias("n_crm"),
            F.count_distinct("country_iso").alias("n_countries"),
            F.mode("lead_source", deterministic=True).alias("top_source"),
        )
    )


def extract_evidence_links(rejected_leads: DataFrame) -> DataFrame:
    """Return one row per rejected lead and evidence URL, with its mention count and first rejection date."""
    return (
        rejected_leads.filter(F.isnotnull("lead_id"))
        .select(
            "lead_id",
            "rejected_on",
            F.explode(text.words("evidence_urls")).alias("url"),
        )
        .groupBy("lead_id", "url")
        .agg(
            F.count("*").alias("n_mentions"),
            F.min("rejected_on").alias("first_rejected_on"),
        )
    )
