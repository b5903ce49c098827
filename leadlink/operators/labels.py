"""Manual labels indicating whether the two sides of a pair are the same business."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlink.operators.pairs import PAIR_KEY
from leadlink.operators.ranking import first_per_group
from leadlink.operators.skew import broadcast_join_if_small


def _filter_valid_labels(labels: DataFrame) -> DataFrame:
    return labels.filter(F.col("match_label").isin(0, 1))


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return the full row of the latest valid label for each pair. No majority vote is applied."""
    return first_per_group(
        _filter_valid_labels(labels),
        PAIR_KEY,
        [F.desc_nulls_last("labelled_on"), F.desc("pair_id")],
    )


def get_confirmed_matches(labels: DataFrame) -> DataFrame:
    return get_latest_labels(labels).filter(F.col("match_label") == 1)


def summarize_labels(labels: DataFrame) -> DataFrame:
    """Return each pair's latest label (as in ``get_latest_labels``), its label count and whether its labels conflict."""
    return (
        _filter_valid_labels(labels)
        .groupBy(*PAIR_KEY)
        .agg(
            F.max(
                F.struct("labelled_on", "pair_id", "country_iso", "match_label")
            ).alias("latest"),
            F.count("*").alias("n_labels"),
            (F.min("match_label") != F.max("match_label")).alias("disputed"),
        )
        .select(
            *PAIR_KEY,
            *[
                f"latest.{name}"
                for name in ("pair_id", "country_iso", "match_label", "labelled_on")
            ],
            "n_labels",
            "disputed",
        )
    )


def training_pairs(
    labels: DataFrame, market_settings: DataFrame, pinned_versions: Mapping[str, str]
) -> DataFrame:
    """Filter labels to the markets' countries and add ``origin``, the prefix of the source table name.

    Origins listed in ``pinned_versions`` are restricted to the pinned dataset version.
    """
    countries = market_settings.select(
        F.substring_index("global_entity_id", "_", -1).alias("country_iso")
    )
    origin = F.substring_index(F.substring_index("source_table", ".", -1), "_", 1)
    filtered = broadcast_join_if_small(
        labels, countries, ["country_iso"], "left_semi"
    ).withColumn("origin", origin)
    for pinned_origin, version in pinned_versions.items():
        filtered = filtered.filter(
            (F.col("origin") != pinned_origin) | (F.col("model_version") == version)
        )
    return filtered
