"""Market settings: the lead sources and stop words configured for each market."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlink.operators.skew import broadcast_join_if_small
from leadlink.settings import CRM_SOURCE, LEFT, RIGHT, SIDES, validate_allowed_values

NameFilter = Sequence[str] | None


def matches_filter(column: Column | str, names: NameFilter) -> Column:
    """Build a predicate that checks whether the column is in ``names``. ``None`` matches any value."""
    if names is None:
        return F.lit(True)
    if isinstance(names, str):
        raise TypeError(f"expected a list of names, not the single text {names!r}")
    return (F.col(column) if isinstance(column, str) else column).isin(list(names))


def get_market_countries(settings: DataFrame, markets: Sequence[str]) -> list[str]:
    """Return the country codes of the given markets. Raises ``ValueError`` if a market has no settings."""
    market_countries = (
        settings.filter(matches_filter("global_entity_id", markets))
        .select("global_entity_id", "country_code")
        .distinct()
    )
    country_by_market = dict(market_countries.collect())
    if unknown := set(markets) - set(country_by_market):
        raise ValueError(f"unknown market: {', '.join(sorted(unknown))}")
    return sorted(set(country_by_market.values()) - {None})


def get_market_sources(
    settings: DataFrame,
    sides: Sequence[str] = SIDES,
    markets: NameFilter = None,
    lead_sources: NameFilter = None,
    right_source: str = CRM_SOURCE,
) -> DataFrame:
    """Explode the settings into one row per market, side and source. Duplicate settings produce duplicate rows.

    If ``right_source`` is a platform other than the CRM, it is excluded from the left-side sources.
    """
    validate_allowed_values("side", sides, SIDES)
    sources_by_side = F.create_map(
        F.lit(LEFT), F.col("lead_sources"), F.lit(RIGHT), F.array(F.lit(right_source))
    )
    return (
        settings.filter(matches_filter("global_entity_id", markets))
        .select("*", F.explode(sources_by_side).alias("side", "sources"))
        .select(
            "global_entity_id",
            F.col("country_code").alias("country_iso"),
            "prefer_ascii_name",
            "side",
            F.explode("sources").alias("lead_source"),
        )
        .filter(
            matches_filter("side", sides)
            & ((F.col("side") == RIGHT) | matches_filter("lead_source", lead_sources))
        )
        .filter(
            (F.col("side") == RIGHT)
            | (F.col("lead_source") != right_source)
            | F.lit(right_source == CRM_SOURCE)
        )
    )


def with_stop_words(df: DataFrame, settings: DataFrame) -> DataFrame:
    """Add the ``stop_words`` of each row's market; null for an unknown market."""
    return broadcast_join_if_small(
        df, settings.select("global_entity_id", "stop_words"), ["global_entity_id"]
    )
