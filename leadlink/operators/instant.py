"""Match ad-hoc requests against the CRM records near each submitted business."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlink.functions.columns import first_matching_case
from leadlink.functions.geo import Point, SearchGrid, is_valid
from leadlink.operators import pairs
from leadlink.operators.features import with_features
from leadlink.operators.preprocess import prepare_columns
from leadlink.operators.scoring import with_match_prob
from leadlink.operators.skew import broadcast_join_if_small
from leadlink.operators.spatial import radius_join
from leadlink.session import materialize_with_metrics
from leadlink.settings import DEFAULT_RULES, LEFT, RIGHT

REQUEST_SCHEMA = """
    line_id bigint, global_entity_id string, vendor_name string, address string, phone string,
    latitude double, longitude double"""
RESPONSE_COLUMNS = ("n_compared", "right_row_id", "match_prob", "predicted_label")
# Areas are search grid cells about 120 km wide (fewer than 40,000 globally). Stored indexes depend on these values.
MAX_RADIUS_KM, _RADII_PER_AREA = 20.0, 6
# A region is a block of areas. There are at most 126 globally, which bounds the index partitions per market.
_BANDS_PER_REGION, _COLUMNS_PER_REGION = 32, 16
_AREA_IDS_PER_BAND = 1000


@cache
def _band_and_column(
    point: str = "", km_north: float = 0, km_east: float = 0
) -> tuple[Column, Column]:
    grid, (lat, lng) = SearchGrid(
        F.lit(MAX_RADIUS_KM), _RADII_PER_AREA
    ), Point.prefixed(point)
    band = grid.band(lat, km_north / MAX_RADIUS_KM)
    return band, grid.column(lng, grid.column_count(band), km_east / MAX_RADIUS_KM)


def get_area_key(point: str = "", km_north: float = 0, km_east: float = 0) -> Column:
    """Build the market and area key for the coordinate columns prefixed by ``point``, with an optional offset.

    The key contains only the market if the coordinates are null.
    """
    return F.concat_ws(
        "_", "global_entity_id", *_band_and_column(point, km_north, km_east)
    )


def region_of() -> Column:
    """Build the market and region key for a prepared row, or just the market if its coordinates are null."""
    band, column = _band_and_column()
    region_coords = F.floor(band / _BANDS_PER_REGION), F.floor(
        column / _COLUMNS_PER_REGION
    )
    return F.concat_ws("_", "global_entity_id", *region_coords)


def build_index_rows(prepared: DataFrame) -> DataFrame:
    """Add the integer ``area`` ID to prepared rows. It is null for rows without coordinates."""
    band, column = _band_and_column()
    return prepared.withColumn("area", (band * _AREA_IDS_PER_BAND + column).cast("int"))


def indexed_in(
    rows_in: Callable[[Iterable[str]], DataFrame], areas: Iterable[str]
) -> DataFrame:
    """Read the index records covering the given ``get_area_key`` keys. ``rows_in`` reads the index by ``region_of`` keys."""
    parsed_areas = [
        (market, int(band), int(column))
        for market, band, column in (area.rsplit("_", 2) for area in areas)
    ]
    regions = {
        f"{market}_{band // _BANDS_PER_REGION}_{column // _COLUMNS_PER_REGION}"
        for market, band, column in parsed_areas
    }
    area_ids = sorted(
        {band * _AREA_IDS_PER_BAND + column for _, band, column in parsed_areas}
    )
    # Use a SQL string to pass the whole list to Spark in a single call.
    return (
        rows_in(regions)
        .filter(f"area IN ({', '.join(map(str, area_ids)) or 'NULL'})")
        .drop("area")
    )


def filter_by_areas(df: DataFrame, areas: Iterable[str]) -> DataFrame:
    """Keep the input or prepared rows that have valid coordinates and a ``get_area_key`` value in ``areas``."""
    return df.filter(
        F.when(is_valid(Point.prefixed()), get_area_key().isin(sorted(areas)))
    )


def _build_profiled_side(prepared: DataFrame, side: str) -> DataFrame:
    projected = prepared.selectExpr(
        "row_id", "global_entity_id", "country_iso", *pairs.COMPARED_COLUMNS
    )
    return pairs.with_street_profile(
        pairs.with_name_profiles(pairs.as_side(projected, side), side), side
    )


def match_requests(
    requests: DataFrame,
    load_records: Callable[[Iterable[str]], DataFrame],
    market_settings: DataFrame,
    models: DataFrame,
    radius_km: float = DEFAULT_RULES.near_km,
) -> DataFrame:
    """Add ``RESPONSE_COLUMNS`` to each request, describing the highest-scoring CRM record within the radius.

    ``requests`` must follow ``REQUEST_SCHEMA`` and is scanned twice. ``load_records`` returns the
    prepared CRM records for a set of ``get_area_key`` keys. No name similarity filter is applied, and
    the best record is returned even if the model predicts a non-match.
    """
    if radius_km > MAX_RADIUS_KM:
        raise ValueError(f"the radius cannot exceed {MAX_RADIUS_KM} km")
    settings = market_settings.select(
        "global_entity_id", F.col("country_code").alias("country_iso"), "stop_words"
    )
    input_rows = requests.selectExpr(
        "line_id AS row_id",
        "global_entity_id",
        "vendor_name AS name",
        "address AS street",
        "phone AS phone_number",
        "latitude AS lat",
        "longitude AS lng",
    )
    prepared = prepare_columns(
        broadcast_join_if_small(input_rows, settings, ["global_entity_id"], "inner")
    )
    corner_keys = [
        get_area_key("left_", north, east)
        for north in (-radius_km, radius_km)
        for east in (-radius_km, radius_km)
    ]
    leads = _build_profiled_side(prepared.filter(F.isnotnull("lat")), LEFT).withColumn(
        "areas", F.array(*corner_keys)
    )
    leads, areas_json = materialize_with_metrics(
        leads, "requests", F.to_json(F.collect_set("areas"))
    )
    area_records = _build_profiled_side(
        load_records(set().union(*json.loads(areas_json or "[]"))), RIGHT
    )
    nearby_pairs = radius_join(leads, area_records, ["global_entity_id"], radius_km)
    candidates = pairs.with_similarities(
        nearby_pairs, profiled=True, streets_profiled=True
    )
    ranking_struct = F.struct(
        (-F.col("match_prob")).alias("doubt"), *RESPONSE_COLUMNS[1:]
    )
    responses = (
        with_match_prob(with_features(candidates), models)
        .groupBy(F.col("left_row_id").alias("line_id"))
        .agg(F.count("*").alias("n_compared"), F.min(ranking_struct).alias("best"))
        .select("line_id", "n_compared", "best.*")
        .drop("doubt")
    )
    return requests.join(responses, "line_id", "left").fillna({"n_compared": 0})


def diff_records(
    before: DataFrame, after: DataFrame, responses: DataFrame
) -> DataFrame:
    """Diff two snapshots of prepared CRM records, returning each record's change type and count in ``responses``."""
    join_keys = ["row_id", "global_entity_id"]
    record = F.struct(*after.columns)
    old = before.select(*join_keys, record.alias("old"))
    new = after.select(*join_keys, record.alias("new"))
    response_counts = responses.groupBy(F.col("right_row_id").alias("row_id")).agg(
        F.count("*").alias("n_answers")
    )
    change_conditions = {
        "added": F.isnull("old"),
        "removed": F.isnull("new"),
        "changed": F.col("old") != F.col("new"),
    }
    return (
        old.join(new, join_keys, "full")
        .join(response_counts, "row_id", "left")
        .select(
            *join_keys,
            first_matching_case(change_conditions, otherwise="same").alias(
                "change_kind"
            ),
            *("new.name", "new.phone_number", "new.lat", "new.lng"),
            F.coalesce("n_answers", F.lit(0)).alias("n_answers"),
        )
    )
