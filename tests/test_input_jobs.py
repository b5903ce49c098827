"""Test the listing selection, preprocessing and location jobs against hand-computed results for `small_town`."""

from __future__ import annotations

import math
from datetime import date

from leadlink.plans import inputs, locations
from tests.helpers import assert_same_rows, shorten_row_ids
from tests.small_town import (
    LISTINGS,
    MARKET,
    account,
    lead,
    market,
    with_listing_ids,
    published,
    record,
)


def test_ascii_names_require_three_characters_and_city_coordinates_fall_back_independently(
    spark, town_with
):
    listings = with_listing_ids(
        lead(
            "a|b%",
            "x",
            0,
            restaurant_name_ascii="abc",
            restaurant_name_translated="spelled",
        ),
        lead(
            "debris",
            "x",
            0,
            restaurant_name_ascii="ab",
            restaurant_name_translated="spelled",
            city_lat=11.0,
        ),
    )
    accounts = [
        account("a|b%", legal_name__c="Ltd"),
        account("debris", global_entity_id="other", branch_type="Group"),
    ]
    data_dir = town_with(
        listings=listings,
        crm_accounts=accounts,
        markets=[market(prefer_ascii_name=True)] * 2,
    )
    columns = "row_id", "name_translated", "name_legal", "city_lat", "city_lng"
    expected = [
        (f"{MARKET}|p|maps|a%7Cb%25", "abc", "Ltd", 10.0, 20.0),
        (f"{MARKET}|p|maps|debris", "spelled", None, 11.0, 20.0),
    ]
    assert_same_rows(
        inputs.build_left_input(spark, data_dir).select(*columns), expected
    )


def test_delta_includes_leads_ever_published_with_null_grid_in_any_market(
    spark, town_with
):
    published_rows = [
        published("contested", "ACTIVE"),
        published("contested", None),
        published("contested", None),
        published("caller", None, global_entity_id="other"),
        published("refused", ""),
        published("has point", None, lead_source="rival_b"),
        published("no point", None, lead_provider="other"),
    ]
    leads_df = inputs.build_left_input_delta(
        spark, town_with(published_matches=published_rows)
    )
    assert_same_rows(shorten_row_ids(leads_df, "row_id"), [("contested",), ("caller",)])


def test_funnel_counts_listing_under_first_matching_exclusion_rule(spark, town_with):
    multi_rule_lead = lead(
        "hopeless", "x", None, isdeleted=True, is_correct_lat_long=False
    )
    funnel_df = inputs.input_funnel(
        spark, town_with(listings=with_listing_ids(*LISTINGS, multi_rule_lead))
    )
    single_hit_rules = (
        "dark_kitchen",
        "bad_coordinates",
        "rejected",
        "revenue_model",
        "corporate",
        "partner",
        "branch_type",
    )
    left_counts = {
        **dict.fromkeys(single_hit_rules, 1),
        "deleted": 2,
        "no_location": 2,
        "kept": 11,
    }
    right_rows = [(MARKET, "right", "kept", 13), (MARKET, "right", "branch_type", 1)]
    assert_same_rows(
        funnel_df,
        [(MARKET, "left", *rule_count) for rule_count in left_counts.items()]
        + right_rows,
    )


def test_blank_translations_fall_back_and_invalid_location_nulls_both_coordinates(
    spark, town_with
):
    listings = with_listing_ids(
        lead(
            "one",
            "Café Bar",
            0,
            restaurant_name_translated=" ",
            phone_number="+9 (99) 1",
        ),
        record(
            "TWO",
            "Straße",
            0,
            restaurant_name_translated="Robert Bar",
            phone_number="none",
            restaurant_lat=91.0,
        ),
    )
    preprocessed_df = inputs.preprocess_sides(
        spark, town_with(listings=listings, markets=[market(stop_words=["bar"])])
    )
    columns = (
        "side",
        "name",
        "name_stop",
        "name_stop_phonetic",
        "name_local_transliterated",
        "phone_number",
        "lat",
        "lng",
    )
    expected = [
        ("left", "café bar", "café", "café", "cafe bar", "9991", 10.0, 20.0),
        ("right", "robert bar", "robert", "R163", "strasse", None, None, None),
    ]
    assert_same_rows(preprocessed_df.select(*columns), expected)


def test_snapshot_uses_global_max_ingestion_date_and_keeps_duplicates(spark, town_with):
    place = {"neighborhood_name": "docks", "distance": -1.5}
    observations = [
        *[("contested", 2, place)] * 2,
        ("dark", 2, None),
        ("refused", 1, place),
        ("caller", 2, place),
    ]
    sightings = [
        {
            "rival_rest_id": lead_id,
            "ingestion_date": date(2024, 9, day),
            "place": location,
        }
        for lead_id, day, location in observations
    ]
    snapshot_df = locations.latest_snapshot(spark, town_with(rival_sightings=sightings))
    expected = [
        ("contested", "docks", -1.5),
        ("contested", "docks", -1.5),
        ("dark", None, None),
    ]
    assert_same_rows(
        snapshot_df.select("rival_rest_id", "neighborhood_name", "distance"), expected
    )


def test_hex_cell_neighbour_counts_include_records_within_two_rings(spark, town_with):
    def get_cell_coordinates(q: int) -> dict:
        return {
            "restaurant_lat": 0.0,
            "restaurant_long": math.degrees(2 * 0.53 * q / 6371),
        }

    records = [record(str(q), "x", None, **get_cell_coordinates(q)) for q in (0, 2, 3)]
    data_dir = town_with(
        listings=with_listing_ids(
            lead("one", "x", None, **get_cell_coordinates(0)), *records
        )
    )
    street_cells = [
        ("street", 0, 0, 1, 1, 2),
        ("street", 2, 0, 0, 1, 3),
        ("street", 3, 0, 0, 1, 2),
    ]
    expected = [*street_cells, ("city", 0, 0, 1, 3, 3)]
    assert_same_rows(
        locations.hex_cell_counts(spark, data_dir).drop("country_iso"), expected
    )
