"""Test the jobs that find and explain pairs against hand-computed results for `small_town`."""

from __future__ import annotations

from hashlib import md5
from itertools import product

from leadlink.plans import crm_index, names, prediction
from tests.helpers import assert_same_rows, shorten_row_ids
from tests.small_town import (
    match_prob_at,
    override_line,
    lead,
    with_listing_ids,
    published,
    record,
    row_id,
    score,
)

SAME_NAME_PAIRS = list(
    product(
        ["contested", "rival near", "rival far"],
        ["ACTIVE", "PAUSED", "PROSPECT", "STRAY"],
    )
)
EXPECTED_STAGE_BY_PAIR = {
    **dict.fromkeys(
        [
            *SAME_NAME_PAIRS,
            ("refused", "INSIDE"),
            ("half alike", "HALF"),
            ("caller", "SAME CITY"),
        ],
        "geo_geo",
    ),
    ("has point", "NO POINT"): "geo_non",
    ("no point", "IN TOWN"): "non_all",
}
PAIR_KEY = "left_row_id", "right_row_id"


def test_instant_match_returns_top_candidate_even_below_threshold(spark, town_with):
    requests = [
        override_line(line_id, "", "", km=km)
        for line_id, km in enumerate([0, 100.5, 50, None])
    ]
    with_candidates = [
        (0, 4, "STRAY", match_prob_at(0.1), 1),
        (1, 2, "INSIDE", match_prob_at(1.49), 0),
    ]
    without_candidates = [(line_id, 0, None, None, None) for line_id in (2, 3)]
    assert_same_rows(
        shorten_row_ids(
            crm_index.instant_match(spark, town_with(audit_lines=requests))
        ),
        with_candidates + without_candidates,
    )


def test_duplicate_pairs_are_canonically_ordered_and_not_transitive(spark, town_with):
    same_name_records = [
        record(grid, "Alpha", km) for grid, km in [("C", 0), ("B", 0.9), ("A", 1.7)]
    ]
    duplicates_df = prediction.crm_duplicates(
        spark,
        town_with(
            listings=with_listing_ids(*same_name_records, record("D", "Zulu", 0.1))
        ),
    )
    assert_same_rows(
        shorten_row_ids(duplicates_df),
        [("A", "B", 0.8, match_prob_at(0.8)), ("B", "C", 0.9, match_prob_at(0.9))],
    )


def test_chain_match_requires_three_branches_and_a_shared_token(spark, town_with):
    branches = [
        record(str(i), name, 0)
        for i, name in enumerate(["Golf Grill"] * 3 + ["Hotel Bar"] * 2)
    ]
    name_by_lead_id = {
        "never published": "Golf Grill North",
        "no point": "Golf Gril",
        "contested": "Golf Grill",
        "two typos": "Golfs Grills",
        "small chain": "Hotel Bar",
    }
    leads = [lead(lead_id, name, 900) for lead_id, name in name_by_lead_id.items()]
    matches_df = names.chain_match(
        spark, town_with(listings=with_listing_ids(*branches, *leads))
    )
    assert_same_rows(
        shorten_row_ids(matches_df),
        [("never published", "golf grill", 3, 1.0), ("no point", "golf grill", 3, 0.9)],
    )
