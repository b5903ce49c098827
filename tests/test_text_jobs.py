"""Test the name, number and ID jobs against hand-computed results. All data is synthetic."""

from __future__ import annotations

import math
from datetime import date

import pytest

from leadlink.plans import names, profiling, similarity, text
from tests.helpers import assert_same_rows
from tests.small_town import (
    MARKET,
    labelled_pair,
    lead,
    market,
    with_listing_ids,
    score,
)

NAME_COLUMNS = "left_name", "right_name"


def listed(*name_address_pairs: tuple, **overrides) -> list[dict]:
    return [
        lead(str(i), name, 0, restaurant_address=address, **overrides)
        for i, (name, address) in enumerate(name_address_pairs)
    ]


def named(*restaurant_names: str | None) -> list[dict]:
    return with_listing_ids(
        *(lead(str(i), name, 0) for i, name in enumerate(restaurant_names))
    )


def make_labelled_pairs(columns: tuple[str, ...], cases) -> list[dict]:
    return [
        labelled_pair(i, str(i), "G", **dict(zip(columns, values, strict=True)))
        for i, values in enumerate(cases)
    ]


def with_pair_ids(results) -> list[tuple]:
    return [(i, *result) for i, result in enumerate(results)]


def test_stop_word_removal_is_per_market_and_matches_whole_tokens(spark, town_with):
    known_market_rows = listed(
        ("  Café--CAFE  No.5! ", "1 Main St"),
        ("Cafe", "?!"),
        ("cafes x x", None),
        global_entity_id=MARKET,
    )
    unknown_market_rows = listed(("Cafe", None), global_entity_id="unknown")
    data_dir = town_with(
        listings=with_listing_ids(*known_market_rows, *unknown_market_rows),
        markets=[market(stop_words=["cafe", None, "st"])],
    )
    expected = [
        ("café cafe no 5", "1 main st", "café no 5", "1 main"),
        ("cafe", None, None, None),
        ("cafes x x", None, "cafes x x", None),
        ("cafe", None, "cafe", None),
    ]
    assert_same_rows(text.normalize_names(spark, data_dir), with_pair_ids(expected))


def test_phonetic_codes_encode_only_ascii_alphabetic_tokens(spark, town_with):
    cases = {
        "Ashcraft Tymczak Pfister": "A261 T522 P236",
        "Lee café no5": "L000 café no5",
        None: None,
    }
    encoded_df = text.phonetic_codes(spark, town_with(listings=named(*cases)))
    assert_same_rows(
        encoded_df, with_pair_ids((code, "1 M500 S300") for code in cases.values())
    )


def test_address_removal_is_case_sensitive_and_matches_whole_tokens(spark, town_with):
    cases = {
        ("Mavo (Tirel)", "4 Oru Road, Tirel"): ("Mavo ()", 1),
        ("Oru oru  Orus Oru", "Oru"): ("oru Orus", 2),
        ("Oru", "Oru"): ("", 1),
        ("a.b", ".*"): ("a.b", 0),
        (None, "Oru"): (None, 0),
    }
    assert_same_rows(
        text.clean_names(spark, town_with(listings=with_listing_ids(*listed(*cases)))),
        with_pair_ids(cases.values()),
    )


def test_transliteration_folds_latin_letters_and_preserves_other_scripts(
    spark, town_with
):
    cases = {
        "Crème Straße": ("creme strasse", True),
        "Cre\u0300me Łódź": ("creme lodz", True),
        "Ærø Дом": ("aero дом", False),
        "!": (None, None),
    }
    assert_same_rows(
        text.transliterate_names(spark, town_with(listings=named(*cases))),
        with_pair_ids(cases.values()),
    )


def test_token_set_similarity_ignores_order_and_duplicates_but_not_case(
    spark, town_with
):
    cases = {
        ("b a a", "a b c"): 1.0,
        ("a bc", "bd\u00a0a"): 0.75,
        ("A", "a"): 0.0,
        (" ", "a"): 0.0,
        (None, "a"): None,
    }
    scored_df = similarity.token_set_similarity(
        spark, town_with(labelled_pairs=make_labelled_pairs(NAME_COLUMNS, cases))
    )
    assert_same_rows(
        scored_df, with_pair_ids((value, None, None) for value in cases.values())
    )


JARO_WINKLER = {
    ("MARTHA", "MARHTA"): (17.3 / 18, 17.3 / 18),
    ("x abc", "y abc"): (13 / 15, 13.8 / 15),
    ("abcd", "abxy"): (2 / 3, 2 / 3),
    ("", ""): (1.0, 1.0),
    ("a", None): (None, None),
}
EDIT_DISTANCE_CASES = {
    ("kitten", "sitting"): (3, 3 / 7, 4 / 7),
    ("ab", "ba"): (2, 1.0, 0.0),
    ("a🍕", "a"): (1, 0.5, 0.5),
    ("", ""): (0, 0.0, 1.0),
    (None, "a"): (None, None, None),
}
REGISTRATION_OVERLAP_CASES = {
    ("1;2;2;;3", "3;2;"): (2, True),
    ("1; 2", "2"): (0, False),
    ("01", "1"): (0, False),
    (" ;", " ;"): (0, False),
    (None, None): (0, False),
}
DISTANCE_CASES = {
    (0.0, 179.5, 0.0, -179.5): (6371 * math.pi / 180, "geo_geo"),
    (0.0, 0.0, 0.0, 180.0): (6371 * math.pi, "geo_geo"),
    (90.0, 180.0, 90.0, 0.0): (0.0, "geo_geo"),
    (0.0, 0.0, 91.0, 0.0): (None, "geo_non"),
    (math.nan, 0.0, None, None): (None, "non_all"),
}


@pytest.mark.parametrize(
    ("job", "columns", "cases"),
    [
        (similarity.jaro_winkler_scores, NAME_COLUMNS, JARO_WINKLER),
        (similarity.edit_distances, NAME_COLUMNS, EDIT_DISTANCE_CASES),
        (
            similarity.registration_overlap,
            ("left_registration_number", "right_registration_number"),
            REGISTRATION_OVERLAP_CASES,
        ),
        (
            similarity.pair_distances,
            ("left_lat", "left_lng", "right_lat", "right_lng"),
            DISTANCE_CASES,
        ),
    ],
)
def test_pairwise_metrics(spark, town_with, job, columns, cases):
    assert_same_rows(
        job(spark, town_with(labelled_pairs=make_labelled_pairs(columns, cases))),
        with_pair_ids(cases.values()),
    )


def test_idf_weights_rare_tokens_higher_and_unseen_tokens_highest(spark, town_with):
    rare_idf = math.log(3 / 2) + 1
    unseen_idf = math.log(3) + 1
    cases = {
        ("A b", "b a"): (1.0, 2),
        ("a a b", "a z"): (2 / math.hypot(2, rare_idf) / math.hypot(1, unseen_idf), 1),
        ("a", "b"): (0.0, 0),
        ("?", "a"): (None, 0),
    }
    data_dir = town_with(
        listings=named("a b", "a a", "?"),
        labelled_pairs=make_labelled_pairs(NAME_COLUMNS, cases),
    )
    assert_same_rows(
        names.name_vector_similarity(spark, data_dir), with_pair_ids(cases.values())
    )


def test_stop_word_mining_counts_tokens_once_per_lead_and_breaks_ties_alphabetically(
    spark, town_with
):
    data_dir = town_with(
        listings=named("z c", "Z z b", "?"), markets=[market(stop_words=["b"])]
    )
    expected = [("XA", "z", 1, 2, 1.0, False), ("XA", "b", 2, 1, 0.5, True)]
    assert_same_rows(names.stop_word_mining(spark, data_dir, per_country=2), expected)


def test_evidence_url_list_counts_every_occurrence(spark, town_with):
    early, late = date(2024, 1, 1), date(2024, 2, 1)
    rows = [
        ("1", late, "u\u00a0u  U"),
        ("1", early, "u"),
        ("2", None, "v"),
        (None, early, "w"),
        ("3", early, " "),
    ]
    rejected = [
        {"lead_id": lead_id, "rejected_on": day, "evidence_urls": urls}
        for lead_id, day, urls in rows
    ]
    expected = [("1", "u", 3, early), ("1", "U", 1, late), ("2", "v", 1, None)]
    assert_same_rows(
        profiling.evidence_url_list(spark, town_with(rejected_leads=rejected)), expected
    )


def test_profile_filled_count_includes_blanks_and_excludes_nulls(spark, town_with):
    profile = profiling.profile_listings(
        spark, town_with(listings=named("x", " ", "", None))
    ).collect()
    counts = {
        row.column_name: (row.n_rows, row.n_filled, row.n_blank, row.filled_share)
        for row in profile
    }
    assert len(profile) == 27
    assert (counts["restaurant_name"], counts["city_lat"]) == (
        (4, 3, 2, 0.75),
        (4, 0, 0, 0.0),
    )
