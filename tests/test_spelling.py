"""Tests for ASCII transliteration. The names used here are synthetic."""

from __future__ import annotations

import re
from statistics import median

from leadlink.operators.spelling import with_ascii_spelling
from leadlink.plans.text import transliterate_all_scripts
from tests.helpers import assert_same_rows, create_df, physical_plan, read_arrow_table

SPELLINGS = {
    "Café Straße №5": "cafe strasse 5",
    "Café  STRASSE": "cafe strasse",
    "Чайная «Щука»": "chajnaya shchuka",
    "Ταβέρνα": "taberna",
    "مطعم ٣": "mtm 3",
    "北京bar 饭店": "bei jing bar fan dian",
    "서울 식당": "seoul sigdang",
    "すし": "sushi",
    "Ｓｕｓｈｉ 😀": "sushi",
    "да " * 5_000: " ".join(["da"] * 5_000),
    "😀 ъ": None,
    "": None,
    None: None,
}


def test_transliterates_multiple_scripts_without_python_udfs(spark):
    transliterated_df = with_ascii_spelling(
        create_df(spark, zip(SPELLINGS), "name string"), "name", "plain"
    )
    assert_same_rows(transliterated_df, SPELLINGS.items())
    assert "Python" not in physical_plan(transliterated_df)


def test_handles_empty_and_ascii_only_input(spark):
    for rows in ([], [("Plain Name!", "plain name")]):
        names_df = create_df(spark, rows, "name string, plain string")
        assert_same_rows(with_ascii_spelling(names_df, "name", "plain"), rows)


def test_all_listings_are_transliterated_and_cyrillic_names_resemble_translations(
    spark, medium_dir
):
    names_by_id = {
        row["listing_id"]: row["restaurant_name"]
        for row in read_arrow_table(medium_dir, "listings").to_pylist()
    }
    result_rows = transliterate_all_scripts(spark, medium_dir).collect()
    assert sorted(row.listing_id for row in result_rows) == sorted(names_by_id)
    assert all(
        re.fullmatch("[a-z0-9]+( [a-z0-9]+)*", row.name_ascii)
        for row in result_rows
        if row.name_ascii is not None
    )
    cyrillic_scores = [
        row.translation_score
        for row in result_rows
        if re.search("[а-я]", names_by_id[row.listing_id] or "")
    ]
    assert median(score for score in cyrillic_scores if score is not None) > 0.6
