from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from leadlink.functions import row_ids, text, transliteration
from leadlink.functions.sql import register_sql_functions
from leadlink.plans.inputs import shard_assignment
from leadlink.plans.text import romanize_hangul
from tests import brute_force
from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.helpers import create_df, to_tuples, tables_like


def apply_to_values(spark, function, values) -> list:
    return [
        row[0]
        for row in create_df(spark, zip(values), "value string")
        .select(function(F.col("value")))
        .collect()
    ]


def test_normalize_follows_unicode_and_is_idempotent(spark):
    expected = [brute_force.normalize(value) for value in EDGE_CASE_TEXTS]
    assert apply_to_values(spark, text.normalize, EDGE_CASE_TEXTS) == expected
    assert apply_to_values(spark, text.normalize, expected) == expected


def test_stop_word_removal_preserves_token_order_and_duplicates(spark):
    cases = [
        ("b cafe a b cafes", ["cafe", None]),
        ("cafe", ["cafe"]),
        ("cafe bar", ["cafe bar"]),
        ("x", None),
        (None, []),
    ]
    result = create_df(spark, cases, "name string, stop array<string>").select(
        text.without_stop_words("name", "stop")
    )
    assert to_tuples(result) == [
        ("b a b cafes",),
        (None,),
        ("cafe bar",),
        ("x",),
        (None,),
    ]


def test_soundex_encodes_only_ascii_alphabetic_tokens(spark):
    words = ["ashcraft tymczak pfister honeyman lee", "café 24h 맛"]
    assert apply_to_values(spark, text.phonetic, words) == [
        "A261 T522 P236 H555 L000",
        "café 24h 맛",
    ]


def test_address_tokens_are_removed_from_names(spark):
    cases = {
        ("Mavo (Tirel)", "4 Oru Road, Tirel"): ("Mavo ()", 1),
        ("Grüne Grü  tirel Grü", "Grü 1, Tirel"): ("Grüne tirel", 2),
        ("a.b", ".* (["): ("a.b", 0),
        ("Tirel", "Tirel"): ("", 1),
        (" x\ty ", None): ("x y", 0),
        (None, "Tirel"): (None, 0),
    }
    cleaned_df = create_df(spark, cases, "name string, address string").select(
        text.clean_name("name", "address")
    )
    assert [tuple(row[0]) for row in cleaned_df.collect()] == list(cases.values())


def test_composed_and_decomposed_accents_fold_identically(spark):
    letters = [chr(code) for code in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00))]
    decomposed = [unicodedata.normalize("NFD", letter) for letter in letters]
    folded = apply_to_values(spark, transliteration.fold_accents, letters)
    assert folded == apply_to_values(spark, transliteration.fold_accents, decomposed)
    transliterated = apply_to_values(
        spark, transliteration.transliterate, ["straße ǽ œøđðłıþ bếm й 한글"]
    )
    assert transliterated == ["strasse ae oeoddlith bem й hangeul"]


def test_case_fold_matches_python_casefold(spark):
    cased = [
        letter
        for letter in map(chr, range(0x20000))
        if letter.casefold() != letter or letter.lower() != letter
    ]
    assert apply_to_values(spark, transliteration.case_fold, cased) == [
        letter.casefold() for letter in cased
    ]


def test_hangul_romanization_matches_unicode_names_except_final_consonant(spark):
    syllables = [chr(code) for code in range(0xAC00, 0xD7A4)]
    finals = ["", *"k k k n n n t l k m l l l p l m p p t t ng t t k t p t".split()]
    names = [
        unicodedata.name(open_syllable).split()[-1].lower()
        for open_syllable in syllables[::28]
    ]
    # Unicode names predate the Revised Romanization and romanize six of the letters differently.
    for legacy, revised in {
        "gg": "kk",
        "dd": "tt",
        "bb": "pp",
        "c": "ch",
        "weo": "wo",
        "yi": "ui",
    }.items():
        names = [name.replace(legacy, revised) for name in names]
    expected = [name + final for name in names for final in finals]
    assert apply_to_values(spark, transliteration.spell_hangul, syllables) == expected


def test_only_korean_names_are_romanized(spark, awkward_dir, tmp_path):
    names = [" 맛있는 Grill ß ", "Grill", "ㄱ", "닭, ㄱ!", None]
    listings = [
        {"listing_id": i, "restaurant_name": name} for i, name in enumerate(names)
    ]
    result = romanize_hangul(
        spark, tables_like(awkward_dir, tmp_path, listings=listings * 2)
    )
    assert sorted(to_tuples(result)) == [(0, "matitneun grill ss"), (3, "dak, ㄱ!")]


def test_row_id_packing_round_trips(spark):
    fragments = ["", "|", "%", "%7C", "%25", "%257C", "a|b|c", "é\n"]
    fields = [(a, b, b + a, a + b) for a in fragments for b in fragments]
    fields_df = create_df(
        spark,
        [*fields, ("a", None, "c", "d")],
        "a string, b string, c string, d string",
    )
    unpacked_df = fields_df.select(row_ids.pack(*"abcd").alias("row_id")).select(
        *row_ids.unpack_fields("row_id")
    )
    assert to_tuples(unpacked_df) == [*fields, (None,) * 4]


def test_row_ids_can_be_used_in_sql(spark):
    register_sql_functions(spark)
    result = spark.sql(
        """SELECT id, lead_source_of(id), lead_id_of(id), lead_id_of('a|b')
        FROM (SELECT pack_row_id('M', 'p', 'maps', :lead) AS id)""",
        args={"lead": "5%|x"},
    )
    assert to_tuples(result) == [("M|p|maps|5%25%7Cx", "maps", "5%|x", None)]


def test_shards_are_balanced_and_can_be_selected_individually(spark, medium_dir):
    assignments = shard_assignment(spark, medium_dir).collect()
    for shard in range(3):
        assert (
            abs(sum(row.shard == shard for row in assignments) - len(assignments) / 3)
            <= 3 * len(assignments) ** 0.5
        )
    assert set(shard_assignment(spark, medium_dir, shard=2).collect()) == {
        row for row in assignments if row.shard == 2
    }


@pytest.mark.parametrize("options", [{"shard": 3}, {"shard": -1}, {"shards": 0}])
def test_rejects_invalid_shard_options(spark, awkward_dir, options):
    with pytest.raises(ValueError, match="shard"):
        shard_assignment(spark, awkward_dir, **options)
