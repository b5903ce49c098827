from __future__ import annotations

import math

from leadlink.operators import vocabulary
from leadlink.operators.plugins import with_plugins
from tests import brute_force
from tests.helpers import assert_same_rows, create_df, physical_plan

PAIRS_SCHEMA = (
    "left_row_id string, right_row_id string, left_name string, right_name string"
)


def make_pairs_df(spark, name_pairs: list[tuple]):
    return create_df(
        spark,
        [(str(i), "record", *pair[:2]) for i, pair in enumerate(name_pairs)],
        PAIRS_SCHEMA,
    )


def test_character_features_share_one_udf_pass_without_shuffle(spark):
    name_pairs = [
        ("blue fox", "fox blue bar"),
        ("ab ab cd", "dc ba x y z long"),
        ("ab ab cd", "cd ab e"),
        ("fox", "fox"),
    ]
    expected = [("fox", None, None, None), ("", "fox", 0.0, None)]
    for pair in name_pairs:
        reversed_names = (" ".join(reversed(name.split())) for name in pair)
        expected.append(
            (
                *pair,
                brute_force.jaro_winkler(*reversed_names),
                brute_force.weighted_ratio(*pair),
            )
        )
    features = ["jaro_winkler_name_reversed", "weighted_ratio_name"]
    features_df = with_plugins(make_pairs_df(spark, expected), features, lambda: None)
    plan = physical_plan(features_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert_same_rows(features_df.select("left_name", "right_name", *features), expected)


def test_names_are_deduplicated_before_vocabulary_lookup(spark, monkeypatch):
    weights_df = create_df(
        spark, [("blue", 2.0), ("fox", 3.0), (None, 4.0)], "token string, weight double"
    )
    expected = [
        ("Blue Fox", "fox fox den", 18 / math.sqrt(13 * 52)),
        ("Blue Fox", "Blue Fox", 1.0),
        ("Blue Fox", "den", 0.0),
        ("Blue Fox", "?", None),
        (None, "den", None),
    ] * 20
    lookup_inputs = []
    original_lookup = vocabulary.lookup
    monkeypatch.setattr(
        vocabulary,
        "lookup",
        lambda df, *args: lookup_inputs.append(df) or original_lookup(df, *args),
    )
    features_df = with_plugins(
        make_pairs_df(spark, expected), ["cosine_name"], lambda: weights_df
    )
    assert_same_rows(
        features_df.select("left_name", "right_name", "cosine_name"), expected
    )
    assert [df.count() for df in lookup_inputs if "token" in df.columns] == [5]
