from __future__ import annotations

from leadlink.operators.features import build_feature_rows
from leadlink.sources import outputs
from tests import brute_force
from tests.helpers import assert_same_rows, create_df, physical_plan


def test_features_are_computed_without_shuffle(spark):
    name_pairs = [
        ("martha", "marhta"),
        ("martha", "marhta"),
        ("fox", "fox"),
        ("", "fox"),
        ("", ""),
        (None, "fox"),
    ]
    candidates = [
        {"left_name": left, "right_name": right} for left, right in name_pairs
    ]
    features_df = build_feature_rows(
        create_df(spark, candidates, outputs.CANDIDATES.schema)
    )
    assert "Exchange" not in physical_plan(features_df)
    assert_same_rows(
        features_df.select("jaro_winkler_name"),
        [(brute_force.jaro_winkler(*pair),) for pair in name_pairs],
    )
