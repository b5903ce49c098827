from __future__ import annotations

import random
from itertools import product

from leadlink.operators import pairs
from leadlink.session import materialize
from tests import brute_force
from tests.helpers import assert_same_rows, create_df, physical_plan


def test_street_score_matches_brute_force_without_regex_or_lambdas(spark):
    rng = random.Random(1)
    words = ["1", "12", "elm", "elms", "lane", "é", "국수", "𠀋a"]
    streets = [None, "", " ", "elm  lane ", "elm" * 100]
    streets += [" ".join(rng.choices(words, k=rng.randint(1, 5))) for _ in range(40)]
    street_pairs = list(product(streets, streets))
    pairs_df = materialize(
        create_df(
            spark, street_pairs, "left_street_stop string, right_street_stop string"
        ),
        "streets",
    )
    scored_df = pairs_df.withColumn("score", pairs.street_score())
    assert_same_rows(
        scored_df,
        [(*pair, brute_force.token_set_score(*pair)) for pair in street_pairs],
        tolerance=0,
    )
    assert "lambda" not in physical_plan(scored_df) and "regexp" not in physical_plan(
        scored_df
    )
