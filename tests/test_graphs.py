from __future__ import annotations

import random

from leadlink.operators.assignment import assign_one_to_one
from leadlink.plans.publishing import match_clusters, one_to_one_assignment
from leadlink.plans.publishing_sql import CURRENT_SCORES, POSTPROCESS_WORKING
from tests import brute_force
from tests.helpers import assert_same_rows, create_df

ACCEPTED_SCHEMA = "left_row_id string, right_row_id string, lead_source string, match_priority int, confidence double"


def test_match_clusters_equal_brute_force_connected_components(
    spark, awkward_dir, duck
):
    edges = duck.sql(
        f"SELECT left_row_id, right_row_id FROM ({CURRENT_SCORES}) WHERE predicted_label = 1"
    ).fetchall()
    assert_same_rows(
        match_clusters(spark, awkward_dir), brute_force.connected_components(edges)
    )


def test_one_to_one_assignment_matches_brute_force(spark, awkward_dir, duck):
    result_df = one_to_one_assignment(spark, awkward_dir)
    accepted_pairs = duck.sql(POSTPROCESS_WORKING).select(*result_df.columns).fetchall()
    assert_same_rows(result_df, brute_force.greedy_assignment(accepted_pairs))


def test_pairs_without_long_chains_are_assigned_without_python_fallback(
    spark, monkeypatch
):
    monkeypatch.delattr("leadlink.operators.assignment._walk_range")
    pairs = [
        (f"lead{i}", record, "maps", 1, 0.9)
        for i in range(50)
        for record in ("any", f"own{i}")
    ]
    assert_same_rows(
        assign_one_to_one(create_df(spark, pairs, ACCEPTED_SCHEMA)),
        brute_force.greedy_assignment(pairs),
    )


def test_conflict_chain_spanning_multiple_ranges_matches_brute_force(spark):
    rng = random.Random(2)
    chain = [
        (f"lead{(i + 1) // 2}", f"record{i // 2}", "maps", 1, 1 - i / 1000)
        for i in range(600)
    ]
    conflicting_pairs = {
        (f"l{rng.randrange(60)}", f"r{rng.randrange(20)}") for _ in range(300)
    }
    pairs = chain + [
        (lead, record, lead[-1], rng.randint(1, 2), rng.choice([0.6, 0.9]))
        for lead, record in sorted(conflicting_pairs)
    ]
    assigned_df = assign_one_to_one(
        create_df(spark, pairs, ACCEPTED_SCHEMA), min_range=200
    )
    assert_same_rows(assigned_df, brute_force.greedy_assignment(pairs))
