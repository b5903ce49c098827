"""Test the reports on scores, labels and claimed matches against hand-computed results for `small_town`."""

from __future__ import annotations

import json
import math

import pytest

from leadlink.plans import audits, evaluation, publishing
from tests.helpers import assert_same_rows, shorten_row_ids
from tests.small_town import (
    MARKET,
    TABLES,
    match_prob_at,
    override_line,
    labelled_pair,
    lead,
    with_listing_ids,
    published,
    record,
    score,
)


@pytest.fixture
def judged(town_with) -> str:
    """Return a data directory with 3 true positives, 1 false positive, 2 false negatives and 4 true negatives."""
    cases = list(
        enumerate(
            [(1, 0.9, 1)] * 3 + [(1, 0.6, 0)] + [(0, 0.7, 1)] * 2 + [(0, 0.9, 0)] * 4
        )
    )
    scores = [
        score(i, str(i), "G", predicted_label, prob)
        for i, (predicted_label, prob, _) in cases
    ]
    labels = [
        labelled_pair(i, str(i), "G", true_label) for i, (*_, true_label) in cases
    ]
    return town_with(
        pair_scores=[*scores, *scores, score(99, "unjudged", "G", 1, 0.9)],
        labelled_pairs=labels,
    )


def test_current_scores_keeps_latest_valid_score_and_breaks_ties_by_highest_id(
    spark, town_with
):
    scores = [
        score(1, "a", "G", 1, 0.9, day=2),
        score(2, "a", "G", 0, 0.75, day=2),
        score(3, "a", "G", 1, 0.6),
        score(4, "a", "G", 1, 1.5, day=3),
        score(5, "a", "G", 2, 0.5, day=3),
        score(6, "b", "G", 1, math.nan),
        score(7, "c", "G", 1, 0.0),
        score(7, "c", "G", 1, 0.0),
    ]
    current_df = publishing.current_scores(spark, town_with(pair_scores=scores))
    assert_same_rows(current_df.select("score_id", "match_prob"), [(2, 0.25), (7, 0.0)])


def test_best_lead_per_account_need_not_be_mutual(spark, town_with):
    predictions = [
        ("a", "ACTIVE", 1, 0.6),
        ("b", "PAUSED", 1, 0.9),
        ("a", "PAUSED", 1, 0.9),
        ("c", "PAUSED", 0, 1.0),
    ]
    scores = [
        score(score_id, *prediction) for score_id, prediction in enumerate(predictions)
    ]
    best_leads_df = publishing.best_lead_per_account(
        spark, town_with(pair_scores=scores)
    )
    expected = [("ACTIVE", "a", 0.6, True, 1), ("PAUSED", "a", 0.9, False, 2)]
    assert_same_rows(
        shorten_row_ids(
            best_leads_df,
            "sf_grid_id",
            "left_row_id",
            "confidence",
            "is_mutual",
            "n_leads",
        ),
        expected,
    )


def test_working_counts_include_only_currently_accepted_pairs(spark, town):
    assert_same_rows(
        publishing.working_counts(spark, town), [(MARKET, "maps", 5, 2, 5, 1)]
    )


def test_match_counts_treat_empty_grid_as_match_and_ignore_null_lead_ids(
    spark, town_with
):
    rows = [
        published(*row)
        for row in [
            ("a", "G"),
            ("a", "G"),
            ("a", None),
            ("b", None),
            ("c", ""),
            (None, "H"),
        ]
    ]
    data_dir = town_with(
        published_matches=[*rows, published(None, None, lead_source="other")]
    )
    expected = [
        (MARKET, "maps", 5, 4, 3, 2, 3, 2 / 3),
        (MARKET, "other", 0, 0, 0, 0, 0, None),
    ]
    assert_same_rows(publishing.match_counts(spark, data_dir), expected)


def test_metrics_count_each_labelled_pair_once(spark, judged):
    expected = {
        "n_pairs": 10.0,
        "positive_share": 0.5,
        "precision": 0.75,
        "recall": 0.6,
        "fnr": 0.4,
        "fpr": 0.2,
        "f1_score": 6 / 9,
        "f0_5_score": 15 / 21,
    }
    metrics_df = evaluation.classification_metrics(spark, judged)
    assert_same_rows(metrics_df.select("metric", "metric_value"), expected.items())


def test_probability_equal_to_threshold_is_positive_despite_rounding(spark, judged):
    outcomes = (
        [(5, 5, 0, 0, 0.5)] * 2
        + [(5, 1, 0, 4, 5 / 6)] * 4
        + [(3, 1, 2, 4, 0.75)] * 6
        + [(3, 0, 2, 5, 1.0)] * 6
    )
    expected = [
        (5 * step, *outcome)
        for step, outcome in enumerate([*outcomes, (0, 0, 5, 5, None)], 1)
    ]
    sweep_df = evaluation.threshold_sweep(spark, judged)
    assert_same_rows(
        sweep_df.select("threshold_pct", "tp", "fp", "fn", "tn", "precision_score"),
        expected,
    )


def test_version_diff_compares_only_pairs_scored_by_both_versions(spark, town_with):
    old_scores = [
        score(1, "a", "G", 0, 0.8),
        score(2, "b", "G", 1, 0.6),
        score(3, "c", "G", 1, 0.9),
    ]
    new_scores = [
        row | {"model_version": "5"}
        for row in (score(4, "a", "G", 1, 0.7), score(5, "b", "G", 0, 0.5))
    ]
    diff_df = evaluation.model_version_diff(
        spark, town_with(pair_scores=old_scores + new_scores)
    )
    assert_same_rows(diff_df, [("XA", "geo", 2, 1, 1, 0.3, 0.5)])


def test_upgrade_to_model_favouring_distant_records_flips_both_predictions(
    spark, town_with
):
    (linear_model,) = TABLES["model_catalogue"]
    tree = [
        {"feature": "haversine", "split": 1, "yes": 1, "no": 2, "missing": 1},
        {"leaf": -1},
        {"leaf": 1},
    ]
    boosted_model = {
        "entry_id": 2,
        "model_version": "5",
        "model_json": json.dumps({"intercept": 0, "trees": [tree]}),
    }
    listings = with_listing_ids(
        lead("a", "Alpha", 0), record("NEAR", "Alpha", 0.5), record("FAR", "Alpha", 1.2)
    )
    data_dir = town_with(
        listings=listings, model_catalogue=[linear_model, linear_model | boosted_model]
    )
    prob_drop = match_prob_at(0.5) - 1 / (1 + math.e)
    prob_gain = 1 / (1 + 1 / math.e) - match_prob_at(1.2)
    assert_same_rows(
        evaluation.model_upgrade_effect(spark, data_dir),
        [("XA", "geo", 2, 1, 1, (prob_drop + prob_gain) / 2, prob_drop)],
    )


def test_distance_audit_assigns_each_claim_to_one_distance_band(spark, town_with):
    claims = [
        (grid, 0)
        for grid in (
            "",
            "active",
            "NO POINT",
            "ACTIVE",
            "ACTIVE",
            "PAUSED",
            "PROSPECT",
            "BRAND",
        )
    ]
    lines = [
        override_line(line_id, "a", grid, km=km)
        for line_id, (grid, km) in enumerate(
            [*claims, ("STRAY", 0.05), ("INSIDE", 100)]
        )
    ]
    expected = [
        ("no_grid", 1, 0, None, None),
        ("grid_not_found", 1, 1, None, None),
        ("no_distance", 1, 1, None, None),
        ("up_to_100m", 1, 1, 0.05, 0.05),
        ("up_to_1km", 4, 3, 0.75, 0.9),
        ("up_to_50km", 1, 1, 1.99, 1.99),
        ("over_50km", 1, 1, 800.0, 800.0),
    ]
    assert_same_rows(
        audits.distance_audit_summary(spark, town_with(audit_lines=lines)).drop(
            "lead_source"
        ),
        expected,
    )


def test_published_lookup_returns_all_rows_for_claimed_grid(spark, town_with):
    expected = [
        ("contested", True),
        ("contested", True),
        ("nobody", False),
        (None, False),
    ]
    unclaimed_rows = [
        published("contested", "paused"),
        published("contested", "PAUSED", lead_source="rival_b"),
    ]
    data_dir = town_with(
        published_matches=[published(lead_id, "PAUSED") for lead_id, _ in expected]
        + unclaimed_rows
    )
    assert_same_rows(
        audits.published_lookup(spark, data_dir).select("lead_id", "claimed"), expected
    )
