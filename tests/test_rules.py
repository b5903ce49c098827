"""Tests for each business rule against hand-computed results for the small town dataset."""

from __future__ import annotations

from pathlib import Path

import pytest
from leadlink.plans import audits, evaluation, prediction, publishing
from leadlink.sources import outputs
from tests.helpers import assert_same_rows, to_tuples, shorten_row_ids, tables_like
from tests.small_town import TABLES, row_id, score

UNMATCHED_LEADS = [
    "refused",
    "caller",
    "no point",
    "has point",
    "rival far",
    "new 1",
    "new 2",
    "new 3",
]


def test_logged_pairs_are_ranked_by_record_type(spark, town):
    working_df = publishing.postprocess_working(spark, town).select(
        "sf_grid_id", "sf_status", "lead_rank"
    )
    expected_ranks = [
        ("ACTIVE", "active_account", 1),
        ("PAUSED", "other_account", 2),
        ("PROSPECT", "crm_lead", 3),
    ]
    assert_same_rows(
        working_df,
        [*expected_ranks, ("STRAY", "unknown", 4), ("IN TOWN", "unknown", 1)],
    )
    conflicts_df = shorten_row_ids(
        publishing.match_conflicts(spark, town),
        "left_row_id",
        "n_accepted",
        "top_prob",
        "second_prob",
    )
    assert to_tuples(conflicts_df) == [("contested", 4, 0.99, 0.9)]


def test_detects_changes_against_published_table(spark, town):
    changes_df = (
        publishing.match_changes(spark, town)
        .filter("change_kind != 'added'")
        .select("lead_id", "change_kind")
    )
    assert dict(to_tuples(changes_df)) == {
        "contested": "moved",
        "refused": "lost",
        "no point": "gained",
        "gone": "removed",
    }


def test_applies_latest_valid_override(spark, town, out):
    for _ in range(2):
        result_df = publishing.apply_manual_overrides(spark, town, output_dir=out)
    expected = [
        ("contested", "ACTIVE", "PROSPECT", "crm_lead", None, 1),
        ("caller", None, "PAUSED", "other_account", None, 6),
        ("no point", "IN TOWN", "IN TOWN", "unknown", 0.6, None),
    ]
    assert result_df.count() == 11
    assert_same_rows(
        shorten_row_ids(
            result_df.filter("sf_status != 'no_match'"), *result_df.columns
        ),
        expected,
    )
    quarantined_df = (
        outputs.QUARANTINED_OVERRIDES.at(spark, out).read().select("line_id", "reason")
    )
    assert_same_rows(
        quarantined_df, [(3, "unknown_grid"), (4, "unknown_grid"), (5, "unknown_lead")]
    )


def test_publish_retry_preserves_original_backup(spark, town, out):
    for _ in range(2):
        live_and_backup_df = publishing.publish_with_backup(spark, town, output_dir=out)
    original_rows = [
        (row["lead_id"], row["sf_grid_id"]) for row in TABLES["published_matches"]
    ]
    assert_same_rows(
        live_and_backup_df.filter("table_role = 'backup'").select(
            "lead_id", "sf_grid_id"
        ),
        original_rows,
    )
    assert live_and_backup_df.filter("table_role = 'live'").count() == 11


def test_newer_logged_score_updates_cache(spark, town, tmp_path, out):
    prediction.prediction_cache_refresh(spark, town, output_dir=out)
    updated_dir = tables_like(
        town,
        tmp_path / "later",
        pair_scores=[score(8, "no point", "IN TOWN", 0, 0.75, day=9)],
    )
    refreshed_df = prediction.prediction_cache_refresh(
        spark, updated_dir, output_dir=out
    ).filter("right_row_id LIKE '%IN TOWN'")
    assert to_tuples(refreshed_df.select("predicted_label", "prob", "from_cache")) == [
        (0, 0.75, True)
    ]


@pytest.mark.parametrize("job", [audits.distance_audit, evaluation.catalogue_features])
def test_each_export_writes_to_new_directory(spark, town, out, job):
    for _ in range(2):
        job(spark, town, output_dir=out)
    assert sorted(path.name for path in Path(out).glob("*/*")) == [
        "export-000001",
        "export-000002",
    ]
