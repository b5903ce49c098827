"""Evaluate trained models by their accuracy on held-out data."""

from __future__ import annotations

import json
import random

import pytest
from leadlink.plans import prediction_sql
from leadlink.plans.candidates_sql import pair_scores_sql
from leadlink.plans.inputs_sql import PREPROCESS_SIDES
from leadlink.plans.names import chain_match_probabilities
from leadlink.plans.names_sql import CHAIN_MATCH
from leadlink.plans.prediction import predict_matches
from leadlink.plans.training_sql import TRAINING_FEATURES
from leadlink.sources import outputs
from tests.brute_force import area_under_roc
from tests.helpers import assert_same_rows, connect_duckdb


@pytest.fixture(scope="module")
def name_scores(medium_dir) -> dict[int, float]:
    """Return name similarity by pair ID, the single-feature baseline that every model must beat."""
    query = (
        f"SELECT pair_id, coalesce(tokenset_name_stop, 0) FROM ({TRAINING_FEATURES})"
    )
    return dict(connect_duckdb(medium_dir).sql(query).fetchall())


def areas(rows: list, name_scores: dict) -> tuple[float, float]:
    labels = [row.match_label for row in rows]
    model_auc = area_under_roc(labels, [row.match_prob for row in rows])
    return model_auc, area_under_roc(labels, [name_scores[row.pair_id] for row in rows])


def f1(rows: list, predict) -> float:
    true_positives = sum(predict(row) and row.match_label for row in rows)
    return 2 * true_positives / sum(predict(row) + row.match_label for row in rows)


def test_chain_matches_are_scored_by_persisted_name_only_model(
    spark, awkward_dir, duck, out
):
    predictions = chain_match_probabilities(
        spark, awkward_dir, output_dir=out
    ).collect()
    assert_same_rows([row[:4] for row in predictions], duck.sql(CHAIN_MATCH))

    model = json.loads(outputs.TRAINED_MODELS.at(spark, out).read().first().model_json)
    log_odds = " + ".join(
        f"coalesce({name}, 0) * {weight}" for name, weight in model["weights"].items()
    )
    first_branch_predicate = f"""(l.row_id, r.row_id) IN (
        SELECT c.row_id, min(s.row_id) FROM ({CHAIN_MATCH}) c JOIN sides s ON s.name_stop = chain_name
        WHERE s.side = 'right' AND starts_with(c.row_id, s.global_entity_id || '|') GROUP BY c.row_id)"""
    expected_sql = f"""SELECT left_row_id, right_row_id, 1 / (1 + exp(-({model["intercept"]} + {log_odds})))
        FROM ({prediction_sql.features(pair_scores_sql(PREPROCESS_SIDES, first_branch_predicate))})"""
    assert_same_rows(
        [(row.row_id, row.first_branch, row.match_prob) for row in predictions],
        duck.sql(expected_sql),
    )

    assert_same_rows(
        chain_match_probabilities(spark, awkward_dir, output_dir=out), predictions
    )
    assert outputs.TRAINED_MODELS.at(spark, out).read().count() == 1
