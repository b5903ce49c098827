from __future__ import annotations

import math
import re
import shutil
import subprocess
import sys
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from leadlink.operators.features import FEATURES
from leadlink.plans import model_versions
from leadlink.plans.inputs_sql import CURRENT_VERSIONS
from leadlink.plans.training_sql import TRAINING_FEATURES
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    get_file_mtimes,
    read_arrow_table,
    tables_like,
)
from tests.small_town import labelled_pair


@pytest.fixture(scope="module")
def saved(spark, medium_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("versions"))
    return (
        output_dir,
        model_versions.versioned_model_bundles(
            spark, medium_dir, output_dir=output_dir
        ).collect(),
    )


def tokens(name: str | None) -> list[str]:
    return (brute_force.normalize(name) or "").split()


def cleaned(name: str | None, street: str | None) -> str | None:
    street_tokens = set(re.findall(r"\w+", street or ""))
    return name and brute_force.normalize(
        re.sub(
            r"\w+", lambda match: "" if match[0] in street_tokens else match[0], name
        )
    )


@pytest.mark.parametrize(("version", "cutoff"), model_versions.DEFAULT_CUTOFFS.items())
def test_each_version_computes_idf_per_country_from_listings_before_cutoff(
    medium_dir, saved, version, cutoff
):
    duck = connect_duckdb(medium_dir)
    duck.execute(
        "DELETE FROM listings WHERE report_date >= ?", [date.fromisoformat(cutoff)]
    )
    names = duck.sql(CURRENT_VERSIONS).select("country_iso, restaurant_name").fetchall()
    doc_counts = Counter(country for country, name in names if tokens(name))
    doc_freqs = Counter(
        (country, token) for country, name in names for token in set(tokens(name))
    )

    def compute_tfidf(country: str, name: str | None) -> dict:
        term_freqs = Counter(tokens(name)).items()
        return {
            token: tf
            * (
                math.log((1 + doc_counts[country]) / (1 + doc_freqs[country, token]))
                + 1
            )
            for token, tf in term_freqs
        }

    def compute_expected_row(pair: dict) -> tuple:
        left, right = (
            compute_tfidf(pair["country_iso"], pair[f"{side}_name"])
            for side in ("left", "right")
        )
        dot_product = sum(
            weight * right.get(token, 0) for token, weight in left.items()
        )
        cosine = (
            dot_product / math.hypot(*left.values()) / math.hypot(*right.values())
            if left and right
            else None
        )
        cleaned_names = (
            cleaned(pair[f"{side}_name"], pair[f"{side}_street"]) or None
            for side in ("left", "right")
        )
        score = brute_force.token_set_score(*cleaned_names)
        return pair["pair_id"], cosine, score if score is None else float(score)

    pairs_by_id = {
        pair["pair_id"]: pair
        for pair in read_arrow_table(medium_dir, "labelled_pairs").to_pylist()
    }
    rows = [row for row in saved[1] if row.model_version == version]
    expected = [
        compute_expected_row(pairs_by_id[pair_id])
        for (pair_id,) in duck.sql(TRAINING_FEATURES).select("pair_id").fetchall()
    ]
    assert_same_rows(
        [(row.pair_id, row.cosine_name, row.tokenset_name_clean) for row in rows],
        expected,
    )


@pytest.mark.parametrize(("version", "cutoff"), model_versions.DEFAULT_CUTOFFS.items())
def test_each_version_beats_name_similarity_baseline_on_holdout_labels(
    medium_dir, saved, version, cutoff
):
    match_probs = {
        row.pair_id: row.match_prob for row in saved[1] if row.model_version == version
    }
    holdout = (
        connect_duckdb(medium_dir)
        .sql(TRAINING_FEATURES)
        .filter(f"labelled_on >= '{cutoff}' AND model_type = 'geo'")
    )
    pair_ids, labels, name_scores = zip(
        *holdout.select("pair_id, match_label, tokenset_name_stop").fetchall(),
        strict=True,
    )
    baseline_auc = brute_force.area_under_roc(
        labels, [score or 0 for score in name_scores]
    )
    assert (
        brute_force.area_under_roc(
            labels, [match_probs[pair_id] for pair_id in pair_ids]
        )
        > baseline_auc + 0.05
    )
    assert all(0 <= prob <= 1 for prob in match_probs.values())


def test_save_ignores_labels_from_cutoff_onwards_and_preserves_other_versions(
    spark, town, saved, tmp_path
):
    name_fields = {"left_name": "Alpha", "right_name": "Alpha"}
    labels = [
        labelled_pair(1, "a", "A", 1, labelled_on=None, **name_fields),
        labelled_pair(2, "b", "B", 0, **name_fields),
    ]
    output_dir = saved[0]
    mtimes_before = get_file_mtimes(saved[0])
    options = {
        "cutoff": date(2024, 9, 1),
        "user_features": {"gap": "length(left_name)"},
        "output_dir": output_dir,
    }
    data_dir = tables_like(town, tmp_path, labelled_pairs=labels)
    features_df = model_versions.save_model_version(
        spark, data_dir, model_version="9", **options
    )
    assert [row.feature for row in features_df.collect()] == [
        *FEATURES,
        "cosine_name",
        "gap",
    ]
    classifiers = (
        model_versions.load_model_version(spark, output_dir, "9").stages[-1].fitted
    )
    assert [classifier.model for classifier in classifiers] == [
        {"intercept": 0},
        {"intercept": math.log(2)},
    ]
    assert mtimes_before.items() < get_file_mtimes(output_dir).items()
    with pytest.raises(FileExistsError):
        model_versions.save_model_version(spark, data_dir, model_version="7", **options)


def test_load_rejects_unknown_or_incomplete_version(spark, saved, out):
    shutil.copytree(saved[0], out, ignore=shutil.ignore_patterns("weights"))
    for version in ("7", "70"):
        with pytest.raises(ValueError, match="unknown or incomplete"):
            model_versions.load_model_version(spark, out, version)
