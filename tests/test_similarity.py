from __future__ import annotations

import random
import string
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given
from pyspark.sql import functions as F

from leadlink.functions import fuzzy, similarity
from leadlink.functions.columns import with_computed
from leadlink.operators import name_matching
from leadlink.plans.names import approx_name_neighbours
from leadlink.plans.names_sql import EXACT_NAME_NEIGHBOURS
from leadlink.plans.similarity import fuzzy_ratios, name_measure_ranking, weighted_ratio
from tests import brute_force
from tests.awkward_tables import EDGE_CASE_TEXTS, random_short_name
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    create_df,
    to_tuples,
    tables_like,
)


@pytest.fixture(scope="module")
def text_pairs() -> list[tuple]:
    rng = random.Random(3)
    long_texts = [
        " ".join(random_short_name(rng) for _ in range(num_names))
        for num_names in (4, 12, 14)
    ]
    edge_cases = [*EDGE_CASE_TEXTS[:-1], *long_texts]
    return [
        *product(edge_cases, edge_cases),
        *[(random_short_name(rng), random_short_name(rng)) for _ in range(3000)],
    ]


def test_token_set_score_matches_brute_force(spark, text_pairs):
    profiles = similarity.token_profile("a"), similarity.token_profile("b")
    scored_df = create_df(spark, text_pairs, "a string, b string").select(
        "*",
        similarity.token_set_score("a", "b"),
        similarity.token_set_score("b", "a"),
        similarity.profile_score(*profiles),
    )
    assert to_tuples(scored_df) == [
        (a, b, *[brute_force.token_set_score(a, b)] * 3) for a, b in text_pairs
    ]


@pytest.mark.parametrize("threshold", [0.25, 0.5, 0.8, 1.0])
def test_sketch_filter_has_no_false_negatives(spark, text_pairs, threshold):
    sketch_filter = similarity.passes_sketch_filter(
        F.col("of_a"), F.col("of_b"), threshold
    )
    profiles_df = create_df(spark, text_pairs, "a string, b string").withColumns(
        {"of_a": similarity.token_profile("a"), "of_b": similarity.token_profile("b")}
    )
    candidate_pairs = set(to_tuples(profiles_df.filter(sketch_filter).select("a", "b")))
    assert {
        pair
        for pair in text_pairs
        if (brute_force.token_set_score(*pair) or 0) >= threshold
    } <= candidate_pairs
    assert len(candidate_pairs) < len({pair for pair in text_pairs if None not in pair})


@pytest.mark.parametrize("threshold", [0.2, 1 / 3, 0.5, 0.8, 1.0])
def test_meets_threshold_agrees_with_full_score(spark, text_pairs, threshold):
    pairs_df = create_df(spark, text_pairs, "a string, b string")
    profiles_df = with_computed(
        pairs_df,
        {"of_a": similarity.token_profile("a"), "of_b": similarity.token_profile("b")},
    )
    similar_df = profiles_df.filter(
        similarity.meets_threshold(F.col("of_a"), F.col("of_b"), threshold)
    )
    expected = [
        pair
        for pair in text_pairs
        if (brute_force.token_set_score(*pair) or 0) >= threshold
    ]
    assert_same_rows(similar_df.select("a", "b"), expected)


def test_sketch_filter_rejects_strings_with_swapped_halves(spark):
    boundary_pairs = [
        ("abcdefghijkl", "defghijklabc"),
        ("abcdefghijkl", "ghijkl"),
        ("abcdefghijkl", "abcdef"),
        ("a", "ab"),
    ]
    pairs_df = create_df(
        spark, [("abcdefghijkl", "ghijklabcdef"), *boundary_pairs], "a string, b string"
    )
    profiles_df = with_computed(
        pairs_df,
        {"of_a": similarity.token_profile("a"), "of_b": similarity.token_profile("b")},
    )
    assert [brute_force.token_set_score(*pair) for pair in boundary_pairs] == [
        0.5
    ] * len(boundary_pairs)
    assert_same_rows(
        profiles_df.filter(
            similarity.passes_sketch_filter(F.col("of_a"), F.col("of_b"), 0.5)
        ).select("a", "b"),
        boundary_pairs,
    )


def test_long_strings_are_scored_without_truncation(spark):
    prefix = "x" * 3000
    pair_df = create_df(spark, [(f"{prefix}a", f"{prefix}b")], "a string, b string")
    scores_df = pair_df.select(
        similarity.token_set_score("a", "b"),
        fuzzy.ratio("a", "b") / 100,
        fuzzy.jaro_winkler("a", "b"),
    )
    assert_same_rows(scores_df, [(3000 / 3001, 3000 / 3001, 1 - 0.4 / 3001)])


def test_jaro_winkler_matches_brute_force(spark, text_pairs):
    scored_df = create_df(spark, text_pairs, "a string, b string").select(
        "*", fuzzy.jaro_winkler("a", "b")
    )
    assert_same_rows(
        scored_df, [(a, b, brute_force.jaro_winkler(a, b)) for a, b in text_pairs]
    )


def test_jaro_winkler_matches_textbook_values(spark):
    pairs_df = create_df(
        spark,
        [("MARTHA", "MARHTA"), ("DWAYNE", "DUANE"), ("DIXON", "DICKSONX")],
        "a string, b string",
    )
    assert to_tuples(pairs_df.select(F.round(fuzzy.jaro_winkler("a", "b"), 3))) == [
        (0.961,),
        (0.84,),
        (0.813,),
    ]


@pytest.mark.parametrize(
    ("job", "definitions"),
    [
        (
            fuzzy_ratios,
            [
                brute_force.ratio,
                brute_force.token_sort_ratio,
                brute_force.token_set_ratio,
            ],
        ),
        (weighted_ratio, [brute_force.weighted_ratio]),
    ],
)
def test_ratios_match_brute_force(
    spark, awkward_dir, tmp_path, text_pairs, job, definitions
):
    labelled_pairs = [
        {"pair_id": pair_id, "left_name": a, "right_name": b}
        for pair_id, (a, b) in enumerate(text_pairs)
    ]
    expected = []
    for pair_id, pair in enumerate(text_pairs):
        a, b = map(brute_force.normalize, pair)
        expected.append(
            (
                pair_id,
                *[score_fn(a, b) if a and b else None for score_fn in definitions],
            )
        )
    assert_same_rows(
        job(spark, tables_like(awkward_dir, tmp_path, labelled_pairs=labelled_pairs)),
        expected,
    )


def test_name_measure_ranking_computes_exact_auc(spark, awkward_dir, tmp_path):
    rng, labelled_pairs = random.Random(8), []
    for pair_id in range(200):
        left_name = random_short_name(rng)
        label = pair_id % 2
        right_name = (
            f"{left_name[1:]}a {random_short_name(rng)}"
            if label
            else random_short_name(rng)
        )
        ids = {"pair_id": pair_id, "left_row_id": str(pair_id), "right_row_id": "r"}
        labelled_pairs.append(
            ids
            | {"left_name": left_name, "right_name": right_name, "match_label": label}
        )
    blank_name_pair = labelled_pairs[0] | {
        "pair_id": -1,
        "left_row_id": "nameless",
        "left_name": " ",
    }
    ranking_df = name_measure_ranking(
        spark,
        tables_like(
            awkward_dir, tmp_path, labelled_pairs=[*labelled_pairs, blank_name_pair]
        ),
    )

    reference_fns = {
        "edit_similarity": lambda a, b: 1
        - brute_force.edit_distance(a, b) / max(len(a), len(b)),
        "plain_ratio": brute_force.ratio,
    }
    assert ranking_df.count() == 7 * 2
    for measure, spelling, num_matches, num_non_matches, auc in ranking_df.collect():
        score_fn = reference_fns.get(measure) or getattr(brute_force, measure)
        replacement = "é" if spelling == "as_written" else "e"
        name_pairs = [
            [
                pair[column].replace("é", replacement).strip()
                for column in ("left_name", "right_name")
            ]
            for pair in labelled_pairs
        ]
        expected = brute_force.area_under_roc(
            [pair["match_label"] for pair in labelled_pairs],
            [round(score_fn(*pair), 9) for pair in name_pairs],
        )
        assert (num_matches, num_non_matches, auc) == (
            100,
            100,
            pytest.approx(expected),
        )


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_approximate_neighbours_have_high_recall_and_no_false_positives(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    exact_pairs = set(connect_duckdb(data_dir).sql(EXACT_NAME_NEIGHBOURS).fetchall())
    approx_pairs = to_tuples(approx_name_neighbours(spark, data_dir))
    assert len(approx_pairs) == len(set(approx_pairs))
    assert set(approx_pairs) <= exact_pairs
    assert len(approx_pairs) >= 0.95 * len(exact_pairs) > 0


def test_trigram_join_prunes_pairs_sharing_only_a_common_word(spark, monkeypatch):
    rng, candidate_dfs = random.Random(6), []
    sides = ["left", "right"] * 200
    names = [
        (side, "pizzeria " + "".join(rng.choices(string.ascii_lowercase, k=7)))
        for side in sides
    ]
    names += [("left", "abcdef"), ("right", "abcdeg")]
    names_df = create_df(spark, names, "side string, name_stop string").withColumn(
        "global_entity_id", F.lit("A")
    )
    monkeypatch.setattr(
        name_matching,
        "with_computed",
        lambda *args: candidate_dfs.append(args[0]) or with_computed(*args),
    )
    assert ("A", "abcdef", "abcdeg", 0.6) in to_tuples(
        name_matching.find_trigram_neighbours(names_df, 0.6, 0.001)
    )
    assert candidate_dfs[0].count() < len(names)


def test_trigram_jaccard_matches_brute_force(spark):
    texts = ["abc", "abcabc", "a\nbc\n", "𠀋a𠀋bc", "ab𠀋", "a𠀋b𠀋𠀋"]
    trigrams = {
        text: {text[start : start + 3] for start in range(len(text) - 2)}
        for text in texts
    }
    pairs_df = create_df(spark, product(texts, texts), "a string, b string")
    expected = [
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in product(texts, texts)
    ]
    assert_same_rows(
        pairs_df.select("*", similarity.trigram_jaccard(F.col("a"), F.col("b"))),
        expected,
    )
