from __future__ import annotations

import json
import math
import random
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from leadlink.operators import scoring, trees
from leadlink.operators.features import select_features
from leadlink.plans.audits_sql import VALID_LINES
from leadlink.plans.candidates_sql import CANDIDATES_UNION
from leadlink.plans.crm_index import match_one
from leadlink.plans.crm_index_sql import INSTANT_MATCH
from leadlink.plans.evaluation import catalogue_features
from leadlink.plans.evaluation_sql import CATALOGUE_FEATURES
from leadlink.plans.prediction import predict_csv
from leadlink.plans.prediction_sql import PREDICT_MATCHES
from leadlink.session import configured, materialize
from leadlink.sources import outputs, sheets
from leadlink.sources.warehouse import INPUT_SCHEMAS
from tests.helpers import assert_same_rows, create_df, physical_plan


def node(feature="haversine", split=1.0, yes=1, no=2, missing=3) -> dict:
    return {
        "feature": feature,
        "split": split,
        "yes": yes,
        "no": no,
        "missing": missing,
    }


LEAVES = [{"leaf": 1}, {"leaf": 2}, {"leaf": 3}]


def log_odds(spark, model: dict, distances: list) -> list[float]:
    entry = {
        "entry_id": 1,
        "model_name": "XA",
        "model_type": "geo",
        "model_version": "9",
        "threshold": 0.5,
    }
    catalogue_df = create_df(
        spark,
        [entry | {"model_json": json.dumps(model)}],
        INPUT_SCHEMAS["model_catalogue"],
    )
    pairs = [
        {
            "left_row_id": str(i),
            "country_iso": "XA",
            "model_type": "geo",
            "haversine": km,
        }
        for i, km in enumerate(distances)
    ]
    scored_df = scoring.with_match_prob(
        create_df(spark, pairs, outputs.FEATURES.schema),
        scoring.load_models(catalogue_df, "9"),
    )
    return [
        math.log(row.match_prob / (1 - row.match_prob))
        for row in scored_df.orderBy("left_row_id").collect()
    ]


def test_trees_route_low_high_missing_and_unknown_features_to_correct_branches(spark):
    forest = [[node(), *LEAVES], [{"leaf": 0.25}], [node("country_iso"), *LEAVES]]
    assert log_odds(
        spark, {"intercept": -3, "trees": forest}, [1 - 1e-12, 1.0, None]
    ) == pytest.approx([1.25, 2.25, 3.25])


def random_tree(rng: random.Random, num_splits: int) -> list[dict]:
    """Generate a random decision tree. Splits point only to later indices, so nodes may be shared but form no cycles."""
    features = ["haversine", "tokenset_name_stop", "same_phone", "shoe_size"]
    child_indices = (
        rng.choices(range(i + 1, 2 * num_splits), k=3) for i in range(num_splits)
    )
    split_nodes = [
        node(rng.choice(features), rng.choice([-1e-7, 0, 0.5, 1, None]), *children)
        for children in child_indices
    ]
    return split_nodes + [{"leaf": rng.gauss(0, 0.2)} for _ in range(num_splits)]


def test_compiled_trees_match_interpreted_scores_without_lambdas_in_plan(
    spark, monkeypatch
):
    rng = random.Random(1)
    values = [None, math.nan, 0.0, 0.5, 0.7, 1.0]
    tree_counts = {
        ("XA", "geo"): 200,
        ("XA", "non-geo"): 3,
        ("it's", "geo"): 1,
        ("XB", "geo"): 0,
    }
    entries = [
        {
            "entry_id": num_trees,
            "model_name": name,
            "model_type": model_type,
            "model_version": "5",
            "threshold": 0.5,
        }
        | {
            "model_json": json.dumps(
                {
                    "intercept": 0.1,
                    "trees": [random_tree(rng, 5) for _ in range(num_trees)],
                }
            )
        }
        for (name, model_type), num_trees in tree_counts.items()
    ]
    models_df = materialize(
        scoring.load_models(
            create_df(spark, entries, INPUT_SCHEMAS["model_catalogue"]), "5"
        ),
        "models",
    )
    pairs = [
        {"left_row_id": str(i), "country_iso": name, "model_type": model_type}
        | {"haversine": km, "tokenset_name_stop": score, "same_phone": same_phone}
        for i, ((name, model_type), km, score, same_phone) in enumerate(
            product(tree_counts, values, values, [None, 0, 1])
        )
    ]
    features_df = materialize(
        create_df(spark, pairs, outputs.FEATURES.schema), "features"
    )
    compiled_df = scoring.predict(features_df, models_df)
    monkeypatch.setattr(trees, "MAX_COMPILED_TESTS", 0)
    interpreted_df = scoring.predict(features_df, models_df)
    assert "lambda" in physical_plan(interpreted_df) and "lambda" not in physical_plan(
        compiled_df
    )
    assert compiled_df.count() == len(pairs)
    assert_same_rows(compiled_df, interpreted_df, 1e-12)


def test_large_forest_compiles_with_explicit_model_name(spark):
    rng = random.Random(2)
    distances = [i / 20 for i in range(20)]
    forest = [
        [
            node(split=rng.random(), yes=2 * i + 1, no=2 * i + 2, missing=2 * i + 1)
            for i in range(15)
        ]
        + [{"leaf": rng.gauss(0, 0.1)} for _ in range(16)]
        for _ in range(200)
    ]

    def evaluate_tree(tree: list[dict], km: float, node_index: int = 0) -> float:
        current = tree[node_index]
        return (
            current["leaf"]
            if "leaf" in current
            else evaluate_tree(
                tree, km, current["yes" if km < current["split"] else "no"]
            )
        )

    entry = {
        "entry_id": 1,
        "model_name": "all",
        "model_type": "geo",
        "model_version": "5",
        "threshold": 0.5,
    }
    entry["model_json"] = json.dumps({"intercept": 0, "trees": forest})
    models_df = materialize(
        scoring.load_models(
            create_df(spark, [entry], INPUT_SCHEMAS["model_catalogue"]), "5"
        ),
        "models",
    )
    pairs_df = create_df(
        spark,
        [{"model_type": "geo", "haversine": km} for km in distances],
        outputs.FEATURES.schema,
    )
    scored_df = scoring.with_match_prob(
        materialize(pairs_df.coalesce(1), "features"), models_df, "all"
    )
    expected = [
        (km, 1 / (1 + math.exp(-sum(evaluate_tree(tree, km) for tree in forest))))
        for km in distances
    ]
    with configured(
        spark,
        {
            "spark.sql.codegen.fallback": "false",
            "spark.sql.codegen.factoryMode": "CODEGEN_ONLY",
        },
    ):
        assert "lambda" not in physical_plan(scored_df)
        assert_same_rows(scored_df.select("haversine", "match_prob"), expected)


def test_linear_model_ignores_missing_and_unknown_features(spark):
    model = {
        "intercept": 1,
        "weights": {"haversine": -2, "Haversine": 50, "shoe_size": 9},
    }
    assert log_odds(spark, model, [1.5, None]) == pytest.approx([-2, 1])


def test_load_models_skips_invalid_json_and_selects_weights_or_trees_by_version(spark):
    valid_json = json.dumps(
        {"intercept": 0, "weights": {"haversine": 1}, "trees": [[{"leaf": 2}]]}
    )
    payloads = [
        f" {valid_json}\n",
        f"{valid_json} junk",
        f"{valid_json}]",
        f"{valid_json}, {valid_json}",
        f"[{valid_json}]",
        '{"intercept": "1"}',
        "",
        None,
    ]
    entries = [
        {
            "entry_id": i,
            "model_name": str(i),
            "model_type": "geo",
            "threshold": 0.5,
            "model_json": payload,
        }
        for i, payload in enumerate(payloads)
    ]
    for version, fields_present in (("4", (True, False)), ("5", (False, True))):
        versioned_entries = [entry | {"model_version": version} for entry in entries]
        (model,) = scoring.load_models(
            create_df(spark, versioned_entries, INPUT_SCHEMAS["model_catalogue"]),
            version,
        ).collect()
        assert (
            model.model_name,
            model.weights is not None,
            model.trees is not None,
        ) == ("0", *fields_present)


@pytest.mark.parametrize(
    ("tree", "flaw"),
    [
        ([node(missing=0), *LEAVES], "cycle"),
        ([node(no=4), *LEAVES, node(yes=5), node(yes=4)], "cycle"),
        ([node(no=4), *LEAVES], "does not exist"),
        ([node(no=-1), *LEAVES], "does not exist"),
        ([node(missing=None), *LEAVES], "does not exist"),
        ([], "does not exist"),
    ],
)
def test_malformed_tree_raises_even_if_invalid_branch_is_not_reached(spark, tree, flaw):
    with pytest.raises(SparkRuntimeException, match=flaw):
        log_odds(spark, {"intercept": 0, "trees": [tree]}, [0.5])


def test_select_features_preserves_requested_order(spark):
    selected_df = select_features(
        create_df(spark, [], outputs.FEATURES.schema), ["same_phone", "haversine"]
    )
    assert selected_df.columns == [
        "left_row_id",
        "right_row_id",
        "same_phone",
        "haversine",
    ]


def test_single_request_result_equals_batch_result(spark, awkward_dir, duck):
    batch_row = duck.sql(
        f"""
        SELECT global_entity_id, vendor_name, address, phone, latitude, longitude, a.* EXCLUDE (line_id)
        FROM ({VALID_LINES}) JOIN ({INSTANT_MATCH}) a USING (line_id) ORDER BY n_compared DESC, line_id"""
    ).fetchall()[0]
    request = dict(
        zip(
            ["market", "name", "address", "phone", "latitude", "longitude"],
            batch_row[:6],
            strict=True,
        )
    )
    assert_same_rows(match_one(spark, awkward_dir, **request), [batch_row[6:]])


def test_csv_predictions_match_pipeline_predictions(spark, awkward_dir, duck, out):
    candidates_df = create_df(
        spark, duck.sql(CANDIDATES_UNION).fetchall(), outputs.CANDIDATES.schema
    )
    sheets.write_csv(candidates_df.select(*reversed(candidates_df.columns)), out)
    assert_same_rows(
        predict_csv(spark, awkward_dir, path=out), duck.sql(PREDICT_MATCHES)
    )


def test_exported_catalogue_supports_lookup_by_model_key(spark, awkward_dir, duck, out):
    result_df = catalogue_features(spark, awkward_dir, model_key="XA_4", output_dir=out)
    assert_same_rows(
        result_df, duck.sql(CATALOGUE_FEATURES).filter("model_key = 'XA_4'")
    )
    (document_path,) = Path(out, "catalogue_document").glob("*/part-*")
    assert {
        model["model_type"] for model in json.loads(document_path.read_text())["XA_4"]
    } == {"geo", "non-geo"}
