"""Tests for the skew-handling operators that keep hot keys from overloading a single task."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from leadlink.operators import ranking, score_log, skew
from leadlink.operators.skew import lookup, salted_join
from leadlink.session import materialize
from tests.helpers import assert_same_rows, create_df, physical_plan, to_tuples


@pytest.fixture
def as_if_large(spark):
    """Temporarily configure Spark to plan a few thousand rows as it would billions."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "32",
    }
    original_conf = {name: spark.conf.get(name) for name in conf_overrides}
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def make_skewed_df(spark, num_rows: int, id_col: str = "id"):
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 11 > 0, F.col("id") % 97)
    return spark.range(num_rows, numPartitions=8).select(
        key.alias("key"), F.col("id").alias(id_col)
    )


@pytest.mark.parametrize(
    "max_listed_keys", [1000, 10], ids=["all keys listed", "heavy keys listed"]
)
def test_salted_join_returns_each_pair_once_and_distributes_hot_key(
    spark, as_if_large, monkeypatch, max_listed_keys
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", max_listed_keys)
    left_df = make_skewed_df(spark, 400, "a")
    right_df = make_skewed_df(spark, 240, "b")
    joined_df = salted_join(
        left_df, right_df, ["key"], left_id="a", right_id="b", min_tile_work=100
    )
    joined_rows = joined_df.select(
        "key", "a", "b", F.spark_partition_id().alias("task")
    ).collect()
    assert_same_rows([row[:3] for row in joined_rows], left_df.join(right_df, "key"))
    assert max(Counter(row.task for row in joined_rows).values()) < len(joined_rows) / 8


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_uses_skew_join_between_aggregations(spark, as_if_large, how):
    skewed_df = make_skewed_df(spark, 40_000).withColumn("id", F.xxhash64("id"))
    counts_df = skewed_df.groupBy("key").count()
    result_df = (
        lookup(skewed_df, counts_df, ["key"], how)
        .groupBy("key")
        .agg(F.max(F.struct("*")))
    )
    assert_same_rows(
        result_df,
        skewed_df.join(counts_df, "key", how).groupBy("key").agg(F.max(F.struct("*"))),
    )
    assert "skew=true" in physical_plan(result_df)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(1 << 20, True), (10, False)])
def test_settings_are_broadcast_only_within_file_size_limit(
    spark, as_if_large, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_FILE_BYTES", limit)
    settings_df = materialize(
        create_df(spark, [(0, "a"), (0, "a")], "key bigint, setting string"), "settings"
    )
    joined_df = skew.broadcast_join_if_small(
        make_skewed_df(spark, 3), settings_df, ["key"]
    )
    assert_same_rows(joined_df, [(0, 0, "a"), (1, 1, None), (0, 2, "a")])
    assert ("Broadcast" in physical_plan(joined_df)) == is_broadcast


def test_first_per_group_applies_partial_limit_before_shuffle(spark):
    plan = physical_plan(
        ranking.first_per_group(make_skewed_df(spark, 10), ["key"], ["id"])
    )
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_per_group_is_exact_below_and_above_window_group_limit_threshold(
    spark, limit
):
    skewed_df = make_skewed_df(spark, 30_000)
    expected_df = skewed_df.withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy(F.desc("id")))
    )
    assert_same_rows(
        ranking.top_per_group(skewed_df, ["key"], [F.desc("id")], limit, "place"),
        expected_df.filter(f"place <= {limit}"),
    )


def test_ranks_are_consecutive_when_group_spans_partitions(spark, as_if_large):
    skewed_df = make_skewed_df(spark, 6000).withColumn("score", F.col("id") % 3)
    order_by = [F.desc("score"), "id"]
    ranked_rows = (
        ranking.rank_within(skewed_df, ["key"], order_by, "place")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    expected_df = skewed_df.withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    assert_same_rows([row[:-1] for row in ranked_rows], expected_df)
    assert len({row.task for row in ranked_rows if row.key == 0}) > 4


def test_rank_conflicts_distributes_hot_key_across_partitions(spark, as_if_large):
    scores_df = make_skewed_df(spark, 6000).selectExpr(
        "string(coalesce(key, -id)) AS left_row_id",
        "string(id) AS right_row_id",
        "int(id % 7 > 0) AS predicted_label",
        "0.5 + id % 5 / 10 AS prob",
    )
    ranked_rows = (
        score_log.rank_conflicts(scores_df)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    matches_by_lead = defaultdict(list)
    for lead_id, record_id, _, prob in scores_df.filter(
        "predicted_label = 1"
    ).collect():
        matches_by_lead[lead_id].append((-prob, record_id))
    expected = [
        (lead_id, len(matches), rank, record_id, -neg_prob, neg_prob - matches[0][0])
        for lead_id, matches in zip(
            matches_by_lead, map(sorted, matches_by_lead.values()), strict=True
        )
        for rank, (neg_prob, record_id) in enumerate(matches, 1)
        if len(matches) > 1
    ]
    assert_same_rows([row[:-1] for row in ranked_rows], expected)
    assert max(Counter(row.task for row in ranked_rows).values()) < len(ranked_rows) / 4
    assert score_log.rank_conflicts(scores_df.limit(0)).collect() == []


def test_quantiles_are_exact(spark, as_if_large):
    rng = random.Random(5)
    groups = {
        "many": [rng.random() for _ in range(1000)],
        None: [1.0, 1.0, 2.0, 7.0],
        "one": [3.0],
        "none": [],
    }
    values_df = create_df(
        spark,
        [(key, value) for key, values in groups.items() for value in [*values, None]],
        "key string, x double",
    )
    quantiles = {"lowest": 0.0, "p25": 0.25, "median": 0.5, "highest": 1.0}
    expected = [
        (
            key,
            len(values),
            *(
                np.quantile(values, list(quantiles.values())).tolist()
                if values
                else [None] * 4
            ),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(
        to_tuples(
            ranking.summarize_with_quantiles(
                values_df, ["key"], "x", quantiles, [F.count("x")]
            )
        ),
        expected,
    )
