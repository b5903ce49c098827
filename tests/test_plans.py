"""Test query plan properties that affect performance at scale but are not visible in query results."""

from __future__ import annotations

import re
from datetime import date

from leadlink.plans.steps import PipelineSteps
from leadlink.settings import LEFT
from leadlink.sources import files
from tests.helpers import physical_plan


def get_table_scan(df, table: str, capsys) -> str:
    df.explain("formatted")
    (scan,) = (
        node
        for node in capsys.readouterr().out.split("\n\n")
        if f"/{table}.parquet" in node
    )
    return scan


def test_market_source_and_lookback_filters_are_pushed_down(spark, awkward_dir, capsys):
    changed_df = PipelineSteps(spark, awkward_dir, markets=["MA_XA"]).changed_records(
        date(2024, 9, 30), 1
    )
    pushed_filters = re.search(
        "PushedFilters: .*", get_table_scan(changed_df, "listings", capsys)
    )[0]
    assert "EqualTo(country_iso,XA)" in pushed_filters
    assert "EqualTo(lead_source,crm)" in pushed_filters
    assert "GreaterThanOrEqual(last_updated,2024-09-29" in pushed_filters


def test_selecting_only_ids_prunes_name_columns(spark, awkward_dir, capsys):
    assert "restaurant_name" not in get_table_scan(
        PipelineSteps(spark, awkward_dir).inputs(LEFT).select("row_id"),
        "listings",
        capsys,
    )


def test_only_rows_referenced_by_pairs_are_preprocessed(spark, awkward_dir):
    steps = PipelineSteps(spark, awkward_dir)
    plan = physical_plan(steps.prepared_for(steps.table("labelled_pairs")))
    assert plan.rindex("lower(") < plan.index("LeftSemi")


def test_candidate_generation_uses_one_join_with_one_shuffle_per_side(
    spark, awkward_dir
):
    plan = physical_plan(PipelineSteps(spark, awkward_dir).candidates())
    (join,) = (node for node in plan.splitlines() if "SortMergeJoin" in node)
    assert "levenshtein" in join
    assert plan.count(" Exchange ") == 2
    assert "Python" not in plan


def test_bucket_count_rounds_up_to_multiple_of_core_count(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    for min_buckets, expected in ((0, cores), (cores, cores), (cores + 1, 2 * cores)):
        monkeypatch.setattr(
            files, "size_of", lambda *_, size=min_buckets * (32 << 20): size
        )
        assert PipelineSteps(spark, "tables").buckets() == expected
