from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from leadlink.operators import postprocess
from leadlink.session import configured
from tests.helpers import assert_same_rows, physical_plan


def accepted(spark, lead_id_expr: str, size: int = 3000):
    columns = (
        "string(id) AS right_row_id",
        "id % 4 AS match_priority",
        "id % 5 / 5 AS confidence",
    )
    return spark.range(size).selectExpr(
        f"string({lead_id_expr}) AS left_row_id", *columns
    )


def rank_with_row_number(df):
    window = Window.partitionBy("left_row_id").orderBy(*postprocess.preference_order())
    return df.withColumn("lead_rank", F.row_number().over(window))


def test_unskewed_pairs_are_ranked_in_one_shuffle_without_materialization(spark):
    pairs_df = accepted(spark, "nullif(id div 3, 0)")
    ranked_df = postprocess.rank_pairs(pairs_df)
    assert (
        physical_plan(ranked_df).count("Exchange") == 1 and not ranked_df.inputFiles()
    )
    assert_same_rows(ranked_df, rank_with_row_number(pairs_df))
    assert postprocess.rank_pairs(accepted(spark, "id", size=0)).isEmpty()


def test_skewed_lead_is_ranked_across_multiple_tasks(spark):
    pairs_df = accepted(spark, "id % 2 * id")
    with configured(
        spark,
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"},
    ):
        ranked_rows = (
            postprocess.rank_pairs(pairs_df)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert_same_rows([row[:-1] for row in ranked_rows], rank_with_row_number(pairs_df))
    assert len({row.task for row in ranked_rows if row.left_row_id == "0"}) > 4
