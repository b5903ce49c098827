"""Skew-resistant joins that stay balanced when a hot key accounts for a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlink.session import materialize_with_metrics, get_parallelism
from leadlink.sources import files

MAX_BROADCAST_FILE_BYTES = 8 << 20
MAX_LISTED_KEYS = 1_000_000

# Work is measured in row comparisons. This is the approximate cost of shuffling and sorting one row.
_WORK_PER_ROW = 50
_WORK_PER_TASK = 10_000_000
_MAX_TASKS = 40_000
# Assigning many tiles to each task averages out differences in comparison cost.
_TILES_PER_TASK = 25
MIN_TILE_WORK = 50_000


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both inputs come directly from a
    shuffle and nothing downstream relies on the join's partitioning. Neither holds next to an
    aggregation on the same key. Adding the key's hash to the join keys forces a dedicated shuffle,
    which can always be split. Spark still broadcasts ``table`` if it is small enough.
    """
    hashed_rows, hashed_table = (
        side.withColumn("_key_hash", F.xxhash64(*on)) for side in (rows, table)
    )
    return hashed_rows.join(hashed_table, ["_key_hash", *on], how).drop("_key_hash")


def broadcast_join_if_small(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to the distinct rows of ``lookup_df``, which derives from a single, usually small, stored table.

    Uses a broadcast join if that table's files fit within ``MAX_BROADCAST_FILE_BYTES``, and otherwise
    falls back to ``lookup``.
    """
    input_files = lookup_df.inputFiles()
    if input_files and files.fit_within_size(
        rows.sparkSession, input_files, MAX_BROADCAST_FILE_BYTES
    ):
        return rows.join(F.broadcast(lookup_df.coalesce(1).distinct()), list(on), how)
    return lookup(rows, lookup_df.distinct(), on, how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    *,
    left_id: str,
    right_id: str,
    min_tile_work: int = MIN_TILE_WORK,
) -> DataFrame:
    """Run a many-to-many inner join, salting each key according to its row counts.

    The rows of a hot key are split into slices on both sides, and every combination of a left and
    a right slice (a tile) is joined independently. Each pair occurs in exactly one tile. Slices are
    assigned by hashing the ID columns, so task retries are deterministic.

    Filters on the result are pushed into the join, so rejected pairs are never materialized.
    The key columns of both inputs are eagerly scanned once to plan the salting.
    """
    left, right = (
        side.withColumn("_key_hash", F.xxhash64(*on)) for side in (left, right)
    )
    plan = _plan_salting(left, right, min_tile_work)
    n_slices = {
        side: F.coalesce(f"_{side}_slices", F.lit(1)) for side in ("left", "right")
    }
    # Number each key's tiles consecutively to distribute them round-robin across tasks.
    tile_id = (
        F.shiftright("_key_hash", 1)
        + F.col("_left_slice") * n_slices["right"]
        + F.col("_right_slice")
    )
    salt_columns = {"_tile": tile_id, "_task": F.pmod(tile_id, plan.tasks).cast("int")}

    def salt_and_repartition(
        rows: DataFrame, id_col: str, side: str, other_side: str
    ) -> DataFrame:
        with_slice_counts = rows.join(
            F.broadcast(plan.keys),
            "_key_hash",
            "inner" if plan.lists_all_shared_keys else "left",
        )
        replicated = with_slice_counts.select(
            "*",
            F.pmod(F.hash(id_col), n_slices[side]).alias(f"_{side}_slice"),
            F.explode(F.sequence(F.lit(0), n_slices[other_side] - 1)).alias(
                f"_{other_side}_slice"
            ),
        )
        salted = replicated.withColumns(salt_columns).drop(
            "_left_slice", "_right_slice", *plan.keys.columns
        )
        return salted.repartitionById(plan.tasks, "_task")

    left, right = salt_and_repartition(
        left, left_id, "left", "right"
    ), salt_and_repartition(right, right_id, "right", "left")
    return left.join(right.hint("merge"), [*salt_columns, *on]).drop(*salt_columns)


class _SaltingPlan(NamedTuple):
    keys: DataFrame
    lists_all_shared_keys: bool
    tasks: int


def _plan_salting(
    left: DataFrame, right: DataFrame, min_tile_work: int
) -> _SaltingPlan:
    """Choose the join's task count and build a bounded table of keys with their slice counts per side.

    If the inputs share at most ``MAX_LISTED_KEYS`` keys, all are listed, so unmatched rows can be
    dropped before the shuffle. Otherwise only keys that need more than one tile are listed, and
    there are fewer than ``_MAX_TASKS * _TILES_PER_TASK`` of those.
    """
    keys = left.selectExpr("_key_hash", "true AS is_left").union(
        right.selectExpr("_key_hash", "false")
    )
    n_left = F.col("n_left")
    n_right = F.col("n_right")
    work = F.col("work")
    key_counts = (
        keys.groupBy("_key_hash")
        .agg(
            F.count_if("is_left").alias("n_left"),
            F.count_if(~F.col("is_left")).alias("n_right"),
        )
        .withColumn(
            "work", n_left.cast("double") * n_right + _WORK_PER_ROW * (n_left + n_right)
        )
    )
    is_shared = F.least(n_left, n_right) > 0
    metrics = F.count_if(is_shared), F.sum(F.when(is_shared, work)), F.sum(work)
    key_counts, n_shared, shared_work, all_work = materialize_with_metrics(
        key_counts, "key_counts", *metrics, keep=is_shared | (work > min_tile_work)
    )
    lists_all_shared_keys = n_shared <= MAX_LISTED_KEYS
    total_work = (shared_work if lists_all_shared_keys else all_work) or 1
    n_tasks = _choose_num_tasks(left.sparkSession, total_work, min_tile_work)
    n_tiles = F.ceil(
        work / max(total_work / (n_tasks * _TILES_PER_TASK), min_tile_work)
    )
    # Square tiles minimize row replication.
    n_left_slices = F.least(
        F.ceil(F.sqrt(n_tiles * (n_left + 1) / (n_right + 1))), n_tiles
    )
    slice_counts = key_counts.filter(
        is_shared if lists_all_shared_keys else n_tiles > 1
    ).select(
        "_key_hash",
        n_left_slices.cast("int").alias("_left_slices"),
        F.ceil(n_tiles / n_left_slices).cast("int").alias("_right_slices"),
    )
    return _SaltingPlan(slice_counts, lists_all_shared_keys, n_tasks)


def _choose_num_tasks(spark: SparkSession, work: float, min_tile_work: int) -> int:
    """Return the configured parallelism, scaled down for small joins and up to avoid long-running tasks.

    The cost depends on comparisons rather than data size, so AQE cannot choose the task count.
    """
    n_cores = spark.sparkContext.defaultParallelism
    base_tasks = min(get_parallelism(spark), work / (min_tile_work * _TILES_PER_TASK))
    return min(
        n_cores * math.ceil(max(base_tasks, work / _WORK_PER_TASK) / n_cores),
        _MAX_TASKS,
    )
