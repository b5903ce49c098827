"""Skew-resistant ranking, top-N and exact quantiles that avoid shuffling a large group to a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlink.operators.skew import lookup
from leadlink.session import materialize, get_parallelism

SortOrder = Sequence[Column | str]

_SLICES_PER_MERGE = 100
_COUNTERS_PER_TASK = 16


def _row_number(partition_by: Sequence[Column | str], order_by: SortOrder) -> Column:
    # Sorting is fast when the 8-byte sort prefixes differ. IDs share a prefix, so sort by a hash first.
    return F.row_number().over(
        Window.partitionBy(F.xxhash64(*partition_by), *partition_by).orderBy(*order_by)
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based rank in ``rank_col``.

    Up to ``windowGroupLimitThreshold``, Spark applies the limit in each task before the shuffle. Above
    that threshold, the limit is applied in rounds over a decreasing number of salted slices.
    """
    spark = df.sparkSession

    def apply_limit(candidates: DataFrame, *partition_by: Column | str) -> DataFrame:
        return candidates.withColumn(
            rank_col, _row_number(partition_by, order_by)
        ).filter(F.col(rank_col) <= limit)

    if limit > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.xxhash64(*df.columns)
        n_slices = get_parallelism(spark)
        while n_slices > 1:
            df = apply_limit(df, *keys, F.pmod(salt, F.lit(n_slices)))
            n_slices //= _SLICES_PER_MERGE
    return apply_limit(df, *keys)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group. Each task keeps only one row per group before the shuffle."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``weight`` within each group as ``output_col``.

    Rows are range-partitioned in sort order, so a large group spans many partitions. Each partition
    computes a local running total and adds an offset from the preceding ones. Only one group can continue
    into each partition, so the offsets table has at most one row per partition and is safe to broadcast.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both consumers below the same partitioning.
    partitioned = materialize(partitioned, "ranges").withColumn(
        "_part", F.struct("_range", *keys)
    )
    offset_window = Window.partitionBy(*[f"_part.{key}" for key in keys]).orderBy(
        "_part._range"
    )
    offsets = (
        partitioned.groupBy("_part")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            "_part",
            F.sum("_weight")
            .over(offset_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(F.broadcast(offsets), "_part", "left")
        .withColumn(
            output_col,
            F.sum(weight).over(running_window) + F.coalesce("_carried", F.lit(0)),
        )
        .drop("_part", "_range", "_carried")
    )


def rank_within(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, rank_col: str
) -> DataFrame:
    """Number the rows of each group from 1, like ``row_number``, but scale to groups of any size."""
    return with_running_total(df, keys, order_by, F.lit(1), rank_col).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def rank_within_small_groups(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, rank_col: str
) -> DataFrame:
    """Rank like ``rank_within``, with a fast path for small groups. Eagerly scans the key columns once.

    Row counts over a few hash buckets give an upper bound on group size. If no bucket exceeds one task's
    share of the rows, a single shuffle by key is balanced, so range sampling and materialization are skipped.
    """
    n_tasks = get_parallelism(df.sparkSession)
    bucket_counts = df.groupBy(
        F.pmod(F.xxhash64(*keys), n_tasks * _COUNTERS_PER_TASK)
    ).count()
    (has_large_group,) = bucket_counts.agg(
        F.max("count") * n_tasks > F.sum("count")
    ).first()
    return (
        rank_within(df, keys, order_by, rank_col)
        if has_large_group
        else df.withColumn(rank_col, _row_number(keys, order_by))
    )


def summarize_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Compute ``aggregates`` and the exact quantiles of ``value_col`` named in ``probabilities``, per group.

    Quantiles are linearly interpolated, as in ``percentile``, and are null for an all-null group.
    Unlike ``percentile``, this never collects a group's values in memory: it finds the two values
    adjacent to each quantile by rank. Null keys form their own group.
    """
    keyed = materialize(df, "values").withColumn("_group", F.struct(*keys))
    value_counts = (
        keyed.filter(F.col(value_col).isNotNull())
        .groupBy("_group", value_col)
        .agg(F.count("*").alias("_copies"))
    )
    cumulative_counts = with_running_total(
        value_counts, ["_group"], [value_col], F.col("_copies"), "_up_to"
    )
    group_sizes = keyed.groupBy("_group").agg(F.count(value_col).alias("_n"))

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("_up_to") > position, F.col(value_col)))

    def quantile(probability: float) -> Column:
        position = (F.col("_n") - 1) * probability
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    quantiles = (
        lookup(cumulative_counts, group_sizes, ["_group"])
        .groupBy("_group")
        .agg(
            *[
                quantile(probability).alias(name)
                for name, probability in probabilities.items()
            ]
        )
    )
    summary = keyed.groupBy("_group").agg(*aggregates)
    return (
        summary.join(quantiles, "_group", "left").select("_group.*", "*").drop("_group")
    )
