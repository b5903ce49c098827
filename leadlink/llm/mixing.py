"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is the
cumulative size of the queue up to and including it, divided by the source's target. The queues are
range-sorted by that time and truncated at the budget, so every contiguous range of the mix has the
target proportions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlink.llm.words import WHITESPACE_TOKEN_PATTERN
from leadlink.operators.ranking import rank_within, with_running_total
from leadlink.operators.skew import broadcast_join_if_small
from leadlink.session import materialize, materialize_with_metrics, get_parallelism

# Slices are hash-partitioned across tasks, so several per task are needed to avoid skew.
_SLICES_PER_TASK = 16


class Mix(NamedTuple):
    """Mixing plan. ``rows`` describes each input row; ``stream`` lists each sampled copy with its ``mix_offset``."""

    rows: DataFrame
    stream: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source`` for each input row."""
        sampled_sizes = self.stream.groupBy("row").agg(F.sum("size").alias("taken"))
        return self.rows.join(sampled_sizes, "row", "left").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "key.source",
        )

    def apply(self, docs: DataFrame, offset_column: str | None = None) -> DataFrame:
        """Return the rows of ``docs`` in mix order, each repeated as many times as it was sampled.

        If given, ``offset_column`` holds the total size of all preceding rows and overwrites any column of that name.
        """
        # Cast to the exact type of the stored keys so the join reuses the deduplication shuffle.
        join_key = _key().cast(self.stream.schema["key"].dataType)
        deduplicated = docs.select(
            join_key.alias("key"), F.struct("*").alias("doc")
        ).dropDuplicates(["key"])
        sampled = self.stream.select("key", "mix_offset").join(deduplicated, "key")
        if offset_column:
            sampled = sampled.withColumn(
                "doc", F.col("doc").withField(offset_column, F.col("mix_offset"))
            )
        return sampled.orderBy("mix_offset").select("doc.*")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``docs`` (``doc_id``, ``text``, ``source``) by ``weights`` (``source``, ``weight``).

    The budget is ``budget_share`` times the total size of all documents. Each source's target is
    capped at ``max_epochs`` times its size, and the excess is redistributed to the others by weight.
    ``size`` defaults to the word count. Documents are never truncated, and sampling from a source
    stops once it reaches its target. The mix never exceeds the budget, each source ends within one
    document of its target, and the result is deterministic for a given seed regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight are excluded, and multiple
    weights for one source are summed. Null and empty texts have size 0 and are never sampled.
    Duplicate rows and rows with null ids count as separate documents. Ties in finish time are broken
    by source. Empty input produces an empty mix.
    """
    size = (
        F.regexp_count("text", F.lit(WHITESPACE_TOKEN_PATTERN))
        if size is None
        else size
    )
    doc_sizes = docs.select(
        F.monotonically_increasing_id().alias("row"),
        _key().alias("key"),
        F.struct("source").alias("queue"),
        F.greatest(size, F.lit(0)).cast("long").alias("size"),
    )
    doc_sizes, total_size, n_rows = materialize_with_metrics(
        doc_sizes, "sizes", F.sum("size"), F.count("*")
    )
    budget = budget_share * (total_size or 0)
    rows = broadcast_join_if_small(
        doc_sizes, _targets(doc_sizes, weights, budget, max_epochs), ["queue"]
    )

    epochs = F.sequence(F.lit(1), F.ceil(F.col("target") / F.col("source_size")))
    queued = rows.filter("size > 0 AND target > 0").withColumn(
        "epoch", F.explode(epochs)
    )
    queued = _with_cumulative_size(
        queued.withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "key")), n_rows
    )
    sampled = queued.filter("served - size < target").selectExpr(
        "row", "key", "size", "served / target AS finish"
    )
    interleaved = with_running_total(
        sampled, [], ["finish", "key.source"], F.col("size"), "sent"
    )
    stream = interleaved.filter(F.col("sent") <= budget).selectExpr(
        "row", "key", "size", "sent - size AS mix_offset"
    )
    return Mix(rows, stream)


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources of ``docs``, sorted by code point with nulls last."""
    sources = materialize(docs.select("source").distinct(), "sources")
    ranked = rank_within(sources, [], [F.asc_nulls_last("source")], "rank")
    return ranked.select(
        "source",
        F.get(F.lit(list(cycle)), (F.col("rank") - 1) % len(cycle)).alias("weight"),
    )


def _key() -> Column:
    """Return the composite document key, as a struct so that joins are null-safe."""
    return F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash"))


def _with_cumulative_size(queued: DataFrame, n_rows: int) -> DataFrame:
    """Add ``served``, the running total of ``size`` within each queue, including the current row.

    ``draw`` is uniformly distributed, so equal-width ranges split each source's epoch into balanced
    slices. This needs no sampling or materialization and is deterministic across task retries. Each
    source gets slices in proportion to its row count, and only slices after the first need a starting
    offset. The broadcast offset table therefore has at most ``_SLICES_PER_TASK`` rows per task and
    epoch, regardless of the number of sources.
    """
    slices_per_row = (
        _SLICES_PER_TASK * get_parallelism(queued.sparkSession) / max(n_rows, 1)
    )
    n_slices = F.ceil(F.col("source_rows") * slices_per_row)
    sliced = queued.withColumn(
        "slice", F.shiftright((F.shiftright("draw", 32) + 2**31) * n_slices, 32)
    )
    slice_keys = ["queue", "epoch", "slice"]
    preceding_window = (
        Window.partitionBy("queue", "epoch")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_offsets = (
        sliced.filter(n_slices > 1)
        .groupBy(*slice_keys)
        .agg(F.sum("size").alias("size"))
        .select(*slice_keys, F.sum("size").over(preceding_window).alias("carried"))
        .filter(F.isnotnull("carried"))
    )
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy("draw", "row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start_offset = (F.col("epoch") - 1) * F.col("source_size") + F.coalesce(
        "carried", F.lit(0)
    )
    with_offsets = sliced.join(
        F.broadcast(slice_offsets), slice_keys, "left"
    ).withColumn("before", start_offset)
    return with_offsets.withColumn(
        "served", F.col("before") + F.sum("size").over(running_window)
    )


def _targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target by water-filling: ``min(cap, weight * level)``, with one shared level.

    Sources reach their caps in ascending order of ``cap / weight``. For each source, assuming all
    earlier ones are capped gives a candidate level for the rest. The true level is the largest candidate.
    """
    weights = weights.filter("weight > 0").groupBy(F.struct("source").alias("queue"))
    sources = (
        doc_sizes.groupBy("queue")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
        .join(
            weights.agg(F.sum("weight").cast("double").alias("weight")), "queue", "left"
        )
        .withColumn("cap", F.col("source_size") * max_epochs)
    )
    sources, total_weight = materialize_with_metrics(
        sources, "sources", F.sum("weight")
    )
    weight, cap = F.col("weight"), F.col("cap")
    weighted_sources = sources.filter(weight.isNotNull())
    for column, name in ((cap, "caps"), (weight, "weights")):
        weighted_sources = with_running_total(
            weighted_sources, [], [cap / weight, "queue"], column, name
        )
    uncapped_weight = F.greatest(
        F.lit(total_weight) - F.col("weights") + weight, weight
    )
    level = weighted_sources.agg(
        F.max((budget - (F.col("caps") - cap)) / uncapped_weight)
    ).first()[0]
    target = F.least(cap.cast("double"), F.coalesce(weight * level, F.lit(0.0)))
    return materialize(
        sources.select("queue", "source_size", "source_rows", target.alias("target")),
        "targets",
    )
