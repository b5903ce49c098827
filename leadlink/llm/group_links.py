"""Link matching members within groups without enumerating all pairs.

Each group is partitioned into blocks of bounded weight, and its pivot (the member with the smallest
id) is replicated to every block. Members connected to the pivot within their own block need no
further comparison. Only the remaining, unlinked members are compared against all blocks. A very
large group of near-duplicates therefore takes linear work, spread over many tasks, without losing
any connections.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlink.llm.batches import map_batches, parent_indices, run_offsets
from leadlink.operators.skew import broadcast_join_if_small, lookup
from leadlink.session import materialize, materialize_with_metrics, release_materialized

# Takes a batch of payloads and returns a predicate that maps two arrays of row indices to a mask of matching pairs.
Matcher = Callable[[pa.Array], Callable[[np.ndarray, np.ndarray], np.ndarray]]

_TILE_KEYS = ("group", "block", "slice")


def link_groups(
    members: DataFrame, payloads: DataFrame, matcher: Matcher, block_weight: int
) -> DataFrame:
    """Return edges (``id``, ``root``) with the same connected components as all matching pairs within the groups.

    ``members`` has the bigint columns ``group``, ``id`` and ``weight``; ``payloads`` has ``id`` and ``payload``.
    """
    group_stats_df = members.groupBy("group").agg(
        F.count("*").alias("n_members"),
        F.min("id").alias("pivot"),
        _partition_count(block_weight).alias("n_blocks"),
    )
    grouped_members_df = lookup(
        members, group_stats_df.filter("n_members > 1"), ["group"], "inner"
    )
    grouped_members_df = materialize(
        grouped_members_df.selectExpr(
            "group", "id", "weight", "n_blocks", "id = pivot AS is_pivot"
        ),
        "members",
    )
    own_block = F.array(_hash_partition_id("n_blocks"))
    all_blocks = _all_partition_ids("n_blocks")

    blocks_df = _assign_tiles(
        grouped_members_df,
        F.when(F.col("is_pivot"), all_blocks).otherwise(own_block),
        F.array(F.lit(0)),
        leads=True,
    )
    block_links_df, n_unlinked = materialize_with_metrics(
        _link_tiles(blocks_df, payloads, matcher), "links", F.count("stray_of")
    )
    links_df = block_links_df.select("id", "root")
    if n_unlinked:
        unlinked_df = block_links_df.selectExpr("stray_of AS group", "id")
        unlinked_df = materialize(
            grouped_members_df.join(unlinked_df, ["group", "id"], "left_semi"), "strays"
        )
        slice_counts_df = materialize(
            unlinked_df.groupBy("group").agg(
                _partition_count(block_weight).alias("n_slices")
            ),
            "slices",
        )
        leaders_df, candidates_df = (
            broadcast_join_if_small(df, slice_counts_df, ["group"], "inner")
            for df in (unlinked_df, grouped_members_df)
        )
        tiles_df = _assign_tiles(
            leaders_df, all_blocks, F.array(_hash_partition_id("n_slices")), leads=True
        ).union(
            _assign_tiles(
                candidates_df, own_block, _all_partition_ids("n_slices"), leads=False
            )
        )
        links_df = links_df.union(
            materialize(
                _link_tiles(tiles_df, payloads, matcher).select("id", "root"), "links"
            )
        )
        release_materialized(unlinked_df, slice_counts_df)
    release_materialized(grouped_members_df)
    return links_df


def _partition_count(block_weight: int) -> Column:
    return F.least(F.ceil(F.sum("weight") / block_weight), F.count("*")).cast("int")


def _hash_partition_id(partition_count_col: str) -> Column:
    return F.pmod(F.hash("id"), F.col(partition_count_col))


def _all_partition_ids(partition_count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(partition_count_col) - 1)


def _assign_tiles(
    df: DataFrame, block_ids: Column, slice_ids: Column, *, leads: bool
) -> DataFrame:
    exploded_df = df.withColumn("block", F.explode(block_ids)).withColumn(
        "slice", F.explode(slice_ids)
    )
    return exploded_df.select(
        *_TILE_KEYS,
        "id",
        F.lit(leads).alias("leads"),
        (F.col("n_blocks") > 1).alias("is_split"),
    )


def _link_tiles(
    tiles_df: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    def link_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(batches):
            offsets = _tile_offsets(batch)
            tile_indices = parent_indices(offsets)
            ids = batch["id"].to_numpy()
            leads, is_split = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("leads", "is_split")
            )
            labels = _label_components(tile_indices, leads, matcher(batch["payload"]))
            min_ids = np.full(len(ids), np.iinfo(np.int64).max)
            np.minimum.at(min_ids, labels, ids)
            is_unlinked = is_split & (labels != labels[offsets[tile_indices]])
            links = pa.table({"id": ids, "root": min_ids[labels]})
            links = links.append_column(
                "stray_of", pa.array(batch["group"].to_numpy(), mask=~is_unlinked)
            )
            links = links.filter(is_unlinked | (min_ids[labels] != ids))
            yield from links.group_by(links.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    sorted_df = (
        tiles_df.join(payloads, "id")
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, F.desc("leads"), "id")
    )
    return map_batches(sorted_df, link_partition, "id long, root long, stray_of long")


def _tile_offsets(batch: pa.RecordBatch) -> np.ndarray:
    return np.unique(
        np.concatenate([run_offsets(batch[name].to_numpy()) for name in _TILE_KEYS])
    )


def _align_batches_to_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile is split across batches."""
    remainder = None
    for batch in filter(len, batches):
        combined = batch if remainder is None else pa.concat_batches([remainder, batch])
        last_tile_start = _tile_offsets(combined)[-2]
        if last_tile_start:
            yield combined.slice(0, last_tile_start)
        remainder = combined.slice(last_tile_start)
    if remainder is not None:
        yield remainder


def _label_components(
    tile_indices: np.ndarray, leads: np.ndarray, match: Callable
) -> np.ndarray:
    """Return a connected component label per row, comparing each leader row with the later rows of its tile.

    The loop is vectorized across tiles. Pairs that are already connected are skipped, and a tile
    finishes early once all of its remaining rows are connected.
    """
    labels = np.arange(len(tile_indices))
    pending = np.arange(len(tile_indices))
    while len(pending):
        offsets = run_offsets(tile_indices[pending])
        leaders = np.repeat(pending[offsets[:-1]], np.diff(offsets))
        needs_comparison = leads[leaders] & (labels[pending] != labels[leaders])
        left = leaders[needs_comparison]
        right = pending[needs_comparison]
        is_match = match(left, right)
        label_map = np.arange(len(tile_indices))
        label_map[labels[right[is_match]]] = labels[left[is_match]]
        labels = label_map[labels]
        is_tile_active = np.logical_or.reduceat(needs_comparison, offsets[:-1])
        pending = pending[
            np.repeat(is_tile_active, np.diff(offsets)) & (pending != leaders)
        ]
    return labels
