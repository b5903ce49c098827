"""Distributed word clustering with the exchange algorithm (Kneser and Ney, 1993; Uszkoreit and Brants, 2008).

Units (vocabulary items) are partitioned into blocks by id. Class assignments are stored as one row per
block, and bigram counts as tiles, each covering one block and one block of neighbours. Each pass aggregates
the tiles by unit and neighbour class. With the neighbours' classes held fixed, a task then moves each
unit of a block to the class that most increases the likelihood of the class bigram model. Blocks share
only the class transition counts, so the number of units is unbounded.

The most frequent units are all in the first block, because moving frequent units independently makes the
likelihood oscillate. That block's bigrams are spread over many tasks and combined by tree aggregation, so
the task that reassigns its units reads a few fixed-size partial sums regardless of corpus size.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlink.llm.batches import (
    map_batches,
    run_offsets,
    broadcast_with_code,
    count_distinct_values,
)
from leadlink.operators.skew import broadcast_join_if_small
from leadlink.session import materialize, release_materialized

# A cell index encodes the neighbour, side and position in the block. ``gaps`` delta-encodes the non-zero cells' indices.
BIGRAM_COUNTS_SCHEMA = "block long, gaps binary, counts binary"

_BLOCK_UNITS = 1 << 14
_CELLS_PER_BATCH = 1 << 20
# Rare units move in groups between updates of the totals, limited by unit count and by share of the mean class size.
_GROUP_UNITS, _GROUP_SHARE = 256, 1 / 64
_CLASSES_SCHEMA = "block long, classes binary"
_SUMS_SCHEMA = f"{_CLASSES_SCHEMA}, gaps binary, counts binary"
_HEADER_FORMAT = "<qb"


class Clustering(NamedTuple):
    """Materialized class assignments per block, and the matrix of class transition counts."""

    blocks: DataFrame
    transitions: np.ndarray

    @property
    def likelihood(self) -> float:
        """The class-dependent term of the per-token log-likelihood: the mutual information of adjacent classes."""
        counts = self.transitions
        marginal_terms = (
            _x_log_x(counts.sum(axis=0)).sum() + _x_log_x(counts.sum(axis=1)).sum()
        )
        return (_x_log_x(counts).sum() - marginal_terms + _x_log_x(counts.sum())) / max(
            counts.sum(), 1
        )

    def by_unit(self) -> DataFrame:
        """Return one row per ``unit`` with its ``class``."""

        def explode_blocks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in _iter_rows(batches):
                classes = decompress_ints(row["classes"])
                yield pa.record_batch(
                    {
                        "unit": row["block"] * _BLOCK_UNITS + np.arange(len(classes)),
                        "class": classes,
                    }
                )

        return map_batches(self.blocks, explode_blocks, "unit long, class long")


def partial_bigram_counts(
    sequences: Iterable[np.ndarray], n_units: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``BIGRAM_COUNTS_SCHEMA`` batches that count every bigram once for each of its two units."""
    cells_per_block = n_units * 2 * _BLOCK_UNITS

    def to_cell_indices(units: np.ndarray) -> np.ndarray:
        unit_offsets = units // _BLOCK_UNITS * cells_per_block + units % _BLOCK_UNITS
        neighbour_offsets = units * (2 * _BLOCK_UNITS)
        return np.concatenate(
            [
                unit_offsets[:-1] + neighbour_offsets[1:],
                unit_offsets[1:] + neighbour_offsets[:-1] + _BLOCK_UNITS,
            ]
        )

    for chunk in _iter_chunks(map(to_cell_indices, sequences), len):
        cells, counts = count_distinct_values(np.concatenate(chunk))
        yield pa.record_batch(
            _split_cells_by_range(cells, counts, cells_per_block, "block")
        )


def cluster_units(
    bigram_counts: DataFrame,
    n_units: int,
    n_classes: int,
    min_gain: float,
    *,
    sums_per_task: int = 8,
) -> Clustering:
    """Cluster units using the output of ``partial_bigram_counts``. Class 0 is reserved for unit 0.

    Iterates until a pass gains less than ``min_gain`` nats per token. Each block's partial sums are tree-aggregated
    so that no task reads many more than ``sums_per_task`` of them; this setting does not affect the result.
    """
    if min_gain <= 0 or min(n_classes, sums_per_task) < 2:
        raise ValueError(
            "the least gain must be positive, and there must be at least 2 classes and sums per task"
        )
    tiles = materialize(_aggregate_tiles(bigram_counts), "bigrams")
    blocks = _init_classes(bigram_counts.sparkSession, n_units, n_classes)
    previous = None
    while True:
        contexts = materialize(
            _count_class_contexts(tiles, blocks, n_classes), "contexts"
        )
        current = Clustering(blocks, _compute_transition_counts(contexts, n_classes))
        if previous:
            worse, better = sorted(
                [current, previous], key=lambda clustering: clustering.likelihood
            )
            release_materialized(worse.blocks)
            if current.likelihood - previous.likelihood < min_gain:
                release_materialized(tiles, contexts)
                return better
        partial_sums = contexts.drop("transitions")
        n_buckets = contexts.groupBy("block").count().groupBy().max("count").first()[0]
        while (n_buckets := math.ceil((n_buckets or 0) / sums_per_task)) > 1:
            partial_sums = _merge_partial_sums(partial_sums, n_buckets, n_classes)
        blocks = materialize(
            _run_exchange_pass(partial_sums, current.transitions), "classes"
        )
        previous = current
        release_materialized(contexts)


def compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers. Bytes are grouped by significance, since the high bytes are mostly zero."""
    width = int(values.max(initial=0)).bit_length() // 8 + 1
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T.copy()
    return struct.pack(_HEADER_FORMAT, len(values), width) + pa.compress(
        planes.tobytes(), "zstd", asbytes=True
    )


def decompress_ints(compressed: bytes) -> np.ndarray:
    """Decompress the output of ``compress_ints``."""
    (size, width), payload = (
        struct.unpack_from(_HEADER_FORMAT, compressed),
        compressed[struct.calcsize(_HEADER_FORMAT) :],
    )
    planes = np.frombuffer(
        pa.decompress(payload, size * width, "zstd", asbytes=True), np.uint8
    )
    values = np.zeros((size, 8), np.uint8)
    for byte_index, plane in enumerate(planes.reshape(width, size)):
        values[:, byte_index] = plane
    return values.view("<i8").ravel()


def _aggregate_tiles(bigram_counts: DataFrame) -> DataFrame:
    """Sum each block's partial counts and split them into tiles by ``neighbours``. Skewed blocks span several tasks."""

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in groupby(_iter_rows(batches), itemgetter("block")):
            for chunk in _iter_chunks(
                map(_decode_cells, rows), lambda decoded: len(decoded[0])
            ):
                cells, counts = map(np.concatenate, zip(*chunk, strict=True))
                order = np.argsort(cells, kind="stable")
                starts = run_offsets(cells[order])[:-1]
                cells = cells[order[starts]]
                counts = np.add.reduceat(counts[order], starts)
                tiles = _split_cells_by_range(
                    cells, counts, 2 * _BLOCK_UNITS**2, "neighbours"
                )
                yield pa.record_batch({"block": [block] * len(tiles["gaps"]), **tiles})

    by_block = bigram_counts.hint("rebalance", "block").sortWithinPartitions("block")
    return map_batches(
        by_block,
        merge_counts,
        "block long, neighbours long, gaps binary, counts binary",
    )


def _init_classes(spark: SparkSession, n_units: int, n_classes: int) -> DataFrame:
    def assign_round_robin(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            units = np.arange(row["id"], min(row["id"] + _BLOCK_UNITS, n_units))
            classes = np.where(units == 0, 0, 1 + (units - 1) % (n_classes - 1))
            yield pa.record_batch(
                {
                    "block": [row["id"] // _BLOCK_UNITS],
                    "classes": [compress_ints(classes)],
                }
            )

    return materialize(
        map_batches(
            spark.range(0, n_units, _BLOCK_UNITS), assign_round_robin, _CLASSES_SCHEMA
        ),
        "classes",
    )


def _count_class_contexts(
    tiles: DataFrame, blocks: DataFrame, n_classes: int
) -> DataFrame:
    """Compute partial sums per block: for each unit, the counts of following classes, then of preceding classes."""
    width = 2 * n_classes

    def count_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (block, compressed_classes), rows in groupby(
            _iter_rows(batches), itemgetter("block", "classes")
        ):
            classes = decompress_ints(compressed_classes)
            contexts = np.zeros(len(classes) * width, np.int64)
            for row in rows:
                columns = (
                    decompress_ints(row["neighbour_classes"])[:, None] + [0, n_classes]
                ).ravel()
                cells, counts = _decode_cells(row)
                np.add.at(
                    contexts,
                    (cells & (_BLOCK_UNITS - 1)) * width
                    + columns[cells // _BLOCK_UNITS],
                    counts,
                )
            cells = np.flatnonzero(contexts)
            totals = np.zeros(n_classes * width, np.int64)
            np.add.at(
                totals, classes[cells // width] * width + cells % width, contexts[cells]
            )
            transitions = totals.reshape(n_classes, width)[:, :n_classes].ravel()
            partial_sum = {
                "block": block,
                "classes": compressed_classes,
                **_encode_cells(cells, contexts[cells]),
            }
            yield pa.RecordBatch.from_pylist(
                [{**partial_sum, "transitions": transitions}]
            )

    tiles = broadcast_join_if_small(
        tiles, blocks.toDF("neighbours", "neighbour_classes"), ["neighbours"], "inner"
    )
    tiles = broadcast_join_if_small(tiles, blocks, ["block"], "inner")
    return map_batches(
        tiles, count_contexts, f"{_SUMS_SCHEMA}, transitions array<long>"
    )


def _compute_transition_counts(contexts: DataFrame, n_classes: int) -> np.ndarray:
    cells = (
        contexts.select(F.posexplode("transitions"))
        .groupBy("pos")
        .agg(F.sum("col").alias("n"))
        .toArrow()
    )
    transitions = np.zeros(n_classes**2, np.int64)
    transitions[cells["pos"].to_numpy()] = cells["n"].to_numpy()
    return transitions.reshape(n_classes, n_classes)


def _merge_partial_sums(
    partial_sums: DataFrame, n_buckets: int, n_classes: int
) -> DataFrame:
    """Merge partial sums into at most ``n_buckets`` rows per block, preserving the totals."""

    def merge_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, classes, contexts in _iter_block_totals(batches, n_classes):
            cells = np.flatnonzero(contexts)
            encoded = _encode_cells(cells, contexts.ravel()[cells])
            yield pa.RecordBatch.from_pylist(
                [{"block": block, "classes": compress_ints(classes), **encoded}]
            )

    salted = partial_sums.repartition(
        "block", F.pmod(F.xxhash64("gaps", "counts"), F.lit(n_buckets))
    )
    return map_batches(salted.sortWithinPartitions("block"), merge_sums, _SUMS_SCHEMA)


def _run_exchange_pass(partial_sums: DataFrame, transitions: np.ndarray) -> DataFrame:
    """Run one exchange pass over all units and return each block's updated class assignments."""
    totals = broadcast_with_code(
        partial_sums.sparkSession, np.hstack([transitions, transitions.T])
    )

    def reassign_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, classes, contexts in _iter_block_totals(batches, len(totals.value)):
            yield pa.record_batch(
                {
                    "block": [block],
                    "classes": [
                        compress_ints(reassign_classes(classes, contexts, totals.value))
                    ],
                }
            )

    return map_batches(
        partial_sums.repartition("block").sortWithinPartitions("block"),
        reassign_blocks,
        _CLASSES_SCHEMA,
    )


def _iter_block_totals(
    batches: Iterable[pa.RecordBatch], n_classes: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each block's id, class assignments and summed context counts. The input must be sorted by block."""
    for (block, compressed_classes), rows in groupby(
        _iter_rows(batches), itemgetter("block", "classes")
    ):
        classes = decompress_ints(compressed_classes)
        contexts = np.zeros(len(classes) * 2 * n_classes, np.int64)
        for cells, counts in map(_decode_cells, rows):
            contexts[cells] += counts
        yield block, classes, contexts.reshape(len(classes), -1)


def reassign_classes(
    classes: np.ndarray, contexts: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Move each unit, most frequent first, to the class with the highest likelihood gain and return the new classes.

    ``contexts`` holds each unit's counts of following classes, then of preceding classes.
    ``totals`` holds the same counts per class, summed over all units. Ties go to the lowest class id.
    """
    classes, totals, width = classes.copy(), totals.copy(), totals.shape[1]
    unit_counts = contexts.sum(axis=1) * (classes > 0)
    units = np.argsort(-unit_counts, kind="stable")[: np.count_nonzero(unit_counts)]
    weights = np.maximum(
        unit_counts[units] / (_GROUP_SHARE * totals.sum(axis=1).mean()),
        1 / _GROUP_UNITS,
    )
    for start, end in pairwise(run_offsets(np.floor(np.cumsum(weights)))):
        group = units[start:end]
        class_sizes = totals.sum(axis=1)
        old_classes = classes[group]
        group_counts = unit_counts[group]
        rows, columns = np.nonzero(contexts[group])
        cell_counts = contexts[group[rows], columns]
        # Most counts are small, so many units share a (count, column) term. Compute each distinct term once.
        terms, term_indices = np.unique(
            cell_counts * width + columns, return_inverse=True
        )
        term_deltas = _x_log_x_delta(totals.T[terms % width], (terms // width)[:, None])
        gains = np.add.reduceat(
            term_deltas[term_indices], run_offsets(rows)[:-1]
        ) - _x_log_x_delta(class_sizes, group_counts[:, None])
        old_class_gains = np.bincount(
            rows,
            _x_log_x_delta(
                totals[old_classes[rows], columns] - cell_counts, cell_counts
            ),
        )
        gains[np.arange(len(group)), old_classes] = old_class_gains - _x_log_x_delta(
            class_sizes[old_classes] - group_counts, group_counts
        )
        classes[group] = new_classes = 1 + np.argmax(gains[:, 1:], axis=1)
        np.subtract.at(totals.ravel(), old_classes[rows] * width + columns, cell_counts)
        np.add.at(totals.ravel(), new_classes[rows] * width + columns, cell_counts)
    return classes


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _iter_chunks(items: Iterable, count_cells: Callable[..., int]) -> Iterator[list]:
    """Group items into lists of about ``_CELLS_PER_BATCH`` cells."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += count_cells(item)
        if size >= _CELLS_PER_BATCH:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _split_cells_by_range(
    cells: np.ndarray, counts: np.ndarray, range_size: int, id_col: str
) -> dict:
    """Return columns with one row per non-empty range of ``range_size`` cells, with the range id in ``id_col``."""
    range_ids, positions = np.divmod(cells, range_size)
    offsets = run_offsets(range_ids)
    parts = [
        _encode_cells(positions[start:end], counts[start:end])
        for start, end in pairwise(offsets)
    ]
    return {
        id_col: range_ids[offsets[:-1]],
        **{column: [part[column] for part in parts] for column in ("gaps", "counts")},
    }


def _encode_cells(cells: np.ndarray, counts: np.ndarray) -> dict:
    return {
        "gaps": compress_ints(np.diff(cells, prepend=0)),
        "counts": compress_ints(counts),
    }


def _decode_cells(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.cumsum(decompress_ints(row["gaps"])), decompress_ints(row["counts"])


def _x_log_x_delta(counts: np.ndarray, increment: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + increment) - _x_log_x(counts)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
