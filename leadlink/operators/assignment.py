"""Greedy one-to-one assignment: at most one CRM record per lead, and one lead per record and source.

The result is equivalent to scanning all pairs from best to worst and keeping each pair whose lead and
record are still unassigned. A pair that ranks first for both its lead and its record is always kept, so
join-based passes select these mutual best pairs for as long as each pass halves the unresolved pairs.

The remaining pairs form long dependency chains. Later passes range-partition them by preference order and
scan the partitions in parallel. Each partition keeps the pairs whose outcome does not depend on an earlier
partition and leaves the rest unresolved. Pairs of a hot-key record are spread across partitions like any others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlink.operators.pairs import PAIR_KEY
from leadlink.operators.postprocess import preference_order
from leadlink.operators.ranking import first_per_group
from leadlink.operators.skew import lookup
from leadlink.session import (
    materialize,
    materialize_with_metrics,
    release_materialized,
    get_parallelism,
)

# Each task holds the leads and records of its range partition in memory, so the partition size is capped.
MIN_RANGE, MAX_RANGE = 1_000, 1_000_000

_LEAD_KEY = ["left_row_id"]
_RECORD_SOURCE_KEY = ["right_row_id", "lead_source"]
_FIRST_FLAG_KEYS = {"_first_of_lead": _LEAD_KEY, "_first_of_seat": _RECORD_SOURCE_KEY}


def assign_one_to_one(
    accepted_pairs: DataFrame, min_range: int = MIN_RANGE
) -> DataFrame:
    """Return the rows of ``accepted_pairs`` (working rows, one per pair) selected by the greedy assignment."""
    open_pairs, n_open = materialize_with_metrics(
        accepted_pairs, "open_pairs", F.count("*")
    )
    assigned_dfs = [accepted_pairs.limit(0)]
    is_halving = True
    while n_open:
        n_partitions = math.ceil(
            max(
                min(n_open / min_range, get_parallelism(accepted_pairs.sparkSession)),
                n_open / MAX_RANGE,
            )
        )
        selected = (
            _find_mutual_best_pairs(open_pairs)
            if is_halving
            else _find_guaranteed_pairs(open_pairs, n_partitions)
        )
        assigned_dfs.append(materialize(selected, "kept_pairs"))
        previous_pairs, n_previous = open_pairs, n_open
        for join_key in (_LEAD_KEY, _RECORD_SOURCE_KEY):
            open_pairs = lookup(
                open_pairs, assigned_dfs[-1].select(*join_key), join_key, "left_anti"
            )
        open_pairs, n_open = materialize_with_metrics(
            open_pairs, "open_pairs", F.count("*")
        )
        is_halving &= 2 * (n_open or 0) <= n_previous
        release_materialized(previous_pairs)
    return reduce(DataFrame.unionByName, assigned_dfs)


def _find_mutual_best_pairs(open_pairs: DataFrame) -> DataFrame:
    best_per_lead, best_per_record_source = (
        first_per_group(open_pairs, key, preference_order())
        for key in (_LEAD_KEY, _RECORD_SOURCE_KEY)
    )
    return best_per_lead.join(best_per_record_source, list(PAIR_KEY), "left_semi")


def _find_guaranteed_pairs(open_pairs: DataFrame, n_partitions: int) -> DataFrame:
    flagged = open_pairs
    for flag, key in _FIRST_FLAG_KEYS.items():
        best_pairs = first_per_group(open_pairs, key, preference_order()).select(
            *PAIR_KEY, F.lit(True).alias(flag)
        )
        flagged = flagged.join(best_pairs, list(PAIR_KEY), "left")
    partitioned = flagged.repartitionByRange(
        n_partitions, *preference_order()
    ).sortWithinPartitions(*preference_order())
    return partitioned.mapInArrow(_walk_range, flagged.schema).drop(*_FIRST_FLAG_KEYS)


def _walk_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan one sorted range partition and yield the pairs that are guaranteed to be assigned.

    Each lead or (record, source) key is known to be available, known to be assigned, or undetermined if in neither set.
    """
    available, assigned = set(), set()
    for batch in batches:
        keep_mask = []
        columns = [
            batch[name].to_pylist()
            for name in (*_LEAD_KEY, *_RECORD_SOURCE_KEY, *_FIRST_FLAG_KEYS)
        ]
        for lead_id, record_id, source, *first_flags in zip(*columns, strict=True):
            keys = lead_id, (record_id, source)
            available.update(
                key for key, is_first in zip(keys, first_flags, strict=True) if is_first
            )
            keep_mask.append(available.issuperset(keys))
            if assigned.isdisjoint(keys):
                available.difference_update(keys)
            if keep_mask[-1]:
                assigned.update(keys)
        yield batch.filter(pa.array(keep_mask, pa.bool_()))
