"""Helpers for running NumPy and Arrow code on size-bounded batches inside Spark tasks.

Each Arrow batch has several off-heap copies, in both the executor JVM and its Python worker.
``with_arrow_columns`` and ``map_batches`` therefore set ``BATCH_BYTES_SETTING`` on the session unless it
is already set. The setting is not restored, because Spark only reads it when the result is evaluated.
"""

from __future__ import annotations

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Intermediate arrays use roughly 20x the memory of the input text.
CHUNK_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``max_bytes`` bytes or list elements in the first column. Rows are never split."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch.column(0).type)
            else pc.binary_length
        )
        sizes = length_fn(batch.column(0)).fill_null(0).to_numpy()
        for start, end in pairwise(
            run_offsets(sizes_to_offsets(sizes)[:-1] // max_bytes)
        ):
            yield batch.slice(start, end - start)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches so that all but the last contain at least ``min_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., dict],
    schema: str,
    *input_cols: Column | str,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` to ``df`` without a shuffle, replacing existing columns with the same names.

    ``func`` receives one Arrow array per input column and returns the new columns keyed by name. The
    first input must be a string or list column. All other columns of ``df`` stay in the JVM.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def process_batch(columns: tuple[pa.Array, ...]) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=[str(i) for i in range(len(columns))]
        )
        results = (func(*chunk.columns) for chunk in split_batches([batch], max_bytes))
        return pa.concat_arrays(
            [
                pa.record_batch(result, pa.schema(fields)).to_struct_array()
                for result in results
            ]
        )

    def process_partition(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        yield from (
            process_batch(columns if isinstance(columns, tuple) else (columns,))
            for columns in batches
        )
        _release_unused_memory()

    _limit_batch_size(df.sparkSession)
    result_col = F.arrow_udf(process_partition, output_schema)(*input_cols)
    # Use a generator so the UDF is evaluated once. Spark would inline a plain projection into every downstream filter.
    return df.select(
        *columns_except(df, output_schema.names), F.inline(F.array(result_col))
    )


def map_batches(
    df: DataFrame, func: Callable[..., Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Run ``df.mapInArrow`` on size-bounded batches. A row that exceeds the limit is passed intact."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_unused_memory()

    _limit_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def _limit_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, CHUNK_BYTES)


def _release_unused_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks, so allocators would retain their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``df``, excluding those in ``names``."""
    return [
        F.col("`" + name.replace("`", "``") + "`") for name in df.drop(*names).columns
    ]


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a size-bounded object and its code using cloudpickle. Python workers cache it across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    offsets[1:] = sizes
    return np.cumsum(offsets, out=offsets)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def count_distinct_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    filled = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment of a flat array."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    segments = pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )
    return segments.cast(pa.binary())


def as_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment of a flat array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
