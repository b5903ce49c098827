"""Read input tables as streams and run streaming queries with the ``availableNow`` trigger.

A job processes all files not yet recorded in its checkpoint and then stops. Rerunning it with the
same ``output_dir``, after a failure or when new files arrive, resumes from the checkpoint.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadlink.session import (
    ROCKSDB_STATE_SETTINGS,
    configured,
    create_scratch_dir,
    get_parallelism,
)
from leadlink.sources import files
from leadlink.sources.tables import Table, TableSpec
from leadlink.sources.warehouse import INPUT_SCHEMAS, input_path, read_input

DEFAULT_BATCHES = 3
# Per-core size limit for a micro-batch. A single larger file still forms one batch.
MAX_BATCH_BYTES_PER_CORE = 256 << 20

# Every state partition writes files in every micro-batch, so scale the partition count to the input size.
_INPUT_BYTES_PER_STATE_PARTITION = 32 << 20
_INPUT_BYTES_PER_COHORT = 16 << 20
# Sort-based aggregation reads a key's existing state before its new rows, which keeps ``first`` stable.
_STATEFUL_QUERY_SETTINGS = {"spark.sql.execution.useObjectHashAggregateExec": "false"}
_SETTINGS_LOCK = threading.Lock()

BatchHandler = Callable[[DataFrame, int], object]


class StreamJob:
    """Manage a streaming job's source, tables and checkpoints. Exiting the ``with`` block awaits termination.

    ``state_partitions`` is fixed when a query first starts, so size it for future data volume. The default
    is based only on the input available at that time.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        output_dir: str | None,
        state_partitions: int | None = None,
    ) -> None:
        self.spark = spark
        self.output_dir = output_dir or create_scratch_dir(spark)
        self._state_dir = f"{self.output_dir}/streams/{name}"
        self._state_partitions = state_partitions
        self._slices = 1
        self._queries: list[StreamingQuery] = []

    def __enter__(self) -> StreamJob:
        return self

    def __exit__(self, exc_type, _exc_value, _traceback) -> None:
        try:
            for query in self._queries if exc_type is None else ():
                query.awaitTermination()
        finally:
            for query in self._queries:
                query.stop()

    def table(self, spec: TableSpec) -> Table:
        return spec.at(self.spark, self.output_dir).recover()

    def read(self, data_dir: str, table: str, min_batches: int) -> DataFrame:
        """Stream an input table's files with its declared schema, in ``min_batches`` or more micro-batches."""
        if min_batches < 1:
            raise ValueError("there must be at least one batch")
        source_path = input_path(data_dir, table)
        source_df = read_input(self.spark, data_dir, table)
        if not files.is_folder(self.spark, source_path):
            source_path = self._land(source_path, source_df, min_batches)
        cores = self.spark.sparkContext.defaultParallelism
        input_bytes = files.size_of(self.spark, source_path)
        if self._state_partitions is None:
            self._state_partitions = max(
                cores,
                min(
                    input_bytes // _INPUT_BYTES_PER_STATE_PARTITION,
                    get_parallelism(self.spark),
                ),
            )
        batch_bytes = min(
            input_bytes // min_batches + 1, cores * MAX_BATCH_BYTES_PER_CORE
        )
        self._slices = math.ceil(batch_bytes / _INPUT_BYTES_PER_COHORT)
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[table])
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(source_path)

    def start(
        self, name: str, stream_df: DataFrame, handle_batch: BatchHandler
    ) -> None:
        """Pass each micro-batch's new or updated rows to ``handle_batch``, which must be idempotent."""
        writer = stream_df.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self._state_dir}/{name}"
        )
        settings = {
            **ROCKSDB_STATE_SETTINGS,
            **_STATEFUL_QUERY_SETTINGS,
            "spark.sql.shuffle.partitions": str(self._state_partitions),
        }
        with _SETTINGS_LOCK, configured(self.spark, settings):
            self._queries.append(
                writer.foreachBatch(handle_batch).trigger(availableNow=True).start()
            )

    def cohort(self, *key_cols: str) -> Column:
        """Return a cohort ID made of the micro-batch timestamp and the hash bucket of ``key_cols``.

        An aggregation by ``key_cols`` keeps the ``first`` cohort ID in its state, and output tables are partitioned
        by it. A micro-batch therefore rewrites one partition of bounded size for each cohort it updates.
        """
        return F.concat_ws(
            "-",
            F.unix_millis(F.current_timestamp()),
            F.pmod(F.hash(*key_cols), F.lit(self._slices)),
        )

    @contextmanager
    def stored(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Materialize a micro-batch for repeated scans and read it in the job's session, where AQE is enabled."""
        scratch_dir = create_scratch_dir(self.spark)
        batch_df.write.parquet(f"{scratch_dir}/batch")
        yield self.spark.read.schema(batch_df.schema).parquet(f"{scratch_dir}/batch")
        files.remove_temporary_folder(self.spark, scratch_dir)

    def _land(self, file_path: str, df: DataFrame, min_batches: int) -> str:
        """Copy a single-file table to a landing directory, because Spark can only stream from directories.

        Each row is copied exactly once. When the file changes, only the missing rows are appended, which also
        completes an interrupted copy. Rows deleted from the file cannot be retracted and raise ``ValueError``.
        """
        landing_dir = f"{self._state_dir}/landing"
        marker_path = (
            f"{self._state_dir}/landed/{files.get_file_version(self.spark, file_path)}"
        )
        if files.exists(self.spark, marker_path):
            return landing_dir
        if files.exists(self.spark, landing_dir):
            landed_df = self.spark.read.schema(df.schema).parquet(landing_dir)
            if not landed_df.exceptAll(df).isEmpty():
                raise ValueError(
                    f"{file_path} has lost rows that were streamed already; start anew in another output_dir"
                )
            df = df.exceptAll(landed_df)
        df.write.mode("append").option(
            "maxRecordsPerFile", math.ceil(df.count() / min_batches)
        ).parquet(landing_dir)
        files.make_folder(self.spark, marker_path)
        return landing_dir
