"""Spark session setup and the shared scratch directory for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from leadlink.sources import files

# Streaming state grows with the number of keys, so it must be kept off the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Name processing is CPU-intensive per byte, so small shuffles should not be coalesced into too few partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    **ROCKSDB_STATE_SETTINGS,
    # A run exceeds the default codegen cache of 100 classes, and artifact isolation recompiles them per session.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_MAX_CONCURRENT_JOBS = 8
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("leadlink").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same tables and settings but isolated temporary views and functions."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` to the session for the duration of a ``with`` block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="leadlink-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory under the shared directory. It is deleted when Spark shuts down."""
    scratch_dir = f"{get_shared_dir(spark)}/leadlink-{uuid.uuid4().hex}"
    files.make_temporary_folder(spark, scratch_dir)
    return scratch_dir


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss. Downstream steps also get
    column pruning and accurate size statistics for join strategy selection.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark)
    rows.write.parquet(f"{scratch_dir}/{name}")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{scratch_dir}/{name}")
    _MATERIALIZED_PATHS[materialized_df] = scratch_dir
    return materialized_df


def stored_once(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the result cached at ``path``, first writing the output of ``compute`` there if it does not exist."""
    if not files.exists(spark, path):
        staging_path = f"{path}-{uuid.uuid4().hex}"
        compute().write.parquet(staging_path)
        files.rename(spark, staging_path, path)
    return spark.read.parquet(path)


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        files.remove_temporary_folder(df.sparkSession, _MATERIALIZED_PATHS.pop(df))


def materialize_with_metrics(
    rows: DataFrame, name: str, *metrics: Column, keep: Column | None = None
) -> tuple:
    """Materialize ``rows`` and return the result, followed by the aggregate ``metrics`` observed during the write.

    If ``keep`` is given, the metrics cover all rows, but only rows matching that predicate are written.
    """
    observation = Observation()
    named_metrics = {f"measure_{i}": metric for i, metric in enumerate(metrics)}
    observed_df = rows.observe(
        observation, *[metric.alias(alias) for alias, metric in named_metrics.items()]
    )
    materialized_df = materialize(
        observed_df if keep is None else observed_df.filter(keep), name
    )
    return materialized_df, *map(observation.get.get, named_metrics)


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Return ``action(item)`` for each item, submitting the independent Spark jobs concurrently."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for a CPU-bound step."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a scan with fewer files than cores, so that expensive per-row work uses all cores."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(num_cores) if len(rows.inputFiles()) < num_cores else rows
