"""Registers Parquet directories as external tables in the Spark catalog, one database per parent directory.

No metastore is needed. Because the default catalog does not persist tables beyond the session, each table's
layout is stored in a sibling ``_tables`` directory, so that any later session can register it again.
"""

from __future__ import annotations

import hashlib
import json
import re
import secrets
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from leadlink.sources import files

PARTITION_COLUMN = "part"

_NOTES, _LAYOUT = "_tables", "layout"


class TableLayout(NamedTuple):
    """A table's schema, whether it is partitioned by an extra ``PARTITION_COLUMN``, and its sorted bucket spec."""

    columns: str
    partitioned: bool
    cluster_by: str | None
    buckets: int


def metadata_path(path: str, kind: str) -> str:
    parent_dir, _, name = path.rpartition("/")
    return f"{parent_dir}/{_NOTES}/{name}.{kind}"


def read_layout(spark: SparkSession, path: str) -> TableLayout | None:
    layout_json = files.read_bytes(spark, metadata_path(path, _LAYOUT))
    return TableLayout(**json.loads(layout_json)) if layout_json else None


def write_layout(spark: SparkSession, path: str, layout: TableLayout) -> None:
    files.write_bytes(
        spark, metadata_path(path, _LAYOUT), json.dumps(layout._asdict()).encode()
    )


def default_database_name(spark: SparkSession, directory: str) -> str:
    """Return the default database name for a directory's tables: its base name plus a hash of its qualified path."""
    qualified_path = files.qualify_path(spark, directory)
    return _make_identifier(qualified_path.rpartition("/")[2], qualified_path)


def table_name(database: str, path: str) -> str:
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(f"{database!r} is no name for a database")
    name = path.rpartition("/")[2]
    return f"{database}.{name if re.fullmatch('[a-z][a-z0-9_]*', name) else _make_identifier(name, name)}"


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    layout: TableLayout,
    df: DataFrame | None = None,
) -> None:
    """Register ``path`` as the external table ``name`` if not already registered, and sync its partitions.

    Pass ``df`` to create and populate a table whose directory does not exist yet. Raises
    ``FileExistsError`` if ``name`` is already registered for a different location.
    """
    location = files.qualify_path(spark, path)
    sql_params = {
        "location": location,
        "layout": json.dumps(layout),
        "folder": location.rpartition("/")[0],
    }
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]} LOCATION {{folder}}",
        **sql_params,
    )
    if spark.catalog.tableExists(name):
        properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        if properties.get("leadlink.place") != _digest(location):
            raise FileExistsError(
                f"the name {name} stands for another table than {path}"
            )
        if df is not None or properties.get("leadlink.layout") != _digest(
            sql_params["layout"]
        ):
            # Dropping an external table does not delete its files.
            spark.sql(f"DROP TABLE {name}")

    columns = (
        f"{layout.columns}, {PARTITION_COLUMN} STRING"
        if layout.partitioned
        else layout.columns
    )
    clauses = [
        (
            f"CREATE TABLE IF NOT EXISTS {name} ({columns})"
            if df is None
            else f"CREATE TABLE {name}"
        )
    ]
    # A random attempt ID prevents a write from committing files left behind by a crashed session.
    clauses.append(
        f"""
        USING parquet LOCATION {{location}}
        OPTIONS (partitionOverwriteMode 'dynamic', 'mapreduce.job.application.attempt.id' {secrets.randbits(30)})
        TBLPROPERTIES ('leadlink.place' '{_digest(location)}', 'leadlink.layout' '{_digest(sql_params["layout"])}')"""
    )
    if layout.partitioned:
        clauses.append(f"PARTITIONED BY ({PARTITION_COLUMN})")
    if bucket_key := layout.cluster_by:
        clauses.append(
            f"CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {layout.buckets} BUCKETS"
        )
    if df is not None:
        clauses.append("AS SELECT * FROM {rows}")
    spark.sql(" ".join(clauses), rows=df, **sql_params)
    if layout.partitioned and files.exists(spark, path):
        spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)


def register_tables(
    spark: SparkSession, directory: str, database: str | None = None
) -> str:
    """Register all committed tables under ``directory`` in this session and return their database name."""
    database = database or default_database_name(spark, directory)
    metadata_files = files.list_names(spark, f"{directory}/{_NOTES}")
    table_paths = [
        f"{directory}/{name.removesuffix(f'.{_LAYOUT}')}"
        for name in metadata_files
        if name.endswith(f".{_LAYOUT}")
    ]
    committed_paths = [
        path for path in table_paths if files.exists(spark, f"{path}/_SUCCESS")
    ]
    if not committed_paths:
        raise FileNotFoundError(f"{directory} holds no result tables")
    for path in committed_paths:
        register_table(
            spark, table_name(database, path), path, read_layout(spark, path)
        )
    return database


def _make_identifier(prefix: str, hash_input: str) -> str:
    return f"{re.sub('^[^a-z]*|[^a-z0-9]+', '_', prefix.lower()).strip('_')[:40]}_{_digest(hash_input)}"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:10]
