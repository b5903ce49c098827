"""Output tables, stored as native Spark Parquet tables whose files contain exactly the current rows.

Tables can be queried by name or read by path. Appends use ``INSERT INTO`` and replacements use
``INSERT OVERWRITE``, both resolving columns by name. Replacement data is fully staged next to the
table first, so a failure during staging leaves the table unchanged, and the next write recovers from
a failed insert. Writes only go to directories that were created as output tables.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadlink.operators.skew import broadcast_join_if_small, lookup
from leadlink.session import (
    materialize_with_metrics,
    release_materialized,
    create_scratch_dir,
)
from leadlink.sources import catalog, files
from leadlink.sources.catalog import PARTITION_COLUMN, TableLayout
from leadlink.sources.warehouse import SchemaError, check_columns

# Partition names are sanitized to stay distinct on any file system. Values with the same sanitized name share a partition.
_NOT_IN_PART_NAME = "[^A-Za-z0-9.-]"
_PART_NAME_LENGTH = 100


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout. ``key`` matches incoming rows to existing ones for upserts and deduplication.

    A table is partitioned either by ``part``, a low-cardinality expression, or, if ``labelled``, by
    the label of each append. ``cluster_by`` names the column to bucket and sort by.
    A table with ``part`` may instead sort its files by ``sort_by``, so filters on that column can skip Parquet pages.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    cluster_by: str | None = None
    part: Callable[[], Column] | None = None
    labelled: bool = False
    sort_by: str | None = None

    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    def named(self, name: str) -> TableSpec:
        """Return a copy of this spec with a different table name."""
        return replace(self, name=name)

    def with_features(self, feature_names: Iterable[str]) -> TableSpec:
        """Return a copy of this spec with a double column added for each feature missing from the schema."""
        new_columns = [
            f"{name} double" for name in feature_names if name not in self.columns()
        ]
        return replace(self, schema=", ".join([self.schema, *new_columns]))

    def at(
        self,
        spark: SparkSession,
        base_dir: str | None,
        *,
        database: str | None = None,
        buckets: int = 0,
    ) -> Table:
        """Return this table under ``base_dir``, or under a new scratch directory if none is given.

        A bucketed table's ``buckets`` count is fixed on first write and defaults to one per core.
        """
        return Table(
            spark,
            self,
            f"{base_dir or create_scratch_dir(spark)}/{self.name}",
            database,
            buckets,
        )

    def stored(self, spark: SparkSession, path: str) -> Table:
        """Open the existing table at ``path`` with this spec, or raise ``FileNotFoundError``."""
        table = Table(spark, self, files.qualify_path(spark, str(path)))
        if not table.exists():
            raise FileNotFoundError(f"there is no finished {self.name} table at {path}")
        return table


class Table:
    """A Parquet table. Concurrent writers are not supported, and DataFrames must be re-read after a write."""

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        path: str,
        database: str | None = None,
        buckets: int = 0,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.path = path
        self.schema = StructType.fromDDL(spec.schema)
        self.columns = self.schema.fieldNames()
        self._database = database
        self._buckets = buckets or spark.sparkContext.defaultParallelism
        self._declared: TableLayout | None = None

    @cached_property
    def name(self) -> str:
        """The table's name in the Spark SQL catalog."""
        database = self._database or catalog.default_database_name(
            self.spark, self.path.rpartition("/")[0]
        )
        return catalog.table_name(database, self.path)

    @property
    def buckets(self) -> int:
        stored_layout = catalog.read_layout(self.spark, self.path)
        return stored_layout.buckets if stored_layout else self._buckets

    def exists(self) -> bool:
        return files.exists(self.spark, f"{self.path}/_SUCCESS") and bool(
            catalog.read_layout(self.spark, self.path)
        )

    def has_label(self, label: str) -> bool:
        """Return whether an append with this label has completed."""
        return self.exists() and files.exists(
            self.spark, f"{self.path}/{PARTITION_COLUMN}={label}"
        )

    def read(self, partition_values: Iterable | None = None) -> DataFrame:
        """Read the table, optionally pruned to the partitions containing ``partition_values``. A missing table reads as empty."""
        df = (
            self._scan()
            if partition_values is None
            else self._scan(map(_partition_name, partition_values))
        )
        return df.selectExpr(*self.columns)

    def read_all_columns(self) -> DataFrame:
        """Read all stored data columns, including those not declared in the spec."""
        return self._scan().drop(PARTITION_COLUMN)

    def read_labelled(self, label: str) -> DataFrame:
        """Read the rows appended under ``label``."""
        return self._scan([label]).selectExpr(*self.columns)

    def read_flagging(self, label: str, flag_column: str) -> DataFrame:
        """Read the table with a boolean ``flag_column`` marking the rows appended under ``label``."""
        return self._scan().select(
            *self.columns, (F.col(PARTITION_COLUMN) == label).alias(flag_column)
        )

    def holds(self, df: DataFrame, clear: DataFrame | None = None) -> bool:
        """Return whether ``upsert`` with these arguments would be a no-op."""
        key = F.struct(*self.spec.key).alias("_key")
        keys_df = (
            df.select(key)
            .union((df if clear is None else clear).select(key))
            .distinct()
        )
        existing_df = lookup(
            self.read().select("*", key), keys_df, ["_key"], "left_semi"
        ).select(*self.columns)
        signed_df = existing_df.withColumn("_sign", F.lit(-1)).unionByName(
            df.withColumn("_sign", F.lit(1))
        )
        return (
            self.exists()
            and signed_df.groupBy(*self.columns)
            .sum("_sign")
            .filter("`sum(_sign)` != 0")
            .isEmpty()
        )

    def create(self, df: DataFrame) -> Table:
        """Write a new table, failing if it already exists."""
        if self.recover().exists():
            raise FileExistsError(f"table {self.path} already exists")
        return self.overwrite(df)

    def overwrite(self, df: DataFrame) -> Table:
        """Overwrite the entire table with ``df``, regardless of its previous schema."""
        return self._fill(self._arranged(self._placed(self._by_name(df), "initial")))

    def append(self, df: DataFrame, label: str | None = None) -> Table:
        """Append rows, creating the table if needed. Idempotent per ``label``: later appends with the same label are skipped."""
        if label is not None and not (
            self.spec.labelled and re.fullmatch(r"[A-Za-z0-9_.-]+", label)
        ):
            raise ValueError(
                f"label {label!r} needs a labelled table and only letters, digits, '_', '.' and '-'"
            )
        if label is not None and self.has_label(label):
            return self
        label = label or uuid.uuid4().hex[:12]
        df = self._arranged(self._placed(self._by_name(df), label))
        self._require_layout()._insert(
            "OVERWRITE" if self.spec.labelled else "INTO", df
        )
        if self.spec.labelled:
            files.make_folder(self.spark, f"{self.path}/{PARTITION_COLUMN}={label}")
        return self

    def append_missing(self, df: DataFrame) -> Table:
        """Append only the rows whose key is not already in the table."""
        return self.append(
            df.join(self.recover().read(), list(self.spec.key), "left_anti")
        )

    def upsert(
        self, df: DataFrame, clear: DataFrame | None = None, by: Sequence[str] = ()
    ) -> Table:
        """Delete existing rows that match ``df`` or ``clear`` on ``by`` (default: the table key), and insert ``df``.

        Only the affected partitions are read and rewritten. Key comparison is null-safe.
        """
        if not (self.spec.key and self.spec.part):
            raise ValueError(
                f"table {self.spec.name} has no key and partitions to replace rows by"
            )
        df = self._by_name(df)
        if not self._require_layout().exists():
            return self.overwrite(df)
        changes_df = self._placed(df).withColumn("_is_row", F.lit(True))
        by = by or self.spec.key
        if clear is not None:
            changes_df = changes_df.unionByName(
                self._placed(clear).select(*by, PARTITION_COLUMN).distinct(),
                allowMissingColumns=True,
            )
        changes_df, partitions = materialize_with_metrics(
            changes_df, "changes", F.to_json(F.collect_set(PARTITION_COLUMN))
        )
        if partitions := json.loads(partitions or "[]"):
            key = F.struct(*by).alias("_key")
            unchanged_df = broadcast_join_if_small(
                self._scan(partitions).select("*", key),
                changes_df.select(key),
                ["_key"],
                "left_anti",
            )
            merged_df = (
                changes_df.filter("_is_row")
                .drop("_is_row")
                .unionByName(unchanged_df.drop("_key"))
            )
            self._replace(self._arranged(merged_df), self._layout(), partitions)
        release_materialized(changes_df)
        return self

    def copy_to(self, target: Table, label: str | None = None) -> Table:
        """Overwrite ``target`` with this table's rows, unless the last copy to it completed with the same ``label``.

        If both tables are partitioned and their specs differ only in name, partitions are preserved without a shuffle.
        """
        if files.qualify_path(self.spark, self.path) == files.qualify_path(
            self.spark, target.path
        ):
            raise ValueError(f"cannot copy {self.path} onto itself")
        marker_path = catalog.metadata_path(target.recover().path, "copy")
        if not (
            label
            and target.exists()
            and files.read_bytes(self.spark, marker_path) == label.encode()
        ):
            files.write_bytes(self.spark, marker_path, b"")
            self.recover()
            if self.spec.part and self.spec.named(target.spec.name) == target.spec:
                target._fill(
                    self._sorted(
                        self._scan().selectExpr(*self.columns, PARTITION_COLUMN)
                    )
                )
            else:
                target.overwrite(self.read())
            files.write_bytes(self.spark, marker_path, (label or "").encode())
        return target

    def recover(self) -> Table:
        """Complete any pending overwrite that was fully staged but not fully inserted."""
        marker_path = catalog.metadata_path(self.path, "pending")
        if not (pending := files.read_bytes(self.spark, marker_path)):
            return self
        staging_name, layout, partitions = json.loads(pending)
        staging_path = catalog.metadata_path(self.path, staging_name)
        layout = TableLayout(*layout)
        if layout != catalog.read_layout(self.spark, self.path):
            catalog.write_layout(self.spark, self.path, layout)
        schema_ddl = (
            f"{layout.columns}, {PARTITION_COLUMN} STRING"
            if layout.partitioned
            else layout.columns
        )
        staged_df = self.spark.read.schema(schema_ddl).parquet(staging_path)
        self._insert("OVERWRITE", self._sorted(staged_df))
        for partition in (
            set(partitions) - set(_list_partitions(self.spark, staging_path))
            if layout.partitioned
            else ()
        ):
            self._insert(
                "OVERWRITE",
                staged_df.drop(PARTITION_COLUMN).limit(0),
                f"PARTITION ({PARTITION_COLUMN} = '{partition}')",
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({PARTITION_COLUMN} = '{partition}')"
            )
        files.write_bytes(self.spark, marker_path, b"")
        return self

    def _fill(self, df: DataFrame) -> Table:
        """Overwrite the table with rows that already have their partition values and are distributed for writing."""
        layout = self._layout()
        if files.list_names(self.spark, self.recover().path):
            self._claim()
            return self._replace(df, layout, _list_partitions(self.spark, self.path))
        catalog.write_layout(self.spark, self.path, layout)
        if layout.partitioned:
            return self._insert("OVERWRITE", df)
        catalog.register_table(df.sparkSession, self.name, self.path, layout, df)
        self._declared = layout
        return self._finish()

    def _replace(
        self, df: DataFrame, layout: TableLayout, partitions: list[str]
    ) -> Table:
        staging_name = f"staged-{uuid.uuid4().hex}"
        with files.staging_folder(
            self.spark, catalog.metadata_path(self.path, staging_name)
        ) as staging_path:
            df.write.parquet(
                staging_path,
                partitionBy=[PARTITION_COLUMN] if layout.partitioned else [],
            )
            pending = json.dumps([staging_name, layout, partitions]).encode()
            files.write_bytes(
                self.spark, catalog.metadata_path(self.path, "pending"), pending
            )
            return self.recover()

    def _insert(self, mode: str, df: DataFrame, partition_clause: str = "") -> Table:
        self._declare()
        df.sparkSession.sql(
            f"INSERT {mode} {self.name} {partition_clause} BY NAME SELECT * FROM {{rows}}",
            rows=df,
        )
        return self._finish()

    def _finish(self) -> Table:
        files.write_bytes(self.spark, f"{self.path}/_SUCCESS", b"")
        self.spark.catalog.refreshTable(self.name)
        return self

    def _scan(self, partitions: Iterable[str] | None = None) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame(
                [], f"{self.spec.schema}, {PARTITION_COLUMN} string"
            ).limit(0)
        self._declare()
        df = self.spark.table(self.name)
        check_columns(self.path, df.schema, self.schema, allow_extra=True)
        return (
            df
            if partitions is None
            else df.filter(F.col(PARTITION_COLUMN).isin(sorted(set(partitions))))
        )

    def _declare(self) -> None:
        if (layout := catalog.read_layout(self.spark, self.path)) != self._declared:
            catalog.register_table(self.spark, self.name, self.path, layout)
            self._declared = layout

    def _layout(self) -> TableLayout:
        schema_ddl = ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in self.schema
        )
        return TableLayout(
            schema_ddl,
            bool(self.spec.part or self.spec.labelled),
            self.spec.cluster_by,
            self.buckets,
        )

    def _claim(self) -> TableLayout:
        """Return the stored layout, initializing it only in an empty directory to avoid overwriting unrelated files."""
        if stored_layout := catalog.read_layout(self.spark, self.path):
            if stored_layout.partitioned != self._layout().partitioned:
                raise SchemaError(
                    f"{self.path} is partitioned otherwise than a {self.spec.name} table"
                )
            return stored_layout
        if existing_files := files.list_names(self.spark, self.path):
            raise FileExistsError(
                f"{self.path} holds {existing_files[0]}, which is no part of a {self.spec.name} table"
            )
        catalog.write_layout(self.spark, self.path, self._layout())
        return self._layout()

    def _require_layout(self) -> Table:
        if self.recover()._claim() != self._layout():
            raise SchemaError(
                f"{self.path} has other columns or buckets than a {self.spec.name} table"
            )
        return self

    def _by_name(self, df: DataFrame) -> DataFrame:
        check_columns(self.spec.name, df.schema, self.schema, allow_extra=False)
        return df.selectExpr(*self.columns)

    def _placed(self, df: DataFrame, label: str | None = None) -> DataFrame:
        if self.spec.part:
            name = F.lower(
                F.regexp_replace(
                    F.concat_ws("", self.spec.part()), _NOT_IN_PART_NAME, "_"
                )
            )
            return df.withColumn(
                PARTITION_COLUMN,
                F.when(name == "", "_").otherwise(name.substr(1, _PART_NAME_LENGTH)),
            )
        return (
            df.withColumn(PARTITION_COLUMN, F.lit(label)) if self.spec.labelled else df
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Repartition to reduce the number of output files. Input with matching bucketing is not shuffled."""
        if self.spec.cluster_by:
            return df.repartition(self.buckets, self.spec.cluster_by)
        return (
            self._sorted(df.hint("rebalance", PARTITION_COLUMN))
            if self.spec.part
            else df
        )

    def _sorted(self, df: DataFrame) -> DataFrame:
        return (
            df.sortWithinPartitions(PARTITION_COLUMN, self.spec.sort_by)
            if self.spec.sort_by
            else df
        )


def _partition_name(value: object) -> str:
    return re.sub(_NOT_IN_PART_NAME, "_", str(value)).lower()[:_PART_NAME_LENGTH] or "_"


def _list_partitions(spark: SparkSession, path: str) -> list[str]:
    return [
        name.removeprefix(f"{PARTITION_COLUMN}=")
        for name in files.list_names(spark, path)
        if name.startswith(f"{PARTITION_COLUMN}=")
    ]
