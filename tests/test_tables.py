from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pyarrow.dataset
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from leadlink import session
from leadlink.sources import catalog
from leadlink.sources.tables import Table, TableSpec
from leadlink.sources.warehouse import SchemaError
from tests.helpers import assert_same_rows, get_file_mtimes, create_df, physical_plan

UNPARTITIONED_SPEC = TableSpec("things", "key string, value int", key=("key",))
PARTITIONED_SPEC = replace(UNPARTITIONED_SPEC, part=lambda: F.left("key", F.lit(1)))
LABELLED_SPEC = replace(UNPARTITIONED_SPEC, labelled=True)


@pytest.fixture
def table(spark, out):
    return PARTITIONED_SPEC.at(spark, out)


@pytest.fixture(
    params=[UNPARTITIONED_SPEC, PARTITIONED_SPEC, LABELLED_SPEC],
    ids=["plain", "partitioned", "labelled"],
)
def any_table(request, spark, out):
    return request.param.at(spark, out)


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, values, PARTITIONED_SPEC.schema)


@pytest.fixture
def failing(spark):
    return spark.range(8).selectExpr(
        "'a' AS key", "int(if(id = 7, raise_error('stopped'), id)) AS value"
    )


def assert_consistent_reads(table: Table, expected: list[tuple]) -> None:
    assert_same_rows(table.spark.sql(f"SELECT key, value FROM {table.name}"), expected)
    assert_same_rows(table.read(), expected)
    parquet_rows = pyarrow.dataset.dataset(table.path).to_table().to_pylist()
    assert_same_rows([(row["key"], row["value"]) for row in parquet_rows], expected)


def test_table_can_only_be_created_once(any_table, rows):
    assert not any_table.exists() and any_table.read().collect() == []
    any_table.create(rows())
    assert any_table.exists() and any_table.read().dtypes == [
        ("key", "string"),
        ("value", "int"),
    ]
    with pytest.raises(FileExistsError):
        any_table.create(rows(("a", 1)))


def test_failed_create_leaves_no_table_and_can_be_retried(any_table, rows, failing):
    with pytest.raises(SparkRuntimeException, match="stopped"):
        any_table.create(failing)
    assert not any_table.exists()
    assert_consistent_reads(any_table.create(rows(("a", 1))), [("a", 1)])


def test_append_resolves_columns_by_name_and_enforces_schema(any_table, rows):
    df = rows(("a", 1))
    assert_consistent_reads(
        any_table.append(df.select("value", "key")).append(df), [("a", 1)] * 2
    )
    for invalid_df in (
        df.drop("value"),
        df.withColumn("value", F.lit("1")),
        df.withColumn("more", F.lit(1)),
    ):
        with pytest.raises(SchemaError):
            any_table.append(invalid_df)


def test_schema_change_requires_overwrite(spark, out, any_table, rows):
    any_table.create(rows(("a", 1)))
    evolved_table = any_table.spec.with_features(["more"]).at(spark, out)
    df = rows(("b", 2)).withColumn("more", F.lit(0.5))
    with pytest.raises(SchemaError):
        evolved_table.append(df)
    assert_same_rows(evolved_table.overwrite(df).read(), [("b", 2, 0.5)])


def test_labelled_append_and_append_missing_are_idempotent(spark, out, rows):
    table = LABELLED_SPEC.at(spark, out)
    table.append(rows(("a", 1), ("a", 1)), label="first").append(
        rows(("a", 1)), label="first"
    )
    table.append_missing(rows(("a", 2), ("b", 2))).append(rows(), label="empty").append(
        rows(("c", 3)), label="empty"
    )
    assert_same_rows(
        table.read_flagging("first", "is_first"),
        [("a", 1, True), ("a", 1, True), ("b", 2, False)],
    )


def test_upsert_replaces_all_rows_with_matching_keys(table, rows):
    table.create(
        rows(
            ("a", 1),
            ("a", 2),
            ("A", 0),
            ("b", 3),
            ("b", 3),
            ("c", 4),
            (None, 5),
            ("", 0),
            ("é/", 0),
        )
    )
    table.upsert(
        rows(("a", 6), (None, 7), ("d", 8)), clear=rows(("a", 0), ("c", 0))
    ).upsert(rows(("d", 9)))
    assert_consistent_reads(
        table,
        [
            ("a", 6),
            ("A", 0),
            ("b", 3),
            ("b", 3),
            (None, 7),
            ("", 0),
            ("é/", 0),
            ("d", 9),
        ],
    )
    assert table.holds(rows(("a", 6), (None, 7)), clear=rows(("c", 0)))
    assert not table.holds(rows(("b", 3))) and not table.holds(
        rows(), clear=rows(("d", 0))
    )


def test_upsert_rewrites_only_affected_partitions(table, rows):
    mtimes_before = get_file_mtimes(
        table.create(rows(("a", 1), ("b", 2))).path + "/part=b"
    )
    for value in range(3):
        table.upsert(rows(("all", value), (f"also{value}", value)))
    assert_consistent_reads(
        table,
        [
            ("a", 1),
            ("b", 2),
            ("all", 2),
            *[(f"also{value}", value) for value in range(3)],
        ],
    )
    assert (
        mtimes_before == get_file_mtimes(f"{table.path}/part=b")
        and len(table.read().inputFiles()) == 2
    )


def test_failed_write_leaves_table_unchanged_and_can_be_retried(
    any_table, rows, failing
):
    any_table.create(rows(("a", 1)))
    for write in (
        any_table.append,
        any_table.overwrite,
        *([any_table.upsert] if any_table.spec.part else []),
    ):
        with pytest.raises(SparkRuntimeException, match="stopped"):
            write(failing)
        assert_consistent_reads(any_table, [("a", 1)])
    assert_consistent_reads(write(rows(("a", 2))), [("a", 2)])


def test_next_write_completes_interrupted_upsert(spark, out, table, rows):
    table.create(rows(("a", 1), ("also", 1), ("b", 1), ("c", 1)))
    original_insert = Table._insert

    def insert_subset_then_fail(table, mode, df):
        original_insert(table, mode, df.filter("key = 'a'"))
        raise RuntimeError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped"
    ):
        patch.setattr(Table, "_insert", insert_subset_then_fail)
        table.upsert(rows(("a", 2), ("b", 2)), clear=rows(("c", 0)))
    assert_consistent_reads(
        PARTITIONED_SPEC.at(spark, out).upsert(rows(("d", 3))),
        [("a", 2), ("also", 1), ("b", 2), ("d", 3)],
    )


def test_uncommitted_files_are_ignored(table, rows):
    table.create(rows(("a", 1)))
    rows(("a", 2)).write.parquet(
        f"{table.path}/_temporary/0/task_0_0000_m_000000/part=a"
    )
    assert_consistent_reads(table, [("a", 1)])
    assert_consistent_reads(table.append(rows(("a", 3))), [("a", 1), ("a", 3)])


def test_self_overwrite_leaves_other_tables_untouched(spark, out, any_table, rows):
    mtimes_before = get_file_mtimes(
        UNPARTITIONED_SPEC.named("neighbour").at(spark, out).create(rows(("n", 0))).path
    )
    any_table.create(rows(("a", 1), ("b", 5)))
    any_table.overwrite(
        any_table.read().filter("key = 'a'").withColumn("value", F.col("value") + 1)
    )
    assert_consistent_reads(any_table, [("a", 2)])
    assert mtimes_before.items() <= get_file_mtimes(out).items() and not list(
        Path(out).rglob("*staged*")
    )


def test_reregistered_tables_preserve_bucketing(spark, out, rows):
    for name in ("one", "other"):
        replace(PARTITIONED_SPEC, name=name, cluster_by="key").at(
            spark, out, buckets=3
        ).append(rows(("a", 1), ("b", 2), ("b", 3)))
    database = catalog.register_tables(spark, out, "found_again")
    with session.configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spark.sql(
            f"SELECT key, count(*) FROM {database}.one JOIN {database}.other USING (key) GROUP BY key"
        )
        assert "Exchange" not in physical_plan(joined_df)
        assert_same_rows(joined_df, [("a", 1), ("b", 4)])


def test_rejects_table_name_registered_at_another_location(spark, out, rows):
    existing_table = PARTITIONED_SPEC.at(
        spark, f"{out}/first", database="shared_name"
    ).create(rows(("a", 1)))
    with pytest.raises(FileExistsError, match="another table"):
        PARTITIONED_SPEC.at(spark, f"{out}/second", database="shared_name").overwrite(
            rows(("a", 2))
        )
    assert_consistent_reads(existing_table, [("a", 1)])


def test_copy_overwrites_target_and_rejects_self_copy(spark, out, table, rows):
    backup = PARTITIONED_SPEC.named("backup").at(spark, out).create(rows(("stale", 0)))
    assert_same_rows(table.create(rows(("a", 1))).copy_to(backup).read(), [("a", 1)])
    with pytest.raises(ValueError, match="onto itself"):
        table.copy_to(PARTITIONED_SPEC.at(spark, f"file://{out}/../out/"))


def test_writes_reject_directory_with_unrelated_files(table, rows):
    Path(table.path).mkdir(parents=True)
    Path(table.path, "notes.txt").write_text("someone else's")
    for write in (table.overwrite, table.create, table.append, table.upsert):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write(rows(("a", 1)))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_dir(mock_spark)


def test_intermediate_tables_are_materialized_in_shared_dir(spark, rows):
    materialized_df = session.materialize(rows(("a", 1)), "example")
    assert all(
        session.get_shared_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert (
        session.materialize_with_metrics(
            materialized_df.filter("value > 1"), "none", F.count("*")
        )[1]
        == 0
    )
