"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadlink.functions import row_ids
from leadlink.sources.warehouse import INPUT_SCHEMAS


def create_df(spark, rows: Iterable, schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def read_arrow_table(data_dir, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{name}.parquet")


def tables_like(data_dir, folder: Path, **replacements: list[dict]) -> str:
    """Copy the input tables to ``folder``, replacing the rows of any table named in ``replacements``."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        table = read_arrow_table(data_dir, name)
        if name in replacements:
            table = pa.Table.from_pylist(replacements[name], table.schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.from_arrow(read_arrow_table(data_dir, name)).create(name)
    return connection


def to_tuples(result) -> list[tuple]:
    if isinstance(result, DataFrame):
        return [tuple(row) for row in result.collect()]
    return (
        result.fetchall()
        if isinstance(result, duckdb.DuckDBPyRelation)
        else [tuple(row) for row in result]
    )


def shorten_row_ids(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` (all by default), replacing each row ID with its lead ID or grid ID."""
    columns = columns or df.columns
    return df.select(
        *(
            row_ids.field(name, "lead_id") if name.endswith("row_id") else name
            for name in columns
        )
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match, including duplicates and ignoring order. Floats may differ by ``tolerance``."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = [repr(value) for value in row if not isinstance(value, float)]
        return non_float_key, [
            f"{value + 0.0:.6f}" if isinstance(value, float) else "" for value in row
        ]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(
                left, right, rel_tol=tolerance, abs_tol=tolerance
            ) or repr(left) == repr(right)
        return left == right

    actual_rows = sorted(to_tuples(actual), key=sort_key)
    expected_rows = sorted(to_tuples(expected), key=sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"found {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_mtimes(folder) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
