"""Check that every job with a DuckDB reference query of the same name returns the same result as that query."""

from __future__ import annotations

import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from leadlink.cli import discover_jobs
from tests.helpers import assert_same_rows, physical_plan

JOBS = discover_jobs()
STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if importlib.util.find_spec(f"{job.__module__}_sql")
    and (
        statement := getattr(
            importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
        )
    )
}
SQL_TYPES = {"string": "VARCHAR", "int": "INTEGER", "array<string>": "VARCHAR[]"}


def assert_scalable_plan(df) -> None:
    plan = physical_plan(df)
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if operator in plan
    ]


@pytest.fixture(scope="module", autouse=True)
def checked_writes():
    """Also check the query plan of each write, since most jobs return an already materialized table."""
    original_parquet = DataFrameWriter.parquet
    original_sql = SparkSession.sql

    def check_and_write(writer, *args, **kwargs):
        assert_scalable_plan(writer._df)
        original_parquet(writer, *args, **kwargs)

    def check_and_run(session, statement, **kwargs):
        if kwargs.get("rows") is not None:
            assert_scalable_plan(kwargs["rows"])
        return original_sql(session, statement, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        patch.setattr(SparkSession, "sql", check_and_run)
        yield


@pytest.fixture(scope="module")
def running(request, spark, awkward_dir):
    """Yield a future per selected job. Jobs run concurrently because one job on small tables leaves most cores idle."""

    def run_job(name: str):
        result_df = JOBS[name](spark, awkward_dir)
        return result_df, result_df.collect()

    selected_jobs = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(running, duck, name):
    (result_df, rows), expected = running[name].result(), duck.sql(STATEMENTS[name])
    assert result_df.columns == expected.columns
    assert [
        SQL_TYPES.get(dtype, dtype.upper()) for _, dtype in result_df.dtypes
    ] == list(map(str, expected.types))
    assert rows, "the comparison would be empty"
    assert_same_rows(rows, expected)
    assert_scalable_plan(result_df)
