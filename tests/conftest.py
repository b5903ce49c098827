from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pytest

from leadlink.session import build_session
from tests import awkward_tables, helpers, small_town


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(test_data, tmp_path_factory) -> str:
    """Return a directory holding the smallest dataset with injected nulls, duplicates and handcrafted edge cases."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.build_edge_case_tables(test_data / "sf0.001", data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def town(awkward_dir, tmp_path_factory) -> str:
    return helpers.tables_like(
        awkward_dir, tmp_path_factory.mktemp("town"), **small_town.TABLES
    )


@pytest.fixture
def town_with(town, tmp_path):
    """Return a factory that copies the ``town`` dataset, overrides tables passed by keyword, and returns the path."""
    return partial(helpers.tables_like, town, tmp_path / "tables")


@pytest.fixture(scope="session")
def duck(awkward_dir):
    with helpers.connect_duckdb(awkward_dir) as connection:
        yield connection


@pytest.fixture
def out(tmp_path) -> str:
    """An output folder that does not exist yet."""
    return str(tmp_path / "out")
