from __future__ import annotations

import pytest

from leadlink import cli
from leadlink.plans.profiling_sql import SHARED_PHONE_NUMBERS
from tests.helpers import assert_same_rows


def parse_job_options(command_line: str) -> dict:
    options = vars(cli.build_parser().parse_args(command_line.split()))
    return {
        name: value
        for name, value in options.items()
        if name not in ("data_dir", "save", "show")
    }


@pytest.mark.parametrize(
    "command_line",
    [
        "no_such_job in",
        "build_input in",
        "match_run_full in --run-type delta",
        "match_run in --rules far_km=1",
    ],
)
def test_rejects_invalid_arguments(command_line):
    with pytest.raises(SystemExit):
        parse_job_options(command_line)


def test_save_option_writes_result_to_parquet(
    spark, awkward_dir, duck, out, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["shared_phone_numbers", awkward_dir, "--save", out])
    assert_same_rows(spark.read.parquet(out), duck.sql(SHARED_PHONE_NUMBERS))
