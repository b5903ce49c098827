from __future__ import annotations

import pytest

from leadlink.sources import outputs
from leadlink.sources.tables import Table
from tests.helpers import assert_same_rows, create_df, physical_plan
from tests.small_town import published

MARKETS = ["MA_XA", "MA_XA", "ma_xa", "007", "", None]


@pytest.fixture
def live(spark, out) -> Table:
    rows = [published("x", "G", global_entity_id=market) for market in MARKETS]
    return outputs.PUBLISHED.at(spark, out).create(
        create_df(spark, rows, outputs.PUBLISHED.schema)
    )


def test_backup_preserves_rows_and_partitions_without_shuffle(
    spark, live, out, monkeypatch
):
    plans, original_insert = [], Table._insert

    def capture_plan_and_insert(table, mode, df):
        plans.append(physical_plan(df))
        return original_insert(table, mode, df)

    monkeypatch.setattr(Table, "_insert", capture_plan_and_insert)
    backup = live.copy_to(outputs.PUBLISHED_BACKUP.at(spark, out))
    assert_same_rows(backup.read(), live.read())
    assert [backup.read([market]).count() for market in ("MA_XA", "007", "")] == [
        3,
        1,
        2,
    ]
    assert len(plans) == 1 and "Exchange" not in plans[0]
