"""Test that daily values are placed in blocks by index, without a per-block map lookup."""

from datetime import date, timedelta

import pytest

from leafline.plans.cell_store import BLOCK_DAYS, CellStore
from leafline.storage.buckets import BucketedTable
from tests import builders as build
from tests.compare import collect_sorted_rows
from tests.effort import get_query_plan

CUBE_SCHEMA = "time DATE, lat DOUBLE, lon DOUBLE, ppt FLOAT, tmax FLOAT, tmin FLOAT"


@pytest.fixture
def plans(monkeypatch) -> list[str]:
    """Capture the query plan of every bucketed table overwrite during the test."""
    original_overwrite = BucketedTable.overwrite
    plans = []

    def capture_plan_and_overwrite(table, df, *layout_args):
        plans.append(get_query_plan(df))
        original_overwrite(table, df, *layout_args)

    monkeypatch.setattr(BucketedTable, "overwrite", capture_plan_and_overwrite)
    return plans


def test_blocks_preserve_gaps_nulls_and_pre_epoch_dates(spark, tmp_path, plans):
    rows = [
        (date(1970, 1, 1) + timedelta(day), 40.52, -105.23, float(day), None, 0.0)
        for day in (2 * BLOCK_DAYS, -1, 2, 0)
    ]
    store = CellStore(spark, str(tmp_path))
    padding = [None] * (BLOCK_DAYS - 1)
    store.store_weather(spark.createDataFrame(rows, CUBE_SCHEMA))
    expected = [
        (-1, [*padding, -1]),
        (0, [0, None, 2, *padding[2:]]),
        (2, [2 * BLOCK_DAYS, *padding]),
    ]
    assert collect_sorted_rows(store.weather.read(), "block", "ppt", "tmax") == [
        (*block, [None, *padding]) for block in expected
    ]
    assert "collect_list" not in plans[0]
    with pytest.raises(Exception, match="two rows of weather for one day"):
        store.store_weather(spark.createDataFrame(2 * rows, CUBE_SCHEMA))


def test_blocks_are_complete_when_cell_rows_span_partitions(spark, tmp_path):
    lons = build.cell_centres(-2526, 20)
    epoch_days = range(-BLOCK_DAYS, BLOCK_DAYS)
    daily_ppt = {
        (lon, day): 1000.0 * i + day
        for i, lon in enumerate(lons)
        for day in epoch_days
        if (i + day) % 5
    }
    rows = [
        (date(1970, 1, 1) + timedelta(day), 40.52, lon, ppt, None, 0.0)
        for (lon, day), ppt in daily_ppt.items()
    ]
    store = CellStore(spark, str(tmp_path))
    store.store_weather(spark.createDataFrame(rows, CUBE_SCHEMA).repartition(7))
    block_keys = [(lon, block) for lon in lons for block in (-1, 0)]
    expected = [
        (lon, b, [daily_ppt.get((lon, b * BLOCK_DAYS + i)) for i in range(BLOCK_DAYS)])
        for lon, b in block_keys
    ]
    assert collect_sorted_rows(store.weather.read(), "lon", "block", "ppt") == expected
