"""Test that task input size is bounded when reading landing tables, even with Spark's default settings."""

import random
import re

import pyarrow.parquet as pq
import pytest
from leafline.session import TASK_BYTES, TASK_SIZE_SETTINGS, cap_task_sizes
from tests import builders as build

# With Spark's 4 MB open cost per file, these files yield 15 splits of 32 MB, versus 4 at the default split size.
N_FILES, N_SPLITS = 120, 15

QUERIES = [
    "duplicate_conflicts",
    "approx_distinct_plants",
    "clean_observations",
    "fit_activity_curves",
    "onset_distribution",
    "validation_report",
    "plant_onsets",
]


@pytest.fixture(scope="module")
def many_files(tmp_path_factory) -> str:
    landing_dir = tmp_path_factory.mktemp("many")
    pq.write_table(
        build.make_arrow_table("grid_files", []), landing_dir / "grid_files.parquet"
    )
    (landing_dir / "observation_records.parquet").mkdir()
    for i in range(N_FILES):
        records = build.make_arrow_table(
            "observation_records", [build.make_record(i, observation_id=i // 2)]
        )
        pq.write_table(
            records, landing_dir / f"observation_records.parquet/{i}.parquet"
        )
    return str(landing_dir)


@pytest.mark.parametrize(
    "size, lowered", [("4k", False), ("16MB", False), ("1000b", False), ("1g", True)]
)
def test_cap_task_sizes_only_lowers_settings_above_limit(spark, size, lowered):
    session = spark.newSession()
    for setting in TASK_SIZE_SETTINGS:
        session.conf.set(setting, size)
    cap_task_sizes(session)
    assert {session.conf.get(setting) for setting in TASK_SIZE_SETTINGS} == {
        str(TASK_BYTES) if lowered else size
    }
