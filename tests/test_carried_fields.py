"""Test column pruning: jobs sort, shuffle and store only the observation fields they use. Reports are synthetic."""

import re
from datetime import date

import pytest

from leafline.cli import get_named_queries
from leafline.queries.landing import LandingZone
from leafline.schemas import OBSERVATION_FIELDS, OBSERVATION_KEY
from tests import builders as build
from tests.compare import collect_sorted_rows
from tests.effort import get_query_plan, stored_steps

DAYS = (date(2021, 3, 5), date(2022, 3, 5))
LABEL = {"observation_date", "phenophase_status"}
POSITION = {"latitude", "longitude"}


@pytest.fixture(scope="module")
def landing(tmp_path_factory) -> str:
    """Write three reports for each of two days. The latest records for reports 2 to 5 each have one invalid field."""
    reports = [
        build.make_date_fields(DAYS[k % 2]) | {"observation_id": k} for k in range(6)
    ]
    invalid_fields = ("individual_id", "day_of_year", "latitude", "site_id")
    reports += [
        report | {field: "n/a"}
        for report, field in zip(reports[2:], invalid_fields, strict=True)
    ]
    records = [build.make_record(k, **report) for k, report in enumerate(reports)]
    grids = [
        build.make_grid_file(day, var, value)
        for day in DAYS
        for var, value in (("ppt", 1), ("tmax", 20), ("tmin", 8))
    ]
    return build.write_landing_tables(
        tmp_path_factory.mktemp("landing"),
        grid_files=grids,
        observation_records=records,
    )


def get_dedup_fields(query_name: str, spark, landing_dir: str) -> set[str]:
    """Return the observation fields included in a query's deduplication aggregate."""
    with stored_steps() as steps:
        result = get_named_queries()[query_name](spark, landing_dir)
    plans = "".join([get_query_plan(result), *(plan for plan, _ in steps)])
    dedup_exprs = re.findall(r"partial_max\(struct\(src_file, .*?\)\)", plans)
    assert dedup_exprs and result.collect()
    return {
        field
        for field in OBSERVATION_FIELDS
        if any(field in expr for expr in dedup_exprs)
    }


@pytest.mark.parametrize("fields", [(), ("site_id", "observation_date")])
def test_pruned_fields_are_still_validated(spark, landing, odd_dir, fields):
    assert collect_sorted_rows(
        LandingZone(spark, landing).observations(fields), "observation_id"
    ) == [(0,), (1,)]
    edge_case_zone = LandingZone(spark, odd_dir)
    pruned_df = edge_case_zone.observations(fields)
    expected_df = edge_case_zone.observations().select(*OBSERVATION_KEY, *fields)
    assert pruned_df.schema == expected_df.schema and collect_sorted_rows(
        pruned_df
    ) == collect_sorted_rows(expected_df)
