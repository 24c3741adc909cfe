"""Tests for stored history, spike detection and forecasts against hand-computed results. All data is synthetic."""

from datetime import date, timedelta

import numpy as np
from leafline.operators.cleaning import clean_observations
from leafline.queries.models import forecast_spring_arrival
from leafline.queries.observations import observation_history
from leafline.queries.weather import flag_weather_spikes
from leafline.sources.tables import read_table
from leafline.storage.table import Table
from tests import builders as build
from tests.compare import collect_sorted_rows


def test_quarantines_spike_but_not_consistently_warmer_cell(spark, tmp_path):
    values = np.full((6, 2, 2), 10.0)
    values[:, 0, 0] = [20, 20, 20, 20, 23, 23.5]
    values[0, 1, 1] = np.nan
    grids = [
        build.make_grid_file(date(2020, 3, 1 + offset), "tmax", day_values)
        for offset, day_values in enumerate(values)
    ]
    flagged = flag_weather_spikes(
        spark, build.write_landing_tables(tmp_path, grid_files=grids), f"{tmp_path}/out"
    )
    assert collect_sorted_rows(
        flagged.filter("value >= 20"), "value", "n_neighbours", "min_excess", "status"
    ) == [
        (20, 2, 0, "unjudged"),
        *[(20, 3, 0, "ok")] * 3,
        (23, 3, 3, "ok"),
        (23.5, 3, 3.5, "spike"),
    ]
    assert collect_sorted_rows(
        Table(spark, tmp_path / "out/quarantine").read(), "time", "value"
    ) == [(date(2020, 3, 6), 23.5)]


def test_forecasts_use_prior_years_as_scenarios_and_report_errors(spark, tmp_path):
    # Growing degree days added every tenth day, so spring arrives on days 50, 100 and 60.
    gdd_by_year = {2019: 30, 2020: 15, 2021: 25}
    grids = [
        build.make_grid_file(date(year, 1, 1) + timedelta(day - 1), var, 5 + gdd)
        for year, gdd in gdd_by_year.items()
        for day in range(10, 101, 10)
        for var in ("tmax", "tmin")
    ]
    forecasts = forecast_spring_arrival(
        spark, build.write_landing_tables(tmp_path, grid_files=grids), f"{tmp_path}/out"
    )
    columns = (
        "issue_doy",
        "gdd_so_far",
        "n_scenarios",
        "earliest_doy",
        "median_doy",
        "latest_doy",
        "error_days",
    )
    assert collect_sorted_rows(forecasts.filter("year = 2021"), *columns) == [
        (30, 75, 2, 60, 70, 80, 10),
        (60, 150, 2, 60, 60, 60, 0),
        (90, 225, 2, 60, 60, 60, 0),
    ]
    errors = (
        Table(spark, tmp_path / "out/reports/forecast_error")
        .read()
        .filter("issue_doy = 30")
    )
    assert collect_sorted_rows(errors) == [
        (2019, 30, 1, 0, None),
        (2020, 30, 1, 1, 30),
        (2021, 30, 1, 1, 10),
    ]
