"""Test weather cubes and measures against manually calculated results."""

import logging
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from leafline.operators import cleaning, cube, features, weather
from leafline.operators.grid_index import index_weather
from tests import builders as build
from tests.compare import collect_sorted_rows

DAY = date(2020, 3, 5)


def _make_weather_index(spark, grids):
    return index_weather(build.make_df(spark, "grid_files", grids))


@pytest.mark.parametrize("strip_cells", [2, 7, 1000])
def test_cube_is_independent_of_axis_direction_and_strip_size(
    spark, monkeypatch, strip_cells
):
    monkeypatch.setattr(cube, "STRIP_CELLS", strip_cells)
    values = np.arange(15).reshape(5, 3)
    lat = build.cell_centres(972, 5)
    lon = build.cell_centres(-2526, 3)
    axis_directions = {"ppt": (-1, 1), "tmax": (1, -1), "tmin": (-1, -1)}
    grids = [
        build.make_grid_file(
            DAY, var, values[::lat_step, ::lon_step], lat[::lat_step], lon[::lon_step]
        )
        for var, (lat_step, lon_step) in axis_directions.items()
    ]
    expected = [
        (DAY, lat[i], lon[j], value, value, value, 2020)
        for (i, j), value in np.ndenumerate(values)
    ]
    assert (
        collect_sorted_rows(cube.weather_cube(_make_weather_index(spark, grids)))
        == expected
    )


def test_cube_uses_latest_valid_grid_version_even_with_null_values(spark):
    def make_grid_version(landing_day, values):
        name = build.make_grid_name(DAY, "ppt", prefix=f"e{9 - landing_day}")
        return build.make_grid_file(
            DAY, "ppt", values, landed_at=datetime(2020, 4, landing_day), name=name
        )

    grids = [
        make_grid_version(1, [1, 1]),
        make_grid_version(2, [2, np.nan]),
        make_grid_version(3, [3, 3]) | {"band1": [3.0]},
    ]
    assert collect_sorted_rows(
        cube.weather_cube(_make_weather_index(spark, grids)), "ppt", "tmax"
    ) == [(None, None), (2, None)]


def test_cube_supports_custom_variables(spark):
    grids = [build.make_grid_file(DAY, "tmean", 4), build.make_grid_file(DAY, "ppt", 1)]
    assert collect_sorted_rows(
        cube.weather_cube(_make_weather_index(spark, grids), ["tmean"]).drop(
            "lat", "lon"
        )
    ) == [(DAY, 4, 2020)]


def test_each_measure_uses_its_own_window_without_lookahead(spark):
    mean_temps = {
        date(2019, 5, 31): 0,
        date(2019, 6, 1): 0,
        date(2019, 12, 31): 20,
        date(2020, 1, 1): 8,
    }
    mean_temps |= {DAY - timedelta(7): 5, DAY - timedelta(6): 1, DAY + timedelta(1): 30}
    daily_ppt = {
        DAY - timedelta(30): 100,
        DAY - timedelta(29): 2,
        DAY + timedelta(1): 100,
    }
    grids = [
        build.make_grid_file(day, var, temp)
        for day, temp in mean_temps.items()
        for var in ("tmax", "tmin")
    ]
    grids += [build.make_grid_file(day, "ppt", ppt) for day, ppt in daily_ppt.items()]
    records = [
        build.make_record(0),
        build.make_record(
            1, observation_id=2, **build.make_date_fields(date(2018, 1, 1))
        ),
        build.make_record(2, observation_id=3, latitude=30),
    ]
    joined_df = features.observation_weather(
        cleaning.clean_observations(
            build.make_df(spark, "observation_records", records)
        ),
        weather.clean_weather(cube.weather_cube(_make_weather_index(spark, grids))),
    )
    (lat,) = grids[0]["lat"]
    assert collect_sorted_rows(
        joined_df, "observation_id", "lat", *features.WEATHER_MEASURES
    ) == [
        (1, lat, 3, 3, 2, 1, 2),
        (2, lat, None, 0, 0, None, None),
        (3, None, None, 0, 0, None, None),
    ]
