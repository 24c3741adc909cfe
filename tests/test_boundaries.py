"""Test each operator at and near its boundary values against hand-computed results."""

from datetime import date, timedelta

import pytest

from leafline.models.thermal_time import fit_thermal_thresholds
from leafline.operators import cleaning, onsets, phenology, sites, weather
from tests import builders as build
from tests.compare import collect_sorted_rows

(LAT, NEXT_LAT), (LON, NEXT_LON) = build.cell_centres(972, 2), build.cell_centres(
    -2526, 2
)


def day(day_number: int) -> date:
    """Convert a day number to a date, where day 1 is 1 January 2021."""
    return date(2020, 12, 31) + timedelta(day_number)


def _make_weather_df(spark, *rows):
    """Build a DataFrame from (day number, ppt, tmax, tmin[, lat, lon]) rows, defaulting to the ``build.make_report`` cell."""
    rows = [
        (day(k), *(cell or (LAT, LON)), ppt, tmax, tmin)
        for k, ppt, tmax, tmin, *cell in rows
    ]
    return spark.createDataFrame(
        rows, "time DATE, lat DOUBLE, lon DOUBLE, ppt FLOAT, tmax FLOAT, tmin FLOAT"
    )


def _make_observations_df(spark, *reports):
    records = [
        build.make_record(k, observation_id=k, **report)
        for k, report in enumerate(reports)
    ]
    return cleaning.clean_observations(
        build.make_df(spark, "observation_records", records)
    )


def _make_status_fields(day_number: int, status: int = 1, **overrides) -> dict:
    return (
        build.make_date_fields(day(day_number))
        | {"phenophase_status": status}
        | overrides
    )


def test_episode_ends_at_no_status_day_or_year_end(spark):
    reports = [
        (-1, 1),
        (0, 1),
        (1, 1),
        (5, -1),
        (9, 1),
        (9, 0),
        (9, 1),
        (12, 0),
        (13, 0),
        (20, 1),
    ]
    episodes = phenology.find_phenophase_episodes(
        _make_observations_df(
            spark, *(_make_status_fields(*report) for report in reports)
        )
    )
    assert collect_sorted_rows(
        episodes, "start_date", "end_date", "n_yes_days", "next_no_date"
    ) == [
        (day(-1), day(0), 2, None),
        (day(1), day(9), 2, day(12)),
        (day(20), day(20), 1, None),
    ]


def test_outliers_are_strictly_outside_iqr_fences_and_require_five_onsets(spark):
    # With Q1 = 100 and Q3 = 104, the 1.5 * IQR fences are 94 and 110.
    onset_days = {
        1: [94, 100, 102, 104, 111],
        2: [93, 100, 102, 104, 110],
        3: [100, 100, 100, 300],
        4: [50, 50, 50, 50, 51],
    }
    plants = [
        (species, plant, k)
        for species in onset_days
        for plant, k in enumerate(onset_days[species])
    ]
    reports = [
        _make_status_fields(k, species_id=species, individual_id=plant)
        for species, plant, k in plants
    ]
    outliers = onsets.find_onset_outliers(
        phenology.plant_onsets(_make_observations_df(spark, *reports))
    )
    assert collect_sorted_rows(
        outliers, "species_id", "onset_doy", "q1", "q3", "side"
    ) == [
        (1, 111, 100, 104, "late"),
        (2, 93, 100, 104, "early"),
        (4, 51, 50, 50, "late"),
    ]


def test_conflict_requires_valid_duplicates_and_lost_requires_invalid_latest_record(
    spark,
):
    records = [
        build.make_record(0, observation_id=1),
        build.make_record(
            0, "2021.json", observation_id="1.0", phenophase_status="true"
        ),
        build.make_record(1, observation_id=2),
        build.make_record(2, observation_id=2, phenophase_status=0, latitude=99),
        build.make_record(3, observation_id=3, latitude=99),
        build.make_record(4, observation_id=3, phenophase_status=0),
        build.make_record(0, tile="t2", observation_id=3),
        build.make_record(5, observation_id=4),
        *(build.make_record(position, observation_id="n/a") for position in (6, 7)),
    ]
    conflicts = cleaning.duplicate_conflicts(
        build.make_df(spark, "observation_records", records)
    )
    assert collect_sorted_rows(
        conflicts,
        "observation_id",
        "n_copies",
        "n_files",
        "n_valid",
        "status_conflict",
        "lost",
    ) == [
        (1, 2, 2, 2, False, False),
        (2, 2, 1, 1, False, True),
        (3, 3, 2, 2, True, False),
    ]


def test_interpolates_seven_day_gaps_but_not_eight_day_gaps(spark):
    temperatures = {
        -3: (8.0, None),
        5: (16.0, 1.0),
        6: (None, None),
        7: (None, 4.0),
        14: (9.0, None),
    }
    weather_df = _make_weather_df(
        spark, *((k, 1.0, *tmax_tmin) for k, tmax_tmin in temperatures.items())
    )
    assert collect_sorted_rows(
        weather.fill_weather_gaps(weather_df), "time", "var", "value", "gap_days"
    ) == [
        *((day(k), "tmax", pytest.approx(11 + k), 7) for k in range(-2, 5)),
        (day(6), "tmin", 2.5, 1),
    ]


def test_rolling_windows_use_calendar_days(spark):
    initial_rows = [(1, 1.0, 4.0, 0.0), (7, None, 8.0, 4.0), (8, 2.0, None, 5.0)]
    weather_df = _make_weather_df(
        spark, *initial_rows, (30, 4.0, None, None), (31, None, 20.0, 8.0)
    )
    assert collect_sorted_rows(
        weather.compute_rolling_weather(weather_df).drop("lat", "lon")
    ) == [
        (day(1), 2, 2, 0, 1, 1),
        (day(7), 4, 4, 0, 1, 1),
        (day(8), 6, 4, 4, 3, 2),
        (day(30), None, 4, None, 7, 3),
        (day(31), 14, 10, 8, 6, 2),
    ]


def test_dry_spell_requires_ten_consecutive_days(spark):
    # Ten dry days across a year boundary, then nine-day runs ended by 1 mm of rain, a null and a missing day.
    ppt_by_day = dict.fromkeys(range(-4, 46), 0.5) | {6: 1.0, 16: 1.0, 26: None}
    weather_df = _make_weather_df(
        spark,
        *(
            (k, ppt, 7.0 if k == 3 else None, 0.0)
            for k, ppt in ppt_by_day.items()
            if k != 36
        )
    )
    assert collect_sorted_rows(
        weather.find_dry_spells(weather_df).drop("lat", "lon")
    ) == [(day(-4), day(5), 10, 7)]


def test_bilinear_interpolation_weights_only_non_null_cells(spark):
    # The site is a quarter of the way to the next cell centre northward, and five eighths eastward.
    position = {"latitude": 972.75 / 24, "longitude": -2524.875 / 24}
    weather_df = _make_weather_df(
        spark,
        (1, 32.0, 8.0, None),
        (1, 64.0, 16.0, None, LAT, NEXT_LON),
        (1, 96.0, None, None, NEXT_LAT, LON),
        (1, 0.0, None, None, NEXT_LAT, NEXT_LON),
    )
    estimates = sites.bilinear_site_weather(
        _make_observations_df(
            spark, *(_make_status_fields(k, **position) for k in (1, 1, 2))
        ),
        weather_df,
    )
    assert collect_sorted_rows(estimates.drop("site_id")) == [
        (day(1), pytest.approx(9 + 30 + 9), pytest.approx(3 + 10), None),
        (day(2), None, None, None),
    ]


def test_thermal_fit_breaks_ties_by_lowest_base_and_threshold(spark):
    # By day 5, base 0 accumulates 50 degree days (10 per day) and base 5 accumulates 25. No base ever reaches 225.
    weather_df = _make_weather_df(spark, *((k, 0.0, 12.0, 8.0) for k in range(1, 21)))
    reports = [_make_status_fields(k, individual_id=k) for k in (4, 5, 7)]
    reports += [
        _make_status_fields(365, species_id=4),
        _make_status_fields(5, species_id=5, latitude=30),
    ]
    fits = fit_thermal_thresholds(
        phenology.plant_onsets(_make_observations_df(spark, *reports)), weather_df
    )
    assert collect_sorted_rows(fits.drop("phenophase_id")) == [
        (3, 3, 0, 50, 1),
        (4, 1, 0, 225, 1),
    ]


def test_site_agreement_counts_each_site_once_and_requires_three_peers_without_tie(
    spark,
):
    weekly_statuses = {4: [1, 1, 1, 0], 11: [1, 1, 0], 18: [1, 1, 0, 0, 0]}
    reports = [
        _make_status_fields(k, status, site_id=site)
        for k in weekly_statuses
        for site, status in enumerate(weekly_statuses[k])
    ]
    agreement = sites.compute_site_agreement(
        _make_observations_df(
            spark, *reports, *[_make_status_fields(5, 0, site_id=3)] * 5
        )
    )
    assert collect_sorted_rows(agreement) == [
        (0, 2, 1, 0, 0.5),
        (1, 2, 1, 0, 0.5),
        (2, 1, 0, 0, 1),
        (3, 1, 0, 1, 0),
    ]


def test_frost_free_season_splits_spring_and_autumn_on_august_first(spark):
    tmin_by_day = {
        -153: 0.0,
        -152: -1.0,
        100: -3.0,
        120: 0.0,
        121: 0.5,
        200: 9.0,
        270: 0.0,
        300: -5.0,
        400: -1.0,
    }
    seasons = weather.compute_frost_free_season(
        _make_weather_df(
            spark, *((k, None, None, tmin) for k, tmin in tmin_by_day.items())
        )
    )
    assert collect_sorted_rows(seasons.drop("lat", "lon")) == [
        (2020, date(2020, 7, 31), date(2020, 8, 1), 0, 0),
        (2021, day(120), day(270), 149, 147),
        (2022, day(400), None, None, None),
    ]
