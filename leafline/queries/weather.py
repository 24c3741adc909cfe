"""Queries for cleaning weather data and computing derived metrics."""

from pyspark.sql import DataFrame, SparkSession

from leafline.operators import (
    cube,
    frost,
    grid_index,
    holes,
    profiling,
    spikes,
    weather,
)
from leafline.plans import cubes, layouts
from leafline.queries.landing import LandingZone, resolve_output_dir, create_reporter
from leafline.storage.scratch import materialize


def clean_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Set invalid cube values to null, drop rows with no values left, and report the values nulled by each check."""
    grids = cube.align_variables(
        grid_index.select_cube_files(LandingZone(spark, data_dir).index())
    )
    return cubes.clean_and_report(grids, create_reporter(spark, output_dir))


def flag_weather_spikes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check each temperature against neighbouring cells and quarantine spikes that deviate from all of them."""
    flagged = materialize(spikes.flag_spikes(LandingZone(spark, data_dir).weather()))
    quarantine = layouts.year_table(
        spark, f"{resolve_output_dir(spark, output_dir)}/quarantine"
    )
    quarantine.overwrite(
        flagged.filter("status = 'spike'").selectExpr("*", "year(time) AS year")
    )
    return flagged


def fill_weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate gaps of up to a week in each cell's daily temperatures from the surrounding days."""
    return weather.fill_weather_gaps(LandingZone(spark, data_dir).weather())


def fill_grid_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing cells in each daily grid from their neighbours, working inward from the edge of each hole."""
    return holes.fill_grid_holes(LandingZone(spark, data_dir).weather())


def growing_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-to-date growing degree days per cell and day."""
    return weather.compute_growing_degree_days(LandingZone(spark, data_dir).weather())


def rolling_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature and precipitation over trailing weekly and monthly windows, per cell and day."""
    return weather.compute_rolling_weather(LandingZone(spark, data_dir).weather())


def season_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise precipitation, mean temperature, winter chill, and first and last frost per cell and season."""
    return weather.summarise_season_weather(
        LandingZone(spark, data_dir).weather(by_place=True)
    )


def monthly_weather_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly temperature and precipitation anomalies against each cell's mean for that calendar month."""
    return weather.compute_monthly_anomalies(
        LandingZone(spark, data_dir).weather(by_place=True)
    )


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least ten consecutive days without significant precipitation, per cell."""
    return weather.find_dry_spells(LandingZone(spark, data_dir).weather())


def spring_arrival_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day each cell reaches the degree-day threshold for spring, and that day's anomaly."""
    return weather.compute_spring_arrival(LandingZone(spark, data_dir).weather())


def frost_free_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's growing season, from the last spring frost to the first autumn frost."""
    return weather.compute_frost_free_season(
        LandingZone(spark, data_dir).weather(by_place=True)
    )


def frost_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of frost cells in each day's grid."""
    return frost.frost_patches(LandingZone(spark, data_dir).weather())


def coarsen_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regrid daily weather from 4km cells to quarter-degree blocks."""
    return weather.coarsen_grid(LandingZone(spark, data_dir).weather())


def approx_weather_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate weather quantiles per degree of latitude and calendar month."""
    return profiling.approx_weather_quantiles(LandingZone(spark, data_dir).weather())
