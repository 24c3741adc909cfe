"""Streaming jobs that process all available input and then stop.

When rerun with the same ``output_dir``, a job processes only the Parquet files added since its last run.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leafline.queries.landing import resolve_output_dir
from leafline.sources.grids import decode_npz
from leafline.sources.tables import stream_table
from leafline.streaming import archives, observations, weather


def _run_available_now(
    job_factory: Callable,
    table_name: str,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    job = job_factory(spark, resolve_output_dir(spark, output_dir))
    job.start(stream_table(spark, data_dir, table_name)).awaitTermination()
    return job.read()


def stream_observation_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new observation files: append records from valid files to a raw table and quarantine invalid files."""
    return _run_available_now(
        observations.FileIngest, "observation_files", spark, data_dir, output_dir
    )


def stream_clean_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the cleaned observations table from a stream of new and revised records."""
    return _run_available_now(
        observations.CleanObservations,
        "observation_records",
        spark,
        data_dir,
        output_dir,
    )


def stream_validation_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count validation failures per landing day to monitor the quality of incoming records."""
    return _run_available_now(
        observations.ValidationCounts,
        "observation_records",
        spark,
        data_dir,
        output_dir,
    )


def stream_first_sightings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the first sighting per species, phenophase, year and latitude."""
    return _run_available_now(
        observations.FirstSightings, "observation_records", spark, data_dir, output_dir
    )


def stream_site_campaigns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionise each site's visits into campaigns of regular observation, handling out-of-order records."""
    return _run_available_now(
        observations.SiteCampaigns, "observation_records", spark, data_dir, output_dir
    )


def stream_weather_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract, decode and store each new weather archive exactly once, and quarantine invalid archives."""
    job_factory = partial(archives.ArchiveIngest, decoder=decode_npz)
    return _run_available_now(
        job_factory, "weather_archives", spark, data_dir, output_dir
    )


def stream_complete_weather_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect when a tile has all three weather variables for a day, since they arrive separately and can be late."""
    return _run_available_now(
        weather.CompleteWeatherDays, "grid_files", spark, data_dir, output_dir
    )


def stream_degree_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each cell's yearly degree-day total from new and revised daily grids."""
    return _run_available_now(
        weather.DegreeDays, "grid_files", spark, data_dir, output_dir
    )
