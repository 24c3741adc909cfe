"""Catalog queries and download planning."""

from pyspark.sql import DataFrame, SparkSession

from leafline.operators import backfill, catalog, profiling, suggestions
from leafline.plans import catalogs, downloads
from leafline.queries.landing import LandingZone, resolve_output_dir, create_reporter
from leafline.storage.reports import Reporter
from leafline.storage.table import Table

GRID_SERVICE_URL = "https://grids.example"


def refresh_catalogs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the stored catalogs with their latest readable downloads and return all resulting entries."""
    landing = LandingZone(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    catalogs.refresh_catalogs(
        landing.table("catalog_downloads"), folder, Reporter(f"{folder}/reports")
    )
    for name, source_table in (
        ("species", "species_catalog"),
        ("phenophases", "phenophase_catalog"),
    ):
        if not Table(spark, f"{folder}/{name}").exists():
            catalogs.write_catalog(landing.table(source_table), folder, name)
    species = catalogs.read_stored_catalog(spark, folder, "species").selectExpr(
        "'species' AS catalog_name",
        "species_id AS entry_id",
        "common_name AS entry_name",
        "genus",
        "species",
    )
    phenophases = catalogs.read_stored_catalog(spark, folder, "phenophases")
    return species.union(
        phenophases.selectExpr(
            "'phenophases'", "phenophase_id", "phenophase_name", "NULL", "NULL"
        )
    )


def search_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the species whose common or scientific name contains each search term."""
    landing = LandingZone(spark, data_dir)
    return catalog.search_species(
        landing.table("species_searches"), landing.table("species_catalog")
    )


def suggest_species(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match each search term to species, closest match first, to resolve misspelt names to ids."""
    table = LandingZone(spark, data_dir).table
    return suggestions.suggest_species(
        table("species_searches"), table("species_catalog"), max_distance
    )


def year_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each observation request into yearly date windows for download."""
    return backfill.build_year_windows(
        LandingZone(spark, data_dir).table("observation_requests")
    )


def check_species_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each observation request against the species catalog and summarise its backfill progress."""
    table = LandingZone(spark, data_dir).table
    stored_years = backfill.list_stored_observation_years(
        table("observation_records"), table("observation_files")
    )
    return backfill.summarise_request_progress(
        table("observation_requests"), table("species_catalog"), stored_years
    )


def plan_observation_downloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """List the requested species-years that are not stored yet, with the date window to fetch for each."""
    table_names = (
        "observation_requests",
        "species_catalog",
        "observation_records",
        "observation_files",
    )
    tables = map(LandingZone(spark, data_dir).table, table_names)
    return downloads.plan_observation_downloads(
        *tables, create_reporter(spark, output_dir, strict)
    )


def daily_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the weather requests by day and variable, including those already stored."""
    return backfill.daily_slots(LandingZone(spark, data_dir).table("weather_requests"))


def plan_weather_downloads(
    spark: SparkSession, data_dir: str, base_url: str = GRID_SERVICE_URL
) -> DataFrame:
    """List the requested grids that are not stored yet, with their archive name and source URL."""
    landing = LandingZone(spark, data_dir)
    return downloads.plan_weather_downloads(
        landing.table("weather_requests"),
        landing.table("grid_files"),
        landing.table("weather_archives"),
        base_url,
    )


def landed_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the ingestible, ignored and empty files in each data root."""
    table_names = ("observation_files", "weather_archives", "grid_files")
    return profiling.summarise_landed_files(
        *map(LandingZone(spark, data_dir).table, table_names)
    )
