"""Queries that build weather cubes from downloaded archives and grid files.

The grids inside the landing table ``weather_archives`` are NumPy archives.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from leafline.operators import cube, grid_index
from leafline.plans import cubes, layouts, weather_store
from leafline.queries.landing import LandingZone, resolve_output_dir, create_reporter
from leafline.schemas import VARIABLES
from leafline.sources import archives
from leafline.sources.grids import decode_npz
from leafline.storage.reports import Reporter


def extract_weather_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the grid file from each downloaded archive, counting invalid archives instead of failing."""
    archive_files = LandingZone(spark, data_dir).files("weather_archives")
    folder = resolve_output_dir(spark, output_dir)
    results = cubes.extract_weather_archives(
        archive_files, folder, Reporter(f"{folder}/_reports")
    )
    return results.select("archive", "status", "member", "n_bytes", "sha256")


def extraction_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archives that cannot be extracted, per tile, resolution and cause, without writing output."""
    return archives.extraction_failures(
        archives.inspect_archives(
            LandingZone(spark, data_dir).table("weather_archives")
        )
    )


def index_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Index the grid files of every resolution by day, variable and season, using only their file names."""
    files = LandingZone(spark, data_dir).table("grid_files")
    return cubes.index_weather(
        files, None, create_reporter(spark, output_dir, strict)
    ).select(*grid_index.INDEX_COLUMNS)


def audit_grid_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each grid file and count its cells with missing values."""
    return grid_index.audit_grid_files(LandingZone(spark, data_dir).table("grid_files"))


def season_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise weather completeness per tile and season, since partial seasons load without a warning."""
    return grid_index.summarise_season_completeness(
        LandingZone(spark, data_dir).index()
    )


def weather_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days with no usable 4km grid, per tile and variable."""
    return grid_index.find_weather_gaps(
        grid_index.select_cube_files(LandingZone(spark, data_dir).index())
    )


def label_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert grids of every resolution and variable to long format, with metadata parsed from their file names."""
    return cube.grids_to_long_format(LandingZone(spark, data_dir).index())


def compare_resolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each 4km value with the 800m values in its cell, to assess whether finer grids are worth fetching."""
    return cube.compare_resolutions(LandingZone(spark, data_dir).index())


def load_weather_season(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    py: int = 2021,
    days: int = 30,
    variables: Sequence[str] = VARIABLES,
    strict: bool = False,
) -> DataFrame:
    """Load one season's daily 4km grids into a (time, latitude, longitude) cube, chunked by time."""
    index = LandingZone(spark, data_dir).index()
    reporter = create_reporter(spark, output_dir, strict)
    return cubes.load_weather_season(
        index, py, days, reporter=reporter, variables=variables
    )


def weather_cube(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the 4km grids of all seasons to a single table with one row per day and cell."""
    folder = resolve_output_dir(spark, output_dir)
    table = layouts.season_table(spark, f"{folder}/cube")
    cubes.build_weather_cube(
        LandingZone(spark, data_dir).index(),
        table,
        reporter=Reporter(f"{folder}/reports", strict),
    )
    return table.read()


def archives_to_season_cubes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build and store season cubes from the downloaded archives: extract, index, decode, align and chunk."""
    archive_files = LandingZone(spark, data_dir).files("weather_archives")
    return cubes.build_season_cubes(
        archive_files,
        resolve_output_dir(spark, output_dir),
        decoder=decode_npz,
        strict=strict,
    )


def sync_weather_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    variables: Sequence[str] | None = None,
) -> DataFrame:
    """Extract pending archives to disk and update the cubes of all resolutions, by default for every variable."""
    landing = LandingZone(spark, data_dir)
    store = weather_store.WeatherStore(spark, resolve_output_dir(spark, output_dir))
    store.sync(
        landing.files("weather_archives"),
        landing.files("grid_files"),
        variables,
        decode_npz,
    )
    return store.read()


def merge_weather_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and revised grids into the stored cube and return the changed rows."""
    landing = LandingZone(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    table = layouts.mergeable_cube_table(spark, f"{folder}/cube")
    if not table.exists():
        table.overwrite(landing.cube())
    archive_files = landing.files("weather_archives")
    return cubes.merge_weather_revisions(
        archive_files, table, decode_npz, Reporter(f"{folder}/reports")
    ).drop("py")


def rechunk_cell_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rechunk the cube into one stored daily time series per cell and season, for reads by location."""
    table = layouts.latitude_table(
        spark, f"{resolve_output_dir(spark, output_dir)}/series"
    )
    return cubes.store_cell_series(
        LandingZone(spark, data_dir).cube(by_place=True), table
    )
