"""Access to a folder's landing tables and the derived tables that most queries use as input."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from leafline.operators import cleaning, cube, grid_index, phenology, sites, weather
from leafline.operators.skew import spread
from leafline.schemas import OBSERVATION_FIELDS, RECORD_SOURCE_COLUMNS
from leafline.sources.tables import read_table
from leafline.storage.reports import Reporter
from leafline.storage.scratch import create_scratch_folder


@dataclass(frozen=True)
class LandingZone:
    """Lazy views of the data in ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a landing table without transformations."""
        return read_table(self.spark, self.data_dir, name)

    def files(self, name: str) -> DataFrame:
        """Read a table of landed files, distributed across partitions for parallel processing."""
        return spread(self.table(name), "path")

    def records(self) -> DataFrame:
        """Read the raw observation records, distributed across partitions for parallel parsing."""
        return spread(self.table("observation_records"), *RECORD_SOURCE_COLUMNS)

    def observations(self, fields: Sequence[str] = OBSERVATION_FIELDS) -> DataFrame:
        """Return the cleaned observations with their key columns and ``fields``."""
        return cleaning.clean_observations(self.records(), fields)

    def onsets(self) -> DataFrame:
        """Return each plant's first positive observation per phenophase and year."""
        return phenology.plant_onsets(self.observations(phenology.ONSET_FIELDS))

    def sites(self) -> DataFrame:
        """Return each site with its representative coordinates."""
        return sites.get_site_positions(self.observations())

    def index(self) -> DataFrame:
        """Return the index of all grid files."""
        return grid_index.index_weather(self.files("grid_files"))

    def cube(self, by_place: bool = False) -> DataFrame:
        """Return the raw 4km weather cube for all seasons. Use ``by_place`` for per-cell aggregations over time."""
        return cube.weather_cube(
            grid_index.select_cube_files(self.index()), by_place=by_place
        )

    def weather(self, by_place: bool = False) -> DataFrame:
        """Return the cleaned 4km weather cube for all seasons."""
        return weather.clean_weather(self.cube(by_place))


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new scratch folder kept for the lifetime of the application."""
    return output_dir or create_scratch_folder(spark, "output")


def create_reporter(
    spark: SparkSession, output_dir: str | None, strict: bool = False
) -> Reporter:
    """Create a reporter that writes full reports under ``reports`` in the query's output folder."""
    return Reporter(f"{resolve_output_dir(spark, output_dir)}/reports", strict)
