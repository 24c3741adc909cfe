"""A store of weather cubes for all resolutions and variables, updated incrementally from archives and grid files."""

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from leafline.operators import cube, grid_index
from leafline.operators.skew import repartition_for_compute
from leafline.plans.cubes import changed_seasons, extract_weather_archives
from leafline.plans.layouts import season_table
from leafline.schemas import DEFAULT_RESOLUTION
from leafline.sources import folders
from leafline.sources.archives import as_folder_name
from leafline.sources.grids import Decoder, decode_netcdf, is_decoded, read_grids
from leafline.storage.filesystem import Folder
from leafline.storage.reports import Reporter
from leafline.storage.scratch import materialize
from leafline.storage.table import Table

_EDITION_KEY = ("path", "resolution", "landed_at")


class WeatherStore:
    """A folder containing ``unpacked`` grids laid out as data roots, ``cubes`` per resolution, and ``reports``."""

    def __init__(self, spark: SparkSession, folder: str, strict: bool = False):
        self.spark, self.folder = spark, folder
        self.reporter = Reporter(f"{folder}/reports", strict)

    def table(self, resolution: str) -> Table:
        """Return the cube table for a resolution, partitioned by season."""
        return season_table(
            self.spark, f"{self.folder}/cubes/{as_folder_name(resolution)}"
        )

    def resolutions(self) -> list[str]:
        """List the resolutions that have a cube table."""
        names = (
            unquote(name).strip("\0")
            for name in Folder(self.spark, self.folder).entries("cubes")
        )
        return [name for name in names if self.table(name).exists()]

    def read(self) -> DataFrame:
        """Return the union of all cubes, with the ``cube.build_all_variables_cube`` schema plus ``resolution``."""
        resolutions = self.resolutions() or [DEFAULT_RESOLUTION]
        cubes = [
            self.table(name).read().select(lit(name).alias("resolution"), "*")
            for name in resolutions
        ]
        return reduce(DataFrame.union, cubes)

    def sync(
        self,
        archives: DataFrame,
        grid_files: DataFrame,
        variables: Sequence[str] | None = None,
        decoder: Decoder = decode_netcdf,
    ) -> None:
        """Update the cubes with the latest readable grids for ``variables`` (default: all variables found).

        Only pending archives are extracted, and only seasons whose files have changed are decoded and written.
        A run with no new input rewrites no grids or cubes, and an interrupted run is safe to retry.
        """
        sources = [self._unpacked_files(archives), grid_files]
        misnamed_files = reduce(
            DataFrame.union, map(grid_index.unexpected_names, sources)
        )
        self.reporter.problems("unexpected_file_names", misnamed_files)
        variable_filter = (
            lit(True) if variables is None else col("var").isin(*variables)
        )
        indexes = [
            grid_index.index_weather(files).filter(variable_filter) for files in sources
        ]
        resolution_rows = _union_tables(indexes, "resolution").distinct().collect()
        for resolution in sorted(
            {
                DEFAULT_RESOLUTION,
                *self.resolutions(),
                *(name for (name,) in resolution_rows),
            }
        ):
            self._sync_cube(
                resolution,
                [index.filter(col("resolution") == resolution) for index in indexes],
                decoder,
            )

    def _unpacked_files(self, archives: DataFrame) -> DataFrame:
        """Extract archives and return each file's ``grid_path`` with its archive's ``path`` and ``landed_at``."""
        extract_dir = f"{self.folder}/unpacked"
        results = extract_weather_archives(archives, extract_dir, self.reporter)
        extracted_files = folders.weather_files(
            self.spark, f"{extract_dir}/*"
        ).selectExpr("path AS grid_path", "file_name")
        files = extracted_files.join(
            results.withColumnRenamed("archive", "path"), "grid_path"
        )
        return materialize(files.select(*_EDITION_KEY, "file_name", "grid_path"))

    def _sync_cube(
        self, resolution: str, indexes: list[DataFrame], decoder: Decoder
    ) -> None:
        table = self.table(resolution)
        pending_seasons = changed_seasons(
            _union_tables(indexes, "py", *_EDITION_KEY), table
        )
        if table.exists() and not pending_seasons:
            return
        extracted, standalone = (
            index.filter(col("py").isin(*pending_seasons)) for index in indexes
        )
        extracted = repartition_for_compute(
            extracted.selectExpr(
                "* EXCEPT (path)", "path AS archive", "grid_path AS path"
            ),
            "path",
        )
        extracted = materialize(
            read_grids(extracted, decoder).withColumn("path", col("archive"))
        )
        standalone = (
            standalone
            if is_decoded(standalone)
            else materialize(read_grids(standalone, decoder))
        )
        grids = _union_tables(
            [extracted, standalone],
            *_EDITION_KEY,
            "date",
            "var",
            "py",
            "lat",
            "lon",
            "band1",
        )

        unreadable = grids.filter(f"NOT ({grid_index.IS_READABLE})").selectExpr(
            "path", "'unreadable' AS status", "py"
        )
        self.reporter.within(as_folder_name(resolution)).season_problems(
            "unreadable_grids", unreadable, pending_seasons
        )
        metadata = {
            key: value
            for season_metadata in pending_seasons.values()
            for key, value in season_metadata.items()
        }
        table.overwrite_partitions(
            cube.build_all_variables_cube(grids),
            {(py,) for py in pending_seasons},
            metadata,
        )


def _union_tables(tables: Sequence[DataFrame], *columns: str) -> DataFrame:
    return reduce(DataFrame.union, (table.select(*columns) for table in tables))
