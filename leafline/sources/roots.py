"""Expose data roots as tables that can be queried in place, without an ingestion step."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from leafline.functions.file_names import GRID_SUFFIX, is_input_file, observation_year
from leafline.operators import grid_index
from leafline.operators.reuse import prevent_filter_pushdown
from leafline.schemas import STORED_FIELDS
from leafline.sources import listing
from leafline.sources.grids import GRID_ARRAYS, Decoder, decode_netcdf, grid_arrays
from leafline.sources.json_ranges import RANGE_BYTES
from leafline.sources.observations import parse_observation_files, scan_observations
from leafline.sources.packs import repartition_files
from leafline.sources.per_file import content_if_there, make_file_udf
from leafline.storage.filesystem import Folder
from leafline.storage.scratch import create_scratch_folder

_FILE_KIND_BY_TABLE = {
    "observation_files": "observations",
    "observation_records": "observations",
    "grid_files": "weather",
    "weather_archives": "weather",
}


@dataclass(frozen=True)
class DataRoots:
    """Tables over the data roots matching the glob ``pattern``, such as ``/data/t*``.

    The tables are lazy and reflect the files present at query time. Simple filters on ``tile``, ``species_id``
    or ``resolution`` prune folders before they are listed, and filters on columns derived from the file name
    skip files before they are opened. Each thread should create its own DataFrames.

    Small files may be stored in ``packs``. They are listed individually, and only their ``path`` identifies the pack.
    """

    spark: SparkSession
    pattern: str
    decoder: Decoder = decode_netcdf
    range_bytes: int = RANGE_BYTES

    def _options(self, kind: str, state_dir: str) -> dict:
        listing.register(self.spark)
        return {
            "path": Folder(self.spark, self.pattern).address,
            "kind": kind,
            "notes": Folder(self.spark, state_dir).address,
            "tasks": self.spark.sparkContext.defaultParallelism,
        }

    def _files(self, kind: str) -> DataFrame:
        if not Folder(self.spark, self.pattern).matches():
            raise FileNotFoundError(f"No data root matches {self.pattern}")
        options = self._options(kind, create_scratch_folder(self.spark, "scans"))
        # The no-op filter forces replanning; an unfiltered scan would reuse the previous scan's plan.
        return repartition_files(
            self.spark.read.load(format=listing.FORMAT, **options).filter(
                "path IS NOT NULL"
            )
        )

    def observation_files(self) -> DataFrame:
        """List the files in the species folders, like the landing table but with ``n_bytes`` instead of contents."""
        return self._files("observations")

    def weather_files(self) -> DataFrame:
        """List the archives and grids of all resolutions, with ``n_bytes`` instead of contents."""
        return self._files("weather")

    def records(self) -> DataFrame:
        """Return the raw records of all valid files, with ``year`` parsed from file names like ``2020.json``."""
        parsed_df = parse_observation_files(
            self.observation_files(), STORED_FIELDS, self.range_bytes
        )
        return scan_observations(parsed_df, observation_year().alias("year"))

    def _decoded(self, files_df: DataFrame) -> DataFrame:
        decoder = self.decoder
        decode_udf = make_file_udf(
            lambda file, storage: grid_arrays(content_if_there(file, storage), decoder),
            GRID_ARRAYS,
        )
        return prevent_filter_pushdown(
            files_df.withColumn("grid", decode_udf("path")), ["grid"]
        ).selectExpr("* EXCEPT (grid)", "grid.*")

    def grids(self) -> DataFrame:
        """Return the grid file index with ``lat``, ``lon`` and ``band1``, which are null if decoding fails."""
        return self._decoded(grid_index.index_weather(self.weather_files()))

    def create_views(self) -> None:
        """Register the four tables as temporary views named after their methods."""
        for table_method in (
            self.observation_files,
            self.weather_files,
            self.records,
            self.grids,
        ):
            table_method().createOrReplaceTempView(table_method.__name__)

    def stream(
        self, table: str, state_dir: str, files_per_batch: int = listing.FILES_PER_BATCH
    ) -> DataFrame:
        """Stream files arriving in existing or newly created roots, structured like the given landing table.

        ``state_dir`` stores each micro-batch's file listing and must be retained with the stream's checkpoint.
        Modified files are emitted again. For ``observation_files`` and ``weather_archives``, the job reads the
        contents. For ``observation_records``, each file must fit in one task, as a stream cannot rank byte ranges.
        """
        if table not in _FILE_KIND_BY_TABLE:
            raise ValueError(
                f"Data roots hold {', '.join(_FILE_KIND_BY_TABLE)}, but no {table}"
            )
        options = self._options(_FILE_KIND_BY_TABLE[table], state_dir) | {
            "files_per_batch": files_per_batch
        }
        files_df = repartition_files(
            self.spark.readStream.load(format=listing.FORMAT, **options)
        )
        if table == "grid_files":
            return self._decoded(files_df.filter(is_input_file(GRID_SUFFIX)))
        if table == "observation_records":
            content_df = files_df.withColumn(
                "content", make_file_udf(content_if_there, "BINARY")("path")
            )
            return scan_observations(parse_observation_files(content_df, STORED_FIELDS))
        return files_df
