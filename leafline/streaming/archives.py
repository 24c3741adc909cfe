"""Streaming ingestion of weather archives."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from leafline.functions.seasons import phenophase_year
from leafline.operators import cube, grid_index
from leafline.operators.skew import broadcast_if_small, dedup_keep_last, spread
from leafline.schemas import DEFAULT_RESOLUTION
from leafline.sources.archives import as_folder_name, decode_archives
from leafline.sources.grids import Decoder, decode_netcdf
from leafline.storage.filesystem import Folder
from leafline.storage.scratch import cached
from leafline.storage.table import CommitMetadata, Table
from leafline.streaming import runner

_LANDING_COLUMNS = ["archive", "batch", "landed_at"]

_STATUS_SQL = f"""
    CASE WHEN status != 'ok' THEN status
         WHEN date IS NULL OR var IS NULL THEN 'bad_name'
         WHEN NOT ({grid_index.IS_READABLE}) THEN 'undecodable'
         ELSE 'ok'
    END"""


class ArchiveIngest:
    """Extracts and decodes archives, and appends their cells to one table per resolution, partitioned by season.

    ``ledger`` logs every archive arrival with its ``status``: ``ok``, ``bad_zip``, ``no_member``, ``bad_name``,
    ``undecodable``, or ``vanished`` if the file no longer existed when it was opened. Failed entries go to the
    ``quarantined=1`` partition; the archive files themselves are not moved. If an archive arrives again, for example
    because it was re-downloaded or was still being written, the new arrival supersedes the earlier one.

    The ledger is committed last and determines which cells are visible. Readers therefore see only complete batches,
    even if a file changes or disappears between an interruption and the replay.
    """

    def __init__(
        self, spark: SparkSession, folder: str, decoder: Decoder = decode_netcdf
    ):
        self.spark = spark
        self.folder = folder
        self.decoder = decoder
        self.ledger = Table(
            spark,
            f"{folder}/ledger",
            partition_by=["int(status != 'ok') AS quarantined"],
        )

    def cells(self, resolution: str) -> Table:
        """Return the cell table for a resolution, including cells from superseded arrivals."""
        return Table(
            self.spark,
            f"{self.folder}/cells/{as_folder_name(resolution)}",
            partition_by=["py"],
        )

    def start(self, archives_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start ingesting a stream of archives, reading each from its ``content`` column or from its ``path``."""
        return runner.start(archives_df, self.folder, self._absorb, every)

    def _absorb(self, archives_df: DataFrame, metadata: CommitMetadata) -> None:
        if self.ledger.has(metadata):
            return
        grids_df = grid_index.parse_grid_file_names(
            decode_archives(spread(archives_df, "path"), self.decoder)
        ).withColumns(
            {
                "status": expr(_STATUS_SQL),
                "py": phenophase_year("date"),
                "batch": lit(metadata["batch"]).cast("long"),
            }
        )
        with cached(grids_df.withColumnRenamed("path", "archive")) as grids_df:
            valid_df = grids_df.filter("status = 'ok'")
            resolutions = {
                name for (name,) in valid_df.select("resolution").distinct().collect()
            }
            for resolution in sorted(
                resolutions
                if self.ledger.exists()
                else resolutions | {DEFAULT_RESOLUTION}
            ):
                if not (table := self.cells(resolution)).has(metadata):
                    table.accumulate(
                        self._cells_of(
                            valid_df.filter(col("resolution") == resolution)
                        ),
                        metadata,
                    )
            arrivals_df = grids_df.selectExpr(
                *_LANDING_COLUMNS, "tile", "resolution", "file_name AS member", "status"
            )
            self.ledger.accumulate(arrivals_df, metadata)

    @staticmethod
    def _cells_of(df: DataFrame) -> DataFrame:
        packed_df = df.selectExpr(
            *_LANDING_COLUMNS,
            "resolution",
            "date AS time",
            "var",
            "py",
            "lat",
            "lon",
            "band1 AS value",
        )
        return cube.to_cells(packed_df, ["value"])

    def _last_landings(self) -> DataFrame:
        return dedup_keep_last(
            self.ledger.read().select(*_LANDING_COLUMNS, "status"),
            _LANDING_COLUMNS[:1],
            _LANDING_COLUMNS[1:],
        )

    def read(self) -> DataFrame:
        """Return one row per accepted archive and grid cell. NaN becomes null; other values are unchanged."""
        excluded_df = self.ledger.read().join(
            self._last_landings().filter("status = 'ok'"), _LANDING_COLUMNS, "left_anti"
        )
        table_names = Folder(self.spark, self.folder).entries("cells")
        tables = (
            Table(self.spark, f"{self.folder}/cells/{name}") for name in table_names
        )
        cells_df = reduce(
            DataFrame.unionByName, (table.read() for table in tables if table.exists())
        )
        committed_df = cells_df.filter(col("batch") <= self.ledger.stamps["batch"])
        current_df = committed_df.join(
            broadcast_if_small(excluded_df), _LANDING_COLUMNS, "left_anti"
        )
        return current_df.select(
            "archive", "resolution", "time", "var", "py", "lat", "lon", "value"
        )

    def quarantine(self) -> DataFrame:
        """Return the archives whose latest arrival failed ingestion, with the failure reason in ``status``."""
        return (
            self._last_landings().filter("status != 'ok'").select("archive", "status")
        )
