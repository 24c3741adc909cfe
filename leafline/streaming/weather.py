"""Streaming jobs for decoded grid files, with the same interface as those in ``streaming.observations``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, when
from pyspark.sql.streaming import StreamingQuery

from leafline.functions.thermal import daily_mean, degree_days, has_temperatures
from leafline.operators import cube, grid_index
from leafline.operators.skew import dedup_keep_last
from leafline.operators.weather import clean_weather
from leafline.plans.layouts import region_partition_expr
from leafline.schemas import EDITION_ORDER, VARIABLES
from leafline.storage.scratch import cached
from leafline.storage.table import CommitMetadata, Table
from leafline.streaming import runner


class CompleteWeatherDays:
    """Tracks when all three weather variables have arrived for each tile, resolution and date.

    Files can arrive arbitrarily late, so streaming state would grow without bound. Instead, each batch
    writes its own earliest arrival times, and the minimum across batches is computed on read.
    """

    KEY = ("tile", "resolution", "date")

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(spark, folder, sort_by=["date"])

    def start(self, files_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start processing a stream of grid files. A variable's arrival time is that of its earliest readable file."""
        arrival_columns = [
            when(col("var") == var, col("landed_at")).alias(var) for var in VARIABLES
        ]
        grids_df = grid_index.index_weather(files_df).filter(grid_index.IS_READABLE)
        return runner.start(
            grids_df.select(*self.KEY, *arrival_columns),
            self.table.path,
            self._absorb,
            every,
        )

    def _absorb(self, arrivals_df: DataFrame, metadata: CommitMetadata) -> None:
        if not self.table.has(metadata):
            self.table.accumulate(arrivals_df, metadata, self._earliest)

    def _earliest(self, arrivals_df: DataFrame) -> DataFrame:
        return arrivals_df.groupBy(*self.KEY).agg(
            *(F.min(var).alias(var) for var in VARIABLES)
        )

    def read(self) -> DataFrame:
        """Return each complete day with the arrival times of its first and last variables."""
        complete_df = self._earliest(self.table.read()).dropna(subset=VARIABLES)
        return complete_df.select(
            *self.KEY,
            least(*VARIABLES).alias("first_at"),
            greatest(*VARIABLES).alias("complete_at"),
        )


class DegreeDays:
    """Incrementally maintains yearly degree-day totals for each 4km cell.

    A revised grid must replace its day's previous contribution, and a day's minimum and maximum temperatures may
    arrive months apart, so the latest packed temperature grids are retained. Each batch reads and rewrites only
    the affected months and regions, and yearly totals are rolled up from monthly totals.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.grids = Table(
            spark, f"{folder}/grids", ["year", "region", "month"], rebalance=True
        )
        self.months = Table(
            spark, f"{folder}/months", ["year", "region"], rebalance=True
        )
        self.totals = Table(
            spark, f"{folder}/totals", ["year", "region"], rebalance=True
        )

    def start(self, files_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start processing a stream of grid files."""
        temperatures_df = grid_index.select_cube_files(
            grid_index.index_weather(files_df)
        ).filter("var != 'ppt'")
        grids_df = cube.normalise_grids(temperatures_df).selectExpr(
            "year(date) AS year",
            "month(date) AS month",
            region_partition_expr(*cube.FOOTPRINT_KEY),
            *cube.FOOTPRINT_KEY,
            *EDITION_ORDER,
            "date",
            "py",
            "var",
            "lat",
            "lon",
            "band1",
        )
        return runner.start(grids_df, self.folder, self._absorb, every)

    def _absorb(self, batch_df: DataFrame, metadata: CommitMetadata) -> None:
        with cached(batch_df):
            month_partitions = self.grids.partitions_of(batch_df)
            runner.merge_into_partitions(
                self.grids, batch_df, self._latest_editions, metadata
            )
        year_partitions = {(year, region) for year, region, _ in month_partitions}
        if not self.months.has(metadata):
            grids_df = self.grids.read(month_partitions)
            merge_keys = ["year", "region", "month"]
            self.months.merge(
                self._monthly_totals(grids_df),
                merge_keys,
                grids_df.select(*merge_keys).distinct(),
                metadata,
            )
        self.totals.overwrite_partitions(
            self._yearly_totals(self.months.read(year_partitions)),
            year_partitions,
            metadata,
        )

    @staticmethod
    def _latest_editions(grids_df: DataFrame) -> DataFrame:
        return dedup_keep_last(
            grids_df, ["date", *cube.FOOTPRINT_KEY, "var"], EDITION_ORDER
        )

    @staticmethod
    def _yearly_totals(monthly_df: DataFrame) -> DataFrame:
        return monthly_df.groupBy("lat", "lon", "year", "region").agg(
            expr("sum(gdd_total) AS gdd_total"),
            expr("sum(n_days) AS n_days"),
            expr("max(last_date) AS last_date"),
        )

    @staticmethod
    def _monthly_totals(grids_df: DataFrame) -> DataFrame:
        aligned_df = cube.align_variables(grids_df).selectExpr(
            "*",
            f"struct(year(time) AS year, month(time) AS month, {region_partition_expr(*cube.FOOTPRINT_KEY)}) AS period",
        )
        daily_df = (
            clean_weather(cube.to_cells(aligned_df))
            .filter(has_temperatures())
            .select("*", "period.*")
        )
        return daily_df.groupBy("lat", "lon", "year", "region", "month").agg(
            F.sum(degree_days(daily_mean())).alias("gdd_total"),
            expr("count(*) AS n_days"),
            expr("max(time) AS last_date"),
        )

    def read(self) -> DataFrame:
        """Return the degree-day total, number of contributing days and latest contributing date per cell and year."""
        return self.totals.read().drop("region")
