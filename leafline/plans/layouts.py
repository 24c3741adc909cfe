"""Partitioning and sort order for each kind of stored table."""

from pyspark.sql import SparkSession

from leafline.functions.seasons import SEASON_START_MONTH
from leafline.schemas import SPECIES_PHENOPHASE_KEY
from leafline.storage.table import Table

# All species share one id space, so most have few rows per range. This gives at most eight partitions per
# species, each roughly 300 MB for a species with a tenth of all observations.
IDS_PER_PARTITION = 1 << 28

# Side length of a region. One month of 4km weather for a region is roughly 50 MB.
REGION_DEGREES = 16


def region_partition_expr(lat: str, lon: str) -> str:
    """Return the SQL for the ``region`` partition column, the id of a square ``REGION_DEGREES`` wide."""
    return f"int(({lat} + 90) / {REGION_DEGREES}) * 100 + int(({lon} + 180) / {REGION_DEGREES}) AS region"


def species_phenophase_table(spark: SparkSession, path: str) -> Table:
    """Return a table partitioned by species and phenophase, matching how models read labels."""
    return Table(spark, path, partition_by=SPECIES_PHENOPHASE_KEY, rebalance=True)


def species_table(spark: SparkSession, path: str) -> Table:
    """Return an observation table for upserts, partitioned by species and id range and sorted by phenophase.

    A landed file touches all phenophases of its species but few id ranges, because ids are sequential.
    A merge therefore rewrites a bounded amount of data, even for the most common species.
    """
    partition_by = ["species_id", f"observation_id DIV {IDS_PER_PARTITION} AS id_range"]
    return Table(spark, path, partition_by, sort_by=["phenophase_id"], rebalance=True)


def record_store(spark: SparkSession, path: str) -> Table:
    """Return a table of raw records partitioned by species and year, matching how they are downloaded."""
    return Table(spark, path, partition_by=["species_id", "year"], rebalance=True)


def season_table(spark: SparkSession, path: str) -> Table:
    """Return a weather cube table partitioned by season."""
    return Table(spark, path, partition_by=["py"])


def sequence_table(spark: SparkSession, path: str) -> Table:
    """Return a table of training examples partitioned by season, so ``read({(2021,)})`` reads only that season."""
    return Table(
        spark,
        path,
        partition_by=[
            f"year(add_months(observation_date, {13 - SEASON_START_MONTH})) AS py"
        ],
    )


def request_table(spark: SparkSession, path: str) -> Table:
    """Return a table of request results, partitioned by species and sorted by request id for data skipping."""
    return Table(
        spark, path, partition_by=["species_id"], sort_by=["request_id"], rebalance=True
    )


def mergeable_cube_table(spark: SparkSession, path: str) -> Table:
    """Return a cube table partitioned by season, month and region, to bound what merging a revised grid rewrites."""
    return Table(
        spark,
        path,
        ["py", "month(time) AS month", region_partition_expr("lat", "lon")],
        rebalance=True,
    )


def forecast_table(spark: SparkSession, path: str) -> Table:
    """Return a forecast table partitioned by year and issue day."""
    return Table(spark, path, partition_by=["year", "issue_doy"], rebalance=True)


def year_table(spark: SparkSession, path: str) -> Table:
    """Return a table partitioned by calendar year."""
    return Table(spark, path, partition_by=["year"], rebalance=True)


def latitude_table(spark: SparkSession, path: str) -> Table:
    """Return a table partitioned by one-degree latitude band and sorted by cell.

    ``read({(40,)})`` reads only the band starting at 40 degrees, and a filter on the cell skips most of that partition.
    """
    return Table(
        spark,
        path,
        partition_by=["floor(lat) AS lat_band"],
        sort_by=["lat", "lon"],
        rebalance=True,
    )
