"""Spark session creation and tuning for the jobs."""

import re

from pyspark.sql import SparkSession

# Spark sizes tasks by compressed bytes. In a task's sort buffer or hash table, records and grids take about 20x their
# Parquet size and 8x their shuffle size.
TASK_BYTES = 32 << 20
TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

# A landing table's shuffle size is up to 4x its Parquet size, so this many Parquet bytes fill one task.
TABLE_BYTES_PER_PARTITION = TASK_BYTES // 4
TASK_COUNT_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)

SETTINGS = {
    # Adaptive query execution (AQE) must stay enabled to split skewed join and output partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A small write to many folders is slow when coalesced into one task, which creates them sequentially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # By default, partition discovery runs one task per folder, and task startup takes longer than the listing itself.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Skip the checksum sidecar files that Hadoop writes on local disks, and verify Parquet's own checksums instead.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.parquet.page.verify-checksum.enabled": "true",
    # Let jobs reuse the generated code for their shared parsing and unpacking steps.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording each expression's Python call site triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("leafline").config(
        map=SETTINGS | (settings or {})
    )
    return (builder if master is None else builder.master(master)).getOrCreate()


def cap_task_sizes(spark: SparkSession) -> None:
    """Cap file split and coalesced shuffle partition sizes at ``TASK_BYTES``, leaving smaller values unchanged."""
    for setting in TASK_SIZE_SETTINGS:
        number, unit = re.match(
            r"\s*(\d+)([kmgtp]?)", spark.conf.get(setting).lower()
        ).groups()
        if int(number) << 10 * " kmgtp".index(unit) > TASK_BYTES:
            spark.conf.set(setting, str(TASK_BYTES))


def scale_shuffle_partitions(spark: SparkSession, table_bytes: int) -> None:
    """Increase the shuffle partition count to fit a landing table of ``table_bytes``, leaving larger values unchanged.

    AQE coalesces small partitions in an aggregation or window, but never splits large ones.
    """
    min_partitions = table_bytes // TABLE_BYTES_PER_PARTITION + 1
    for setting in TASK_COUNT_SETTINGS:
        if int(spark.conf.get(setting) or min_partitions) < min_partitions:
            spark.conf.set(setting, str(min_partitions))
