"""Readers for landing tables, each stored as a Parquet file or folder named ``{table}.parquet``."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from leafline.schemas import LANDING_TABLES
from leafline.session import cap_task_sizes, scale_shuffle_partitions
from leafline.storage.filesystem import Folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landing table with its declared schema. Raise ``FileNotFoundError`` if it is missing.

    The tables are highly compressed, so this tunes the session via ``cap_task_sizes`` and ``scale_shuffle_partitions``.
    """
    path = f"{data_dir}/{name}.parquet"
    cap_task_sizes(spark)
    scale_shuffle_partitions(spark, Folder(spark, path).n_bytes())
    try:
        return spark.read.schema(LANDING_TABLES[name]).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(
                f"The table {name} is missing from {data_dir}"
            ) from error
        raise


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a landing table as a stream, ingesting its Parquet files as they arrive."""
    if not Folder(spark, data_dir).exists(f"{name}.parquet"):
        raise FileNotFoundError(f"The table {name} is missing from {data_dir}")
    reader = spark.readStream.schema(LANDING_TABLES[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Use a glob so that the path can match either a single file or a folder.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
