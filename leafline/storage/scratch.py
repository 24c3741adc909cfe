"""Helpers for materializing intermediate results on shared storage, where they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from leafline.storage.filesystem import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="leafline-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return Folder(spark, _get_checkpoint_dir(spark)).create_temporary(purpose)


def write_large_rows(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write a new Parquet table whose rows may each contain an entire file.

    Page size checks start at the first row, rather than after the default 100 rows have been buffered.
    """
    rows.write.option("parquet.page.size.row.check.min", 1).partitionBy(
        *partition_by
    ).parquet(path)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads from it.

    This truncates lineage like a reliable checkpoint. It also enables column and partition pruning
    downstream, and lets Spark plan joins using the table's actual size.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    write_large_rows(rows, path, partition_by)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block and unpersist on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
