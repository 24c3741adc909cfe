"""Helpers for inspecting a job's query plans, materialised results and task counts."""

import contextlib
import io
import uuid
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from leafline.storage import scratch


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@contextlib.contextmanager
def stored_steps() -> Iterator[list[tuple[str, DataFrame]]]:
    """Yield a list that captures the query plan and DataFrame of each intermediate result materialised in the block."""
    original_write = scratch.write_large_rows
    steps = []

    def write_and_record(df, path, partition_by=()):
        original_write(df, path, partition_by)
        steps.append(
            (get_query_plan(df), df.sparkSession.read.schema(df.schema).parquet(path))
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scratch, "write_large_rows", write_and_record)
        yield steps


@contextlib.contextmanager
def task_counts(spark: SparkSession) -> Iterator[set[int]]:
    """Yield a set that is populated on exit with the task count of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    counts = set()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    counts.update(
        info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
    )
