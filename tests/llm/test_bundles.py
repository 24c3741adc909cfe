"""Tests that artifact bundles are saved atomically and never overwritten."""

import pytest
from pyspark.errors import SparkRuntimeException

from leafline.llm.bundles import ArtifactBundle
from tests.llm.corpus import collect_multiset


def test_failed_save_can_be_retried_but_completed_save_cannot_be_overwritten(
    spark, tmp_path
):
    bundle = ArtifactBundle(spark, str(tmp_path))
    df = spark.range(4).selectExpr("id", "id % 2 AS parity")
    with pytest.raises(SparkRuntimeException, match="stopped"):
        bundle.save(
            {"first": df, "second": df.filter("raise_error('stopped') IS NULL")}, {}
        )
    with pytest.raises(FileNotFoundError):
        bundle.table("first")

    bundle.save(
        {"first": df, "second": df.limit(0)},
        {"n": 4},
        partition_by=["parity", "absent"],
    )
    with pytest.raises(FileExistsError):
        bundle.save({"first": df.limit(1)}, {"n": 1})
    saved = ArtifactBundle(spark, str(tmp_path))
    assert (
        collect_multiset(saved.table("first")),
        saved.table("second").count(),
        saved.values,
    ) == (collect_multiset(df), 0, {"n": 4})
    assert spark.read.parquet(f"{saved.location('first')}/parity=1").count() == 2
