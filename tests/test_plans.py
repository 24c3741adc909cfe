"""Tests for the physical plan properties that determine whether jobs scale."""

import contextlib
import io
import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, spark_partition_id

from leafline.operators import (
    cleaning,
    clusters,
    cube,
    features,
    grid_index,
    neighbours,
    onsets,
    sites,
    skew,
    weather,
)
from leafline.operators.skew import flag_last, join_lookup
from leafline.sources.tables import read_table
from tests.compare import collect_sorted_rows

# Simulate a large cluster: nothing is small enough to broadcast or coalesce, and skewed partitions qualify for splitting.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@contextlib.contextmanager
def _settings(spark, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _explain_plan(df: DataFrame, mode: str = "simple") -> str:
    no_truncation_conf = {
        "spark.sql.maxMetadataStringLength": "10000",
        "spark.sql.debug.maxToStringFields": "1000",
    }
    with _settings(df.sparkSession, no_truncation_conf), contextlib.redirect_stdout(
        io.StringIO()
    ) as stdout:
        df.explain(mode)
    return stdout.getvalue()


@pytest.fixture(scope="module")
def observations(spark, sample_dir):
    return cleaning.clean_observations(
        read_table(spark, sample_dir, "observation_records")
    )


@pytest.fixture(scope="module")
def index(spark, sample_dir):
    return grid_index.index_weather(read_table(spark, sample_dir, "grid_files"))


@pytest.fixture(scope="module")
def clean_weather(index):
    return weather.clean_weather(cube.weather_cube(grid_index.select_cube_files(index)))


def test_cleaning_shuffles_once_after_partial_aggregate_and_prunes_remarks(
    observations,
):
    plan = _explain_plan(observations)
    assert plan.count("Exchange") == 1 and "partial_max" in plan
    assert "remarks" not in plan and "Python" not in plan


def test_species_filter_is_pushed_down_through_cleaning(observations):
    assert "EqualTo(species_id,3)" in _explain_plan(
        observations.filter("species_id = 3")
    )


def test_index_scan_prunes_band_column(index):
    assert "band1" not in _explain_plan(index.select(*grid_index.INDEX_COLUMNS))


def test_grids_are_shuffled_once_before_explode(clean_weather):
    plan = _explain_plan(clean_weather)
    assert plan.count("Exchange") == 1
    assert "posexplode" not in plan[plan.index("Exchange") :]
    assert "EqualTo(resolution,4km)" in plan


def test_cube_by_place_keeps_each_cell_season_in_one_partition(spark, index):
    with _settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        cells = cube.weather_cube(grid_index.select_cube_files(index), by_place=True)
        cells = cells.withColumn("task", spark_partition_id())
        partition_counts = cells.groupBy("lat", "lon", "py").agg(
            count_distinct("task").alias("n")
        )
        assert collect_sorted_rows(partition_counts.select("n").distinct()) == [(1,)]


def test_codegen_methods_stay_under_jit_size_limit(spark, observations, clean_weather):
    with _settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for df in (
            sites.build_site_register(observations),
            weather.compute_growing_degree_days(clean_weather),
        ):
            assert (
                max(
                    map(
                        int,
                        re.findall(
                            r"maxMethodCodeSize:(\d+)", _explain_plan(df, "codegen")
                        ),
                    )
                )
                < 8000
            )


@pytest.fixture(scope="module")
def hot_rows(spark):
    """Return skewed observation and onset rows, a third of which share one species, plant, location and date."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 2000) AS species_id",
        "371 + species_id % 2 AS phenophase_id",
        "hash(id) AS observation_id",
        "int(species_id) AS individual_id",
        "hash(id, 1) AS site_id",
        "float(30 + species_id / 200) AS latitude",
        "float(-100 + species_id / 200) AS longitude",
        "date_add(DATE '2020-01-01', int(species_id % 300)) AS observation_date",
        "hash(id, 2) AS year",
        "pmod(hash(id, 3), 366) AS onset_doy",
    )


SALTED_JOINS = {
    "weather": features.attach_weather,
    "identities": lambda df, _: sites.find_plant_identity_conflicts(df),
}


def test_aqe_splits_skewed_join_key(spark, hot_rows):
    with _settings(spark, LARGE_SCALE_CONF):
        joined = join_lookup(
            hot_rows, hot_rows.groupBy("species_id").count(), ["species_id"]
        )
        joined.toArrow()
    assert "skew=true" in _explain_plan(joined)


@pytest.mark.parametrize("name", SALTED_JOINS)
def test_salted_join_is_balanced_without_aqe(spark, hot_rows, clean_weather, name):
    with _settings(
        spark,
        LARGE_SCALE_CONF
        | {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        joined = SALTED_JOINS[name](hot_rows, clean_weather)
        partition_sizes = [
            n
            for _, n in collect_sorted_rows(
                joined.groupBy(spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 0.1 * 60_000


SITE_JOBS = {
    "bilinear": sites.bilinear_site_weather,
    "nearest": lambda df, _: neighbours.nearest_sites(df),
    "agreement": lambda df, _: sites.compute_site_agreement(df),
    "clusters": lambda df, _: clusters.site_clusters(df),
    "outliers": lambda df, _: onsets.find_onset_outliers(
        df.selectExpr("*", "2020 AS year", "61 AS onset_doy")
    ),
}


@pytest.mark.parametrize("name", SITE_JOBS)
def test_joins_on_spatially_skewed_sites_are_balanced_without_aqe(
    spark, clean_weather, monkeypatch, name
):
    skewed_sites = spark.range(18_000, numPartitions=8).selectExpr(
        *(
            "3L AS species_id",
            "371L AS phenophase_id",
            "1Y AS phenophase_status",
            "1L AS n_observations",
        ),
        *(
            "int(id) AS site_id",
            "int(id) AS individual_id",
            "DATE '2020-03-01' AS observation_date",
        ),
        "float(30.01 + rand(1) * IF(id % 3 = 0, 0.001, 15)) AS latitude",
        "float(-110.01 + rand(2) * IF(id % 3 = 0, 0.001, 30)) AS longitude",
    )
    original_salted_join = skew.salted_join
    max_partition_fractions = []

    def salted_join_spy(facts, lookup, keys, *args):
        joined = original_salted_join(facts, lookup, keys, *args)
        partition_sizes = [
            n
            for _, n in collect_sorted_rows(
                joined.groupBy(spark_partition_id()).count()
            )
        ]
        if sum(partition_sizes) >= 6000:
            max_partition_fractions.append(max(partition_sizes) / sum(partition_sizes))
        return joined

    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    for module in (skew, sites, neighbours):
        monkeypatch.setattr(module, "salted_join", salted_join_spy)
    with _settings(
        spark,
        LARGE_SCALE_CONF
        | {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        SITE_JOBS[name](skewed_sites, clean_weather)
    assert max_partition_fractions and max(max_partition_fractions) < 0.1


def test_small_lookup_avoids_shuffling_fact_table(spark, hot_rows):
    with _settings(spark, LARGE_SCALE_CONF):
        assert "hashpartitioning" not in _explain_plan(
            onsets.find_onset_outliers(hot_rows)
        )


def test_flag_last_spreads_skewed_key_across_partitions(spark, hot_rows):
    with _settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        flagged = flag_last(hot_rows, ["species_id"], ["observation_id"])
        partition_stats = collect_sorted_rows(
            flagged.groupBy(spark_partition_id()).agg(count("*"), count_if("is_last"))
        )
    assert max(n for _, n, _ in partition_stats) < 0.2 * 60_000
    expected = hot_rows.groupBy("species_id").agg(F.max("observation_id"))
    assert collect_sorted_rows(
        flagged.filter("is_last"), "species_id", "observation_id"
    ) == collect_sorted_rows(expected)
