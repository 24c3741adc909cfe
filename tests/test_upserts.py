"""Test that an upsert shuffles existing rows once and rewrites only changed partitions."""

import re

from pyspark.sql import DataFrameWriter

from leafline.operators import cleaning
from leafline.plans import layouts
from leafline.queries.observations import upsert_observations
from leafline.storage.table import Table
from tests import builders as build
from tests.compare import collect_sorted_rows
from tests.effort import get_query_plan


def test_upsert_shuffles_existing_rows_once(spark, tmp_path, monkeypatch):
    records = [
        build.make_record(i, observation_id=i, species_id=species)
        for species in (3, 4, 5)
        for i in (1, 2, 3)
    ]
    batch = [
        build.make_report(observation_id=i, site_id=site)
        for i, site in ((2, 11), (3, "n/a"), (4, 12), (5, "n/a"))
    ]
    files = [
        build.make_observation_file(batch),
        build.make_observation_file([build.make_report()], species_id=4),
    ]
    table = layouts.species_table(spark, f"{tmp_path}/out/observations")
    table.overwrite(
        cleaning.clean_observations(
            build.make_df(spark, "observation_records", records)
        )
    )
    unaffected_files = set(table.read({(4, 0), (5, 0)}).inputFiles())
    write_parquet = DataFrameWriter.parquet
    plans = []
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(get_query_plan(writer._df))
        or write_parquet(writer, path),
    )

    landing_dir = build.write_landing_tables(tmp_path / "in", observation_files=files)
    merged_df = upsert_observations(spark, landing_dir, f"{tmp_path}/out")
    unaffected_rows = [
        (species, i, 10, "unchanged") for species in (4, 5) for i in (1, 2, 3)
    ]
    affected_rows = [
        (3, 1, 10, "unchanged"),
        (3, 2, 11, "updated"),
        (3, 3, 10, "deleted"),
        (3, 4, 12, "inserted"),
    ]
    assert (
        collect_sorted_rows(
            merged_df, "species_id", "observation_id", "site_id", "change"
        )
        == affected_rows + unaffected_rows
    )
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        merged_df.filter("change != 'deleted'").drop("change")
    )
    assert set(table.read({(4, 0), (5, 0)}).inputFiles()) == unaffected_files
    # One shuffle deduplicates the batch to its latest records; the other merges them into the table.
    assert (
        len(
            re.findall(
                r"Exchange \w+partitioning\(.*species_id",
                "".join(plans) + get_query_plan(merged_df),
            )
        )
        == 2
    )
