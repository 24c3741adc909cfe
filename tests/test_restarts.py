"""Batch jobs are idempotent: reruns and restarts neither lose nor duplicate data."""

from datetime import date, datetime

import pytest

from leafline.operators import cleaning, cube
from leafline.operators.features import observation_weather
from leafline.operators.grid_index import index_weather
from leafline.operators.weather import clean_weather
from leafline.plans import catalogs
from leafline.storage.table import Table
from tests import builders as build
from tests.compare import collect_sorted_rows


def _make_observations_df(spark, *records):
    return cleaning.clean_observations(
        build.make_df(spark, "observation_records", records)
    )


def _files(spark, *files):
    return build.make_df(spark, "observation_files", files)


def _make_weather_index(spark, *grids):
    return index_weather(build.make_df(spark, "grid_files", grids))


def _make_archives_df(spark, *grids):
    return build.make_df(
        spark, "weather_archives", [build.archive_of(grid) for grid in grids]
    )


def test_catalog_refresh_is_idempotent_and_ignores_malformed_downloads(spark, tmp_path):
    def make_downloads_df(*contents):
        rows = [
            {
                "download_id": k,
                "catalog_name": "species",
                "fetched_at": datetime(2024, 1, 1 + k),
                "content": content,
            }
            for k, content in enumerate(contents)
        ]
        return build.make_df(spark, "catalog_downloads", rows)

    catalogs.refresh_catalogs(make_downloads_df(b'[{"species_id": 1}]'), tmp_path)
    catalogs.refresh_catalogs(
        make_downloads_df(b'[{"species_id": 1}]', b'[{"species_id": 2}]'), tmp_path
    )
    catalogs.refresh_catalogs(
        make_downloads_df(b'[{"species_id": 1}]', b'[{"species_id": 2}]', b"[{"),
        tmp_path,
    )
    assert collect_sorted_rows(
        catalogs.read_stored_catalog(spark, tmp_path, "species"), "species_id"
    ) == [(2,)]
    assert Table(spark, tmp_path / "species").version == 2
    with pytest.raises(FileNotFoundError):
        catalogs.read_stored_catalog(spark, tmp_path, "phenophases")
