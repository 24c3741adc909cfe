"""Tests for the CLI and the entry points that read data roots on disk."""

from datetime import date

import pytest
from leafline.plans import downloads
from leafline.queries.downloads import search_species
from leafline.sources import folders
from leafline.sources.catalogs import read_catalog
from leafline.storage.reports import STRICT, BadInputError
from leafline.storage.table import Table
from tests import builders as build

LAST_OF_SEASON = date(2020, 5, 31)
FIRST_OF_SEASON = date(2020, 6, 1)


@pytest.fixture(scope="module")
def roots(tmp_path_factory) -> str:
    species_json = b'[{"species_id": 3, "common_name": "red maple", "genus": "Acer", "species": "rubrum"}]'
    temperatures = {"tmax": 20, "tmin": 10}
    files = [
        {"path": "t1/phenology/metadata/species.json", "content": species_json},
        # A synthetic error page in place of a catalog.
        {"path": "t2/phenology/metadata/species.json", "content": b"<html>"},
        build.make_observation_file(
            [
                build.make_report(),
                build.make_report(observation_id=2, phenophase_id=501),
            ]
        ),
        build.make_observation_file(
            [build.make_report(site_id=11)], "2020 copy%20.json", tile="t2"
        ),
        build.make_observation_file(
            [build.make_report(observation_id=9)], "old/2019.json"
        ),
        build.make_observation_file(
            [build.make_report(observation_id=3)], species_id=4
        ),
        build.make_observation_file(b"", "2021.json", species_id=4),
        build.make_observation_file([build.make_report()], "2020.JSON", species_id=5),
        *(
            build.archive_of(build.make_grid_file(date(2020, 3, 5), var, value))
            for var, value in temperatures.items()
        ),
        build.archive_of(build.make_grid_file(FIRST_OF_SEASON, "ppt", 2)),
        build.archive("20200602_ppt.zip", b""),
    ]
    return build.write_data_roots(tmp_path_factory.mktemp("data roots"), files)


def test_missing_or_malformed_catalog_raises(spark, roots, tmp_path):
    with pytest.raises(FileNotFoundError, match="phenophases"):
        read_catalog(spark, roots.replace("t*", "t1"), "phenophases")
    with pytest.raises(BadInputError, match="malformed"):
        read_catalog(spark, roots.replace("t*", "t2"), "species")
    build.make_df(spark, "species_searches", []).write.parquet(
        str(tmp_path / "species_searches.parquet")
    )
    with pytest.raises(FileNotFoundError, match="species_catalog"):
        search_species(spark, str(tmp_path))


def test_strict_download_plan_rejects_unknown_species(spark):
    request = {
        "request_id": 8,
        "tile": "t1",
        "species_id": 77,
        "start_year": 2020,
        "end_year": 2020,
    }
    empty_dfs = [
        build.make_df(spark, name, [])
        for name in ("species_catalog", "observation_records", "observation_files")
    ]
    with pytest.raises(BadInputError, match=r"8 \(unknown species 77\)"):
        downloads.plan_observation_downloads(
            build.make_df(spark, "observation_requests", [request]), *empty_dfs, STRICT
        )
