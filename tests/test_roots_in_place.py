"""Tests for reading data roots as tables and serving requests from them. All files, valid or corrupt, are synthetic."""

import itertools
from datetime import date

import pytest
from leafline.sources.roots import DataRoots
from leafline.storage.table import Table
from tests import builders as build
from tests.compare import collect_sorted_rows

SPRING = date(2020, 3, 5)
SUMMER = date(2020, 6, 1)
NEXT_SPRING = date(2021, 3, 5)

OBSERVATION_FILES = [
    *(
        build.make_observation_file(
            [build.make_report(observation_id=k) for k in range(n)],
            f"{year}.json",
            tile,
            species,
        )
        for tile, species, (year, n) in itertools.product(
            ("t1", "t2"), (3, 4, 5), ((2020, 1), (2021, 6))
        )
    ),
    build.make_observation_file([build.make_report()], "2020 copy.json"),
    build.make_observation_file([build.make_report()], "old/2019.json"),
    build.make_observation_file(b"[{", "2019.json"),
]
GRID_FILES = [
    build.make_grid_file(
        day,
        var,
        [[index, 2]],
        build.cell_centres(first_row, 1),
        tile=tile,
        resolution=resolution,
    )
    for index, ((tile, first_row), resolution, day, var) in enumerate(
        itertools.product(
            (("t1", 972), ("t2", 973)),
            ("4km", "800m"),
            (SPRING, SUMMER, NEXT_SPRING),
            ("ppt", "tmax"),
        )
    )
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("data roots")
    unrelated_file = {
        "path": "t1/phenology/observations/notes/2020.json",
        "content": b"[{}]",
    }
    build.write_data_roots(folder, [*OBSERVATION_FILES, *GRID_FILES, unrelated_file])
    return folder


def _files(accessed_paths: set[str]) -> set[str]:
    return {path for path in accessed_paths if not path.endswith("/")}


def test_glob_patterns_follow_spark_semantics(spark, folder):
    files = DataRoots(spark, f"{folder}/{{t[^1],x?}}").weather_files()
    assert collect_sorted_rows(files.select("tile").distinct()) == [("t2",)]


def test_glob_matching_no_roots_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No data root"):
        DataRoots(spark, f"{tmp_path}/t*").records()
