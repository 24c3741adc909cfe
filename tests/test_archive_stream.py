"""Test exactly-once ingestion of archives from data roots. All files, including corrupt ones, are synthetic."""

import io
import os
import re
import zipfile
from datetime import date, datetime

import numpy as np
import pytest
from leafline.queries.streams import stream_weather_archives
from leafline.sources.roots import DataRoots
from leafline.streaming.archives import ArchiveIngest
from tests import builders as build
from tests.compare import collect_sorted_rows


def reference_cells(archive: dict) -> list[tuple]:
    """Compute the expected rows for an archive using only the standard library and NumPy."""
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(archive["content"]))
        member = next(name for name in zip_file.namelist() if name.endswith(".nc"))
        *_, var, _, _, date_str = (
            member.rpartition("/")[2].removesuffix(".nc").split("_")
        )
        day = datetime.strptime(re.fullmatch("[0-9]{8}", date_str)[0], "%Y%m%d").date()
        grid = np.load(io.BytesIO(zip_file.read(member)))
        lat = grid["lat"]
        lon = grid["lon"]
        band = grid["Band1"]
    except Exception:
        return []
    if not re.fullmatch(r"[^/]*\.zip", archive["file_name"]):
        return []
    metadata = (
        archive["path"],
        archive["resolution"],
        day,
        var,
        day.year + (day.month >= 6),
    )
    return [
        (*metadata, lat[i], lon[j], None if np.isnan(value) else value)
        for (i, j), value in np.ndenumerate(band)
    ]


def make_precipitation_archive(day_offset: int, value: float, **grid_options) -> dict:
    return build.archive_of(
        build.make_grid_file(
            date(2020, 5, 20) + date.resolution * day_offset,
            "ppt",
            value,
            **grid_options
        )
    )


def test_stream_ingests_valid_archives_and_quarantines_invalid_ones(
    spark, sql, tmp_path
):
    archives = sql.result("weather_archives").to_pylist()
    cells = stream_weather_archives(spark, sql.data_dir, str(tmp_path))
    assert collect_sorted_rows(cells) == sorted(
        row for archive in archives for row in reference_cells(archive)
    )
    listed_archives = [
        archive
        for archive in archives
        if re.fullmatch(r"[^/]*\.zip", archive["file_name"])
    ]
    quarantine_reasons = dict(
        collect_sorted_rows(ArchiveIngest(spark, str(tmp_path)).quarantine())
    )
    assert quarantine_reasons.keys() == {
        archive["path"] for archive in listed_archives if not reference_cells(archive)
    }
    assert set(quarantine_reasons.values()) <= {
        "bad_zip",
        "no_member",
        "bad_name",
        "undecodable",
    }


def test_empty_input_returns_no_cells(spark, tmp_path):
    assert (
        stream_weather_archives(spark, build.write_landing_tables(tmp_path)).count()
        == 0
    )
