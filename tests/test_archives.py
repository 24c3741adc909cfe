"""Test the archive jobs against a reference that extracts each archive in plain Python."""

import hashlib
import io
import zipfile
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from leafline.queries import downloads, grids
from leafline.storage.table import Table
from tests import builders as build
from tests.compare import DuckDbReference, assert_same_rows, collect_sorted_rows


def _reference_extract_archive(archive: dict) -> dict:
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(archive["content"]))
        names = [name for name in zip_file.namelist() if name.endswith(".nc")]
        if not names:
            return archive | {"status": "no_member"}
        return archive | {
            "status": "ok",
            "member": names[0].split("/")[-1],
            "grid": zip_file.read(names[0]),
        }
    except zipfile.BadZipFile:
        return archive | {"status": "bad_zip"}


@pytest.fixture(scope="module")
def opened(sql) -> list[dict]:
    listed_archives = sql.query(
        "SELECT * FROM weather_archives WHERE regexp_full_match(file_name, '[^/]*[.]zip')"
    )
    return [
        _reference_extract_archive(archive) for archive in listed_archives.to_pylist()
    ]


@pytest.fixture(scope="module")
def batch(opened) -> DuckDbReference:
    """Return a DuckDB reference over the grids extracted from the archives."""
    files = []
    for archive in opened:
        if archive["status"] == "ok" and zipfile.is_zipfile(
            io.BytesIO(archive["grid"])
        ):
            grid = np.load(io.BytesIO(archive["grid"]))
            arrays = {
                "lat": grid["lat"],
                "lon": grid["lon"],
                "band1": grid["Band1"].ravel(),
            }
            files.append(archive | arrays | {"file_name": archive["member"]})
    return DuckDbReference(grid_files=build.make_arrow_table("grid_files", files))


@pytest.fixture(scope="module")
def merged_cube(sql, batch) -> pa.Table:
    existing_cells = sql.result("label_grid_cells")
    incoming_cells = batch.result("label_grid_cells")
    merged_cells = DuckDbReference(old=existing_cells, new=incoming_cells).query(
        "FROM new UNION ALL FROM old ANTI JOIN new USING (resolution, time, lat, lon, var)"
    )
    return DuckDbReference(label_grid_cells=merged_cells).result("weather_cube")


def _read_output_files(folder: Path) -> dict[str, bytes]:
    """Return file contents by relative path, excluding the job's internal tables."""
    files = {
        str(path.relative_to(folder)): path
        for path in folder.rglob("*")
        if path.is_file()
    }
    return {
        name: path.read_bytes()
        for name, path in files.items()
        if not name.startswith("_")
    }


def _get_modification_times(folder: Path, pattern: str) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in folder.rglob(pattern)}


def test_extraction_writes_all_valid_grids_and_is_idempotent(
    spark, sql, opened, tmp_path
):
    expected = [
        (
            (
                a["path"],
                "ok",
                a["member"],
                len(a["grid"]),
                hashlib.sha256(a["grid"]).hexdigest(),
            )
            if a["status"] == "ok"
            else (a["path"], a["status"], None, None, None)
        )
        for a in opened
    ]
    assert collect_sorted_rows(
        grids.extract_weather_archives(spark, sql.data_dir, str(tmp_path))
    ) == sorted(expected)

    valid_archives = sorted(
        (a for a in opened if a["status"] == "ok"),
        key=lambda a: (a["landed_at"], a["path"]),
    )
    latest_grids = {
        f"{a['tile']}/weather/grids/{a['resolution']}/{a['member']}": a["grid"]
        for a in valid_archives
    }
    output_files = _read_output_files(tmp_path)
    assert {
        name: grid for name, grid in output_files.items() if "/superseded/" not in name
    } == latest_grids
    assert set(output_files.values()) == {a["grid"] for a in valid_archives}

    grids.extract_weather_archives(spark, sql.data_dir, str(tmp_path))
    assert _read_output_files(tmp_path) == output_files


def test_extraction_failures(spark, sql, opened):
    failures = [
        (a["tile"], a["resolution"], a["status"]) for a in opened if a["status"] != "ok"
    ]
    assert collect_sorted_rows(
        grids.extraction_failures(spark, sql.data_dir)
    ) == sorted({(*f, failures.count(f)) for f in failures})


def test_download_is_skipped_only_if_grid_or_valid_archive_exists(spark, sql, opened):
    valid_archives = build.make_arrow_table(
        "weather_archives", [a for a in opened if a["status"] == "ok"]
    )
    expected = DuckDbReference(
        slots=sql.result("daily_slots"),
        indexed=sql.result("index_weather"),
        sound=valid_archives,
    ).query(
        """
        FROM (
            SELECT *, strftime(date, '%Y%m%d') || '_' || var || '.zip' AS archive_name,
                format('https://grids.example/{}/us/{}/{}/{}?format=nc', tile, resolution, var, archive_name[:8]) AS url
            FROM slots ANTI JOIN indexed USING (tile, resolution, date, var)
        ) ANTI JOIN (SELECT *, file_name AS archive_name FROM sound) USING (tile, resolution, archive_name)"""
    )
    assert_same_rows(downloads.plan_weather_downloads(spark, sql.data_dir), expected)


def test_archives_to_season_cubes(spark, sql, batch):
    chunk_expr = (
        "((dense_rank() OVER (PARTITION BY py ORDER BY time) - 1) // 30)::INT AS chunk"
    )
    expected = batch.query(f"SELECT *, {chunk_expr} FROM weather_cube", "weather_cube")
    assert_same_rows(grids.archives_to_season_cubes(spark, sql.data_dir), expected)


def test_merge_weather_revisions(spark, sql, merged_cube):
    expected = DuckDbReference(old=sql.result("weather_cube"), new=merged_cube).query(
        """
        SELECT new.* EXCLUDE (py), IF(old.py IS NULL, 'inserted', 'updated') AS change
        FROM new LEFT JOIN old USING (time, lat, lon)
        WHERE old IS DISTINCT FROM new"""
    )
    assert set(expected["change"].to_pylist()) == {"inserted", "updated"}
    assert_same_rows(grids.merge_weather_revisions(spark, sql.data_dir), expected)
