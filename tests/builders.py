"""Builders for small test inputs. All data, including corrupt files, is synthetic."""

import io
import json
import zipfile
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from leafline.schemas import LANDING_TABLES

DEFAULT_LANDED_AT = datetime(2023, 1, 1)

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "BINARY": pa.binary(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<STRING>": pa.list_(pa.string()),
    "ARRAY<DOUBLE>": pa.list_(pa.float64()),
    "ARRAY<FLOAT>": pa.list_(pa.float32()),
}


def make_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the named landing table."""
    columns = (column.split() for column in LANDING_TABLES[name].split(","))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]),
    )


def make_df(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_landing_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all landing tables as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in LANDING_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_report(**overrides) -> dict:
    """Build a valid observation in the source JSON format, with optional field overrides."""
    return {
        "observation_id": 1,
        "site_id": 10,
        "latitude": 40.5,
        "longitude": -105.25,
        "individual_id": 100,
        "observation_date": "2020-03-05",
        "day_of_year": 65,
        "phenophase_status": 1,
        "phenophase_id": 371,
    } | overrides


def make_date_fields(day: date) -> dict:
    """Return a report's two date fields for the given day."""
    return {"observation_date": day.isoformat(), "day_of_year": day.timetuple().tm_yday}


def make_record(
    src_pos=0,
    src_file="2020.json",
    tile="t1",
    species_id=3,
    landed_at=DEFAULT_LANDED_AT,
    **overrides,
) -> dict:
    """Build a raw record as stored: string-typed report fields plus source metadata."""
    fields = {
        name: None if value is None else str(value)
        for name, value in make_report(**overrides).items()
    }
    return fields | dict(
        tile=tile,
        species_id=species_id,
        src_file=src_file,
        src_pos=src_pos,
        landed_at=landed_at,
    )


def make_observation_file(
    content, file_name="2020.json", tile="t1", species_id=3
) -> dict:
    """Build a landed observation file. ``content`` is serialised as JSON unless it is already bytes."""
    content = (
        content
        if isinstance(content, bytes)
        else json.dumps(content, indent=4).encode()
    )
    path = f"{tile}/phenology/observations/{species_id}/{file_name}"
    return dict(
        path=path,
        tile=tile,
        species_id=species_id,
        file_name=file_name,
        landed_at=DEFAULT_LANDED_AT,
        content=content,
    )


def cell_centres(
    start_index: int, n_cells: int, cells_per_degree: int = 24
) -> list[float]:
    """Return the centre coordinates of ``n_cells`` consecutive grid cells, starting at ``start_index``."""
    return [
        (k + 0.5) / cells_per_degree for k in range(start_index, start_index + n_cells)
    ]


def make_grid_name(
    day: date, var: str, tile="t1", resolution="4km", prefix="wx"
) -> str:
    return f"{prefix}_{var}_{tile}_{resolution}_{day:%Y%m%d}.nc"


def make_grid_file(
    day: date,
    var: str,
    values,
    lat=None,
    lon=None,
    tile="t1",
    resolution="4km",
    landed_at=DEFAULT_LANDED_AT,
    name=None,
) -> dict:
    """Build a decoded grid file. By default, its south-west cell contains the ``make_report()`` location."""
    values = np.array(values, np.float32, ndmin=2)
    name = name or make_grid_name(day, var, tile, resolution)
    return {
        "path": f"{tile}/weather/grids/{resolution}/{name}",
        "tile": tile,
        "resolution": resolution,
        "file_name": name,
        "landed_at": landed_at,
        "lat": cell_centres(972, values.shape[0]) if lat is None else lat,
        "lon": cell_centres(-2526, values.shape[1]) if lon is None else lon,
        "band1": values.ravel().tolist(),
    }


def to_npz_bytes(grid: dict) -> bytes:
    """Serialise a grid from ``make_grid_file`` as a NumPy ``.npz`` archive."""
    buffer = io.BytesIO()
    band = np.array(grid["band1"], np.float32).reshape(
        len(grid["lat"]), len(grid["lon"])
    )
    np.savez(buffer, lat=grid["lat"], lon=grid["lon"], Band1=band)
    return buffer.getvalue()


def to_zip_bytes(members: dict[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for name, content in members.items():
            zip_file.writestr(zipfile.ZipInfo(name), content)
    return buffer.getvalue()


def archive(
    file_name: str,
    content: bytes,
    tile="t1",
    resolution="4km",
    landed_at=DEFAULT_LANDED_AT,
) -> dict:
    path = f"{tile}/weather/grids/{resolution}/{file_name}"
    return dict(
        path=path,
        tile=tile,
        resolution=resolution,
        file_name=file_name,
        landed_at=landed_at,
        content=content,
    )


def archive_of(grid: dict, file_name: str | None = None) -> dict:
    """Build a valid landed ZIP archive containing a grid from ``make_grid_file``."""
    *_, var, _, _, day = grid["file_name"].removesuffix(".nc").split("_")
    content = to_zip_bytes({grid["file_name"]: to_npz_bytes(grid)})
    return archive(
        file_name or f"{day}_{var}.zip",
        content,
        grid["tile"],
        grid["resolution"],
        grid["landed_at"],
    )


def write_data_roots(folder: Path, files: Sequence[dict]) -> str:
    """Write landed files to their paths under ``folder`` and return a glob matching the data roots."""
    for file in files:
        path = folder / file["path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"] if "content" in file else to_npz_bytes(file))
    return f"{folder}/t*"
