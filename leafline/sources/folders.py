"""Read data roots (folders of landed files) as DataFrames structured like the landing tables.

A data root contains the files of one tile and is named after that tile::

    phenology/metadata/species.json
    phenology/observations/{species_id}/{year}.json
    weather/grids/{resolution}/{yyyyMMdd}_{var}.zip
    weather/grids/{resolution}/..._{var}_{area}_{resolution}_{yyyyMMdd}.nc

Every ``roots`` parameter accepts a glob such as ``/data/t*``. Listing runs on the executors, so no
single machine holds all file names. Unlike Spark's file scans, the listing includes empty files.
"""

from collections.abc import Iterator
from datetime import UTC

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leafline.operators.skew import repartition_for_compute
from leafline.sources.per_file import TaskStorage, read_file_content, map_files
from leafline.storage.filesystem import Folder
from leafline.storage.scratch import materialize

METADATA_FOLDER = "phenology/metadata"
OBSERVATIONS_FOLDER = "phenology/observations"
WEATHER_FOLDER = "weather/grids"

_FILE_METADATA_TYPE = "STRUCT<landed_at TIMESTAMP_NTZ, n_bytes BIGINT>"


def _get_file_metadata(entry: fs.FileInfo) -> dict | None:
    """Return a file's UTC modification time and size, or None for a folder."""
    if not entry.is_file:
        return None
    return {
        "landed_at": entry.mtime.astimezone(UTC).replace(tzinfo=None),
        "n_bytes": entry.size,
    }


def _list_top_level(root: dict, storage: TaskStorage) -> Iterator[dict]:
    for name, entry in storage.entries(root["folder"]):
        yield {"top": name, "top_file": _get_file_metadata(entry)}


def _list_files_recursively(top: dict, storage: TaskStorage) -> Iterator[dict]:
    if top["top_file"] is not None:
        yield {"name": top["top"], "file": top["top_file"]}
        return
    for name, entry in storage.entries(f"{top['folder']}/{top['top']}", recursive=True):
        if entry.is_file:
            yield {"name": f"{top['top']}/{name}", "file": _get_file_metadata(entry)}


def list_files(
    spark: SparkSession, roots: str, folder: str, only: str | None = None
) -> DataFrame:
    """List all files under ``folder`` with their ``tile``, ``path``, relative ``name``, ``landed_at`` and ``n_bytes``.

    ``only`` restricts the listing to one entry of ``folder``. Subfolders are listed in parallel, and
    files are distributed evenly across tasks regardless of root size. The listing is materialized,
    so every step of a job sees the same files even while new ones arrive.
    """
    tile_folders = [
        (root.rpartition("/")[2], f"{root}/{folder}")
        for root in Folder(spark, roots).matches()
    ]
    if not tile_folders:
        raise FileNotFoundError(f"No data root matches {roots}")
    tiles_df = spark.createDataFrame(tile_folders, "tile STRING, folder STRING")
    entries_df = map_files(
        tiles_df, _list_top_level, f"top STRING, top_file {_FILE_METADATA_TYPE}"
    )
    if only is not None:
        entries_df = entries_df.filter(col("top") == only)
    files_df = map_files(
        repartition_for_compute(entries_df, "folder", "top"),
        _list_files_recursively,
        f"name STRING, file {_FILE_METADATA_TYPE}",
    )
    return repartition_for_compute(
        materialize(
            files_df.selectExpr(
                "tile", "concat(folder, '/', name) AS path", "name", "file.*"
            )
        ),
        "path",
    )


def _parse_subfolder_column(listing_df: DataFrame, expr_template: str) -> DataFrame:
    return listing_df.filter("contains(name, '/')").selectExpr(
        "path",
        "tile",
        expr_template.format("substring_index(name, '/', 1)"),
        "substr(name, instr(name, '/') + 1) AS file_name",
        "landed_at",
        "n_bytes",
    )


def observation_files(
    spark: SparkSession, roots: str, species_id: int | None = None
) -> DataFrame:
    """List the files of one or all species. Contents are read later by the job that needs them."""
    listing_df = list_files(
        spark,
        roots,
        OBSERVATIONS_FOLDER,
        None if species_id is None else str(species_id),
    )
    return _parse_subfolder_column(
        listing_df, "try_cast({} AS BIGINT) AS species_id"
    ).filter("species_id IS NOT NULL")


def weather_files(
    spark: SparkSession, roots: str, resolution: str | None = None
) -> DataFrame:
    """List the archives and grids of one or all resolutions. Contents are read later by the job that needs them."""
    return _parse_subfolder_column(
        list_files(spark, roots, WEATHER_FOLDER, resolution), "{} AS resolution"
    )


def with_content(files_df: DataFrame) -> DataFrame:
    """Add a ``content`` column by reading each file's path, unless the column already exists."""
    if "content" in files_df.columns:
        return files_df
    return map_files(
        files_df,
        lambda file, storage: [{"content": read_file_content(file, storage)}],
        "content BINARY",
    )
