"""Read, write and refresh the stored catalogs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from leafline.sources.catalogs import (
    CATALOG_FIELDS,
    IS_READABLE_CATALOG,
    extract_catalog_entries,
    parse_catalogs,
)
from leafline.storage.reports import LENIENT, Reporter
from leafline.storage.scratch import materialize
from leafline.storage.table import Table


def write_catalog(
    entries: DataFrame, folder: str, name: str, download_id: int | None = None
) -> None:
    """Overwrite the stored ``species`` or ``phenophases`` catalog."""
    commit_metadata = None if download_id is None else {"download_id": download_id}
    Table(entries.sparkSession, f"{folder}/{name}").overwrite(entries, commit_metadata)


def read_stored_catalog(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a stored catalog, raising ``FileNotFoundError`` if it does not exist."""
    return Table(spark, f"{folder}/{name}").read()


def refresh_catalogs(
    downloads: DataFrame, folder: str, reporter: Reporter = LENIENT
) -> None:
    """Overwrite each stored catalog with its latest readable download, or leave it unchanged if there is none."""
    parsed = materialize(
        parse_catalogs(downloads.filter(col("catalog_name").isin(*CATALOG_FIELDS)))
    )
    reporter.problems(
        "unreadable_downloads",
        parsed.filter(f"NOT {IS_READABLE_CATALOG}").select("download_id", "status"),
    )
    latest_download_id = expr("max_by(download_id, struct(fetched_at, download_id))")
    for name, download_id in (
        parsed.filter(IS_READABLE_CATALOG)
        .groupBy("catalog_name")
        .agg(latest_download_id)
        .collect()
    ):
        if (
            Table(downloads.sparkSession, f"{folder}/{name}").stamps.get("download_id")
            != download_id
        ):
            entries = extract_catalog_entries(
                parsed.filter(col("download_id") == download_id), name
            )
            write_catalog(entries, folder, name, download_id)
