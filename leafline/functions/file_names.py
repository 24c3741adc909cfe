"""Parse metadata from input file names. All expressions read the ``file_name`` column."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_extract

OBSERVATION_SUFFIX = ".json"
ARCHIVE_SUFFIX = ".zip"
GRID_SUFFIX = ".nc"


def is_input_file(suffix: str) -> Column:
    """Return true for files that jobs ingest: top-level files with exactly this suffix."""
    return expr(f"endswith(file_name, '{suffix}') AND NOT contains(file_name, '/')")


def observation_year() -> Column:
    """Extract the year from a file name like ``2020.json``; null for any other name."""
    return expr(
        r"CASE WHEN file_name RLIKE r'\A[0-9]{4}\.json\z' THEN int(left(file_name, 4)) END"
    )


def grid_date() -> Column:
    """Extract the date from a grid file name ending in ``_yyyyMMdd.nc``; null if the date is invalid."""
    return expr(r"""
        CASE WHEN substring_index(file_name, '_', -1) RLIKE r'\A(?!0000)[0-9]{8}\.nc\z'
             THEN try_to_date(left(substring_index(file_name, '_', -1), 8), 'yyyyMMdd')
        END""")


def grid_variable() -> Column:
    """Extract the variable (the fourth token from the end) from a grid file name; null if it has fewer tokens."""
    return expr("""
        CASE WHEN substring_index(file_name, '_', -3) != file_name
             THEN substring_index(substring_index(file_name, '_', -4), '_', 1)
        END""")


def archive_date() -> Column:
    """Extract the date from an archive name like ``yyyyMMdd_{var}.zip``; null for any other name."""
    return expr(
        r"CASE WHEN file_name RLIKE r'\A[0-9]{8}_' THEN try_to_date(left(file_name, 8), 'yyyyMMdd') END"
    )


def archive_variable() -> Column:
    """Extract the variable from an archive name like ``yyyyMMdd_{var}.zip``."""
    return regexp_extract("file_name", r"(?s)\A[0-9]{8}_(.*)\.zip\z", 1)
