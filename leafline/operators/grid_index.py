"""Indexing and data quality checks for the grid files in the weather store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, expr, inline, lag, lit, struct

from leafline.functions.file_names import (
    GRID_SUFFIX,
    grid_date,
    grid_variable,
    is_input_file,
)
from leafline.functions.seasons import phenophase_year, season_length
from leafline.operators.reuse import prevent_filter_pushdown
from leafline.operators.skew import flag_last
from leafline.schemas import DEFAULT_RESOLUTION, EDITION_ORDER, VARIABLES

INDEX_COLUMNS = ("path", "tile", "resolution", "date", "var", "py")

_HAS_ARRAYS = "lat IS NOT NULL AND lon IS NOT NULL AND band1 IS NOT NULL"
_HAS_VALID_NAME = "date IS NOT NULL AND var IS NOT NULL"

# True if a grid has both coordinate arrays and one value per (lat, lon) pair.
IS_READABLE = f"{_HAS_ARRAYS} AND size(band1) = bigint(size(lat)) * size(lon)"

# Error code for a grid that fails IS_READABLE; null otherwise.
ARRAY_ERROR_EXPR = f"CASE WHEN NOT ({_HAS_ARRAYS}) THEN 'unreadable' WHEN NOT ({IS_READABLE}) THEN 'bad_shape' END"


def parse_grid_file_names(files: DataFrame) -> DataFrame:
    """Add ``date`` and ``var`` columns parsed from each file name, or null if the name is invalid."""
    return prevent_filter_pushdown(
        files.withColumns({"date": grid_date(), "var": grid_variable()}),
        ["date", "var"],
    )


def index_weather(files: DataFrame) -> DataFrame:
    """Return the ``.nc`` files with valid names, adding ``date``, ``var`` and the season ``py``.

    Only file names are parsed. Other columns pass through, so indexing a table of decoded grids
    preserves their arrays.
    """
    valid_files = parse_grid_file_names(
        files.filter(is_input_file(GRID_SUFFIX))
    ).filter(_HAS_VALID_NAME)
    return valid_files.withColumn("py", phenophase_year("date"))


def unexpected_names(files: DataFrame) -> DataFrame:
    """Return the ``.nc`` files that ``index_weather`` excludes because their names are invalid."""
    invalid_files = parse_grid_file_names(
        files.filter(is_input_file(GRID_SUFFIX))
    ).filter(f"NOT ({_HAS_VALID_NAME})")
    return invalid_files.selectExpr("path", "'bad_name' AS status")


def select_cube_files(
    index: DataFrame,
    resolution: str = DEFAULT_RESOLUTION,
    variables: Sequence[str] = VARIABLES,
) -> DataFrame:
    """Filter the index to the resolution and variables used to build a cube."""
    return index.filter((col("resolution") == resolution) & col("var").isin(*variables))


def select_season(index: DataFrame, py: int) -> DataFrame:
    """Filter the index to one season (phenophase year ``py``)."""
    return index.filter(col("py") == py)


def audit_grid_files(files: DataFrame) -> DataFrame:
    """Assign each file a ``status`` and count the total and missing cells of valid files.

    The status is the first match among ``overlooked``, ``bad_name``, ``unreadable``,
    ``bad_shape``, ``superseded`` (a newer valid version exists) and ``ok``.
    """
    error_expr = f"""
        CASE WHEN NOT listed THEN 'overlooked'
             WHEN NOT ({_HAS_VALID_NAME}) THEN 'bad_name'
             ELSE {ARRAY_ERROR_EXPR}
        END AS fault"""
    grid_key = ("date", "tile", "resolution", "var")
    checked_files = parse_grid_file_names(
        files.withColumn("listed", is_input_file(GRID_SUFFIX))
    ).selectExpr(
        *grid_key,
        *EDITION_ORDER,
        error_expr,
        "IF(fault IS NULL, bigint(size(band1)), NULL) AS n_cells",
        "IF(fault IS NULL, bigint(size(filter(band1, value -> value IS NULL OR isnan(value)))), NULL) AS n_missing",
    )
    return flag_last(checked_files, (*grid_key, "fault"), EDITION_ORDER).selectExpr(
        "path",
        "coalesce(fault, IF(is_last, 'ok', 'superseded')) AS status",
        "n_cells",
        "n_missing",
    )


def summarise_season_completeness(index: DataFrame) -> DataFrame:
    """Count the days with and without a file per tile, resolution, season and standard variable."""
    variable_aggs = [
        struct(
            lit(var).alias("var"),
            expr(f"count_if(var = '{var}') AS n_files"),
            expr(f"collect_set(date) FILTER (WHERE var = '{var}') AS days"),
        )
        for var in VARIABLES
    ]
    season_key = ("tile", "resolution", "py")
    return (
        index.groupBy(*season_key)
        .agg(array(*variable_aggs).alias("variables"))
        .select(
            *season_key, season_length(col("py")).alias("length"), inline("variables")
        )
        .selectExpr(
            *season_key,
            "var",
            "n_files",
            "bigint(size(days)) AS n_days",
            "length - n_days AS n_missing",
            "array_min(days) AS first_date",
            "array_max(days) AS last_date",
        )
    )


def find_weather_gaps(index: DataFrame) -> DataFrame:
    """Find the missing date ranges between readable grids, per tile and variable."""
    readable_dates = index.filter(IS_READABLE).select("tile", "var", "date").distinct()
    previous_date = lag("date").over(Window.partitionBy("tile", "var").orderBy("date"))
    gaps = readable_dates.withColumn("previous", previous_date).selectExpr(
        "tile",
        "var",
        "date_add(previous, 1) AS gap_start",
        "date_sub(date, 1) AS gap_end",
        "bigint(datediff(date, previous) - 1) AS n_days",
    )
    return gaps.filter("n_days > 0")
