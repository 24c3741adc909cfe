"""Convert indexed grid files to one row per cell.

The latest editions are selected and variables aligned while each grid is still one row of packed arrays.
The shuffle therefore moves four bytes per value instead of a row per value, and cells are exploded afterwards.

This relies on the weather source's fixed lattice: two grids of the same resolution cover either
identical or disjoint sets of cells. A grid's south-west cell therefore identifies its footprint.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    expr,
    first,
    floor,
    get,
    max_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from leafline.functions.geometry import CELLS_PER_DEGREE, ROW_STRIDE, cell_id
from leafline.operators.grid_index import ARRAY_ERROR_EXPR, IS_READABLE
from leafline.operators.skew import (
    broadcast_if_small,
    dedup_keep_last,
    force_shuffle_join,
)
from leafline.schemas import CUBE_KEY, EDITION_ORDER, VARIABLES
from leafline.storage.scratch import materialize

FOOTPRINT_KEY = ("south", "west")

# Larger grids are split into strips of whole rows with about this many cells.
STRIP_CELLS = 32_768

# Side length, in 4km cells, of the spatial buckets used to join grids of different resolutions.
SPATIAL_BUCKET_CELLS = 8

# Target number of values to unpack per task when the cells have to be sorted by season.
TASK_VALUES = 3_000_000

_SLOT_KEY = ("date", *FOOTPRINT_KEY, "resolution", "var")


def _with_ascending_axes(grids: DataFrame) -> DataFrame:
    lat_descending, lon_descending = (
        f"(get({axis}, 0) > get({axis}, size({axis}) - 1))" for axis in ("lat", "lon")
    )
    rows_reversed = "flatten(transform(lat, (_, i) -> slice(band1, size(band1) - (i + 1) * size(lon) + 1, size(lon))))"
    # Reversing the whole array flips both axes, so rows are reversed when exactly one axis is descending.
    grids = grids.withColumn(
        "band1",
        expr(f"IF({lat_descending} != {lon_descending}, {rows_reversed}, band1)"),
    )
    return grids.withColumns(
        {
            "band1": expr(f"IF({lon_descending}, reverse(band1), band1)"),
            "lat": expr(f"IF({lat_descending}, reverse(lat), lat)"),
            "lon": expr(f"IF({lon_descending}, reverse(lon), lon)"),
        }
    )


def normalise_grids(index: DataFrame) -> DataFrame:
    """Return the readable, non-empty grids with ascending axes, bounded size and a footprint key.

    Large grids are split into several rows, each a self-contained grid. This limits per-task memory
    use and gives a continent-sized tile the same parallelism as many small tiles.
    """
    return _split_into_strips(
        _with_ascending_axes(index.filter(f"{IS_READABLE} AND size(band1) > 0"))
    )


def _split_into_strips(grids: DataFrame) -> DataFrame:
    height = f"greatest(int({STRIP_CELLS} DIV size(lon)), 1)"
    strips = f"""
        IF(band1 IS NULL OR size(band1) <= {STRIP_CELLS},
           array(struct(lat, band1)),
           transform(sequence(0, size(lat) - 1, {height}), first -> struct(
               slice(lat, first + 1, {height}) AS lat,
               slice(band1, first * size(lon) + 1, {height} * size(lon)) AS band1)))"""
    grids = grids.selectExpr("* EXCEPT (lat, band1)", f"inline({strips})")
    return grids.withColumns({"south": get("lat", 0), "west": get("lon", 0)})


def _latest_value(column: str, var: str) -> Column:
    return max_by(column, when(col("var") == var, struct(*EDITION_ORDER)))


def _pivot_variables(variables: Sequence[str]) -> list[Column]:
    axes = [first(axis).alias(axis) for axis in ("lat", "lon")]
    return axes + [_latest_value("band1", var).alias(var) for var in variables]


def align_variables(
    index: DataFrame, variables: Sequence[str] = VARIABLES, by_place: bool = False
) -> DataFrame:
    """Pivot to one row per day and footprint, with the axes and a column for each variable's latest edition.

    ``index`` must contain a single resolution. A variable with no readable grid that day is a null array.
    With ``by_place``, the single shuffle partitions by footprint and season.
    """
    grids = normalise_grids(index.filter(col("var").isin(*variables)))
    grids = grids.repartition(*FOOTPRINT_KEY, "py") if by_place else grids
    return grids.groupBy(col("date").alias("time"), *FOOTPRINT_KEY, "py").agg(
        *_pivot_variables(variables)
    )


def align_and_audit(
    index: DataFrame, variables: Sequence[str] = VARIABLES
) -> DataFrame:
    """Pivot like ``align_variables``, adding audit columns for ``find_unused_files`` in the same pass over the arrays.

    ``_sources`` lists each row's source files. A file with no usable cells gets its own row with null
    arrays and a ``_fault`` of ``unreadable``, ``bad_shape`` or ``no_cells``.
    """
    error = expr(f"coalesce({ARRAY_ERROR_EXPR}, IF(size(band1) = 0, 'no_cells', NULL))")
    validated = index.filter(col("var").isin(*variables)).withColumn("_fault", error)
    masked = validated.withColumns(
        {
            name: expr(f"IF(_fault IS NULL, {name}, NULL)")
            for name in ("lat", "lon", "band1")
        }
    )
    sources = array_compact(
        array(*(_latest_value("path", var) for var in variables))
    ).alias("_sources")
    invalid_file_key = expr("IF(_fault IS NULL, NULL, path) AS _apart")
    return (
        _split_into_strips(_with_ascending_axes(masked))
        .groupBy(
            col("date").alias("time"), *FOOTPRINT_KEY, "py", "_fault", invalid_file_key
        )
        .agg(*_pivot_variables(variables), sources)
        .drop("_apart")
    )


def find_unused_files(index: DataFrame, audited: DataFrame) -> DataFrame:
    """Return the ``path``, ``status`` and season of files that contributed no cells to ``align_and_audit``.

    The status is the file's ``_fault``, or ``superseded`` if it has none. No grid arrays are read.
    """
    source_statuses = force_shuffle_join(
        audited.selectExpr(
            "explode(_sources) AS path", "coalesce(_fault, 'ok') AS status"
        )
    )
    unused = (
        index.select("path", "py")
        .join(source_statuses, "path", "left")
        .filter("status IS DISTINCT FROM 'ok'")
    )
    return unused.selectExpr("path", "coalesce(status, 'superseded') AS status", "py")


def to_cells(grids: DataFrame, bands: Sequence[str] = VARIABLES) -> DataFrame:
    """Explode the axis and ``bands`` arrays into one row per cell. NaN becomes null."""
    passthrough_columns = [
        name
        for name in grids.columns
        if name not in (*CUBE_KEY, *FOOTPRINT_KEY, *bands)
    ]
    values = [
        f"nanvl(get(`{band}`, _row * _width + _column), float(NULL)) AS `{band}`"
        for band in bands
    ]
    return (
        grids.selectExpr(
            "* EXCEPT (lat)", "size(lon) AS _width", "posexplode(lat) AS (_row, _lat)"
        )
        .selectExpr("* EXCEPT (lon)", "posexplode(lon) AS (_column, _lon)")
        .selectExpr("time", "_lat AS lat", "_lon AS lon", *values, *passthrough_columns)
    )


def weather_cube(
    index: DataFrame, variables: Sequence[str] = VARIABLES, by_place: bool = False
) -> DataFrame:
    """Return one row per day and cell, with the season and a column per variable. Values are not cleaned.

    Set ``by_place`` when aggregating each cell over time. The packed grids are then partitioned by
    footprint and season, so partial aggregation reduces them before any cells are shuffled.
    """
    return to_cells(align_variables(index, variables, by_place), variables)


def build_all_variables_cube(index: DataFrame) -> DataFrame:
    """Return the sorted ``vars`` that have a grid and their ``cell_values``, per day and cell of one resolution.

    Exploded cells are many times larger than packed grids, so the partition count scales with the number of values.
    """
    dedup_key = ("date", *FOOTPRINT_KEY, "var")
    (n_values,) = index.selectExpr(
        "coalesce(sum(bigint(size(lat)) * size(lon)), 0)"
    ).first()
    n_partitions = max(
        index.sparkSession.sparkContext.defaultParallelism, n_values // TASK_VALUES + 1
    )
    grids = normalise_grids(index).select(
        *dedup_key, *EDITION_ORDER, "py", "lat", "lon", "band1"
    )
    aligned = (
        dedup_keep_last(
            grids.repartition(n_partitions, "date", *FOOTPRINT_KEY),
            dedup_key,
            EDITION_ORDER,
        )
        .groupBy("date", *FOOTPRINT_KEY, "py")
        .agg(
            expr("first(lat) AS lat"),
            expr("first(lon) AS lon"),
            expr("sort_array(collect_list(struct(var, band1))) AS bands"),
        )
    )
    return (
        aligned.selectExpr(
            "* EXCEPT (lat)", "size(lon) AS width", "posexplode(lat) AS (i, lat)"
        )
        .selectExpr("* EXCEPT (lon)", "posexplode(lon) AS (j, lon)")
        .selectExpr(
            *("date AS time", "lat", "lon", "py", "bands.var AS vars"),
            "transform(bands, band -> nanvl(band.band1[i * width + j], float(NULL))) AS cell_values",
        )
    )


def chunk_by_time(df: DataFrame, days: int = 30) -> DataFrame:
    """Add a zero-based ``chunk`` index that splits each season into groups of ``days`` distinct dates.

    Dates with no rows are not counted. ``df`` is read twice, so prefer passing aligned grids
    rather than exploded cells. The broadcast side has one row per calendar day.
    """
    if days < 1:
        raise ValueError("A chunk must hold at least one day")
    date_index = row_number().over(Window.partitionBy("py").orderBy("time")) - 1
    dates = df.select("py", "time").distinct()
    return df.join(
        broadcast(
            dates.select("time", floor(date_index / days).cast("int").alias("chunk"))
        ),
        "time",
    )


def _explode_cells(grids: DataFrame) -> DataFrame:
    latest = dedup_keep_last(
        grids.select(*_SLOT_KEY, *EDITION_ORDER, "lat", "lon", "band1"),
        _SLOT_KEY,
        EDITION_ORDER,
    )
    cells = to_cells(
        latest.withColumnsRenamed({"date": "time", "band1": "value"}), ["value"]
    )
    return cells.select("resolution", *CUBE_KEY, "var", "value")


def grids_to_long_format(index: DataFrame) -> DataFrame:
    """Return the cells of the latest readable editions in long format, for any resolution and variable."""
    return _explode_cells(normalise_grids(index))


def _explode_spatial_buckets(grids: DataFrame) -> DataFrame:
    """Return one row per grid and overlapping spatial bucket. ``square`` is a hash of the date, variable and bucket."""
    for axis in ("lat", "lon"):
        bucket_indices = f"transform({axis}, degrees -> floor(degrees * {CELLS_PER_DEGREE}) DIV {SPATIAL_BUCKET_CELLS})"
        grids = grids.withColumn(
            axis, expr(f"explode(array_distinct({bucket_indices}))")
        )
    return grids.selectExpr(
        *_SLOT_KEY, f"xxhash64(date, var, lat * {ROW_STRIDE} + lon) AS square"
    )


def _filter_nearby_grids(grids: DataFrame, reference_grids: DataFrame) -> DataFrame:
    """Keep all editions of the packed grids that share a date, variable and spatial bucket with ``reference_grids``."""
    buckets = broadcast_if_small(
        materialize(
            _explode_spatial_buckets(reference_grids).select("square").distinct()
        )
    )
    grid_keys = materialize(
        _explode_spatial_buckets(grids)
        .join(buckets, "square", "left_semi")
        .select(*_SLOT_KEY)
        .distinct()
    )
    key_hashes = broadcast_if_small(
        grid_keys.select(xxhash64(*_SLOT_KEY).alias("slot"))
    )
    return grids.join(key_hashes, xxhash64(*_SLOT_KEY) == col("slot"), "left_semi")


def compare_resolutions(index: DataFrame, fine_resolution: str = "800m") -> DataFrame:
    """Return each 4km value with summary statistics for the ``fine_resolution`` values inside its cell.

    Only 4km grids near a fine grid of the same day are exploded, so the cell count scales with the number of fine grids.
    """
    fine_files = index.filter(col("resolution") == fine_resolution)
    # Fine grids are rare. Broadcast their dates (at most one row per calendar day) to skip grids from other days.
    fine_dates = broadcast(fine_files.select("date").distinct())
    coarse_grids = normalise_grids(
        index.filter("resolution = '4km'").join(fine_dates, "date", "left_semi")
    )
    fine_grids = normalise_grids(fine_files)
    combined_grids = _filter_nearby_grids(coarse_grids, fine_grids).unionByName(
        fine_grids
    )
    values = (
        _explode_cells(combined_grids)
        .filter("value IS NOT NULL")
        .withColumn("coarse", expr("resolution = '4km'"))
    )
    cells = values.groupBy("time", "var", cell_id("lat", "lon")).agg(
        expr("max(lat) FILTER (WHERE coarse) AS lat"),
        expr("max(lon) FILTER (WHERE coarse) AS lon"),
        expr("max(value) FILTER (WHERE coarse) AS coarse_value"),
        expr("count_if(NOT coarse) AS n_fine"),
        expr("avg(value) FILTER (WHERE NOT coarse) AS fine_mean"),
        expr("min(value) FILTER (WHERE NOT coarse) AS fine_min"),
        expr("max(value) FILTER (WHERE NOT coarse) AS fine_max"),
    )
    return cells.filter("coarse_value IS NOT NULL AND n_fine > 0").select(
        *CUBE_KEY, "var", "coarse_value", "n_fine", "fine_mean", "fine_min", "fine_max"
    )
