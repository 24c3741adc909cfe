"""Extract requested species and years directly from the raw files, without an intermediate table."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    lead,
    sort_array,
)

from leafline.functions.file_names import observation_year
from leafline.functions.geometry import cell_id
from leafline.operators import backfill, cleaning, cube, grid_index
from leafline.operators.features import filter_weather_to_cells, with_cell_id
from leafline.operators.skew import (
    skew_aware_join,
    broadcast_if_small,
    repartition_for_compute,
    dedup_keep_last,
    force_shuffle_join,
    salted_join,
)
from leafline.plans.layouts import request_table
from leafline.schemas import CLEAN_COLUMNS, OBSERVATION_KEY, RECORD_FIELDS, VARIABLES
from leafline.sources.catalogs import read_catalog
from leafline.sources.folders import OBSERVATIONS_FOLDER
from leafline.sources.grids import (
    Decoder,
    decode_netcdf,
    grid_arrays,
    is_decoded,
    read_grids,
)
from leafline.sources.json_ranges import RANGE_BYTES
from leafline.sources.observations import (
    bad_files,
    parse_observation_files,
    scan_observations,
)
from leafline.sources.packs import repartition_files
from leafline.sources.per_file import TaskStorage, map_files
from leafline.sources.roots import DataRoots
from leafline.storage.reports import LENIENT, Reporter
from leafline.storage.scratch import materialize

_FILE_KEY = ["tile", "species_id", "year"]


def _explode_requested_years(
    requests: DataFrame, catalog: DataFrame, reporter: Reporter
) -> DataFrame:
    """Explode each distinct request into one row per year, with its ``last_year``. Unknown species are reported."""
    flagged_requests = backfill.flag_known_species(requests, catalog)
    reporter.problems("refused_requests", backfill.refused_requests(flagged_requests))
    accepted_requests = flagged_requests.filter("known").withColumn(
        "last_year", col("end_year")
    )
    return materialize(
        backfill.build_year_windows(accepted_requests).select(
            "request_id", *_FILE_KEY, "last_year"
        )
    )


def _read_requested_records(
    request_years: DataFrame, files: DataFrame, range_bytes: int, reporter: Reporter
) -> DataFrame:
    """Read records from the requested files, opening each once. Missing and invalid files are reported."""
    requested_keys = materialize(request_years.select(*_FILE_KEY).distinct())
    requested_files = files.withColumn("year", observation_year()).join(
        broadcast_if_small(requested_keys), _FILE_KEY, "left_semi"
    )
    if "content" not in files.columns:
        requested_files = repartition_files(materialize(requested_files))
    parsed = materialize(
        parse_observation_files(requested_files, range_bytes=range_bytes).drop(
            "content"
        )
    )
    path_expr = f"concat(tile, '/{OBSERVATIONS_FOLDER}/', species_id, '/', year, '.json') AS path"
    missing_files = requested_keys.join(parsed, _FILE_KEY, "left_anti").selectExpr(
        path_expr, "'missing' AS status"
    )
    reporter.problems("unusable_files", missing_files.union(bad_files(parsed)))
    return scan_observations(parsed, "year")


def _get_latest_valid_per_file(records: DataFrame) -> DataFrame:
    """Deduplicate observations within each file, keeping the last record if it is valid, and add ``next_year``.

    ``next_year`` is the next year whose file contains the same observation, valid or not. A record applies to exactly
    the requests that include its year and end before ``next_year``, so records are cleaned once, however many
    requests overlap. Each window partition has at most one row per year.
    """
    validated = cleaning.validate_records(
        records.select(*_FILE_KEY, "src_pos", *RECORD_FIELDS)
    ).filter(cleaning.HAS_VALID_KEY)
    observation_key = ("tile", *OBSERVATION_KEY)
    deduplicated = dedup_keep_last(
        cleaning.enforce_schema(validated), (*observation_key, "year"), ["src_pos"]
    )
    with_next_year = deduplicated.withColumn(
        "next_year",
        lead("year").over(Window.partitionBy(*observation_key).orderBy("year")),
    )
    return cleaning.drop_invalid(with_next_year).select(
        "tile", "year", "next_year", *CLEAN_COLUMNS
    )


def _read_tile_axes(
    decoder: Decoder, tile: dict, storage: TaskStorage
) -> Iterator[dict]:
    for path in tile["paths"]:
        grid = grid_arrays(storage.read(path), decoder)
        if len(grid.get("band1", ())):
            yield {"lat": grid["lat"], "lon": grid["lon"]}
            return


def _find_covering_files(
    index: DataFrame, cell_days: DataFrame, decoder: Decoder
) -> DataFrame:
    """Return the grid files that cover at least one ``(cell, time)`` pair in ``cell_days``.

    File names do not encode a tile's extent, but all its grids cover the same cells, so one readable file per tile
    is enough to determine it. The list of paths collected per tile is bounded by the number of dates.
    """
    index = materialize(index)
    tiles = repartition_for_compute(
        index.groupBy("tile").agg(sort_array(collect_list("path")).alias("paths")),
        "tile",
    )
    axes = map_files(
        tiles, partial(_read_tile_axes, decoder), "lat ARRAY<DOUBLE>, lon ARRAY<DOUBLE>"
    )
    cells = axes.withColumn("lat", explode("lat")).withColumn("lon", explode("lon"))
    matched_cells = force_shuffle_join(
        cells.select("tile", cell_id("lat", "lon").alias("cell"))
    ).join(cell_days, "cell")
    return repartition_files(
        index.join(
            matched_cells.selectExpr("tile", "time AS date").distinct(),
            ["tile", "date"],
            "left_semi",
        )
    )


def _with_daily_weather(
    observations: DataFrame, grid_files: DataFrame, decoder: Decoder
) -> DataFrame:
    """Add the raw 4km weather values for each observation's cell and day."""
    with_cells = materialize(
        with_cell_id(observations).withColumn("time", col("observation_date"))
    )
    cell_day_counts = materialize(with_cells.groupBy("cell", "time").count())
    dates = broadcast(cell_day_counts.selectExpr("time AS date").distinct())
    index = grid_index.select_cube_files(grid_index.index_weather(grid_files)).join(
        dates, "date", "left_semi"
    )
    if not is_decoded(index):
        index = read_grids(
            _find_covering_files(index, cell_day_counts, decoder), decoder
        )
    weather = filter_weather_to_cells(cube.weather_cube(index), cell_day_counts).select(
        "cell", "time", *VARIABLES
    )
    return salted_join(
        with_cells, weather, ["cell", "time"], "left", cell_day_counts
    ).drop("cell", "time")


def extract_studies(
    requests: DataFrame,
    catalog: DataFrame,
    observation_files: DataFrame,
    grid_files: DataFrame,
    reporter: Reporter = LENIENT,
    decoder: Decoder = decode_netcdf,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Return the cleaned observations for each request's tile, species and years, joined with same-day weather.

    Each request is evaluated against only its own ``{year}.json`` files, so overlapping requests each get their own
    rows. A request with a reversed range, a null bound or an unknown species returns no rows. Weather is null where
    no grid has a value. The file inputs may be landing tables or listings of data roots.
    """
    request_years = _explode_requested_years(requests, catalog, reporter)
    observations = _get_latest_valid_per_file(
        _read_requested_records(request_years, observation_files, range_bytes, reporter)
    )
    joined = skew_aware_join(
        materialize(_with_daily_weather(observations, grid_files, decoder)),
        request_years,
        _FILE_KEY,
    )
    return joined.filter("next_year IS NULL OR next_year > last_year").select(
        "request_id", *CLEAN_COLUMNS, *VARIABLES
    )


def store_studies(
    roots: DataRoots,
    requests: DataFrame,
    output_dir: str,
    catalog: DataFrame | None = None,
    strict: bool = False,
) -> DataFrame:
    """Extract studies from the data roots to ``{output_dir}/studies``, with reports in ``{output_dir}/reports``.

    Species are looked up in ``catalog``, which defaults to the species catalogs in the data roots.
    """
    catalog = (
        read_catalog(roots.spark, roots.pattern, "species")
        if catalog is None
        else catalog
    )
    files = (roots.observation_files(), roots.weather_files())
    reporter = Reporter(f"{output_dir}/reports", strict)
    table = request_table(roots.spark, f"{output_dir}/studies")
    table.overwrite(
        extract_studies(
            requests, catalog, *files, reporter, roots.decoder, roots.range_bytes
        )
    )
    return table.read()
