"""Plan backfills by expanding download requests and finding the data that is not yet stored."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    collect_set,
    concat,
    concat_ws,
    date_format,
    explode,
    lit,
    year,
)

from leafline.functions.file_names import (
    ARCHIVE_SUFFIX,
    archive_date,
    archive_variable,
    observation_year,
)
from leafline.operators.catalog import get_common_names
from leafline.operators.skew import broadcast_if_small, salted_join
from leafline.schemas import DEFAULT_RESOLUTION, VARIABLES
from leafline.storage.scratch import materialize

SPECIES_FOLDER_KEY = ("tile", "species_id")
SLOT_KEY = ("tile", "resolution", "date", "var")


def _explode_requested_years(requests: DataFrame) -> DataFrame:
    # Guard against reversed ranges, for which sequence() would count down.
    year_expr = "explode(CASE WHEN start_year <= end_year THEN sequence(start_year, end_year) END) AS year"
    return requests.selectExpr("* EXCEPT (start_year, end_year)", year_expr).distinct()


def build_year_windows(requests: DataFrame) -> DataFrame:
    """Explode the ``start_year`` to ``end_year`` range into one distinct row per year, with its start and end dates.

    A reversed range or a null bound produces no rows.
    """
    return _explode_requested_years(requests).selectExpr(
        "*",
        "make_date(year, 1, 1) AS start_date",
        "make_date(year, 12, 31) AS end_date",
    )


def flag_known_species(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``common_name`` and a ``known`` flag that is true if the requested species is in the catalog."""
    known_species = broadcast_if_small(
        get_common_names(catalog).withColumn("known", lit(True))
    )
    return requests.join(known_species, "species_id", "left").fillna({"known": False})


def refused_requests(flagged_requests: DataFrame) -> DataFrame:
    """Return the distinct requests that ``flag_known_species`` marked unknown, with a ``status`` naming the species."""
    status_expr = (
        "concat('unknown species ', coalesce(string(species_id), 'null')) AS status"
    )
    return (
        flagged_requests.filter("NOT known")
        .selectExpr("request_id", status_expr)
        .distinct()
    )


def list_stored_observation_years(records: DataFrame, files: DataFrame) -> DataFrame:
    """Return the tile, species and year of each ``{year}.json`` among stored records and landed files."""
    file_names = records.selectExpr(*SPECIES_FOLDER_KEY, "src_file AS file_name").union(
        files.select(*SPECIES_FOLDER_KEY, "file_name")
    )
    return file_names.distinct().select(
        *SPECIES_FOLDER_KEY, observation_year().alias("year")
    )


def find_missing_observation_years(
    flagged_requests: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the requested year windows missing from ``stored``, for species that ``flag_known_species`` marked known."""
    valid_requests = flagged_requests.filter("known").select(
        *SPECIES_FOLDER_KEY, "start_year", "end_year"
    )
    return build_year_windows(valid_requests).join(
        stored, [*SPECIES_FOLDER_KEY, "year"], "left_anti"
    )


def summarise_request_progress(
    requests: DataFrame, catalog: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return each request's requested and stored year counts, and whether its species is known."""
    stored_years = stored.groupBy(*SPECIES_FOLDER_KEY).agg(
        collect_set("year").alias("years")
    )
    flagged_requests = materialize(flag_known_species(requests.distinct(), catalog))
    return salted_join(
        flagged_requests, stored_years, SPECIES_FOLDER_KEY, "left"
    ).selectExpr(
        "request_id",
        "species_id",
        "known",
        "common_name",
        "greatest(bigint(end_year) - start_year + 1, 0) AS n_years",
        "bigint(greatest(size(filter(years, year -> year BETWEEN start_year AND end_year)), 0)) AS n_stored",
    )


def _explode_weather_requests(requests: DataFrame) -> DataFrame:
    return build_year_windows(
        requests.select(
            "tile",
            coalesce("resolution", lit(DEFAULT_RESOLUTION)).alias("resolution"),
            explode(coalesce(array_compact("variables"), lit(list(VARIABLES)))).alias(
                "var"
            ),
            "start_year",
            "end_year",
        )
    )


def daily_slots(requests: DataFrame) -> DataFrame:
    """Expand weather requests into distinct slots (tile, resolution, date and variable)."""
    return _explode_weather_requests(requests).selectExpr(
        "tile", "resolution", "explode(sequence(start_date, end_date)) AS date", "var"
    )


def list_stored_weather_slots(
    index: DataFrame, inspected_archives: DataFrame
) -> DataFrame:
    """Return the slots that have an indexed grid or a valid archive. Failed archives must be downloaded again."""
    archived_slots = inspected_archives.filter("status = 'ok'").select(
        "tile",
        "resolution",
        archive_date().alias("date"),
        archive_variable().alias("var"),
    )
    return index.select(*SLOT_KEY).union(archived_slots)


def find_missing_weather_grids(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``daily_slots`` missing from ``stored``.

    Both sides are joined at year granularity, so the requested days are never shuffled.
    """
    join_keys = ["tile", "resolution", "var", "year"]
    stored_dates = (
        stored.withColumn("year", year("date"))
        .groupBy(*join_keys)
        .agg(collect_set("date").alias("days"))
    )
    missing_dates = "explode(array_except(sequence(start_date, end_date), coalesce(days, array()))) AS date"
    return (
        _explode_weather_requests(requests)
        .join(stored_dates, join_keys, "left")
        .selectExpr("tile", "resolution", missing_dates, "var")
    )


def with_archive_name_and_url(slots: DataFrame, base_url: str) -> DataFrame:
    """Add each slot's ``archive_name`` and download ``url``."""
    date_str = date_format("date", "yyyyMMdd")
    endpoint = concat_ws(
        "/", lit(base_url.rstrip("/")), "tile", lit("us"), "resolution", "var", date_str
    )
    return slots.withColumns(
        {
            "archive_name": concat(date_str, lit("_"), "var", lit(ARCHIVE_SUFFIX)),
            "url": concat(endpoint, lit("?format=nc")),
        }
    )
