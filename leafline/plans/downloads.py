"""Plan pending downloads. Plans are derived from stored data, so an interrupted download resumes by replanning."""

from pyspark.sql import DataFrame

from leafline.operators import backfill
from leafline.operators.grid_index import index_weather
from leafline.sources.archives import inspect_archives
from leafline.storage.reports import LENIENT, Reporter


def plan_observation_downloads(
    requests: DataFrame,
    catalog: DataFrame,
    records: DataFrame,
    files: DataFrame,
    reporter: Reporter = LENIENT,
) -> DataFrame:
    """Return the requested species-years missing from both the stored ``records`` and the landed ``files``.

    Requests for a species that is not in the catalog are rejected and reported.
    """
    flagged_requests = backfill.flag_known_species(requests, catalog)
    reporter.problems("refused_requests", backfill.refused_requests(flagged_requests))
    return backfill.find_missing_observation_years(
        flagged_requests, backfill.list_stored_observation_years(records, files)
    )


def plan_weather_downloads(
    requests: DataFrame, grid_files: DataFrame, archives: DataFrame, base_url: str
) -> DataFrame:
    """Return the requested days and variables that have neither a grid nor a valid archive, with download URLs."""
    stored_slots = backfill.list_stored_weather_slots(
        index_weather(grid_files), inspect_archives(archives)
    )
    return backfill.with_archive_name_and_url(
        backfill.find_missing_weather_grids(requests, stored_slots), base_url
    )
