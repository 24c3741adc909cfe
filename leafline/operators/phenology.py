"""Plant-level daily status, onsets, episodes and activity derived from cleaned observations.

Each operator first reduces a plant's reports with map-side aggregation. The data then sorted or
collected per plant is bounded by the number of days in a year, regardless of the report count.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from leafline.schemas import SPECIES_PHENOPHASE_KEY

PLANT_PHENOPHASE_KEY = (*SPECIES_PHENOPHASE_KEY, "individual_id")
WEEK_START_EXPR = "date_sub(observation_date, weekday(observation_date)) AS week_start"

# Columns that ``compute_onset_intervals`` requires in addition to the observation key.
ONSET_FIELDS = (
    "site_id",
    "latitude",
    "longitude",
    "individual_id",
    "observation_date",
    "phenophase_status",
)

_YEAR_EXPR = "year(observation_date) AS year"
_YES = "phenophase_status = 1"
_NO = "phenophase_status = 0"


def drop_uncertain_reports(observations: DataFrame) -> DataFrame:
    """Keep only observations with a yes (1) or no (0) status."""
    return observations.filter("phenophase_status IN (0, 1)")


def compute_daily_plant_status(observations: DataFrame) -> DataFrame:
    """Return the majority yes/no status per plant, phenophase and day, or -1 on a tie."""
    status_counts = observations.groupBy(*PLANT_PHENOPHASE_KEY, "observation_date").agg(
        expr(f"count_if({_YES}) AS n_yes"),
        expr(f"count_if({_NO}) AS n_no"),
        expr("count_if(phenophase_status = -1) AS n_unsure"),
    )
    return status_counts.selectExpr(
        "*",
        "tinyint(CASE WHEN n_yes > n_no THEN 1 WHEN n_no > n_yes THEN 0 ELSE -1 END) AS status",
        "n_yes > 0 AND n_no > 0 AS conflict",
    )


def compute_onset_intervals(observations: DataFrame) -> DataFrame:
    """Compute onset bounds for each plant, phenophase and calendar year with a yes or no report.

    The true onset is after ``prior_no_date`` (the last "no" before the first "yes") and on or before
    ``onset_date`` (the first "yes"). Either bound is null if there is no such report. If the first day has
    several "yes" reports, the one with the lowest id is the onset observation and supplies the position.
    """
    onset_struct = (
        "struct(observation_date, observation_id, site_id, latitude, longitude)"
    )
    plant_years = (
        drop_uncertain_reports(observations)
        .groupBy("individual_id", *SPECIES_PHENOPHASE_KEY, expr(_YEAR_EXPR))
        .agg(
            expr(f"min({onset_struct}) FILTER (WHERE {_YES}) AS onset"),
            expr(f"max(observation_date) FILTER (WHERE {_YES}) AS last_yes_date"),
            expr(f"collect_set(observation_date) FILTER (WHERE {_NO}) AS no_dates"),
        )
    )
    return plant_years.selectExpr(
        *PLANT_PHENOPHASE_KEY,
        "year",
        "onset.observation_id",
        "onset.site_id",
        "onset.latitude",
        "onset.longitude",
        "onset.observation_date AS onset_date",
        "dayofyear(onset.observation_date) AS onset_doy",
        "last_yes_date",
        "array_max(filter(no_dates, day -> onset IS NULL OR day < onset.observation_date)) AS prior_no_date",
    )


def plant_onsets(observations: DataFrame) -> DataFrame:
    """Return the rows of ``compute_onset_intervals`` that have an observed onset."""
    return compute_onset_intervals(observations).filter("onset_date IS NOT NULL")


def find_phenophase_episodes(observations: DataFrame) -> DataFrame:
    """Find runs of "yes" days per plant and phenophase, ending at a "no" day or the end of the year.

    A day counts as "yes" if any of its reports is "yes". Days without a report do not break a run.
    """
    plant_years = (
        drop_uncertain_reports(observations)
        .groupBy("individual_id", *SPECIES_PHENOPHASE_KEY, expr(_YEAR_EXPR))
        .agg(
            expr("sort_array(collect_set(observation_date)) AS days"),
            expr(f"collect_set(observation_date) FILTER (WHERE {_YES}) AS yes_days"),
        )
    )

    def build_boundary_expr(offset: int) -> str:
        """Build SQL for the indices in ``days`` where runs start (``offset=-1``) or end (``offset=1``)."""
        is_boundary = f"array_contains(yes_days, day) AND array_contains(yes_days, get(days, i + {offset})) IS NOT TRUE"
        return f"array_compact(transform(days, (day, i) -> IF({is_boundary}, i, NULL)))"

    runs_expr = f"inline(arrays_zip({build_boundary_expr(-1)}, {build_boundary_expr(1)})) AS (opening, closing)"
    return plant_years.selectExpr(*PLANT_PHENOPHASE_KEY, "days", runs_expr).selectExpr(
        *PLANT_PHENOPHASE_KEY,
        "days[opening] AS start_date",
        "days[closing] AS end_date",
        "bigint(closing - opening + 1) AS n_yes_days",
        "get(days, closing + 1) AS next_no_date",
    )


def compute_weekly_activity(observations: DataFrame) -> DataFrame:
    """Compute the share of observed plants with a "yes" report per species, phenophase and week (starting Monday)."""
    weekly_groups = drop_uncertain_reports(observations).groupBy(
        *SPECIES_PHENOPHASE_KEY, expr(WEEK_START_EXPR)
    )
    return weekly_groups.agg(
        expr("count(DISTINCT individual_id) AS n_plants"),
        expr(f"count(DISTINCT individual_id) FILTER (WHERE {_YES}) AS n_active"),
        expr("count(DISTINCT site_id) AS n_sites"),
    ).selectExpr("*", "n_active / n_plants AS share")
