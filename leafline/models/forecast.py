"""Ensemble forecasts of spring arrival, using each prior year's weather as a scenario for the rest of the year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    collect_list,
    dayofyear,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    year,
)

from leafline.functions.thermal import daily_mean, degree_days, has_temperatures
from leafline.operators.weather import CELL_KEY

ISSUE_DAYS = (30, 60, 90)


def _arrival_day_sql(days_sql: str, initial_gdd_sql: str, threshold: float) -> str:
    """Build SQL for the first day that cumulative degree days, starting at ``initial_gdd_sql``, reach ``threshold``."""
    return f"""aggregate({days_sql}, struct({initial_gdd_sql} AS total, int(NULL) AS doy), (so_far, day) -> struct(
        so_far.total + day.gdd AS total,
        coalesce(so_far.doy, IF(so_far.total + day.gdd >= {threshold}, day.doy, NULL)) AS doy)).doy"""


def forecast_spring_arrival(
    weather: DataFrame, issue_days: Sequence[int] = ISSUE_DAYS, threshold: float = 150.0
) -> DataFrame:
    """Forecast when cumulative degree days reach ``threshold``, per cell, year and issue day.

    A forecast requires weather data for its year on or before the issue day. Each prior year with data after the
    issue day provides a scenario: the degree days to date, followed by the rest of that prior year. The output has
    the earliest, median and latest arrival day over the scenarios that reach the threshold. ``error_days`` is the
    median minus the actual arrival day.
    """
    daily_gdd = struct(
        dayofyear("time").alias("doy"), degree_days(daily_mean()).alias("gdd")
    )
    cell_years = (
        weather.filter(has_temperatures())
        .groupBy(*CELL_KEY, year("time").alias("year"))
        .agg(sort_array(collect_list(daily_gdd)).alias("days"))
        .withColumn("actual_doy", expr(_arrival_day_sql("days", "0D", threshold)))
    )
    # Each cell has one row per year, so the list collected over this window is bounded.
    prior_years_window = (
        Window.partitionBy(*CELL_KEY)
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    scenario_arrival_sql = _arrival_day_sql(
        "filter(other, day -> day.doy > issue_doy)", "gdd_so_far", threshold
    )
    arrivals_sql = f"transform(scenarios, other -> IF(actual_doy <= issue_doy, actual_doy, {scenario_arrival_sql}))"
    return (
        cell_years.withColumn("earlier", collect_list("days").over(prior_years_window))
        .withColumn("issue_doy", explode(lit(list(issue_days))))
        .filter("days[0].doy <= issue_doy")
        .selectExpr(
            "*",
            "aggregate(days, 0D, (total, day) -> total + IF(day.doy <= issue_doy, day.gdd, 0)) AS gdd_so_far",
            "filter(earlier, other -> element_at(other, -1).doy > issue_doy) AS scenarios",
        )
        .withColumn("arrivals", expr(f"sort_array(array_compact({arrivals_sql}))"))
        .selectExpr(
            *CELL_KEY,
            "year",
            "issue_doy",
            "gdd_so_far",
            "bigint(size(scenarios)) AS n_scenarios",
            "bigint(size(arrivals)) AS n_arrived",
            "array_min(arrivals) AS earliest_doy",
            "(get(arrivals, int((n_arrived - 1) DIV 2)) + get(arrivals, int(n_arrived DIV 2))) / 2 AS median_doy",
            "array_max(arrivals) AS latest_doy",
            "median_doy - actual_doy AS error_days",
        )
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return the total and scored forecast counts and the mean absolute error, per year and issue day."""
    return forecasts.groupBy("year", "issue_doy").agg(
        expr("count(*) AS n_forecasts"),
        expr("count(error_days) AS n_scored"),
        expr("avg(abs(error_days)) AS mae_days"),
    )
