"""Join observations and onsets to the cleaned weather data for their 4km cell."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    date_from_unix_date,
    datediff,
    explode,
    expr,
    floor,
    lag,
    unix_date,
    when,
    year,
)

from leafline.functions.geometry import ROW_STRIDE, cell_id
from leafline.functions.rules import LATITUDE_RANGE, LONGITUDE_RANGE
from leafline.functions.running import running_totals, trailing_mean, trailing_sum
from leafline.functions.seasons import phenophase_year
from leafline.functions.thermal import BASE_TEMPERATURE, daily_mean, degree_days
from leafline.operators.phenology import PLANT_PHENOPHASE_KEY
from leafline.operators.quantiles import exact_median
from leafline.operators.skew import (
    skew_aware_join,
    repartition_for_compute,
    join_lookup,
    force_shuffle_join,
    salted_join,
)
from leafline.operators.weather import summarise_late_winter
from leafline.schemas import OBSERVATION_KEY, SPECIES_PHENOPHASE_KEY
from leafline.storage.scratch import materialize

WEATHER_MEASURES = ("gdd_sum", "n_days", "chill_days", "tmean_7", "ppt_30")


def with_cell_id(observations: DataFrame) -> DataFrame:
    """Add the id of the 4km ``cell`` at each row's ``latitude`` and ``longitude``."""
    return observations.withColumn("cell", cell_id("latitude", "longitude"))


def count_onsets(onsets: DataFrame) -> DataFrame:
    """Count onsets as ``n`` per species, phenophase, ``cell`` and day, with coordinates inside that cell.

    Plants in the same cell share their weather, so summaries join it to these counts instead of to each plant.
    """
    return (
        with_cell_id(onsets)
        .groupBy(*SPECIES_PHENOPHASE_KEY, "cell", "year", "onset_doy")
        .agg(
            expr("count(*) AS n"),
            expr("min(latitude) AS latitude"),
            expr("min(longitude) AS longitude"),
        )
    )


def _centre_columns(counts: DataFrame, *columns: str) -> DataFrame:
    """Add each column's onset-weighted ``_mean`` per species and phenophase, and each row's deviation (``_departure``).

    Centring avoids the catastrophic cancellation that affects sums of products of raw values.
    """
    means = counts.groupBy(*SPECIES_PHENOPHASE_KEY).agg(
        *(expr(f"sum(n * {name}) / sum(n) AS {name}_mean") for name in columns)
    )
    return skew_aware_join(
        counts, materialize(means), SPECIES_PHENOPHASE_KEY
    ).selectExpr(
        "*", *(f"{name} - {name}_mean AS {name}_departure" for name in columns)
    )


def filter_weather_to_cells(weather: DataFrame, locations: DataFrame) -> DataFrame:
    """Add a ``cell`` id to ``weather`` and filter it to the cells in ``locations`` without shuffling it.

    ``locations`` must have a ``cell`` id or coordinates. Only cells in the valid region are used, which
    limits the broadcast to 835,000 rows.
    """
    cells = (
        locations if "cell" in locations.columns else with_cell_id(locations)
    ).select("cell")
    min_id = cell_id(f"{LATITUDE_RANGE[0] - 0.1}", f"{LONGITUDE_RANGE[0] - 0.1}")
    max_id = cell_id(f"{LATITUDE_RANGE[1] + 0.1}", f"{LONGITUDE_RANGE[1] + 0.1}")
    cell = col("cell")
    valid = cells.filter(
        cell.between(min_id, max_id)
        & (cell % ROW_STRIDE).between(min_id % ROW_STRIDE, max_id % ROW_STRIDE)
    )
    return weather.withColumn("cell", cell_id("lat", "lon")).join(
        broadcast(valid.distinct()), "cell", "left_semi"
    )


def _compute_window_measures(
    timeline: DataFrame, mean_days: Sequence[int], rain_days: Sequence[int]
) -> DataFrame:
    """Compute the ``attach_weather`` measures for the timeline rows flagged as ``asked``, using a single sort."""
    day_window = Window.partitionBy("cell").orderBy("day")
    unbounded_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    time = date_from_unix_date("day")
    mean = col("mean")
    daily_columns = {
        "year": year(time),
        "py": phenophase_year(time),
        "gdd": degree_days(mean),
        "chill": when(mean < BASE_TEMPERATURE, 1),
    }
    totals = timeline.withColumns(daily_columns).withColumns(
        running_totals("gdd", day_window, 1)
        | running_totals("chill", day_window, 1)
        | running_totals("mean", day_window, *mean_days)
        | running_totals("ppt", day_window, *rain_days)
        | {
            f"opens_{period}": lag(period, 1, -1).over(day_window) != col(period)
            for period in ("year", "py")
        }
        | {axis: F.max(axis).over(unbounded_window) for axis in ("lat", "lon")}
        | {
            "last_complete_day": F.max(expr("IF(mean + ppt IS NULL, NULL, day)")).over(
                day_window
            )
        }
    )
    # Running totals never decrease, so the largest start-of-year baseline so far is the current year's.
    baselines = {
        "gdd_before": "IF(opens_year, coalesce(gdd_sum_1, 0), NULL)",
        "days_before": "IF(opens_year, gdd_count_1, NULL)",
        "chill_before": "IF(opens_py, chill_count_1, NULL)",
    }
    trailing_columns = {
        f"tmean_{days}": trailing_mean("mean", days) for days in mean_days
    }
    trailing_columns |= {f"ppt_{days}": trailing_sum("ppt", days) for days in rain_days}
    return (
        totals.filter("asked OR opens_year OR opens_py")
        .withColumns(
            {
                name: F.max(expr(total)).over(day_window)
                for name, total in baselines.items()
            }
        )
        .filter("asked")
        .withColumns(trailing_columns)
        .selectExpr(
            "cell",
            "day",
            "lat",
            "lon",
            "IF(gdd_count_0 > days_before, gdd_sum_0 - gdd_before, NULL) AS gdd_sum",
            "gdd_count_0 - days_before AS n_days",
            "chill_count_0 - chill_before AS chill_days",
            *trailing_columns,
            "last_complete_day <=> day AS day_complete",
        )
    )


def attach_weather(
    observations: DataFrame,
    weather: DataFrame,
    date: str = "observation_date",
    mean_days: Sequence[int] = (7,),
    rain_days: Sequence[int] = (30,),
) -> DataFrame:
    """Add weather measures for each row's cell, up to and including ``date``.

    * ``lat``, ``lon``: the cell's centre; null if the cell has no weather data.
    * ``gdd_sum``, ``n_days``: degree days since 1 January, and the number of contributing days.
    * ``chill_days``: days with a mean below the base temperature since 1 June.
    * ``tmean_{days}``, ``ppt_{days}``: trailing mean temperature over ``mean_days`` and total rain over ``rain_days``.
    * ``day_complete``: whether the day itself has all three variables.

    The distinct requested days are added to each cell's timeline as placeholder rows, and their measures
    are derived from running totals. A high-volume site therefore adds at most one row per day to the
    windows. The measures are joined back to the observations with a salted equi-join on cell and day.

    The input rows are materialized with all their columns. They may have a ``cell`` id instead of coordinates.
    """
    keyed = (
        with_cell_id(observations)
        if "latitude" in observations.columns
        else observations
    )
    keyed = materialize(keyed.withColumn("day", unix_date(date)))
    key_counts = materialize(keyed.groupBy("cell", "day").count())
    requested_days = key_counts.selectExpr("cell", "day", "true AS asked")
    cell_weather = filter_weather_to_cells(weather, key_counts).select(
        "cell",
        unix_date("time").alias("day"),
        "lat",
        "lon",
        "ppt",
        daily_mean().alias("mean"),
    )
    # Both inputs are partitioned by cell and the union preserves that partitioning, so the windows need no shuffle.
    timeline = repartition_for_compute(cell_weather, "cell").unionByName(
        repartition_for_compute(requested_days, "cell"), allowMissingColumns=True
    )
    measures = _compute_window_measures(timeline, mean_days, rain_days)
    return salted_join(keyed, measures, ["cell", "day"], "left", key_counts).drop(
        "cell", "day"
    )


def observation_weather(observations: DataFrame, weather: DataFrame) -> DataFrame:
    """Build the training table for a spring model: each observation's label and its weather measures."""
    label_columns = (*OBSERVATION_KEY, "observation_date", "phenophase_status")
    labels = with_cell_id(observations).select(*label_columns, "cell")
    return attach_weather(labels, weather).select(
        *label_columns, "lat", "lon", *WEATHER_MEASURES
    )


def summarise_weather_coverage(
    observations: DataFrame, weather: DataFrame
) -> DataFrame:
    """Count off-grid observations and those with complete daily or year-to-date weather, per species, phenophase and season."""
    return (
        attach_weather(observations, weather)
        .groupBy(
            *SPECIES_PHENOPHASE_KEY, phenophase_year("observation_date").alias("py")
        )
        .agg(
            expr("count(*) AS n_observations"),
            expr("count_if(lat IS NULL) AS n_off_grid"),
            expr("count_if(day_complete) AS n_day_complete"),
            expr("count_if(n_days = dayofyear(observation_date)) AS n_year_complete"),
        )
    )


def compute_heat_requirements(onsets: DataFrame, weather: DataFrame) -> DataFrame:
    """Summarise the accumulated degree days and chill days at onset, per species and phenophase."""
    counts = count_onsets(onsets).withColumn(
        "date", expr("date_add(make_date(year, 1, 1), onset_doy - 1)")
    )
    onset_weather = attach_weather(counts, weather, date="date").filter(
        "gdd_sum IS NOT NULL"
    )
    onset_weather = materialize(
        onset_weather.selectExpr(
            *SPECIES_PHENOPHASE_KEY, "n", "gdd_sum AS gdd", "chill_days"
        )
    )
    moments = (
        _centre_columns(onset_weather, "gdd")
        .groupBy(*SPECIES_PHENOPHASE_KEY, "gdd_mean")
        .agg(
            expr("sum(n) AS n_onsets"),
            expr(
                "sqrt(try_divide(sum(n * pow(gdd_departure, 2)), sum(n) - 1)) AS gdd_stddev"
            ),
            expr("sum(n * chill_days) / sum(n) AS chill_mean"),
        )
    )
    return moments.join(
        exact_median(
            onset_weather, SPECIES_PHENOPHASE_KEY, "gdd", "n", bucket_width=0.125
        ),
        list(SPECIES_PHENOPHASE_KEY),
    ).selectExpr(
        *SPECIES_PHENOPHASE_KEY,
        "n_onsets",
        "gdd_mean",
        "median AS gdd_median",
        "gdd_stddev",
        "chill_mean",
    )


def find_false_springs(
    onsets: DataFrame, weather: DataFrame, days: int = 30, frost_threshold: float = -2.0
) -> DataFrame:
    """Return the onsets followed within ``days`` by a ``tmin`` at or below ``frost_threshold``.

    Dates are bucketed into periods of ``days``. An onset's window falls within its own period and the next,
    so the range join becomes an equi-join with fewer than ``2 * days`` matches per onset.
    """
    onsets = materialize(
        onsets.select(
            *PLANT_PHENOPHASE_KEY, "year", "onset_date", "latitude", "longitude"
        )
    )
    frosts = filter_weather_to_cells(
        weather.filter(col("tmin") <= frost_threshold), onsets
    )
    frosts = frosts.select(
        "cell", floor(unix_date("time") / days).alias("period"), "time", "tmin"
    )
    onset_period = floor(unix_date("onset_date") / days)
    bucketed_onsets = with_cell_id(onsets).withColumn(
        "period", explode(array(onset_period, onset_period + 1))
    )
    return (
        salted_join(bucketed_onsets, force_shuffle_join(frosts), ["cell", "period"])
        .filter(datediff("time", "onset_date").between(1, days))
        .groupBy(*PLANT_PHENOPHASE_KEY, "year", "onset_date")
        .agg(
            expr("min(time) AS first_frost_date"),
            expr("count(*) AS n_frost_days"),
            expr("min(tmin) AS lowest_tmin"),
        )
    )


def fit_temperature_sensitivity(onsets: DataFrame, weather: DataFrame) -> DataFrame:
    """Fit a least-squares regression of onset day on late-winter temperature, per species and phenophase.

    A fit requires at least three onsets whose temperatures span more than 0.01 degrees.
    """
    winter_temperatures = summarise_late_winter(weather).select(
        cell_id("lat", "lon").alias("cell"), "year", "warmth"
    )
    samples = join_lookup(count_onsets(onsets), winter_temperatures, ["cell", "year"])
    samples = materialize(
        samples.selectExpr(
            *SPECIES_PHENOPHASE_KEY, "n", "warmth AS x", "onset_doy AS y"
        )
    )
    sums = (
        _centre_columns(samples, "x", "y")
        .groupBy(*SPECIES_PHENOPHASE_KEY, "x_mean", "y_mean")
        .agg(
            expr("sum(n) AS n_onsets"),
            expr("max(x) - min(x) AS span"),
            *(
                expr(f"sum(n * {a}_departure * {b}_departure) AS {a}{b}")
                for a, b in ("xx", "xy", "yy")
            ),
        )
    )
    return sums.filter("n_onsets >= 3 AND span > 0.01D").selectExpr(
        *SPECIES_PHENOPHASE_KEY,
        "n_onsets",
        "xy / xx AS days_per_degree",
        "y_mean - days_per_degree * x_mean AS intercept",
        "try_divide(xy, sqrt(xx * yy)) AS correlation",
    )
