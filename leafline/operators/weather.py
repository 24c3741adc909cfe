"""Weather cube cleaning and per-cell time series metrics.

A cell has at most one row per calendar day, so windows partitioned by cell are bounded and cannot be skewed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    cos,
    count,
    count_if,
    datediff,
    dayofyear,
    expr,
    floor,
    month,
    radians,
    row_number,
    struct,
    trunc,
    unix_date,
    when,
    year,
)

from leafline.functions.running import (
    running_totals,
    trailing_count,
    trailing_mean,
    trailing_sum,
)
from leafline.functions.seasons import season_length, season_start
from leafline.functions.thermal import (
    BASE_TEMPERATURE,
    daily_mean,
    degree_days,
    has_temperatures,
)
from leafline.operators.reuse import prevent_filter_pushdown
from leafline.schemas import CUBE_KEY, VARIABLES

CELL_KEY = ("lat", "lon")

# Inclusive bounds for daily values: precipitation in millimetres, temperatures in degrees Celsius.
VALID_RANGES = {"ppt": (0, 750), "tmax": (-60, 60), "tmin": (-60, 60)}


def _in_range(var: str) -> str:
    low, high = VALID_RANGES[var]
    return f"({var} >= {low} AND {var} <= {high})"


def clean_weather(cube: DataFrame) -> DataFrame:
    """Null out-of-range values, null both temperatures where ``tmin > tmax``, and drop rows with no values left."""
    range_checked = cube.withColumns(
        {var: expr(f"IF({_in_range(var)}, {var}, NULL)") for var in VALID_RANGES}
    )
    cleaned = range_checked.withColumns(
        {var: expr(f"IF(tmin > tmax, NULL, {var})") for var in ("tmax", "tmin")}
    )
    return prevent_filter_pushdown(cleaned, VARIABLES).filter(
        "coalesce(ppt, tmax, tmin) IS NOT NULL"
    )


def count_nulled_values(cube: DataFrame) -> DataFrame:
    """Count the values that each check in ``clean_weather`` sets to null."""
    checks = {
        f"{var}_out_of_range": f"count_if(NOT {_in_range(var)})" for var in VALID_RANGES
    }
    checks["tmin_above_tmax"] = (
        f"2 * count_if({_in_range('tmax')} AND {_in_range('tmin')} AND tmin > tmax)"
    )
    counts = cube.selectExpr(
        *(f"{count_expr} AS {check}" for check, count_expr in checks.items())
    )
    return counts.unpivot([], list(checks), "check", "n_blanked")


def get_land_cells(weather: DataFrame) -> DataFrame:
    """Return the distinct cells that have clean weather on at least one day."""
    return weather.select(*CELL_KEY).distinct()


def fill_weather_gaps(weather: DataFrame, max_days: int = 7) -> DataFrame:
    """Return linearly interpolated temperatures for the missing days in gaps of at most ``max_days``."""
    over_clause = "OVER (PARTITION BY lat, lon ORDER BY time)"
    gap_structs = ", ".join(
        f"""struct(
            '{var}' AS var,
            double(lag({var}) IGNORE NULLS {over_clause}) AS before,
            double({var}) AS after,
            datediff(time, lag(IF({var} IS NULL, NULL, time)) IGNORE NULLS {over_clause}) - 1 AS gap_days)"""
        for var in ("tmax", "tmin")
    )
    return (
        weather.selectExpr(*CUBE_KEY, f"array({gap_structs}) AS steps")
        .selectExpr(*CUBE_KEY, "inline(steps)")
        .filter(col("after").isNotNull() & col("gap_days").between(1, max_days))
        .selectExpr("*", "explode(sequence(1, gap_days)) AS day")
        .selectExpr(
            "date_add(time, day - gap_days - 1) AS time",
            *CELL_KEY,
            "var",
            "before + (after - before) * day / (gap_days + 1) AS value",
            "gap_days",
        )
    )


def compute_growing_degree_days(
    weather: DataFrame, base: float = BASE_TEMPERATURE
) -> DataFrame:
    """Compute daily growing degree days above ``base``, with their year-to-date sum and day count."""
    return _accumulate_gdd(weather, base).drop("year")


def _accumulate_gdd(weather: DataFrame, base: float) -> DataFrame:
    daily_gdd = weather.filter(has_temperatures()).select(
        *CUBE_KEY,
        year("time").alias("year"),
        degree_days(daily_mean(), base).alias("gdd"),
    )
    ytd_window = (
        Window.partitionBy(*CELL_KEY, "year")
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_gdd.withColumns(
        {
            "gdd_sum": F.sum("gdd").over(ytd_window),
            "n_days": count("*").over(ytd_window),
        }
    )


def compute_spring_arrival(
    weather: DataFrame, threshold: float = 150, base: float = BASE_TEMPERATURE
) -> DataFrame:
    """Compute the day each cell reaches ``threshold`` degree days per year, and its anomaly from the cell's mean."""
    threshold_reached = col("gdd_sum") >= threshold
    arrivals = (
        _accumulate_gdd(weather, base)
        .groupBy(*CELL_KEY, "year")
        .agg(
            dayofyear(F.min(when(threshold_reached, col("time")))).alias("arrival_doy"),
            F.min(when(threshold_reached, col("n_days"))).alias("n_days"),
        )
    )
    return arrivals.withColumn(
        "anomaly_days", _subtract_group_mean("arrival_doy", *CELL_KEY)
    )


def _subtract_group_mean(value_col: str, *group_keys: Column | str) -> Column:
    return col(value_col) - avg(value_col).over(Window.partitionBy(*group_keys))


def compute_rolling_weather(weather: DataFrame) -> DataFrame:
    """Compute temperature and precipitation statistics over trailing windows of 7 and 30 calendar days."""
    daily = weather.select(
        *CUBE_KEY,
        "ppt",
        "tmin",
        daily_mean().alias("tmean"),
        unix_date("time").alias("day"),
    )
    cell_window = Window.partitionBy(*CELL_KEY).orderBy("day")
    rolling_min = {"tmin_7": F.min("tmin").over(cell_window.rangeBetween(-6, 0))}
    totals = running_totals("tmean", cell_window, 7, 30) | running_totals(
        "ppt", cell_window, 30
    )
    return daily.withColumns(totals | rolling_min).select(
        *CUBE_KEY,
        trailing_mean("tmean", 7).alias("tmean_7"),
        trailing_mean("tmean", 30).alias("tmean_30"),
        "tmin_7",
        trailing_sum("ppt", 30).alias("ppt_30"),
        trailing_count("ppt", 30).alias("n_ppt_30"),
    )


def summarise_season_weather(weather: DataFrame) -> DataFrame:
    """Aggregate mean temperature, chill days, precipitation, and frost count and dates per cell and season."""
    return (
        weather.withColumn("mean", daily_mean())
        .groupBy(*CELL_KEY, "py")
        .agg(
            expr("count(mean) AS n_days"),
            expr("avg(mean) AS tmean"),
            count_if(col("mean") < BASE_TEMPERATURE).alias("chill_days"),
            expr("sum(ppt) AS ppt_total"),
            expr("count_if(tmin <= 0) AS frost_days"),
            expr("min(time) FILTER (WHERE tmin <= 0) AS first_frost"),
            expr("max(time) FILTER (WHERE tmin <= 0) AS last_frost"),
        )
    )


def compute_frost_free_season(
    weather: DataFrame, frost_threshold: float = 0.0
) -> DataFrame:
    """Find the last frost before August, the first from August on, and the days between, per cell and calendar year.

    ``n_unmeasured`` counts the days in between that have no ``tmin`` and so may have had an unrecorded frost.
    Both counts are null unless the year has both frosts.
    """
    is_frost = col("tmin") <= frost_threshold
    time = col("time")
    yearly_frosts = (
        weather.filter("tmin IS NOT NULL")
        .groupBy(*CELL_KEY, year(time).alias("year"))
        .agg(
            F.max(when(is_frost & (month(time) < 8), time)).alias("last_spring_frost"),
            F.min(when(is_frost & (month(time) >= 8), time)).alias(
                "first_autumn_frost"
            ),
            collect_list(time).alias("measured"),
        )
    )
    n_measured_expr = "size(filter(measured, day -> day > last_spring_frost AND day < first_autumn_frost))"
    return yearly_frosts.selectExpr(
        "* EXCEPT (measured)",
        "datediff(first_autumn_frost, last_spring_frost) - 1 AS n_days",
        f"n_days - {n_measured_expr} AS n_unmeasured",
    )


def compute_monthly_anomalies(weather: DataFrame) -> DataFrame:
    """Compute each cell's monthly mean temperature and daily precipitation, with anomalies by calendar month."""
    monthly_means = weather.groupBy(
        *CELL_KEY, trunc("time", "month").alias("month_start")
    ).agg(avg(daily_mean()).alias("tmean"), avg("ppt").alias("ppt_daily"))
    group_keys = (*CELL_KEY, "month")
    return (
        monthly_means.withColumn("month", month("month_start"))
        .withColumns(
            {
                "tmean_anomaly": _subtract_group_mean("tmean", *group_keys),
                "ppt_anomaly": _subtract_group_mean("ppt_daily", *group_keys),
            }
        )
        .drop("month")
    )


def find_dry_spells(
    weather: DataFrame, min_days: int = 10, ppt_threshold: float = 1.0
) -> DataFrame:
    """Find each cell's runs of at least ``min_days`` consecutive days with precipitation below ``ppt_threshold``."""
    # Gaps and islands: date minus row number is constant within a run of consecutive dry days.
    spell_id = unix_date("time") - row_number().over(
        Window.partitionBy(*CELL_KEY).orderBy("time")
    )
    spells = (
        weather.filter(col("ppt") < ppt_threshold)
        .withColumn("spell", spell_id)
        .groupBy(*CELL_KEY, "spell")
        .agg(
            expr("min(time) AS start_date"),
            expr("max(time) AS end_date"),
            expr("count(*) AS n_days"),
            expr("max(tmax) AS tmax_peak"),
        )
    )
    return spells.filter(col("n_days") >= min_days).drop("spell")


def coarsen_grid(weather: DataFrame, degrees: float = 0.25) -> DataFrame:
    """Compute area-weighted daily means over square blocks that are ``degrees`` wide."""
    corners = [
        (floor(col(axis) / degrees) * float(degrees)).alias(f"block_{axis}")
        for axis in CELL_KEY
    ]
    weighted_means = [
        expr(f"sum({var} * area) / sum(area) FILTER (WHERE {var} IS NOT NULL) AS {var}")
        for var in VARIABLES
    ]
    blocks = weather.withColumn("area", cos(radians("lat"))).groupBy("time", *corners)
    return blocks.agg(expr("count(*) AS n_cells"), *weighted_means)


def build_cell_series(cube: DataFrame) -> DataFrame:
    """Return one row per cell and season, with each variable as a null-padded array over the season's days."""
    py = col("py")
    day_offset = datediff("time", season_start(py)).alias("day")
    seasons = cube.groupBy(*CELL_KEY, "py").agg(
        collect_list(struct(day_offset, *VARIABLES)).alias("present")
    )
    null_fields = ", ".join(f"float(NULL) AS {var}" for var in VARIABLES)
    missing_days_expr = f"transform(array_except(sequence(0, length - 1), present.day), day -> struct(day AS day, {null_fields}))"
    return (
        seasons.withColumn("length", season_length(py))
        .selectExpr(
            *CELL_KEY, "py", f"sort_array(concat(present, {missing_days_expr})) AS days"
        )
        .selectExpr(*CELL_KEY, "py", *(f"days.{var} AS {var}" for var in VARIABLES))
    )


def summarise_late_winter(weather: DataFrame) -> DataFrame:
    """Count January-March days with both temperatures and compute their mean (``warmth``), per cell and year."""
    late_winter = weather.filter(has_temperatures() & (month("time") <= 3))
    return late_winter.groupBy(*CELL_KEY, year("time").alias("year")).agg(
        expr("count(*) AS n_days"), avg(daily_mean()).alias("warmth")
    )
