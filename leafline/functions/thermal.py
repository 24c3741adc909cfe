"""Daily temperature metrics computed from the ``tmax`` and ``tmin`` columns, in degrees Celsius."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

# Plants accumulate growing degree days when the daily mean is above this temperature, and chill when it is below.
BASE_TEMPERATURE = 5.0


def has_temperatures() -> Column:
    """Return true if both ``tmax`` and ``tmin`` are non-null."""
    return expr("tmax IS NOT NULL AND tmin IS NOT NULL")


def daily_mean() -> Column:
    """Compute the daily mean temperature as a double; null if either temperature is null."""
    return expr("(double(tmax) + double(tmin)) / 2")


def degree_days(mean_temp: Column, base_temp: float = BASE_TEMPERATURE) -> Column:
    """Compute growing degree days as ``max(mean_temp - base_temp, 0)``; null if the mean is null."""
    return when(mean_temp < base_temp, 0.0).otherwise(mean_temp - base_temp)
