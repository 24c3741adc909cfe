"""Date expressions for the phenophase year (season), which runs from June to May and is labelled by its end year."""

from pyspark.sql import Column
from pyspark.sql.functions import add_months, datediff, lit, make_date, year

SEASON_START_MONTH = 6


def phenophase_year(
    date: Column | str, start_month: int = SEASON_START_MONTH
) -> Column:
    """Return the season of a date: its calendar year, plus one from ``start_month`` onward."""
    return year(add_months(date, 13 - start_month))


def season_start(season: Column) -> Column:
    """Return the first day of a season."""
    return make_date(season - 1, lit(SEASON_START_MONTH), lit(1))


def season_length(season: Column) -> Column:
    """Return the number of days in a season: 365, or 366 if it includes a leap day."""
    return datediff(season_start(season + 1), season_start(season))
