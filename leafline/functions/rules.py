"""Validation rules for observations.

Every predicate is true for *invalid* values and is never null, so violations can be counted
and combined safely. Predicates take parsed columns; see ``parsing``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, dayofyear, expr, rint

MAX_ID = 2**31 - 1

# Inclusive bounds: the contiguous United States, the days of a year, and the dates that
# fit a nanosecond timestamp, so that clean tables always convert to pandas.
LATITUDE_RANGE = (24.396308, 49.384358)
LONGITUDE_RANGE = (-124.848974, -66.885444)
DAY_OF_YEAR_RANGE = (1, 366)
DATE_RANGE = ("1677-09-22", "2262-04-11")

# Valid phenophase status codes: unsure, no, yes.
STATUSES = (-1, 0, 1)

# Report labels for rules 1 to 9.
RULE_LABELS = (
    "invalid 'observation_id'",
    "invalid 'site_id'",
    "invalid 'individual_id'",
    "invalid latitude",
    "invalid longitude",
    "invalid day_of_year",
    "invalid 'observation_date'",
    "'day_of_year' mismatch",
    "invalid 'phenophase_status'",
)


def _is_not_true(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)


def invalid_id(value: Column) -> Column:
    """Return true unless the value is an integer between 0 and ``MAX_ID``, inclusive."""
    return _is_not_true(value.between(0, MAX_ID) & (value == rint(value)))


def out_of_range(value: Column, low: float | str, high: float | str) -> Column:
    """Return true unless the value is between ``low`` and ``high``, inclusive."""
    return _is_not_true(value.between(low, high))


def invalid_date(date: Column) -> Column:
    """Return true if the date is null or outside ``DATE_RANGE``."""
    return out_of_range(date, *DATE_RANGE)


def day_of_year_mismatch(date: Column, day_of_year: Column) -> Column:
    """Return true if the date is valid and ``day_of_year`` is null or does not match it."""
    return ~(invalid_date(date) | day_of_year.eqNullSafe(dayofyear(date)))


def not_in_domain(value: Column, domain: Sequence) -> Column:
    """Return true if the value is null or not in ``domain``."""
    return _is_not_true(value.isin(*domain))


def observation_rules() -> dict[str, Column]:
    """Return rules 1 to 9 as predicates on parsed observation columns, keyed by label."""
    date = col("observation_date")
    day_of_year = col("day_of_year")
    predicates = (
        invalid_id(col("observation_id")),
        invalid_id(col("site_id")),
        invalid_id(col("individual_id")),
        out_of_range(col("latitude"), *LATITUDE_RANGE),
        out_of_range(col("longitude"), *LONGITUDE_RANGE),
        out_of_range(day_of_year, *DAY_OF_YEAR_RANGE),
        invalid_date(date),
        day_of_year_mismatch(date, day_of_year),
        not_in_domain(col("phenophase_status"), STATUSES),
    )
    return dict(zip(RULE_LABELS, predicates, strict=True))


def violation_mask(rules: Mapping[str, Column]) -> Column:
    """Encode the rule results as an integer bitmask: bit ``n - 1`` is set if rule ``n`` is violated."""
    return sum(
        violated.cast("int") * (1 << bit) for bit, violated in enumerate(rules.values())
    )


def violated_rule_numbers(mask_col: str) -> Column:
    """Decode a violation bitmask column into ascending, comma-separated rule numbers, such as ``6,8``."""
    rule_exprs = ", ".join(
        f"IF(getbit({mask_col}, {bit}) = 1, '{bit + 1}', NULL)"
        for bit in range(len(RULE_LABELS))
    )
    return expr(f"concat_ws(',', {rule_exprs})")
