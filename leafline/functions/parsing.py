"""Strict parsers for raw string columns. Invalid values become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest

# Spark's built-in casts are too lenient: they accept '7d', 'NaN' and '0x1p3' as numbers, and '2020' as a date.
_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?+ *+\z"
_DATE = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _is_safe_to_cast(expr: str) -> str:
    """Build a fast-path SQL predicate that skips the expensive regex match for nearly all values.

    Any value the cast would wrongly accept either starts with whitespace, a word or ``0x`` (after an
    optional sign), or does not end in a digit.
    """
    has_numeric_prefix = f"{expr} >= '1' AND {expr} < ':' OR {expr} = '0' OR {expr} >= '-1' AND {expr} < '-:'"
    return f"({has_numeric_prefix}) AND contains('0123456789', substr({expr}, -1))"


def parse_number(col_name: str) -> Column:
    """Parse a string column as a double.

    Accepts ASCII digits with an optional sign, decimal point, exponent and surrounding
    spaces; ``true`` parses as 1 and ``false`` as 0.
    """
    quoted_col = f"`{col_name}`"
    number = F.expr(f"""
        CASE WHEN {_is_safe_to_cast(quoted_col)} OR {quoted_col} RLIKE r'{_NUMBER}' THEN try_cast({quoted_col} AS DOUBLE)
             WHEN {quoted_col} = 'true' THEN 1D
             WHEN {quoted_col} = 'false' THEN 0D
        END""")
    # Subexpression elimination compiles a repeated expression into its own method and evaluates it once.
    # Inlining a record's eight numeric fields would push one method close to the JIT's size limit.
    return greatest(number, number)


def parse_date(col_name: str) -> Column:
    """Parse a string column as a year-month-day date, with optional zero padding and no surrounding characters."""
    return F.expr(
        f"CASE WHEN `{col_name}` RLIKE r'{_DATE}' THEN try_cast(`{col_name}` AS DATE) END"
    )
