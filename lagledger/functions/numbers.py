"""Exact integer arithmetic for counts and durations."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, greatest, lit, pmod

# Running a saved query usually logs two statements: a count and then a fetch.
ROWS_PER_RUN = 2


def divide_truncated(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return call_function("div", dividend, lit(divisor))


def divide_rounded(dividend: Column, divisor: int) -> Column:
    """Return the quotient rounded to the nearest integer, with ties rounded away from zero."""
    return divide_truncated(dividend, divisor) + divide_truncated(
        dividend % divisor * 2, divisor
    )


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round a value down to the nearest multiple of ``step``."""
    return value - pmod(value, lit(step))


def runs_from_rows(log_rows: Column, rows_per_run: int = ROWS_PER_RUN) -> Column:
    """Estimate the number of query runs from an audit row count."""
    return divide_rounded(log_rows, rows_per_run)


def clamp_non_negative(duration: Column) -> Column:
    """Replace null or negative durations with 0."""
    return greatest(duration, lit(0))
