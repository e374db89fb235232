"""Expressions for count parsing, percentages and integer averages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, count, expr, try_divide


def parse_count_sql(column: str) -> str:
    """Return `parse_count` as a Spark SQL string, for use in view definitions."""
    trimmed = f"trim(`{column}`)"
    return (
        f"CASE WHEN {trimmed} = '' THEN 0 "
        rf"WHEN {trimmed} RLIKE r'\A[+-]?[0-9]+\z' THEN try_cast({trimmed} AS INT) END"
    )


def parse_count(column: str) -> Column:
    """Parse a spreadsheet count stored as a string.

    Surrounding spaces are trimmed and blank strings become 0. Anything other than an optionally
    signed 32-bit integer, such as ``12.0`` or ``1,250``, becomes null so that one malformed cell
    does not fail the job.
    """
    return expr(parse_count_sql(column))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded percentage, or null if either input is null or ``denominator`` is 0."""
    return try_divide(numerator, denominator) * 100


def truncated_average(column: str) -> Column:
    """Aggregate non-null integers to their exact mean, truncated toward zero."""
    return call_function("div", F.sum(column), count(column)).cast("int")
