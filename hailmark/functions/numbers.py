"""Percentages and other arithmetic that behaves the same with ANSI mode on or off."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, try_divide, when, zeroifnull

from hailmark.functions.columns import ColumnOrName, as_column


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", as_column(dividend), lit(divisor))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part / total * 100` as a double, or null if `total` is zero."""
    return try_divide(part, total) * 100


def published_percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return the percentage rounded to two decimal places for published output.

    The division happens first, in double precision, so 23 of 160 gives 14.37 rather than 14.38.
    """
    return F.round(percent(part, total), 2)


def mean_of_others(sum_col: str, count_col: str, window: WindowSpec) -> Column:
    """Compute the leave-one-out mean over `window` from row sums and counts; null if no others."""
    other_sum, other_count = (
        F.sum(name).over(window) - zeroifnull(name) for name in (sum_col, count_col)
    )
    return try_divide(other_sum, other_count)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), as_column(value))


def exact_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Multiply two counts as decimals to avoid bigint overflow at full scale."""
    return as_column(left).cast("decimal(19,0)") * as_column(right).cast(
        "decimal(18,0)"
    )
