"""Calendar arithmetic on wall-clock (TIMESTAMP_NTZ) timestamps in the years 1 to 9999.

Spark's `date_format`, `date_trunc` and `timestampdiff` first convert a wall-clock time to an instant
in the session time zone, which shifts times in a daylight-saving gap by an hour. These helpers avoid
that conversion, so their results are independent of the session time zone.

Date, hour and month are derived for every trip, and Spark's built-ins for them cost more than the
scan, so they are computed by division instead. `timestamp_col` is always a column name.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    date_sub,
    expr,
    lit,
    lpad,
    month,
    pmod,
    substring,
    when,
    year,
)

from hailmark.functions.columns import ColumnOrName, as_column
from hailmark.functions.numbers import integer_divide

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
MONTHS_PER_YEAR = 12
ALL_TIME = "all"

_EPOCH = "TIMESTAMP_NTZ'1970-01-01'"


def wall_clock_literal(value: date | datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal (midnight for a date); `lit` would produce an instant."""
    return expr(f"TIMESTAMP_NTZ'{value.isoformat()}'")


def clock_seconds(timestamp_col: str) -> Column:
    """Return wall-clock seconds since the epoch, floored to whole seconds."""
    # `unix_timestamp` truncates toward zero, which rounds pre-1970 timestamps up.
    rounded_up = (
        f"{timestamp_col} < {_EPOCH} AND extract(SECOND FROM {timestamp_col}) % 1 != 0"
    )
    return expr(f"unix_timestamp({timestamp_col}) - int({rounded_up})")


def clock_micros(timestamp_col: str) -> Column:
    """Return wall-clock microseconds since the epoch."""
    return expr(f"({timestamp_col} - {_EPOCH}) div INTERVAL 1 MICROSECOND")


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact interval from `start` to `end`, truncated toward zero to whole seconds."""
    return (as_column(end) - as_column(start)).cast("long")


def date_of(timestamp_col: str) -> Column:
    """Extract the calendar date."""
    date_expr = f"date_from_unix_date(int(unix_timestamp({timestamp_col}) div {SECONDS_PER_DAY}))"
    return expr(f"if({timestamp_col} < {_EPOCH}, date({timestamp_col}), {date_expr})")


def hour_of(timestamp_col: str) -> Column:
    """Extract the hour of the day (0 to 23)."""
    second_of_day = pmod(clock_seconds(timestamp_col), lit(SECONDS_PER_DAY))
    return integer_divide(second_of_day, SECONDS_PER_HOUR).cast("int")


def at_hour(day: ColumnOrName, hour: ColumnOrName) -> Column:
    """Return the wall-clock timestamp at the start of `hour` on `day`."""
    return as_column(day).cast("timestamp_ntz") + as_column(hour).cast("interval hour")


def at_second(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a wall-clock timestamp; the inverse of `clock_seconds`."""
    return expr(_EPOCH) + as_column(seconds).cast("interval second")


def weekday(day: ColumnOrName) -> Column:
    """Return the ISO day of the week: 1 for Monday to 7 for Sunday."""
    return F.weekday(day) + 1


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, F.weekday(day))


def _pad_six_digits(number: Column) -> Column:
    return lpad(number.cast("string"), 6, "0")


def year_month_of(day: ColumnOrName) -> Column:
    """Return a date's month key as a yyyyMM string."""
    number = year(day) * 100 + month(day)
    needs_padding = as_column(day) < expr("DATE'1000-01-01'")
    return when(needs_padding, _pad_six_digits(number)).otherwise(number.cast("string"))


def is_month_key(text: ColumnOrName) -> Column:
    """Check whether the string is four digits followed by 01 to 12."""
    return as_column(text).rlike(r"\A[0-9]{4}(0[1-9]|1[0-2])\z")


def year_of_month(year_month: ColumnOrName = "year_month") -> Column:
    """Extract the year from a month key as a yyyy string."""
    return substring(year_month, 1, 4)


def month_number(year_month: ColumnOrName = "year_month") -> Column:
    """Convert a month key to a sequential month index that is continuous across years."""
    key = as_column(year_month).cast("int")
    return integer_divide(key, 100) * MONTHS_PER_YEAR + key % 100 - 1


def month_number_of(day: ColumnOrName) -> Column:
    """Return the `month_number` index for a date."""
    return year(day) * MONTHS_PER_YEAR + month(day) - 1


def month_key(index: ColumnOrName) -> Column:
    """Convert a month index to a yyyyMM key; the inverse of `month_number`."""
    index = as_column(index)
    return _pad_six_digits(
        integer_divide(index, MONTHS_PER_YEAR) * 100 + index % MONTHS_PER_YEAR + 1
    )


def following_month(year_month: ColumnOrName = "year_month") -> Column:
    """Return the key of the next calendar month."""
    return month_key(month_number(year_month) + 1)


def enclosing_periods(year_month: ColumnOrName = "year_month") -> Column:
    """Return an array of a month's rollup periods: the month, its year and 'all'."""
    return array(as_column(year_month), year_of_month(year_month), lit(ALL_TIME))
