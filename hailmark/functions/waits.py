"""Expressions for pickup wait time, measured from the request until the car arrives on scene."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, when

from hailmark.functions.calendar import clock_seconds
from hailmark.functions.columns import ColumnOrName, as_column
from hailmark.functions.numbers import integer_divide


def wait_seconds(start_col: str = "request_ts", end_col: str = "on_scene_ts") -> Column:
    """Return the wait in seconds, flooring each timestamp first. May be negative or null."""
    return clock_seconds(end_col) - clock_seconds(start_col)


def round_to_minutes(seconds: ColumnOrName) -> Column:
    """Convert seconds to minutes, rounding half away from zero: 29, 30 and -30 give 0, 1 and -1.

    Uses integer arithmetic because `round` on a double allocates a BigDecimal for every row.
    """
    seconds = as_column(seconds)
    return integer_divide(seconds + when(seconds < 0, -30).otherwise(30), 60)


def published_mean_wait() -> Column:
    """Return an aggregate for the mean wait, rounding both each wait and the mean to whole minutes."""
    return F.round(avg(round_to_minutes(wait_seconds())))
