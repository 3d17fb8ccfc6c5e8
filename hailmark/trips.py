"""Helpers to decode, filter and count trips. Every analysis takes decoded trips as input.

The stored base table uses the same column names, so an analysis that needs only its columns can
run on either input. On the base table, it also benefits from partition pruning by month.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, trunc

from hailmark.functions.calendar import date_of, wall_clock_literal, year_month_of
from hailmark.functions.columns import ColumnOrName
from hailmark.functions.companies import company_of
from hailmark.functions.waits import wait_seconds

# Longer or negative waits are clock errors. Reports keep them; estimates and models exclude them.
MAX_VALID_WAIT_SEC = 3600

_DECODED_NAMES = {
    "pulocationid": "pu_id",
    "dolocationid": "do_id",
    "request_datetime": "request_ts",
    "on_scene_datetime": "on_scene_ts",
    "pickup_datetime": "pickup_ts",
    "dropoff_datetime": "dropoff_ts",
}


def decode_trips(raw_df: DataFrame) -> DataFrame:
    """Rename raw trip columns and add `company`, `trip_date`, `year_month` and `month_start`.

    `year_month` is the month key and `month_start` is its first day. Like `trip_date`, both are
    derived from the request time rather than the file name. No rows are dropped.
    """
    company_and_date = {
        "company": company_of("hvfhs_license_num"),
        "trip_date": date_of("request_ts"),
    }
    month_cols = {
        "year_month": year_month_of("trip_date"),
        "month_start": trunc("trip_date", "month"),
    }
    return (
        raw_df.withColumnsRenamed(_DECODED_NAMES)
        .withColumns(company_and_date)
        .withColumns(month_cols)
    )


def requested_before(day: date) -> Column:
    """Return a predicate for requests before `day`. Unlike a date filter, it is pushed down."""
    return col("request_ts") < wall_clock_literal(day)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, allows predicate pushdown."""
    for column in columns:
        df = df.filter(isnotnull(column))
    return df


def timed_trips(trips: DataFrame) -> DataFrame:
    """Filter to trips with both request and on-scene timestamps, and add `wait_sec`."""
    return filter_not_null(trips, "request_ts", "on_scene_ts").withColumn(
        "wait_sec", wait_seconds()
    )


def filter_valid_waits(trips: DataFrame) -> DataFrame:
    """Filter to timed trips with a wait between zero and one hour, inclusive."""
    return timed_trips(trips).filter(col("wait_sec").between(0, MAX_VALID_WAIT_SEC))


def count_trips(trips: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Count rows per key as `trips`, including null keys."""
    count = F.count("*").alias("trips")
    if "year_month" not in map(str, keys) or "month_start" not in trips.columns:
        return trips.groupBy(*keys).agg(count)
    # Formatting the month string once per group instead of once per trip halves the work.
    counts = (
        trips.withColumn("year_month", col("month_start")).groupBy(*keys).agg(count)
    )
    return counts.withColumn("year_month", year_month_of("year_month"))


def count_with_on_scene(trips: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Count rows per key as `trips`, and those with an on-scene timestamp as `with_on_scene`."""
    return trips.groupBy(*keys).agg(
        F.count("*").alias("trips"), F.count("on_scene_ts").alias("with_on_scene")
    )
