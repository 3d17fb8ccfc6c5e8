"""Zone congestion at the time of each request.

Both metrics count the intervals that overlap a point in time. A self-join on trips would be
quadratic in busy zones, so a sweep line is used instead: each interval emits +1 at its start and
-1 at its end, and a running sum per zone, ordered by time, gives the count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    least,
    length,
    lit,
    max_by,
    trunc,
    when,
    zeroifnull,
)

from hailmark.functions.calendar import clock_micros, date_of, year_month_of
from hailmark.functions.columns import named_struct
from hailmark.functions.companies import company_name, company_number
from hailmark.functions.waits import wait_seconds
from hailmark.operators.running import running_totals
from hailmark.trips import filter_not_null

_MICROS_PER_MINUTE = 60_000_000


def waits_by_load(trips: DataFrame, lookback_min: int = 15) -> DataFrame:
    """Compute each company's mean wait by load: the zone's request count in the lookback window.

    Requests with the same timestamp do not count toward each other's load. Loads are grouped into
    buckets with lower bounds 0, 1, 2, 4, 8 and so on.
    """
    requests = filter_not_null(trips, "request_ts", "pu_id").select(
        "pu_id",
        clock_micros("request_ts").alias("opens_at"),
        company_number().alias("company"),
        isnotnull("on_scene_ts").cast("long").alias("timed_trips"),
        wait_seconds().alias("wait_sum"),
    )
    intervals = requests.withColumn(
        "closes_at", col("opens_at") + lookback_min * _MICROS_PER_MINUTE
    )
    events = _with_open_interval_counts(
        intervals, sums=("timed_trips", "wait_sum"), inclusive=False
    )
    by_load = (
        events.filter(col("timed_trips") > 0)
        .groupBy("company", zeroifnull("open").alias("load"))
        .agg(
            F.sum("timed_trips").alias("timed_trips"),
            F.sum("wait_sum").alias("wait_sum"),
        )
    )
    highest_bit = F.pow(lit(2), length(F.bin("load")) - 1).cast("long")
    load_band = least("load", highest_bit).alias("load_band")
    return by_load.groupBy(company_name("company").alias("company"), load_band).agg(
        F.sum("timed_trips").alias("timed_trips"),
        (F.sum("wait_sum") / F.sum("timed_trips")).alias("avg_wait_sec"),
    )


def peak_waiting(trips: DataFrame) -> DataFrame:
    """Find the peak number of concurrent waits per zone and month, and when it first occurred."""
    positive_waits = filter_not_null(trips, "pu_id").filter(
        col("on_scene_ts") > col("request_ts")
    )
    intervals = positive_waits.select(
        "pu_id",
        clock_micros("request_ts").alias("opens_at"),
        clock_micros("on_scene_ts").alias("closes_at"),
        "request_ts",
        lit(1).cast("long").alias("requests"),
    )
    by_concurrency = (
        filter_not_null(
            _with_open_interval_counts(intervals, sums=("requests",), inclusive=True),
            "request_ts",
        )
        .groupBy("pu_id", trunc(date_of("request_ts"), "month").alias("month"), "open")
        .agg(F.sum("requests").alias("requests"), F.min("request_ts").alias("first_at"))
    )
    return by_concurrency.groupBy(
        "pu_id", year_month_of("month").alias("year_month")
    ).agg(
        F.sum("requests").alias("requests"),
        F.max("open").alias("peak_waiting"),
        max_by("first_at", "open").alias("peak_at"),
    )


def _with_open_interval_counts(
    intervals: DataFrame, sums: tuple[str, ...], inclusive: bool
) -> DataFrame:
    """Explode intervals into start and end events, with the zone's active interval count as `open`.

    Only start events retain the other columns; those in `sums` may be summed across otherwise
    identical events. Intervals are [start, end) if `inclusive` is true, and (start, end] otherwise.
    """
    payload_cols = [
        name
        for name in intervals.columns
        if name not in ("pu_id", "opens_at", "closes_at")
    ]
    endpoints = array(
        named_struct(at="opens_at", open=lit(1)),
        named_struct(at="closes_at", open=lit(-1)),
    )
    events = intervals.select("pu_id", inline(endpoints), *payload_cols).withColumns(
        {name: when(col("open") == 1, col(name)) for name in payload_cols}
    )
    measures = dict.fromkeys(sums, F.sum)
    return running_totals(
        events, ["pu_id"], "at", {"open": F.sum}, measures=measures, inclusive=inclusive
    )
