"""Detection of outages: periods in which a zone had no trips despite expected demand.

Low-volume zones can go days without a trip by chance, so gap length alone is a weak signal. The
test computes the probability that none of the zone's trips in the surrounding weeks would fall in
the gap if they followed the citywide distribution, adjusted for overdispersion (quasi-Poisson).
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    explode,
    greatest,
    inline,
    lead,
    lit,
    ln,
    max_by,
    min_by,
    sequence,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from hailmark.functions.calendar import month_number_of, year_month_of
from hailmark.quality.validation import get_delivered_months
from hailmark.runtime import materialize
from hailmark.trips import count_trips, filter_not_null

BASELINE_WINDOW_DAYS = 28
SIGNIFICANCE = 1e-6

# Dispersion estimates from a few days are unreliable, so add this many pseudo-days on which all
# trips arrive in a single burst.
_PRIOR_DAYS = 2


def detect_outages(trips: DataFrame, significance: float = SIGNIFICANCE) -> DataFrame:
    """Return one row per outage with its first day, last day and expected trip count.

    An outage is `ongoing` if the zone has no further trips through the last delivered day.
    """
    return (
        outage_days(trips, significance)
        .groupBy("pu_id", "last_active")
        .agg(
            F.min("trip_date").alias("first_day"),
            F.max("trip_date").alias("last_day"),
            count("*").alias("days"),
            F.sum("expected_trips").alias("expected_trips"),
            bool_or("ongoing").alias("ongoing"),
        )
        .drop("last_active")
    )


def outage_days(trips: DataFrame, significance: float = SIGNIFICANCE) -> DataFrame:
    """Return one row per zone and outage day, with `expected_trips` at the zone's baseline share.

    An outage is a run of zero-trip days that follows an active day and has a p-value below
    `significance`.
    """
    zone_total = col("own_around")
    city_total = col("city_around")
    chi_square = col("squares_around") * city_total / zone_total - zone_total
    num_days = col("days_around")
    dispersion = (chi_square + _PRIOR_DAYS * zone_total / num_days) / (
        num_days - 1 + _PRIOR_DAYS
    )
    overdispersion = greatest(dispersion, lit(1))
    log_p_value = (
        zone_total
        / overdispersion
        * ln(city_total / (city_total + col("city_meanwhile")))
    )
    return (
        _find_zero_trip_days(_build_zone_calendars(trips))
        .filter(log_p_value < math.log(significance))
        .withColumn("expected_trips", zone_total / city_total * col("city_trips"))
        .select("pu_id", "last_active", "trip_date", "expected_trips", "ongoing")
    )


def _find_zero_trip_days(calendars: DataFrame) -> DataFrame:
    """Return zero-trip days with the citywide trips during each gap and its `*_around` baseline sums."""
    daily_metrics = {
        "days": lit(1),
        "own": col("trips"),
        "city": col("city_trips"),
        "squares": F.pow("trips", 2) / col("city_trips"),
    }
    zone_window = Window.partitionBy("pu_id").orderBy("day")
    # A gap's partition starts on the last active day and ends the day before the next active day.
    baseline_windows = {
        "before": zone_window.rangeBetween(1 - BASELINE_WINDOW_DAYS, 0),
        "after": zone_window.rangeBetween(1, BASELINE_WINDOW_DAYS),
    }
    rolling_sums = {
        f"{name}_{side}": F.sum(value).over(window)
        for name, value in daily_metrics.items()
        for side, window in baseline_windows.items()
    }
    gap_window = Window.partitionBy("pu_id", "last_active")
    has_no_trips = col("trips") == 0
    baseline_sums = {
        f"{name}_around": min_by(f"{name}_before", "day").over(gap_window)
        + zeroifnull(max_by(f"{name}_after", "day").over(gap_window))
        for name in daily_metrics
    }
    city_trips_in_gap = F.sum(when(has_no_trips, col("city_trips"))).over(gap_window)
    return (
        calendars.withColumn("day", unix_date("trip_date"))
        .withColumns(rolling_sums)
        .withColumns({**baseline_sums, "city_meanwhile": city_trips_in_gap})
        .filter(has_no_trips)
    )


def _build_zone_calendars(trips: DataFrame) -> DataFrame:
    """Return each zone's `trips` and `city_trips` for every delivered day since its first trip.

    `last_active` is the zone's most recent day with trips. Days with no trips citywide are omitted.
    Deliveries can be years apart, so gaps are exploded by month rather than by day.
    """
    counts = count_trips(
        filter_not_null(trips, "trip_date", "pu_id"), "file_name", "pu_id", "trip_date"
    )
    counts = materialize(counts.withColumn("year_month", year_month_of("trip_date")))
    delivered = counts.join(get_delivered_months(counts), "year_month", "left_semi")
    active_days = delivered.groupBy("pu_id", "trip_date").agg(
        F.sum("trips").alias("trips")
    )
    last_day = delivered.select(F.max("trip_date")).scalar()
    city_months = (
        active_days.groupBy("trip_date")
        .agg(F.sum("trips").alias("city_trips"))
        .groupBy(month_number_of("trip_date").alias("month"))
        .agg(collect_list(struct("trip_date", "city_trips")).alias("days"))
    )
    next_active = lead("trip_date").over(
        Window.partitionBy("pu_id").orderBy("trip_date")
    )
    start_date = col("last_active")
    end_date = col("until")
    days_in_range = F.filter(
        "days", lambda day: day["trip_date"].between(start_date, end_date)
    )
    return (
        active_days.withColumn("until", date_sub(next_active, 1))
        .withColumns(
            {"ongoing": end_date.isNull(), "until": coalesce(end_date, last_day)}
        )
        .withColumnRenamed("trip_date", "last_active")
        .withColumn(
            "month",
            explode(sequence(month_number_of(start_date), month_number_of(end_date))),
        )
        .join(city_months, "month")
        .select("pu_id", "last_active", "ongoing", "trips", inline(days_in_range))
        .withColumn(
            "trips", when(col("trip_date") == start_date, col("trips")).otherwise(0)
        )
    )
