"""Daily request forecast per zone.

    forecast = recent citywide requests on that weekday
             * the zone's long-run share of citywide requests
             * weekday factor for that share
             * recent drift factor for that share

The last two factors are observed-to-expected ratios shrunk toward 1, with less shrinkage as counts
grow. This keeps forecasts stable for low-volume zones and responsive for high-volume zones.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    exp,
    explode,
    least,
    lit,
    ln,
    pmod,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from hailmark.functions.calendar import DAYS_PER_WEEK
from hailmark.functions.numbers import integer_divide
from hailmark.operators.periods import fill_missing_slots
from hailmark.runtime import truncate_lineage
from hailmark.trips import count_trips, filter_not_null, requested_before

LONG_HALF_LIFE_WEEKS = 26
RECENT_HALF_LIFE_WEEKS = 3

# Pseudo-counts: the expected requests at which a factor is halfway between 1 and the observed ratio.
WEEKDAY_PRIOR = 15
DRIFT_PRIOR = 100

# Cap daily counts at this multiple of the zone's typical count so one spike cannot inflate a month.
SURGE_FACTOR = 4


def forecast_demand(trips: DataFrame, first_day: date, weeks: int = 4) -> DataFrame:
    """Compute `forecast_trips` for `weeks` weeks from `first_day` for every zone with prior requests.

    The fit uses only requests before `first_day`. For comparison, each row includes `actual_trips`,
    where data is available, and `naive_trips`, the count on that weekday in the last training week.
    """
    horizon = weeks * DAYS_PER_WEEK
    requests = filter_not_null(trips, "pu_id").filter(
        requested_before(first_day + timedelta(horizon))
    )
    day_offset = datediff("trip_date", lit(first_day)).alias("day")
    daily_counts = truncate_lineage(count_trips(requests, "pu_id", day_offset))
    days_ahead = sequence("slot", lit(horizon - 1), lit(DAYS_PER_WEEK))
    return (
        _fit_weekly_pattern(daily_counts.filter(col("day") < 0))
        .withColumn("day", explode(days_ahead))
        .join(daily_counts.filter(col("day") >= 0), ["pu_id", "day"], "left")
        .select(
            "pu_id",
            date_add(lit(first_day), "day").alias("trip_date"),
            zeroifnull("trips").alias("actual_trips"),
            "naive_trips",
            "forecast_trips",
        )
    )


def _fit_weekly_pattern(history: DataFrame) -> DataFrame:
    """Return the forecast and last week's count per zone and `slot` (weekday relative to day 0)."""
    weeks_ago = integer_divide(-1 - col("day"), DAYS_PER_WEEK)
    long_weight = F.pow(lit(0.5), weeks_ago / LONG_HALF_LIFE_WEEKS)
    recent_weight = F.pow(lit(0.5), weeks_ago / RECENT_HALF_LIFE_WEEKS)
    slot_window = Window.partitionBy("pu_id", "slot")
    # Use a geometric mean, which is robust to the spikes being capped.
    log_sum = F.sum(long_weight * ln("trips")).over(slot_window)
    geometric_mean = exp(try_divide(log_sum, F.sum(long_weight).over(slot_window)))
    capped_counts = history.withColumn(
        "slot", pmod("day", lit(DAYS_PER_WEEK))
    ).withColumn("calm", least("trips", SURGE_FACTOR * geometric_mean))

    def build_weighted_sums(prefix: str) -> list[Column]:
        return [
            F.sum(long_weight * col("calm")).alias(f"{prefix}_long"),
            F.sum(recent_weight * col("calm")).alias(f"{prefix}_recent"),
        ]

    city = (
        capped_counts.groupBy("day", "slot")
        .agg(F.sum("calm").alias("calm"))
        .groupBy("slot")
        .agg(*build_weighted_sums("city"), F.sum(recent_weight).alias("recent_days"))
    )
    naive_trips = F.sum(when(weeks_ago == 0, col("trips"))).alias("naive_trips")
    zones = capped_counts.groupBy("pu_id", "slot").agg(
        *build_weighted_sums("zone"), naive_trips
    )
    slots = (
        fill_missing_slots(zones, ["pu_id"], "slot", DAYS_PER_WEEK)
        .join(city, "slot", "left")
        .fillna(0)
    )
    return slots.select(
        "pu_id", "slot", "naive_trips", _forecast_expr().alias("forecast_trips")
    )


def _forecast_expr() -> Column:
    def sum_over_week(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy("pu_id"))

    def smooth_ratio(observed: Column, expected: Column, prior: int) -> Column:
        return (observed + prior) / (expected + prior)

    share = try_divide(sum_over_week("zone_long"), sum_over_week("city_long"))
    weekday_factor = smooth_ratio(
        col("zone_long"), share * col("city_long"), WEEKDAY_PRIOR
    )
    drift = smooth_ratio(
        sum_over_week("zone_recent"), share * sum_over_week("city_recent"), DRIFT_PRIOR
    )
    return zeroifnull(
        try_divide("city_recent", "recent_days") * share * weekday_factor * drift
    )
