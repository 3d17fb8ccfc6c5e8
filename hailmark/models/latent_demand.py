"""Estimation of total requests, including those that did not result in a trip.

The source files contain no cancelled or unmatched requests, so both are inferred:

- Cancelled: all riders are assumed to accept a short grace period, after which the probability of
  completing the ride decays exponentially. A trip with a 50% completion probability then represents
  two requests (inverse probability weighting; Horvitz and Thompson, 1952). The decay cannot be
  measured from trips. Use `demand.requests.estimate_wait_survival` where lost requests are logged.
- Unmatched: there are no trips to reweight during an outage, so the zone's expected trip count is
  imputed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from hailmark.functions.calendar import year_month_of
from hailmark.functions.numbers import percent
from hailmark.functions.waits import wait_seconds
from hailmark.models.outages import outage_days
from hailmark.trips import MAX_VALID_WAIT_SEC, filter_not_null

# These approximate the survival curve in the sample city's lost-request log for waits up to 30 minutes.
GRACE_MIN = 2.0
HALF_LIFE_MIN = 15.0

# Half-life multiplier assumed by each estimate column.
_PATIENCE_MULTIPLIERS = {
    "est_requests": 1.0,
    "est_requests_low": 2.0,
    "est_requests_high": 0.5,
}


def estimate_requests(
    trips: DataFrame, grace_min: float = GRACE_MIN, half_life_min: float = HALF_LIFE_MIN
) -> DataFrame:
    """Return `trips`, estimated requests and a breakdown of lost requests per zone and month.

    `est_requests` is the sum of `trips`, `est_cancelled` and `est_unmatched`. The low and high
    estimates double and halve the half-life to show the sensitivity to that assumption.
    """
    outages = outage_days(trips).select(
        "pu_id",
        year_month_of("trip_date").alias("year_month"),
        lit(1).alias("outage_days"),
        *(
            col("expected_trips").alias(name)
            for name in (*_PATIENCE_MULTIPLIERS, "est_unmatched")
        ),
    )
    metric_cols = (
        "trips",
        "timed_trips",
        "outage_days",
        *_PATIENCE_MULTIPLIERS,
        "est_unmatched",
    )
    lost_requests = col("est_requests") - col("trips")
    return (
        _estimate_requests_by_company(trips, grace_min * 60, half_life_min * 60)
        .unionByName(outages, allowMissingColumns=True)
        .groupBy("pu_id", "year_month")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in metric_cols))
        .withColumn(
            "est_cancelled", greatest(lost_requests - col("est_unmatched"), lit(0.0))
        )
        .withColumn("lost_pct", percent(lost_requests, "est_requests"))
    )


def _estimate_requests_by_company(
    trips: DataFrame, grace_sec: float, half_life_sec: float
) -> DataFrame:
    """Estimate requests per zone, month and company for each half-life multiplier.

    A trip without a valid wait gets its company's mean weight for that zone and month. This falls
    back to the company's mean for the zone across all months, then the zone's mean, then 1.
    """
    wait = col("wait_sec")
    excess_wait = when(
        wait.between(0, MAX_VALID_WAIT_SEC), greatest(wait - grace_sec, lit(0))
    )
    weight_sums = (
        F.sum(F.pow(lit(2), col("excess") / (half_life_sec * multiplier))).alias(name)
        for name, multiplier in _PATIENCE_MULTIPLIERS.items()
    )
    # Repartition by zone so both fallback windows share one shuffle.
    return (
        filter_not_null(trips, "request_ts", "pu_id")
        .withColumn("wait_sec", wait_seconds())
        .withColumn("excess", excess_wait)
        .groupBy("pu_id", "year_month", "company")
        .agg(
            count("*").alias("trips"),
            count("excess").alias("timed_trips"),
            *weight_sums,
        )
        .repartition("pu_id")
        .withColumns(
            {
                name: col("trips") * _requests_per_trip(name)
                for name in _PATIENCE_MULTIPLIERS
            }
        )
    )


def _requests_per_trip(weight_col: str) -> Column:
    fallback_windows = (
        Window.partitionBy("pu_id", "company"),
        Window.partitionBy("pu_id"),
    )
    return coalesce(
        try_divide(weight_col, "timed_trips"),
        *(
            try_divide(F.sum(weight_col).over(w), F.sum("timed_trips").over(w))
            for w in fallback_windows
        ),
        lit(1.0),
    )
